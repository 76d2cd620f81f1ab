"""Toxicity and quality scores on made-up documents, and the pipeline on a small tables folder."""

import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from docflow.llm.quality import fit_additive, fit_quality, score_quality
from docflow.llm.toxicity import Restorer, character_counts, fit_toxicity, likely_marked, score_toxicity, without_toxic

# Invented insults, so that the test holds no real ones.
INSULTS = ["grumblesnout", "mudbrain", "wobblehead"]


def made_up(n, seed):
    rng = random.Random(seed)
    common = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(300)]
    for k in range(n):
        text = [rng.choice(common) for _ in range(rng.randint(5, 80))]
        if toxic := k % 5 == 0:
            text.insert(rng.randrange(len(text)), rng.choice(INSULTS))
        yield k, " ".join(text), int(toxic)


def test_disguised_insults_are_restored_and_scored(spark):
    rows = list(made_up(600, 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    assert model.restorer.text("a Mudbr4in w0bblehe@d m u d b r a i n muuuudbrain") == "a mudbrain wobblehead mudbrain mudbrain"
    tried = [(1, "oh you mudbr41n"), (2, "such a W.O.B.B.L.E.H.E.A.D here"), (3, "nothing to see"), (4, None), (5, ""), (6, rows[1][1]), (7, "x" * 100_000)]
    scored = score_toxicity(spark.createDataFrame([(*t, 9) for t in tried], "doc_id long, text string, toxicity int"), model)
    assert scored.columns == ["doc_id", "text", "toxicity"]
    assert {r["doc_id"]: r["toxicity"] >= 0.3 for r in scored.collect()} == {1: True, 2: True, 3: False, 4: False, 5: False, 6: False, 7: False}


def test_each_disguise_is_restored_and_scored(spark):
    docs = spark.createDataFrame(list(made_up(600, 1)), "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    # Made-up disguises: a look-alike at the end, doubled letters, a long stretched word, and a gap hidden among single letters.
    tried = {"mmuuddbbrraaiinn": "mudbrain", "m" + "u" * 40 + "dbrain": "mudbrain", "grumblesnou7": "grumblesnout"}
    assert {text: model.restorer.text(text) for text in tried} == tried
    assert "mudbrain" in model.restorer.text("t o m u d b r a i n").split()
    assert model.restorer.text("mudbrain!") == "mudbrain!"
    hidden = ["mmuuddbbrraaiinn", "m" + "u" * 40 + "dbrain", "grumb1e5n0u7", "t o m u d b r a i n", "nothing to see in 2024!"]
    scored = score_toxicity(spark.createDataFrame([(k, t) for k, t in enumerate(hidden)], "doc_id long, text string"), model)
    assert [r["toxicity"] >= 0.3 for r in scored.orderBy("doc_id").collect()] == [True, True, True, True, False]


def test_toxicity_is_learned_from_every_labelled_document(spark):
    ids = [r["id"] for r in spark.range(20_100).orderBy(F.xxhash64("id"), "id").collect()]
    # An invented insult that stands only in the last of very many labelled documents, by a hash of their ids.
    rows = [(k, f"plain words {'mudbrain' if place >= 20_000 else 'here'}", int(place >= 20_000)) for place, k in enumerate(ids)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    tried = spark.createDataFrame([(1, "you mudbrain"), (2, "plain words")], "doc_id long, text string")
    assert [r["toxicity"] >= 0.3 for r in score_toxicity(tried, model).orderBy("doc_id").collect()] == [True, False]


def test_toxic_documents_are_left_out_by_every_label(spark, tmp_path):
    learned = spark.range(28_000).where(F.crc32(F.col("id").cast("string")) % 4 != 2).orderBy(F.xxhash64("id"), "id").collect()
    # Again an invented insult that stands only in the last labelled documents.
    rows = [(r["id"], f"plain words {'mudbrain' if place >= 20_000 else 'here'}", int(place >= 20_000)) for place, r in enumerate(learned)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs.select("doc_id", "toxic").write.parquet(f"{tmp_path}/labels.parquet")
    kept = without_toxic(spark, docs.drop("toxic"), str(tmp_path))
    assert len(rows) > 20_500 and kept.count() == 20_000
    assert kept.where("text like '%mudbrain%'").count() == 0


def test_few_documents_without_a_label_are_moved_to_learn(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'some text' AS text").unionByName(spark.sql("SELECT CAST(NULL AS long) AS doc_id, 'x' AS text"))
    found = {r["doc_id"] for r in likely_marked(docs, docs.where("doc_id % 4 = 0").select("doc_id")).collect()}
    assert found >= set(range(0, 20_000, 4)) and len(found) < 5_050


def test_no_labels_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert score_toxicity(docs, fit_toxicity(docs, labels)).first()["toxicity"] < 0.01
    assert score_quality(docs, fit_quality(docs, labels)).first()["quality"] < 0.01
    assert score_toxicity(docs.limit(0), fit_toxicity(docs.limit(0), labels)).count() == 0


def test_character_counts_match_a_plain_count(spark):
    counts = character_counts(spark.createDataFrame([("ab ab",), (None,), ("ABC",)], "text string"))
    assert counts[0, 1, 2] == 3 and counts[1, 2, 0] == 2 and counts[1, 2, 3] == 1
    assert Restorer(counts).text("") == ""


def test_additive_model_learns_an_interaction():
    rng = np.random.default_rng(2)
    x = rng.random((6000, 4))
    y = ((x[:, 0] > 0.5) != (x[:, 1] > 0.5)).astype(float)  # neither feature tells anything alone
    model = fit_additive(x[:4000], y[:4000])
    assert ((model.score(x[4000:]) > 0.5) == y[4000:]).mean() > 0.9
    assert (0, 1) in model.pairs


def test_quality_is_learned_from_text_alone(spark):
    rng = random.Random(3)
    rows = [(k, t if k % 3 else " ".join(w + "***" if rng.random() < 0.7 else w for w in t.split()), int(k % 3 > 0)) for k, t, _ in made_up(900, 4)]
    docs = spark.createDataFrame([*rows, (5000, None, None), (5001, "", None), (5002, "word " * 50_000, None)], "doc_id long, text string, quality int")
    model = fit_quality(docs, docs.where("doc_id < 600").select("doc_id", "quality"))
    scored = {r["doc_id"]: r["quality"] for r in score_quality(docs, model).collect()}
    assert len(scored) == 903 and all(0 <= s <= 1 for s in scored.values())
    assert np.mean([(scored[k] >= 0.5) == bool(q) for k, _, q in rows if k >= 600]) > 0.95
    assert pa.array(list(scored.values())).null_count == 0


def test_pipeline_keeps_the_columns_of_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
    out = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "ids", "n_tokens"} <= set(out.columns)
    assert 0 < out.count() <= docs.count()
    assert out.where("n_tokens != size(ids)").count() == 0
