"""Source divergence, quality rules and vector clusters over small tables, against brute force."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from docflow.llm import source_divergence
from docflow.llm.centroids import embedding_clusters
from docflow.llm.quality_rules import document_quality_rules, most_allowed
from docflow.llm.source_divergence import document_source_divergence

WORD = re.compile("[^\x20\x09-\x0D]+")
TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def written(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def divergence(rows):
    """What ``source_divergence`` returns, by plain loops over every term."""
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [t.translate(SMALL) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    for lang, found in documents.items():
        kept = {t for t, n in found.items() if n >= 3}
        groups = {s: c for (of, s), c in counts.items() if of == lang}

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        whole, own = shares(sum(groups.values(), Counter())), {s: shares(c) for s, c in groups.items()}
        for s, p in own.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o.encode(), o) for o, q in own.items() if o != s]
            terms = [(-((p[t] - whole[t]) ** 2 // whole[t]), t.encode(), t) for t in kept if groups[s][t] and p[t] > whole[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:200])):
                yield from ((lang, s, part, item, -value, k + 1) for k, (value, _, item) in enumerate(ranked))


def test_source_divergence(spark, tmp_path):
    rng = random.Random(3)
    vocabulary = ["The", "the", "naïve", "Été", "x-ray", "rock'n'roll", "a1b", "😀smile", "日本", "...", "end.", "the,the"] + ["".join(rng.choice("abcde") for _ in range(3)) for _ in range(300)]
    rows = [(k, rng.choice(["en", "fr"]), rng.choice("abc"), rng.choice([" ", "\n", " \t\x0b"]).join(rng.choices(vocabulary, k=rng.randint(0, 60)))) for k in range(80)]
    rows += [(100, "en", "a", None), (101, None, None, "alone"), (102, None, None, "alone alone"), (103, "xx", "quiet", "1 2 3"), (104, "xx", "still", ""), (105, "en", "a", "The " * 30_000)]
    rows += [rows[5]] * 2  # repeated rows are documents of their own
    folder = written(spark, tmp_path, documents=([(*r, 7) for r in rows], "doc_id long, lang string, source string, text string, value int"))
    found = document_source_divergence(spark, folder)
    assert found.dtypes == [("lang", "string"), ("source", "string"), ("part", "string"), ("item", "string"), ("value", "bigint"), ("rank", "int")]
    assert sorted(map(tuple, found.collect())) == sorted(divergence([r[1:] for r in rows]))


def test_term_counts_are_gathered_in_bounded_memory(monkeypatch):
    rng = random.Random(9)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=8)) for _ in range(2_000)) for _ in range(400)]
    batches = pa.table({"lang": ["en"] * 400, "source": ["a", "b"] * 200, "text": texts}).to_batches(max_chunksize=40)
    monkeypatch.setattr(source_divergence, "GATHERED_BYTES", 1 << 20)
    before, most, found = pa.total_allocated_bytes(), 0, Counter()
    for piece in source_divergence._partial_counts(batches):
        most = max(most, pa.total_allocated_bytes() - before)
        for row in piece.to_pylist():
            found[row["source"], row["term"]] += row["n"]
    assert most < 12 << 20  # all counts together take more than 16 MB
    assert found == Counter((source, term) for source, text in zip(["a", "b"] * 200, texts) for term in text.split())


def test_no_documents_diverge(spark, tmp_path):
    folder = written(spark, tmp_path, documents=([], "doc_id long, lang string, source string, text string"))
    assert document_source_divergence(spark, folder).count() == 0


def text_measures(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    passages = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    seen, repeated = Counter(passages), set()
    for k, passage in enumerate(passages):
        if seen[passage] > 1:
            repeated.update(range(k, k + 8))
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_quality_rules(spark, tmp_path):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 7))) for _ in range(500)]
    rows, labels = [], []
    for k in range(1500):
        words = rng.choices(vocabulary, k=rng.randint(25, 60))
        bad = k % 5 == 0
        rows.append((k, "en" if k % 10 else "rare" if k % 100 == 10 else None, " ".join(w + "###" * bad for w in words)))
        if k % 3:
            labels.append((k, int(not bad)))
    repeated = " ".join(vocabulary[:12])
    odd = [None, "", " \n\t", "one two", f"{repeated} x {repeated}\n{repeated} y", "same line here\n" * 12, "😀 é " * 40, "word " * 50_000, " ".join(vocabulary) + " " + repeated, "a\x0bb c d" * 20]
    rows += [(5_000 + k, "en", text) for k, text in enumerate(odd)]
    rows += [rows[1]] * 2
    labels += [labels[0], (1, None), (None, 1)]
    folder = written(spark, tmp_path, documents=([(*r, 1) for r in rows], "doc_id long, lang string, text string, n_words int"), labels=(labels, "doc_id long, quality int"))
    found = document_quality_rules(spark, folder).collect()
    assert len(found) == len(rows)
    texts = {r[0]: r for r in rows}
    for row in found:
        doc_id, *counts, kept = row
        assert tuple(counts) == text_measures(texts[doc_id][2]), doc_id
        if doc_id < 5_000:  # only the common language has enough labels to prove a cutoff
            assert kept == (doc_id % 5 > 0 or texts[doc_id][1] != "en"), doc_id
        assert not (kept and row["base_failed"])


def test_quality_rules_without_labels_or_documents(spark, tmp_path):
    text = " ".join(f"w{k}$" for k in range(30))
    folder = written(spark, tmp_path / "a", documents=([(1, "en", text)], "doc_id long, lang string, text string"), labels=([], "doc_id long, quality int"))
    assert [r["kept"] for r in document_quality_rules(spark, folder).collect()] == [True]
    folder = written(spark, tmp_path / "b", documents=([], "doc_id long, lang string, text string"), labels=([(1, 1)], "doc_id long, quality int"))
    assert document_quality_rules(spark, folder).count() == 0


@pytest.mark.parametrize("most_lost, chance", [(0.05, 0.05), (0.05, 0.001), (0.2, 0.01)])
def test_allowed_losses_are_exact(spark, most_lost, chance):
    def allowed(n):
        total, k = 0.0, -1
        while (total := total + math.comb(n, k + 1) * most_lost ** (k + 1) * (1 - most_lost) ** (n - k - 1)) <= chance:
            k += 1
        return k

    trials = [1, 10, 58, 59, 200, 1000]
    found = spark.createDataFrame([(n,) for n in trials], "n long").select("n", most_allowed(F.col("n"), most_lost, chance)).collect()
    assert {n: k for n, k in found} == {n: allowed(n) for n in trials}


def clusters(rows):
    vectors = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(vectors, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:16]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(3):
        members = defaultdict(list)
        for _, v in vectors:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(members[k]) for x in zip(*members[k])] if members[k] else c for k, c in enumerate(centroids)]
    found = [(i, *nearest(v)) for i, v in vectors]
    inertia = Counter()
    for _, distance, k in found:
        inertia[k] += distance
    return [(i, k, d, inertia[k], inertia.total(), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()) for i, d, k in found]


@pytest.mark.parametrize("n", [0, 5, 400])
def test_embedding_clusters(spark, tmp_path, n):
    rng = random.Random(n)
    rows = [(k, [float(rng.choice((-2, 0, 3)) + rng.gauss(0, 0.4)) for _ in range(64)]) for k in range(n)]
    rows += [(1000, None), (1001, [1.0] * 63), (1002, [None] + [1.0] * 63), (1003, [math.nan] + [1.0] * 63), (1004, [math.inf] + [1.0] * 63), (1005, [])]
    rows += [(2000 + k, rows[0][1]) for k in range(5) if n]  # equal vectors, so some starting centroids may be equal too
    folder = written(spark, tmp_path, embeddings=([(*r, 3) for r in rows], "vec_id long, embedding array<double>, cluster int"))
    found = embedding_clusters(spark, folder)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(tuple, found.collect())) == sorted(clusters(rows))
