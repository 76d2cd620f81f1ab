"""Quality rules whose cutoffs hold a promise: per language, at most a stated share of good documents is lost.

Two fixed rules drop documents that are too short or mostly repeat themselves.
Four measures judge the rest: symbols, long words, short words and repeated lines,
each in thousandths. Labelled documents set their cutoffs per language:

* One half proposes. A level names some of the measures and a share of good
  documents; each measure gets the lowest cutoff that loses no more of them.
* The other half, which the cutoffs have never seen, tests the levels from the
  most careful one on. A level passes if so few good documents are lost that,
  were the true share above ``most_lost``, the exact binomial chance of it would
  be below ``error``, divided by the number of languages. Testing ends at the
  first level that fails, so the chance that any language breaks the promise is
  at most ``error`` over all languages and levels.
* Of the levels that passed, the one that tells bad from good best is used.

A language with too few labels to prove anything, or without any, has only the
fixed rules. All of it is built-in expressions and grouped counts.

Words are parted by ASCII white space. Null texts have no words. Documents
labelled more than once take their least label; repeated documents each count.
A null language counts as empty text.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.llm.stored import stored
from docflow.plans.tables import read_table

LEAST_WORDS = 20
MOST_REPEATED = 30
PASSAGE_WORDS = 8
MOST_LOST = 0.05
ERROR = 0.05
MEASURES = ("symbols", "long_words", "short_words", "duplicate_lines")
#: Each level: how many measures, in that order, it uses, and the share of good documents, in ten-thousandths, that each may lose among the proposing half.
LEVELS = ((1, 0), (2, 0), (3, 0), (4, 0), (4, 5), (4, 10), (4, 20), (4, 50), (4, 100))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SPACE = " \t\n\x0b\f\r"


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, where a lambda would compute it again for each element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _covered(places: Column) -> Column:
    """Words that passages starting at the given rising places cover together."""
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.aggregate(
        places, start,
        lambda seen, at: F.struct((seen["words"] + at + PASSAGE_WORDS - F.greatest(at, seen["end"])).alias("words"), (at + PASSAGE_WORDS).alias("end")),
        lambda seen: seen["words"],
    )


def _repeated_words(words: Column) -> Column:
    """Words inside passages of eight words that occur twice or more in ``words``, the first time included."""
    starts = F.sequence(F.lit(0), F.size(words) - PASSAGE_WORDS)
    passages = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(PASSAGE_WORDS)]))

    def twice(ordered: Column) -> Column:
        def place(row: Column, i: Column) -> Column:
            return F.when((row["passage"] == F.get(ordered, i - 1)["passage"]) | (row["passage"] == F.get(ordered, i + 1)["passage"]), row["at"])

        return F.sort_array(F.filter(F.transform(ordered, place), lambda at: at.isNotNull()))

    def count(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda passage, i: F.struct(passage.alias("passage"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(_covered(_let(ordered, twice)))

    return F.when(F.size(words) <= PASSAGE_WORDS, 0).otherwise(_let(passages, count))


def text_counts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns and the counts of each document's text that the rules read."""
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(_SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{_SPACE}]+"))
    counts = _let(words, lambda w: F.struct(F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"), _repeated_words(w).alias("n_repeat_words")))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACE)) != "")
    lines = _let(lines, lambda l: F.struct(F.size(l).alias("n_lines"), (F.size(l) - F.size(F.array_distinct(l))).alias("n_dup_lines")))
    symbols = F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", ""))
    found = docs.select(*keep, counts.alias("_words"), lines.alias("_lines"), symbols.alias("n_symbols")).select(*keep, "n_symbols", "_words.*", "_lines.*")
    return found.select(*keep, *[F.col(c).cast("long").alias(c) for c in (*COUNTS, "n_lines")])


def base_failed() -> Column:
    """True for texts under 20 words, or with over 30 % of their words in repeated passages."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def measures() -> list[Column]:
    """The measures, greater for worse documents, as whole thousandths."""
    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.floor(F.try_divide(1000 * F.col(part), F.col(whole))), F.lit(0))

    long_words = share("word_chars", "n_words")
    return [m.alias(name) for m, name in zip((share("n_symbols", "word_chars"), long_words, -long_words, share("n_dup_lines", "n_lines")), MEASURES)]


def most_allowed(trials: Column, most_lost: float, chance: float) -> Column:
    """The most losses in ``trials`` that have, at a true share of ``most_lost``, a binomial chance of at most ``chance`` to be so few; -1 if none.

    Terms are summed as logarithms, from no loss on, each from the one before.
    """
    def add(seen: Column, k: Column) -> Column:
        term = F.when(k == 0, trials * log(1 - most_lost)).otherwise(seen["term"] + F.log((trials - k + 1) / k) + log(most_lost / (1 - most_lost)))
        total = F.when(k == 0, term).otherwise(F.greatest(seen["total"], term) + F.log1p(F.exp(-F.abs(seen["total"] - term))))
        return F.struct(term.alias("term"), total.alias("total"), F.when(total <= log(chance), k).otherwise(seen["allowed"]).alias("allowed"))

    start = F.struct(F.lit(0.0).alias("term"), F.lit(0.0).alias("total"), F.lit(-1).cast("long").alias("allowed"))
    return F.aggregate(F.sequence(F.lit(0).cast("long"), F.floor(trials * most_lost)), start, add, lambda seen: seen["allowed"])


def _proposed(half: DataFrame) -> DataFrame:
    """``cutoffs`` per ``lang`` and ``level``: documents above a measure's cutoff are lost."""
    values = half.where("good").select("lang", F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES])).alias("m"))
    counted = values.groupBy("lang", "m.measure", "m.value").agg(F.count(F.lit(1)).alias("n"))
    above = counted.select("*", F.expr("sum(n) over (partition by lang, measure order by value desc) - n").alias("above"), F.expr("sum(n) over (partition by lang, measure)").alias("good"))
    listed = F.array(*[F.struct(F.lit(k).alias("level"), F.lit(used).alias("used"), F.lit(share).alias("share")) for k, (used, share) in enumerate(LEVELS)])
    levels = above.select("*", F.explode(listed).alias("l")).select("*", "l.*").where("10000 * above <= share * good")
    return levels.groupBy("lang", "level").agg(*[F.min(F.when((F.col("measure") == m) & (F.col("used") > k), F.col("value"))).alias(f"most_{m}") for k, m in enumerate(MEASURES)])


def _lost() -> Column:
    """True if a measure is above its cutoff; one without a cutoff loses nothing."""
    return F.coalesce(F.greatest(*[F.col(m) > F.col(f"most_{m}") for m in MEASURES]), F.lit(False))


def fit_cutoffs(judged: DataFrame, most_lost: float = MOST_LOST, error: float = ERROR) -> DataFrame:
    """A row for each ``lang`` with proven cutoffs, from labelled documents with their ``measures``, ``good`` and ``doc_id``."""
    halved = judged.withColumn("tests", F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1)
    levels = _proposed(halved.where("not tests"))
    tried = halved.join(levels, "lang").select("lang", "level", "tests", "good", _lost().alias("lost"), *[f"most_{m}" for m in MEASURES])
    results = tried.groupBy("lang", "level", *[f"most_{m}" for m in MEASURES]).agg(
        F.count_if(F.expr("tests and good")).alias("trials"), F.count_if(F.expr("tests and good and lost")).alias("losses"),
        F.coalesce(F.try_divide(F.count_if(F.expr("not tests and not good and lost")), F.count_if(F.expr("not tests and not good"))), F.lit(0.0)).alias("caught"),
        F.try_divide(F.count_if(F.expr("not tests and good and lost")), F.count_if(F.expr("not tests and good"))).alias("spoilt"),
    )
    languages = judged.select("lang").distinct().count()
    tested = results.withColumn("allowed", most_allowed(F.col("trials"), most_lost, error / max(1, languages)))
    passed = tested.withColumn("passed", F.expr("min(losses <= allowed) over (partition by lang order by level)")).where("passed")
    best = F.struct((F.col("caught") - F.col("spoilt")).alias("gain"), (-F.col("level")).alias("care"))
    return passed.where("caught > spoilt").groupBy("lang").agg(F.max_by(F.struct(*[f"most_{m}" for m in MEASURES]), best).alias("cutoffs")).select("lang", "cutoffs.*")


def judged_documents(docs: DataFrame, labels: DataFrame, most_lost: float = MOST_LOST, error: float = ERROR) -> DataFrame:
    """``doc_id``, the counts, ``base_failed`` and ``kept`` of every document. ``labels`` has ``doc_id`` and ``quality``, 1 for good."""
    counts = stored(text_counts(docs.withColumn("lang", F.coalesce("lang", F.lit(""))), ["doc_id", "lang"]), "text-counts").select("*", base_failed().alias("base_failed"), *measures())
    labels = labels.where("quality is not null").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    cutoffs = stored(fit_cutoffs(counts.where("not base_failed").join(labels, "doc_id"), most_lost, error), "cutoffs")
    found = counts.join(cutoffs, "lang", "left")
    return found.select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & ~_lost()).alias("kept"))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judged_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
