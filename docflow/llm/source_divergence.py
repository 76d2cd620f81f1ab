"""How the words of each source differ from those of the other sources and of its language.

Each document's terms are counted where the document lies, and a task sums up
the counts of its documents before they move. So a term moves once or a few
times from each task, and only counts of the same term meet.

Terms are runs of letters (A-Z in lower case) and of any characters beyond ASCII.
A language keeps the terms that stand in at least three of its documents. A
source gives each kept term a smoothed share in billionths, and two shares p and
q differ by floor((p - q)^2 / q).

Every row is a document, repeated rows and rows without an id included. Null
text, language and source count as empty text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.llm.stored import stored
from docflow.llm.text_arrays import LOWER, byte_table, text_bytes, text_slices, word_spans
from docflow.plans.tables import read_table

LEAST_DOCUMENTS = 3
MOST_TERMS = 200
BLOCK_TERMS = 8_192

#: Bytes of counts that a task gathers before it sums them up.
GATHERED_BYTES = 32 << 20

_TERM = byte_table([*range(97, 123), *range(128, 256)])  # of lower-cased text


def _document_terms(part: pa.RecordBatch, groups: dict[tuple[str, str], int]) -> pa.Table:
    """Each document's distinct terms with their number ``n``; ``group`` numbers its language and source in ``groups``."""
    data, offsets = text_bytes(part.column("text"))
    data = LOWER[data]
    starts, ends, rows = word_spans(data, offsets, _TERM)
    bounds = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    terms = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data[_TERM[data]])).dictionary_encode()
    own, n = np.unique(rows * len(terms.dictionary) + terms.indices.to_numpy(), return_counts=True)
    rows, codes = np.divmod(own, max(1, len(terms.dictionary)))
    numbers = [groups.setdefault(pair, len(groups)) for pair in zip(part.column("lang").to_pylist(), part.column("source").to_pylist())]
    return pa.table({"group": np.array(numbers, np.int32)[rows], "term": terms.dictionary.take(pa.array(codes)), "n": n, "documents": np.ones(len(n), np.int64)})


def _summed(tables: list[pa.Table]) -> pa.Table:
    totals = pa.concat_tables(tables).group_by(["group", "term"], use_threads=False).aggregate([("n", "sum"), ("documents", "sum")])
    return totals.rename_columns(["group", "term", "n", "documents"])


def _partial_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of a task's documents, summed up as far as a bounded number of bytes in memory allows."""
    groups: dict[tuple[str, str], int] = {}

    def named(counts: pa.Table) -> list[pa.RecordBatch]:
        langs, sources = (pa.array(names, pa.string()).take(counts["group"].combine_chunks()) for names in zip(*groups))
        return pa.table({"lang": langs, "source": sources, "term": counts["term"], "n": counts["n"], "documents": counts["documents"]}).to_batches(max_chunksize=1 << 16)

    waiting, size = [], 0
    for part in text_slices(batches):
        waiting.append(_document_terms(part, groups))
        size += waiting[-1].nbytes
        if size >= GATHERED_BYTES:
            waiting = [_summed(waiting)]
            size = waiting[0].nbytes
            if size >= GATHERED_BYTES * 3 // 4:
                yield from named(waiting[0])
                waiting, size = [], 0
    if waiting:
        yield from named(_summed(waiting))


def term_counts(docs: DataFrame) -> DataFrame:
    """``n`` occurrences and number of ``documents`` of each term in each ``lang`` and ``source``, all rows of a term in one partition."""
    partial = docs.select("lang", "source", "text").mapInArrow(_partial_counts, "lang string, source string, term string, n long, documents long")
    return partial.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def _share(count: Column | str, total: str, terms: str) -> Column:
    """1 + floor(10^9 * (count + 1) / (total + terms)), exact for counts beyond 64 bits."""
    return F.expr(f"1 + (1000000000BD * cast({count} + 1 as decimal(19,0))) div cast({total} + {terms} as decimal(19,0))")


def _difference(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


def _pair_sums(key: tuple, shares: pa.Table, sources: pa.Table) -> pa.Table:
    """Summed differences of every two sources over one block of a language's terms."""
    names = sources.column("source").combine_chunks()
    terms = shares.column("term").combine_chunks().dictionary_encode()
    p = np.repeat(sources.column("absent").to_numpy()[:, None], len(terms.dictionary), axis=1).astype(np.uint64)
    p[pc.index_in(shares.column("source"), names).to_numpy(), terms.indices.to_numpy(zero_copy_only=False)] = shares.column("p").to_numpy()
    sums = np.empty((len(names), len(names)), np.int64)
    for k in range(len(names)):
        apart = p[k] - p  # unsigned: wraps round, and its square wraps back
        sums[k] = (apart * apart // p).sum(axis=1)
    each = np.arange(len(names))
    return pa.table(
        {"lang": pa.repeat(key[0], sums.size), "source": names.take(pa.array(np.repeat(each, len(names)))), "item": names.take(pa.array(np.tile(each, len(names)))), "value": sums.ravel()}
    )


def source_pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """``value`` for each source and each other source (``item``) of its language, over all kept terms.

    Terms are dealt into blocks. A task holds a block's shares in every source,
    so memory is bounded by the number of sources, and it returns one sum a pair.
    """
    blocks = F.ceil(F.col("terms") / BLOCK_TERMS)
    blocked = shares.select("lang", F.pmod(F.xxhash64("term"), blocks).alias("block"), "source", "term", "p")
    sides = groups.where("terms > 0").select("lang", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"), "source", _share("0", "total", "terms").alias("absent"))
    sums = blocked.groupBy("lang", "block").cogroup(sides.groupBy("lang", "block")).applyInArrow(_pair_sums, "lang string, source string, item string, value long")
    found = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    return pairs.join(found, ["lang", "source", "item"], "left").select("lang", "source", "item", F.coalesce("value", F.lit(0)).alias("value"))


def source_divergence(docs: DataFrame, most_terms: int = MOST_TERMS) -> DataFrame:
    """For each ``lang`` and ``source``, ranked by ``value``: the other sources (part ``pair``) and up to ``most_terms`` terms it uses more than its language does (part ``term``)."""
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = term_counts(docs)
    in_lang = "over (partition by lang, term)"
    used = counts.select("lang", "source", "term", "n", F.expr(f"sum(n) {in_lang}").alias("lang_n"), F.expr(f"sum(documents) {in_lang}").alias("documents"))
    used = stored(used.where(F.col("documents") >= LEAST_DOCUMENTS).drop("documents"), "kept-terms")
    totals = used.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    groups = (
        docs.select("lang", "source").distinct()
        .join(used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(totals, "lang", "left").select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("terms", F.lit(0)).alias("terms"), "lang_total")
    )
    groups = stored(groups, "sources")
    shares = used.join(groups, ["lang", "source"]).select("lang", "source", "term", "terms", _share("n", "total", "terms").alias("p"), _share("lang_n", "lang_total", "terms").alias("q"))
    own = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _difference("p", "q").alias("value"))
    rank = "cast(row_number() over (partition by lang, source order by value desc, item) as int)"
    ranked = own.withColumn("rank", F.expr(rank)).where(F.col("rank") <= most_terms)
    pairs = source_pairs(groups, shares).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    return pairs.withColumn("rank", F.expr(rank)).unionByName(ranked)


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sources of the documents differ from each other, and by which words each stands out."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
