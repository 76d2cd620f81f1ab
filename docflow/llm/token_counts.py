"""Token counts of texts, by a tokenizer compiled into a finite-state transducer (see ``word_transducer``).

Null texts count as empty and have no tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.llm.text_arrays import text_slices
from docflow.llm.word_transducer import word_transducer
from docflow.plans.tables import read_table

CONTEXT_TOKENS = 2_048
TOKENIZER_FILE = "word_bpe_49k.json"


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_tokens(docs: DataFrame, tokenizer: str, column: str = "text", out: str = "n_tokens") -> DataFrame:
    """``docs`` without ``column``, with ``out``: how many tokens its text has. An earlier column ``out`` is replaced."""
    docs = docs.drop(out)
    kept = [c for c in docs.columns if c != column]

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, column):
            counts, _ = word_transducer(tokenizer).encode(part.column(column), with_ids=False)
            yield part.select(kept).append_column(out, pa.array(counts, pa.int64()))

    return docs.mapInArrow(count, docs.drop(column).withColumn(out, F.lit(0).cast("long")).schema)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and token count of every document, and whether it exceeds the context window."""
    docs = read_table(spark, tables_dir, "documents")
    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return count_tokens(sized, tokenizer_path(TOKENIZER_FILE)).withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
