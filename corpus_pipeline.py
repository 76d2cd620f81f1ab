"""Prepares a documents table for training: from raw text to token ids.

Each stage takes the documents that the one before kept. ``run`` writes every
stage's result as Parquet in the shared work folder and reads it again, so a
lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docflow.llm.byte_bpe import with_token_ids
from docflow.llm.decontamination import without_contaminated
from docflow.llm.simhash import one_of_each
from docflow.llm.site_lines import documents_without_boilerplate
from docflow.llm.stored import stored
from docflow.llm.toxicity import without_toxic
from docflow.plans.tables import read_table

STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", documents_without_boilerplate),
    ("near-duplicates", one_of_each),
    ("decontamination", without_contaminated),
    ("token ids", with_token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table after all stages: every column but the text, with ``ids`` and ``n_tokens``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
