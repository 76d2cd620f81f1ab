"""Token files: each document's token ids, compressed on their own with a shared zstandard dictionary.

A folder of token files holds two Parquet tables. ``dictionary`` has one row:
the dictionary and its SHA-256. Each row of ``blocks`` packs documents that
follow one another by id: their compressed ids end to end, and for each document
its id, its number of tokens and where its bytes end. A short document is read
by its block's id range and its offset, without decompressing its neighbours.

Documents lie in ascending order of doc_id (null ids first). Null and empty texts
hold the end token alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.llm.text_arrays import text_slices
from docflow.llm.token_counts import TOKENIZER_FILE, tokenizer_path
from docflow.llm.word_transducer import word_transducer
from docflow.plans.tables import read_table
from docflow.workspace import new_run_dir

END_TOKEN = 2
DICTIONARY_BYTES = 1 << 15
DICTIONARY_DOCUMENTS = 1_000
PIECE_CHARACTERS = 4_000
LEVEL = 3

_BLOCKS = "part int, part_start long, first_doc long, last_doc long, doc_ids array<long>, tokens array<int>, ends array<int>, dictionary string, payload binary"


def _serialized(part: pa.RecordBatch, tokenizer: str, end_token: int) -> tuple[np.ndarray, list[memoryview]]:
    """Token counts with the end token, and each document's ids as little-endian 32-bit integers."""
    counts, ids = word_transducer(tokenizer).encode(part.column("text"))
    ends = np.cumsum(counts)
    raw = memoryview(np.insert(ids, ends, end_token).astype("<u4").tobytes())
    stops = np.append(0, 4 * (ends + np.arange(1, len(ends) + 1))).tolist()
    return counts + 1, [raw[a:b] for a, b in zip(stops, stops[1:])]


def train_dictionary(docs: DataFrame, tokenizer: str, end_token: int = END_TOKEN, documents: int = DICTIONARY_DOCUMENTS) -> bytes:
    """A zstandard dictionary from the serialized ids of one piece each of at most ``documents`` documents.

    The documents are first by a hash, and pieces lie anywhere in them. A character has at
    most four bytes and a byte at most one id, so the driver takes at most 16 x
    ``PIECE_CHARACTERS`` bytes a document (64 MB), and usually a few, however long texts are.
    Empty if they hold too little to learn from; files are then compressed without one.
    """
    order = F.xxhash64("doc_id", "text")
    start = F.pmod(order, F.greatest(F.char_length("text") - PIECE_CHARACTERS, F.lit(0)) + 1) + 1
    chosen = docs.select(order.alias("order"), F.substr("text", start.cast("int"), F.lit(PIECE_CHARACTERS)).alias("text"))

    def serialize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array([bytes(x) for x in _serialized(part, tokenizer, end_token)[1]], pa.binary())], names=["ids"])

    pieces = chosen.orderBy("order", "text").limit(documents).select("text")
    samples = [bytes(row["ids"]) for row in pieces.mapInArrow(serialize, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_token: int = END_TOKEN) -> None:
    """Write the token ids of ``docs`` (doc_id, text), each followed by ``end_token``, as token files under ``path``."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    content = train_dictionary(docs, tokenizer, end_token)
    digest = hashlib.sha256(content).hexdigest()
    spark.createDataFrame([(digest, bytearray(content))], "sha256 string, content binary").write.parquet(f"{path}/dictionary")

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = {"dict_data": zstandard.ZstdCompressionDict(content)} if content else {}
        compress = zstandard.ZstdCompressor(level=LEVEL, **shared).compress
        number, start = TaskContext.get().partitionId(), 0
        for part in text_slices(batches):
            counts, serialized = _serialized(part, tokenizer, end_token)
            frames = [compress(ids) for ids in serialized]
            ids = part.column("doc_id").to_pylist()
            row = {
                "part": number, "part_start": start, "first_doc": ids[0], "last_doc": ids[-1], "doc_ids": ids, "tokens": counts,
                "ends": np.cumsum([len(x) for x in frames]), "dictionary": digest, "payload": b"".join(frames),
            }
            start += int(counts.sum())
            yield pa.RecordBatch.from_pylist([row], schema)

    schema = pa.schema([
        ("part", pa.int32()), ("part_start", pa.int64()), ("first_doc", pa.int64()), ("last_doc", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
        ("tokens", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32())), ("dictionary", pa.string()), ("payload", pa.binary()),
    ])
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id").mapInArrow(pack, _BLOCKS).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before it) and ``ids`` (little-endian 32-bit integers) of each stored document."""
    blocks = spark.read.parquet(f"{path}/blocks")
    (digest, content), = spark.read.parquet(f"{path}/dictionary").collect()
    sizes = blocks.select("part", F.aggregate("tokens", F.lit(0).cast("long"), lambda a, x: a + x).alias("n")).groupBy("part").agg(F.sum("n").alias("n")).collect()
    starts, total = {}, 0  # one entry per write task
    for row in sorted(sizes):
        starts[row["part"]], total = total, total + row["n"]

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = {"dict_data": zstandard.ZstdCompressionDict(bytes(content))} if content else {}
        decompress = zstandard.ZstdDecompressor(**shared).decompress
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pydict()
                if row["dictionary"][0] != digest:
                    raise ValueError(f"block needs dictionary {row['dictionary'][0]}, found {digest}")
                payload, ends, tokens = memoryview(row["payload"][0]), row["ends"][0], np.array(row["tokens"][0], np.int64)
                begins = starts[row["part"][0]] + row["part_start"][0] + np.cumsum(tokens) - tokens
                ids = [decompress(payload[a:b]) for a, b in zip([0, *ends], ends)]
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"][0], pa.int64()), pa.array(begins), pa.array(ids, pa.binary())], names=["doc_id", "start", "ids"])

    return blocks.mapInArrow(unpack, "doc_id long, start long, ids binary")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids, as read back from the token files written for them."""
    path = new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_path(TOKENIZER_FILE))
    return read_token_files(spark, path).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
