"""Byte-level BPE encoding and decoding as a reduction over a tree.

A text is halved again and again. Short parts are cut into pieces by the
tokenizer's pattern. Two neighbours are joined by cutting a window around their
boundary anew, which grows until it meets a cut of the right neighbour: the
pattern never looks back, so all later cuts stay. The cuts before the window stay
because the pattern looks at most three characters past a piece's end.

A piece is encoded on its own. Long ones are halved too, and short ends merged by
rank. Here the window grows until its first and last token come out as before: a
token sequence is an encoding exactly if each two neighbouring tokens are one, so
nothing outside the window can change then. Decoding joins the tokens' bytes up a
tree of halves.

Null texts count as empty and have no tokens.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.llm.text_arrays import text_slices
from docflow.llm.token_counts import tokenizer_path
from docflow.plans.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: How far past a piece's end the pattern may look.
LOOKAHEAD = 3
LEAF_CHARACTERS = 1_000
LEAF_TOKENS = 1_000
LEAF_BYTES = 32
CACHED_PIECES = 400_000


class ByteBPE(dict):
    """Encoder for a rank file. As a dictionary it holds, for pieces of text, their ids as 32-bit integers."""

    def __init__(self, path: str, pattern: str = PATTERN, leaf_bytes: int = LEAF_BYTES, leaf_characters: int = LEAF_CHARACTERS):
        super().__init__()
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(pattern).findall
        self.leaf_bytes = leaf_bytes
        self.leaf_characters = leaf_characters

    def pieces(self, text: str) -> list[str]:
        """Matches of the split pattern in ``text``, by halves."""
        if len(text) <= self.leaf_characters:
            return self.split(text)
        middle = len(text) // 2
        return self.joined_pieces(self.pieces(text[:middle]), self.pieces(text[middle:]))

    def joined_pieces(self, left: list[str], right: list[str]) -> list[str]:
        """Pieces of two neighbouring texts from the pieces of each; ``left`` is extended to hold them."""
        kept, unsettled = len(left), 0
        while kept and unsettled < LOOKAHEAD:
            kept -= 1
            unsettled += len(left[kept])
        begin, size = "".join(left[kept:]), 4
        del left[kept:]
        while True:
            window = self.split(begin + "".join(right[:size]))
            if size >= len(right):
                left += window
                return left
            cuts = {place: k for k, place in enumerate(accumulate(map(len, right[:size]), initial=len(begin)))}
            settled = max(cuts) - LOOKAHEAD
            for k, place in enumerate(accumulate(map(len, window))):
                if place > settled:
                    break
                if place in cuts:
                    left += window[:k + 1]
                    left += islice(right, cuts[place], None)
                    return left
            size *= 2

    def merged(self, piece: bytes) -> list[int]:
        """Merge the neighbours of lowest rank until none has a rank."""
        ranks = self.ranks
        whole = ranks.get(piece)
        if whole is not None:
            return [whole]
        parts = [piece[k:k + 1] for k in range(len(piece))]
        scores = [ranks.get(piece[k:k + 2], 1 << 30) for k in range(len(piece) - 1)]
        while scores:
            lowest = min(scores)
            if lowest == 1 << 30:
                break
            k = scores.index(lowest)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
            del scores[k]
            if k < len(scores):
                scores[k] = ranks.get(parts[k] + parts[k + 1], 1 << 30)
            if k:
                scores[k - 1] = ranks.get(parts[k - 1] + parts[k], 1 << 30)
        return [ranks[part] for part in parts]

    def joined(self, left: list[int], right: list[int]) -> list[int]:
        """Encoding of two neighbours' bytes from their encodings."""
        size = 1
        while True:
            a, b = left[-size:], right[:size]
            window = self.merged(self.decode(a + b))
            if (len(a) == len(left) or window[0] == a[0]) and (len(b) == len(right) or window[-1] == b[-1]):
                return left[:len(left) - len(a)] + window + right[len(b):]
            size *= 2

    def encode_piece(self, piece: bytes) -> list[int]:
        """Tokens of one match of the split pattern, by halves."""
        if len(piece) <= self.leaf_bytes:
            return self.merged(piece)
        middle = len(piece) // 2
        return self.joined(self.encode_piece(piece[:middle]), self.encode_piece(piece[middle:]))

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.encode_piece(piece.encode()), np.int32).tobytes()
        if len(piece) <= self.leaf_bytes:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The text's ids as 32-bit integers end to end."""
        return b"".join(map(self.__getitem__, self.pieces(text)))

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of a token sequence, by halves."""
        if len(ids) <= LEAF_TOKENS:
            return b"".join(map(self.tokens.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@lru_cache(maxsize=1)
def byte_bpe(path: str) -> ByteBPE:
    """The encoder for a rank file, kept by each Python worker."""
    return ByteBPE(path)


def encode_texts(docs: DataFrame, ranks: str, column: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """``docs`` without ``column``, with its text's token ids and, if named, the bytes ``decoded`` from them.

    Earlier columns of the new names are replaced.
    """
    new = [ids, *([decoded] if decoded else [])]
    docs = docs.drop(*new)
    kept = [c for c in docs.columns if c != column]

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(ranks)
        for part in text_slices(batches, column):
            encoded = [bpe.encode(text or "") for text in part.column(column).to_pylist()]
            values = np.frombuffer(b"".join(encoded), np.int32)
            ends = np.cumsum([0, *(len(x) // 4 for x in encoded)])
            out = part.select(kept).append_column(ids, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values)))
            if decoded:
                listed = values.tolist()
                out = out.append_column(decoded, pa.array([bpe.decode(listed[a:b]) for a, b in zip(ends, ends[1:])], pa.binary()))
            yield out

    schema = docs.drop(column).withColumn(ids, F.array(F.lit(0)))
    return docs.mapInArrow(encode, (schema.withColumn(decoded, F.lit(b"")) if decoded else schema).schema)


def document_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and checksum of every document's byte-level tokens, and the checksum of the text decoded from them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, tokenizer_path(RANK_FILE), decoded="decoded")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def with_token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as token ids for training."""
    encoded = encode_texts(docs, tokenizer_path(RANK_FILE))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))
