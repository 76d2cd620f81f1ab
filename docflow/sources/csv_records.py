"""CSV records from the lines of files that many tasks read.

A quoted field may hold line breaks, so a line ends a record only outside
quotes, and a task that begins in mid-file can't tell where it is. Each range of
a file that is large enough to be split therefore first reports what it does to
the quoting: how it ends if it begins outside quotes, and how if inside. Taken in
order, these reports tell where every range begins. Each task then puts its own
lines together, and the few records that cross from one range to the next are
joined at the end.

Quotes count as quotes at the beginning of a field only, as the CSV parser reads
them. The first line of a file is its header; lines with nothing but white space
between records give no record.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHOLE, BEGUN, CONTINUED = 0, 1, 2

_OPENING = re.compile(r'(?:^|,)[ \t]*"')
_CLOSING = re.compile(r'[^"]*+(?:""[^"]*+)*+"')

Range = tuple[str, int]


def ends_quoted(line: str, quoted: bool) -> bool:
    """Whether the text after ``line`` is inside quotes, given whether its beginning is."""
    at = 0
    while True:
        if quoted:
            closing = _CLOSING.match(line, at)
            if not closing:
                return True
            at = line.find(",", closing.end())
            if at < 0:
                return False
        opening = _OPENING.search(line, at)
        if not opening:
            return False
        at, quoted = opening.end(), True


def _line_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _quoting_reports(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[Range, tuple[bool, bool]] = {}
    for path, start, line in _line_rows(batches):
        if (path, start) not in found:
            found[path, start] = (False, True)
            if start == 0:
                continue  # the header
        if '"' in line:
            plain, quoted = found[path, start]
            found[path, start] = (ends_quoted(line, plain), ends_quoted(line, quoted))
    rows = [(path, start, plain, quoted) for (path, start), (plain, quoted) in found.items()]
    yield pa.RecordBatch.from_arrays(
        [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.string(), pa.int64(), pa.bool_(), pa.bool_()))], names=["path", "start", "plain", "quoted"]
    )


def crossings(lines: DataFrame) -> tuple[set[Range], set[Range]]:
    """The file ranges that begin within a quoted field, and those whose last record goes on in the next.

    The driver takes one row for each range of the files that were split, as it
    does when it plans the scan.
    """
    settings = lines.sparkSession._jsparkSession.sessionState().conf()
    never_split = min(settings.filesOpenCostInBytes(), settings.filesMaxPartitionBytes())
    split = lines.where(F.col("file_size") > never_split).select("path", "start", "line")
    begin, end = set(), set()
    before, quoted = None, False
    for row in sorted(split.mapInArrow(_quoting_reports, "path string, start long, plain boolean, quoted boolean").collect()):
        if before is None or before[0] != row["path"]:
            quoted = False
        if quoted:
            begin.add((row["path"], row["start"]))
            end.add(before)
        before, quoted = (row["path"], row["start"]), row["quoted"] if quoted else row["plain"]
    return begin, end


def csv_records(lines: DataFrame) -> DataFrame:
    """``path``, ``landed_at``, ``record_seq`` and text (``record``) of each record, without the headers.

    ``lines`` has ``path``, ``landed_at``, ``file_size``, ``start`` (first byte of
    the range that a task reads) and ``line``, each task's in the order of the
    file. ``record_seq`` rises along a file: a range has no more lines than bytes.
    """
    begin, end = crossings(lines)

    def assemble(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        waiting: list[str] = []
        at: Range | None = None
        quoted, number, first, piece, landed = False, 0, 0, WHOLE, None

        def finish() -> None:
            if waiting:
                rows.append((at[0], landed, first, "\n".join(waiting), piece))
                waiting.clear()

        for path, landed_at, start, line in _line_rows(batches):
            if at != (path, start):
                if at in end and piece == WHOLE:
                    piece = BEGUN
                finish()
                at, landed, number = (path, start), landed_at, 0
                quoted = at in begin
                piece = CONTINUED if quoted else WHOLE
                if start == 0:
                    number = 1
                    continue  # the header
            if not waiting:
                first = start + number
            number += 1
            if quoted or line.strip(" \t\r"):
                waiting.append(line)
                quoted = ends_quoted(line, quoted) if '"' in line else quoted
                if not quoted:
                    finish()
                    piece = WHOLE
            if len(rows) >= 4_096:
                yield batch_of(rows)
                rows.clear()
        if at in end and piece == WHOLE:
            piece = BEGUN
        finish()
        yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.string(), pa.timestamp("us", "UTC"), pa.int64(), pa.string(), pa.int8())
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names=["path", "landed_at", "record_seq", "record", "piece"])

    found = lines.select("path", "landed_at", "start", "line").mapInArrow(assemble, "path string, landed_at timestamp, record_seq long, record string, piece byte")
    columns = ["path", "landed_at", "record_seq", "record"]
    if not end:
        return found.select(*columns)
    pieces = found.where(F.col("piece") != WHOLE).withColumn("begun", F.expr(f"count_if(piece = {BEGUN}) over (partition by path order by record_seq)"))
    crossing = pieces.groupBy("path", "begun").agg(F.min("landed_at").alias("landed_at"), F.min("record_seq").alias("record_seq"), F.sort_array(F.collect_list(F.struct("record_seq", "record"))).alias("pieces"))
    joined = crossing.select("path", "landed_at", "record_seq", F.array_join("pieces.record", "\n").alias("record"))
    return found.where(F.col("piece") == WHOLE).select(*columns).unionByName(joined)
