"""Landed CSV item exports: the folder a sender drops files into.

Files are read as lines, so that a large export is read by many tasks, and put
together to records by ``docflow.sources.csv_records``. Records are parsed by
Spark's CSV parser against the fixed 51-column schema, bound by position, no
inference. Records are kept when malformed: missing fields are null, extra fields
ignored, and a wrong field count is flagged. Fields are read as text and typed
afterwards by ``docflow.functions.typing`` so that the typing rule is exact and
shared.

Parser settings and why:

* ``lineSep="\\n"`` - keeps line breaks inside quotes exactly as written; a
  carriage return before the line feed outside quotes is trimmed away.
* ``escape='"'`` - RFC 4180 doubled quotes inside quoted fields.
* ``ignoreLeading/TrailingWhiteSpace`` - unquoted fields are trimmed; quoted
  fields keep their spaces.
* a corrupt-record column - set when a record does not have exactly 51 fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docflow import schemas
from docflow.sources.csv_records import csv_records

CORRUPT_COLUMN = "_corrupt_record"

CSV_OPTIONS = {
    "sep": ",",
    "mode": "PERMISSIVE",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
}

#: A file stream skips files this much older than the newest it has seen; exports may arrive with old dates.
MAX_FILE_AGE = "36500d"


def qualified_path(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of ``path`` as Spark reports it in ``_metadata.file_path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString().rstrip("/")


def _decoded(uri: Column) -> Column:
    # File URIs escape spaces and non-ASCII as %XX but leave '+' alone; protect it from form decoding.
    # An empty authority ("file:///x") is written as "file:/x", as Hadoop qualifies paths.
    plain = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(plain, r"^([A-Za-z][A-Za-z0-9+.-]*):///", "$1:/")


def relative_path(spark: SparkSession, root: str, uri: Column | None = None) -> Column:
    """The path of a file (each row's own by default) relative to ``root``, decoded to plain text."""
    prefix = qualified_path(spark, root) + "/"
    source = F.col("_metadata.file_path") if uri is None else uri
    return F.substring(_decoded(source), len(prefix) + 1, 1 << 30)


def item_export_schema() -> T.StructType:
    return T.StructType(schemas.csv_text_schema().fields + [T.StructField(CORRUPT_COLUMN, T.StringType(), True)])


def export_lines(spark: SparkSession, landing_dir: str, streaming: bool = False, max_files_per_trigger: int | None = None,
                 ignore_missing_files: bool = True) -> DataFrame:
    """Lines of every file under ``landing_dir``, with their file and the range of it that a task reads.

    With ``streaming`` the folder is watched and each new file is read once.
    """
    options = {"lineSep": "\n", "recursiveFileLookup": "true", "ignoreMissingFiles": "true" if ignore_missing_files else "false"}
    if streaming:
        options["maxFileAge"] = MAX_FILE_AGE
    if streaming and max_files_per_trigger:
        options["maxFilesPerTrigger"] = str(max_files_per_trigger)
    reader = spark.readStream if streaming else spark.read
    return reader.schema("value string").options(**options).format("text").load(landing_dir).select(
        relative_path(spark, landing_dir).alias("path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("value").alias("line"),
    )


def landed_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Relative paths of every export file in the folder, empty files included.

    Scans skip zero-byte files, so the list comes from the reader's file index
    (the listing Spark plans every read of the folder from), not from a scan.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    uris = reader.format("binaryFile").load(landing_dir).inputFiles()
    listing = spark.createDataFrame([(u,) for u in uris], "uri string")
    return listing.select(relative_path(spark, landing_dir, F.col("uri")).alias("path"))


def item_exports(lines: DataFrame) -> DataFrame:
    """Item records of ``export_lines``, as text, with their file and order.

    Columns: the 51 item columns as text, ``path`` (relative to the folder),
    ``landed_at`` (the file's modification time, when it arrived), ``record_seq``
    (rises along the file) and ``malformed`` (true when the record did not have
    exactly 51 fields).
    """
    # A generator's columns take no filter past it, which would parse the record again for each field that it reads.
    item = F.inline(F.array(F.from_csv("record", item_export_schema().simpleString(), CSV_OPTIONS)))
    return csv_records(lines).select("path", "landed_at", "record_seq", item).select(
        *schemas.COLUMN_NAMES, "path", "landed_at", "record_seq", F.col(CORRUPT_COLUMN).isNotNull().alias("malformed")
    )


def read_item_exports(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Item records of every CSV file under ``landing_dir``; see ``item_exports``."""
    return item_exports(export_lines(spark, landing_dir))
