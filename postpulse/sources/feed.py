"""The feed folder: one CSV export per outlet per drop, read with Spark's CSV source.

Every file holds records of the six-column post layout.  Exports are dirty:
some start with a byte-order mark or a header line, quoted text spans lines,
quotes inside text are doubled, lines may end in stray tabs after the closing
quote, a few records have five or seven fields and some files are cut off
inside a quoted field.

Spark's CSV reader in multi-line mode with ``"`` as the escape character and
LF as the record separator parses these as required: it skips the
byte-order mark, keeps line breaks inside quoted fields verbatim, turns
``""`` into ``"``, skips the whitespace (tabs, the CR of CRLF) between a
closing quote and the next delimiter, reads empty fields as null and sends
records with the wrong number of fields or an unclosed quote to the corrupt
record column.  Header lines are records whose six fields are the column
names; they are dropped.  Bodies of the exports' shape match a rule-by-rule
parser exactly (see the tests).

Two behaviours lie outside what the exports contain, which quote every
field but the first and pad only with tabs: characters other than
whitespace between a closing quote and the next comma are kept (with the
quotes) instead of dropped, and a CRLF ending an unquoted last field leaves
its CR in that field.

Multi-line CSV files cannot be split, so each file is one task; the feed is
many modest files, which keeps the scan parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse import POST_COLUMNS
from postpulse.sources.posts import MAX_FILE_AGE

CORRUPT_COLUMN = "_corrupt_record"
BOM = "\ufeff"

FEED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in POST_COLUMNS]
    + [T.StructField(CORRUPT_COLUMN, T.StringType(), True)]
)

FEED_CSV_OPTIONS = {
    "multiLine": "true",
    # Records end at LF; the CR of a CRLF ending follows a closing quote and
    # is skipped like the tabs before it, and line breaks inside quoted
    # fields (LF, CR or CRLF) are kept as written.
    "lineSep": "\n",
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
}


def read_feed(
    spark: SparkSession,
    folder: str,
    stream: bool = False,
    files_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """Every record of every CSV file in ``folder``, good or bad.

    Columns: ``file_name``, ``arrived_at`` (the file's modification time),
    the six post fields and ``_corrupt_record`` (the raw text of a record
    that could not be parsed, else null).  ``stream=True`` reads the folder
    as a file stream in modification-time order; ``files_per_trigger`` limits
    each micro-batch (1 gives one file per trigger).  Extra ``options`` go to
    the reader.  Files are read however old they are.
    """
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE) if stream else spark.read
    reader = reader.schema(FEED_SCHEMA).options(**FEED_CSV_OPTIONS).options(**options)
    if stream and files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    raw = reader.csv(folder)
    # A blank line ending in CRLF, and a file holding only a byte-order mark,
    # come back as corrupt records with no text; they are not records.
    no_text = F.coalesce(F.col(CORRUPT_COLUMN).isin("", BOM), F.lit(False))
    return raw.where(~no_text).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        *POST_COLUMNS,
        CORRUPT_COLUMN,
    )


def _is_header() -> Column:
    cond = F.lit(True)
    for c in POST_COLUMNS:
        cond = cond & (F.col(c) == c)
    return F.coalesce(cond, F.lit(False))


def good_records(feed: DataFrame) -> DataFrame:
    """Parsed records (no header lines): ``file_name`` and the six fields."""
    return feed.where(F.col(CORRUPT_COLUMN).isNull() & ~_is_header()).select(
        "file_name", *POST_COLUMNS
    )


def _keeps_a_parsed_field() -> Column:
    """Always true, but keeps ``date`` in the scan.

    Spark refuses to scan CSV files for the corrupt-record column alone
    (without any parsed field it could not tell which records are corrupt).
    The optimizer does not fold this condition away, so queries that only
    count or list bad records still request one parsed column.
    """
    return F.col("date").isNull() | F.col("date").isNotNull()


def bad_records(feed: DataFrame) -> DataFrame:
    """Records that could not be parsed: ``file_name`` and the raw ``record`` text."""
    return feed.where(F.col(CORRUPT_COLUMN).isNotNull() & _keeps_a_parsed_field()).select(
        "file_name", F.col(CORRUPT_COLUMN).alias("record")
    )


def with_record_status(feed: DataFrame) -> DataFrame:
    """Adds ``status``: ``'good'``, ``'bad'`` or ``'header'``."""
    return feed.withColumn(
        "status",
        F.when(F.col(CORRUPT_COLUMN).isNotNull(), F.lit("bad"))
        .when(_is_header(), F.lit("header"))
        .otherwise(F.lit("good")),
    )


def list_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file in the feed folder, empty ones included: ``file_name, arrived_at``.

    File scans skip zero-byte files, so the folder is listed through the
    Hadoop FileSystem API instead, as Spark's own file index lists it: file
    names and modification times only, hidden files (``_`` or ``.``
    prefixes) left out.  Arrival time is the modification time.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    rows = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            rows.append((name, status.getModificationTime()))
    listed = spark.createDataFrame(rows, "file_name string, mtime_ms long")
    return listed.select(
        "file_name", F.timestamp_millis(F.col("mtime_ms")).alias("arrived_at")
    )
