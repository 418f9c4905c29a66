"""The posts table: six nullable string columns bound by position.

``date, hour, text, source, username, hashtags``.  Only ``text``, ``date``,
``hour`` and ``username`` feed the jobs; Spark prunes the rest from the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from postpulse import POST_COLUMNS

POST_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in POST_COLUMNS])


#: A file stream skips files older than this, counted from the newest: none, in practice.
MAX_FILE_AGE = "36500d"


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read the posts table (Parquet) with the six post columns."""
    return spark.read.parquet(path).select(*POST_COLUMNS)


def read_post_csv(
    spark: SparkSession,
    folder: str,
    stream: bool = False,
    files_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """Read CSV post exports with the fixed positional schema.

    With no ``options`` this is a plain positional reader: Spark's default
    CSV options, no header handling, one record per physical line.  For exports with
    headers, multi-line quoted text and doubled quotes pass
    ``header="true", multiLine="true", escape='"'`` or use
    :func:`postpulse.sources.feed.read_feed`, which also quarantines broken
    records.  ``stream=True`` returns a streaming DataFrame that picks up files
    as they land; ``files_per_trigger`` paces it.
    """
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE) if stream else spark.read
    reader = reader.schema(POST_SCHEMA).options(**options)
    if stream and files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.csv(folder)
