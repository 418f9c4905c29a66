"""The arrival log: when each feed file came, kept apart from the files themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postpulse.streaming.runner import read_parquet_or_empty, with_trigger, write_batch_once

ARRIVAL = "file_id long, file_name string, arrived_at timestamp"


def read_arrivals(spark: SparkSession, table: str) -> DataFrame:
    """``file_id, file_name, arrived_at`` of every file logged so far."""
    return read_parquet_or_empty(spark, table, f"{ARRIVAL}, batch int").drop("batch")


def start_arrival_log(
    notices: DataFrame, table: str, checkpoint: str, interval: str | None = "10 seconds", available_now: bool = False
) -> StreamingQuery:
    """Log every file of the stream ``notices`` once, by its ``file_id``.

    ``notices`` has a row for each file that came, empty and broken ones too; other
    columns, such as the file's text, are not read.  The first notice of a file counts.
    """

    def log(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = read_parquet_or_empty(spark, table, f"{ARRIVAL}, batch int").where(f"batch < {batch_id}")
        new = batch.dropDuplicates(["file_id"]).join(earlier.select("file_id"), "file_id", "left_anti")
        write_batch_once(new.select("file_id", "file_name", "arrived_at"), f"{table}/batch={batch_id}")

    columns = notices.select("file_id", "file_name", "arrived_at")
    writer = columns.writeStream.foreachBatch(log).option("checkpointLocation", checkpoint)
    return with_trigger(writer, interval, available_now).start()
