"""Console leaderboards: the first rows of each running ranking after every trigger.

Three rankings run side by side over the same feed folder: hashtags,
hashtags by date and words.  After each trigger every ranking prints its
first rows.  With ``snapshots`` set, the printed rows are also written to
``<snapshots>/ranking=<name>/batch=<id>``, a bounded record of what was
shown (at most ``rows`` rows per ranking and trigger).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.operators import counts
from postpulse.streaming.leaderboards import feed_posts
from postpulse.streaming.runner import read_parquet_or_empty, start, with_trigger, write_batch_once

ROWS = 20

RANKINGS = {
    "hashtags": ("hashtag", "10 seconds"),
    "hashtags_by_date": ("hashtag", "10 seconds"),
    "words": ("word", "5 seconds"),
}


def _ranking(posts: DataFrame, name: str) -> tuple[DataFrame, list]:
    if name == "hashtags":
        return counts.hashtag_counts(posts), counts.by_frequency("hashtag")
    if name == "hashtags_by_date":
        return counts.hashtag_counts_by_date(posts), counts.by_date_then_frequency("hashtag")
    return counts.word_counts(posts), counts.by_frequency("word")


def _show(name: str, key: str, order: list, rows: int, snapshots: str | None):
    def show(batch: DataFrame, batch_id: int) -> None:
        top = batch.orderBy(*order).limit(rows)
        if snapshots:
            date = F.col("date") if "date" in top.columns else F.lit(None).cast("string")
            path = f"{snapshots}/ranking={name}/batch={batch_id}"
            shown = top.select(
                F.row_number().over(Window.orderBy(*order)).alias("rank"),
                date.alias("date"),
                F.col(key).alias("key"),
                "occurrences",
            )
            write_batch_once(shown, path)
            top = batch.sparkSession.read.parquet(path).orderBy("rank")
        print(f"=== {name} after trigger {batch_id} ===", flush=True)
        top.show(rows, truncate=False)

    return show


def start_console_leaderboards(
    spark: SparkSession,
    feed_folder: str,
    checkpoint_root: str,
    snapshots: str | None = None,
    available_now: bool = False,
    files_per_trigger: int | None = None,
    rows: int = ROWS,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Start the three console rankings; returns their queries."""
    queries = []
    for name, (key, interval) in RANKINGS.items():
        ranking, order = _ranking(feed_posts(spark, feed_folder, files_per_trigger), name)
        writer = (
            ranking.writeStream.outputMode("complete")
            .foreachBatch(_show(name, key, order, rows, snapshots))
            .option("checkpointLocation", f"{checkpoint_root}/{name}")
        )
        queries.append(
            start(with_trigger(writer, interval, available_now), spark, state_partitions=state_partitions)
        )
    return queries


def start_console_sink(
    ranking: DataFrame,
    checkpoint: str,
    rows: int = ROWS,
    interval: str | None = "10 seconds",
    available_now: bool = False,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Print a complete-mode ranking with Spark's own console sink (first ``rows`` rows)."""
    writer = (
        ranking.writeStream.outputMode("complete")
        .format("console")
        .option("numRows", rows)
        .option("truncate", "false")
        .option("checkpointLocation", checkpoint)
    )
    return start(with_trigger(writer, interval, available_now), ranking.sparkSession,
                 state_partitions=state_partitions)


def read_last_shown(spark: SparkSession, snapshots: str) -> DataFrame:
    """The rows each ranking showed after its latest trigger: ``ranking, rank, date, key, occurrences``."""
    schema = "rank int, date string, key string, occurrences bigint, ranking string, batch int"
    shown = read_parquet_or_empty(spark, snapshots, schema)
    latest = shown.groupBy("ranking").agg(F.max("batch").alias("batch"))
    return shown.join(latest, ["ranking", "batch"]).select(
        "ranking", "rank", "date", "key", "occurrences"
    )
