"""Jobs over the feed folder, where outlets drop their CSV exports.

Batch jobs read the folder once.  Streaming jobs are run here in bounded
mode (available-now): they process every file in the folder, paced as the
job requires, stop, and their output is read back.  For continuous runs use
the ``start_*`` functions in :mod:`postpulse.streaming` with a processing-time
interval.  Outputs and checkpoints go to new folders under the session's
checkpoint folder unless paths are given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import lateness, quality
from postpulse.operators.counts import by_date_then_frequency, by_frequency
from postpulse.plans.workspace import new_folder
from postpulse.sources.feed import good_records, list_feed_files, read_feed, with_record_status
from postpulse.sources.window_export import export_rows, read_export_lines
from postpulse.streaming import alerts, arrivals as arrival_log, bursts, change_log, console, dedup, export, ingest, leaderboards
from postpulse.streaming.runner import read_parquet_or_empty, run_to_end, stop_after

#: The export keeps only open windows; more state partitions cost time at every trigger.
EXPORT_STATE_PARTITIONS = 2


def cores(spark: SparkSession) -> int:
    """State partitions for bounded runs: one per core of the cluster."""
    return spark.sparkContext.defaultParallelism


def feed_csv_ingest(
    spark: SparkSession,
    feed_folder: str,
    posts_table: str | None = None,
    quarantine: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Ingest every file of the folder; return the posts table (``file_name`` + six fields)."""
    posts_table = posts_table or new_folder(spark, "feed_posts")
    quarantine = quarantine or new_folder(spark, "feed_quarantine")
    checkpoint = checkpoint or new_folder(spark, "feed_ingest_checkpoint")
    q = ingest.start_feed_ingest(
        spark, feed_folder, posts_table, quarantine, checkpoint, available_now=True
    )
    run_to_end(q)
    return ingest.read_ingested(spark, posts_table)


def feed_file_audit(
    spark: SparkSession, feed_folder: str, arrivals: DataFrame | None = None
) -> DataFrame:
    """Per-file record counts, event-time span and arrival lag.

    ``arrivals`` (``file_name, arrived_at``) defaults to the folder listing
    with file modification times as arrival times.
    """
    if arrivals is None:
        arrivals = list_feed_files(spark, feed_folder)
    feed = with_record_status(read_feed(spark, feed_folder))
    return quality.feed_file_audit(arrivals, feed)


def repeated_records(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Records delivered more than once, with copy and file counts."""
    return quality.repeated_records(good_records(read_feed(spark, feed_folder)))


def late_token_report(
    spark: SparkSession, feed_folder: str, arrivals: DataFrame | None = None
) -> DataFrame:
    """Per file, hashtag uses the paced export's watermark kept out of closed windows."""
    if arrivals is None:
        arrivals = list_feed_files(spark, feed_folder)
    return lateness.late_token_report(good_records(read_feed(spark, feed_folder)), arrivals)


def paced_export_replay(
    spark: SparkSession, feed_folder: str, arrivals: DataFrame | None = None, hourly: bool = False
) -> DataFrame:
    """Batch recount of what the paced windowed export writes."""
    if arrivals is None:
        arrivals = list_feed_files(spark, feed_folder)
    records = good_records(read_feed(spark, feed_folder))
    if hourly:
        return lateness.paced_export_rows(records, arrivals, size_seconds=3600, slide_seconds=3600)
    return lateness.paced_export_rows(records, arrivals)


def export_gap_report(
    spark: SparkSession, feed_folder: str, arrivals: DataFrame | None = None
) -> DataFrame:
    """Per day, how many rows of the paced windowed export late files left out or too low."""
    if arrivals is None:
        arrivals = list_feed_files(spark, feed_folder)
    return lateness.export_gap_report(good_records(read_feed(spark, feed_folder)), arrivals)


def feed_dedup_merge(
    spark: SparkSession,
    feed_folder: str,
    table: str | None = None,
    checkpoint: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Merge the folder's files into a table of distinct records; return the table."""
    table = table or new_folder(spark, "merged_posts")
    checkpoint = checkpoint or new_folder(spark, "merge_checkpoint")
    q = dedup.start_dedup_merge(
        spark, feed_folder, table, checkpoint, available_now=True, files_per_trigger=files_per_trigger,
        state_partitions=cores(spark),
    )
    run_to_end(q)
    return dedup.read_merged(spark, table)


def _leaderboard(start, columns, spark, feed_folder, table, checkpoint, files_per_trigger):
    table = table or new_folder(spark, "leaderboard")
    checkpoint = checkpoint or new_folder(spark, "leaderboard_checkpoint")
    q = start(
        spark, feed_folder, checkpoint, table=table, available_now=True,
        files_per_trigger=files_per_trigger, state_partitions=cores(spark),
    )
    run_to_end(q)
    return leaderboards.read_leaderboard(spark, table, columns)


def hashtag_leaderboard_stream(
    spark: SparkSession, feed_folder: str, table: str | None = None,
    checkpoint: str | None = None, files_per_trigger: int | None = None,
) -> DataFrame:
    """The running hashtag leaderboard after every file in the folder."""
    out = _leaderboard(
        leaderboards.start_hashtag_leaderboard, "hashtag string, occurrences bigint",
        spark, feed_folder, table, checkpoint, files_per_trigger,
    )
    return out.orderBy(*by_frequency("hashtag"))


def date_hashtag_leaderboard_stream(
    spark: SparkSession, feed_folder: str, table: str | None = None,
    checkpoint: str | None = None, files_per_trigger: int | None = None,
) -> DataFrame:
    """The running per-date hashtag leaderboard after every file in the folder."""
    out = _leaderboard(
        leaderboards.start_date_hashtag_leaderboard, "date string, hashtag string, occurrences bigint",
        spark, feed_folder, table, checkpoint, files_per_trigger,
    )
    return out.orderBy(*by_date_then_frequency("hashtag"))


def word_leaderboard_stream(
    spark: SparkSession, feed_folder: str, table: str | None = None,
    checkpoint: str | None = None, files_per_trigger: int | None = None,
) -> DataFrame:
    """The running word leaderboard after every file in the folder."""
    out = _leaderboard(
        leaderboards.start_word_leaderboard, "word string, occurrences bigint",
        spark, feed_folder, table, checkpoint, files_per_trigger,
    )
    return out.orderBy(*by_frequency("word"))


def windowed_hashtag_export_stream(
    spark: SparkSession,
    feed_folder: str,
    export_folder: str | None = None,
    checkpoint: str | None = None,
    hourly: bool = False,
) -> DataFrame:
    """Run the paced windowed export over the folder (one file per trigger); return its rows."""
    export_folder = export_folder or new_folder(spark, "window_export")
    checkpoint = checkpoint or new_folder(spark, "window_export_checkpoint")
    start = export.start_hourly_export if hourly else export.start_windowed_export
    q = start(spark, feed_folder, export_folder, checkpoint, available_now=True,
              state_partitions=EXPORT_STATE_PARTITIONS)
    run_to_end(q)
    return export_rows(read_export_lines(spark, export_folder))


def windowed_hashtag_export_restart(
    spark: SparkSession, feed_folder: str, export_folder: str | None = None, triggers: tuple[int, ...] = (3, 5)
) -> DataFrame:
    """The windowed export, stopped while files are waiting and restarted on its checkpoint.

    It stops once for each number in ``triggers``, after so many triggers, and
    then runs to the end.  The rows are those of an export that never stopped.
    """
    export_folder = export_folder or new_folder(spark, "window_export")
    checkpoint = new_folder(spark, "window_export_checkpoint")

    def start():
        return export.start_windowed_export(spark, feed_folder, export_folder, checkpoint, available_now=True,
                                            state_partitions=EXPORT_STATE_PARTITIONS)

    for n in triggers:
        stop_after(start(), n)
    run_to_end(start())
    return export_rows(read_export_lines(spark, export_folder))


def hashtag_leaderboard_upsert(
    spark: SparkSession, feed_folder: str, table: str | None = None, checkpoint: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Upsert changed hashtag totals per trigger; return the current table."""
    table = table or new_folder(spark, "hashtag_upserts")
    checkpoint = checkpoint or new_folder(spark, "hashtag_upserts_checkpoint")
    q = change_log.start_hashtag_upsert(
        spark, feed_folder, table, checkpoint, available_now=True, files_per_trigger=files_per_trigger,
        state_partitions=cores(spark),
    )
    run_to_end(q)
    return change_log.read_latest(spark, table, "hashtag")


def word_counts_update_stream(
    spark: SparkSession, feed_folder: str, table: str | None = None, checkpoint: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Emit changed word totals per trigger; return the last total of every word."""
    table = table or new_folder(spark, "word_updates")
    checkpoint = checkpoint or new_folder(spark, "word_updates_checkpoint")
    q = change_log.start_word_updates(
        spark, feed_folder, table, checkpoint, available_now=True, files_per_trigger=files_per_trigger,
        state_partitions=cores(spark),
    )
    run_to_end(q)
    return change_log.read_latest(spark, table, "word")


def console_leaderboard(
    spark: SparkSession, feed_folder: str, snapshots: str | None = None,
    checkpoint_root: str | None = None, files_per_trigger: int | None = None,
) -> DataFrame:
    """Print the three rankings after every trigger; return the rows shown last."""
    snapshots = snapshots or new_folder(spark, "console_snapshots")
    checkpoint_root = checkpoint_root or new_folder(spark, "console_checkpoint")
    qs = console.start_console_leaderboards(
        spark, feed_folder, checkpoint_root, snapshots, available_now=True,
        files_per_trigger=files_per_trigger, state_partitions=cores(spark),
    )
    for q in qs:
        run_to_end(q)
    return console.read_last_shown(spark, snapshots)



def _appended(start, schema: str, spark: SparkSession, feed_folder: str, restart_after: tuple[int, ...]) -> DataFrame:
    """Run a stream that appends to a table over the folder, stopping and restarting it on the way."""
    table, checkpoint = new_folder(spark, "appended"), new_folder(spark, "appended_checkpoint")
    for triggers in (*restart_after, None):
        query = start(spark, feed_folder, table, checkpoint, available_now=True, state_partitions=EXPORT_STATE_PARTITIONS)
        run_to_end(query) if triggers is None else stop_after(query, triggers)
    return read_parquet_or_empty(spark, table, schema)


def hashtag_spike_alerts(spark: SparkSession, feed_folder: str, restart_after: tuple[int, ...] = ()) -> DataFrame:
    """Clock hours in which a hashtag was used far more than in the day before, one file per trigger.

    The stream stops once for each number in ``restart_after``, after so many triggers.
    """
    return _appended(alerts.start_spike_alerts, alerts.ALERTS, spark, feed_folder, restart_after)


def outlet_posting_bursts(spark: SparkSession, feed_folder: str, restart_after: tuple[int, ...] = ()) -> DataFrame:
    """Bursts of posts by one outlet, one file per trigger; restarts as for the alerts."""
    return _appended(bursts.start_posting_bursts, bursts.BURSTS, spark, feed_folder, restart_after)


def feed_arrival_log(spark: SparkSession, notices: str, table: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Log the arrival of every file that the Parquet files ``notices`` name; return the log."""
    table = table or new_folder(spark, "arrivals")
    stream = spark.readStream.schema(arrival_log.ARRIVAL).parquet(notices)
    run_to_end(arrival_log.start_arrival_log(stream, table, checkpoint or new_folder(spark, "arrivals_checkpoint"), available_now=True))
    return arrival_log.read_arrivals(spark, table)
