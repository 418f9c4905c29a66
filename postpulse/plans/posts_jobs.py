"""Jobs over the posts table of a data folder (``<data_dir>/posts.parquet``).

Every function takes ``(spark, data_dir)`` and returns a DataFrame; the
ones with a side output (a quarantine or an export folder) write it first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import associations, counts, influence, quality, ranking, rollups, sketches, tokens, trends, windows
from postpulse.plans.workspace import new_folder, written
from postpulse.sources.posts import read_posts
from postpulse.sources.window_export import export_rows, read_export_lines, write_export

TOP_N = 20
DAILY_TOP_N = 10


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_posts(spark, f"{data_dir.rstrip('/')}/posts.parquet")


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags (bare '#' excluded) ranked by uses over all posts."""
    return counts.hashtag_counts(posts(spark, data_dir))


def hashtag_counts_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag uses per posting date string, latest date first."""
    return counts.hashtag_counts_by_date(posts(spark, data_dir))


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words longer than three UTF-16 units ranked by uses."""
    return counts.word_counts(posts(spark, data_dir))


def word_counts_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word uses per posting date string."""
    return counts.word_counts_by_date(posts(spark, data_dir))


def mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentioned accounts ranked by mentions."""
    return counts.mention_counts(posts(spark, data_dir))


def hashtag_counts_by_outlet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag uses per posting account."""
    return counts.hashtag_counts_by_outlet(posts(spark, data_dir))


def hashtag_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Written spellings of each folded hashtag and their uses."""
    return counts.hashtag_spellings(posts(spark, data_dir))


def distinct_record_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag ranking over distinct post records."""
    return counts.distinct_record_hashtag_counts(posts(spark, data_dir))


def hashtag_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most used hashtags with their rank."""
    c = counts.count_by(tokens.hashtag_tokens(posts(spark, data_dir)), ["hashtag"])
    return ranking.top_k(c, counts.by_frequency("hashtag"), TOP_N)


def date_hashtag_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 rows of the per-date hashtag ranking, with their rank."""
    t = tokens.hashtag_tokens(posts(spark, data_dir), keep=["date"], min_units=1)
    c = counts.count_by(t, ["date", "hashtag"])
    return ranking.top_k(c, counts.by_date_then_frequency("hashtag"), TOP_N)


def word_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most used words with their rank."""
    c = counts.count_by(tokens.word_tokens(posts(spark, data_dir)), ["word"])
    return ranking.top_k(c, counts.by_frequency("word"), TOP_N)


def daily_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most used hashtags of each posting date."""
    t = tokens.hashtag_tokens(posts(spark, data_dir), keep=["date"], min_units=1)
    c = counts.count_by(t, ["date", "hashtag"])
    top = ranking.top_k_per_group(c, ["date"], counts.by_frequency("hashtag"), DAILY_TOP_N)
    return top.orderBy(counts.by_date_then_frequency("hashtag")[0], "rank")


def windowed_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag uses in one-hour windows sliding by 30 minutes."""
    return windows.windowed_hashtag_counts(posts(spark, data_dir))


def windowed_hashtag_counts_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed hashtag counts of windows closed by the 10-minute watermark."""
    return windows.windowed_hashtag_counts_closed(posts(spark, data_dir))


def hourly_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag uses per clock hour."""
    return windows.hourly_hashtag_counts(posts(spark, data_dir))


def outlet_windowed_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag uses per account and sliding window."""
    return windows.outlet_windowed_hashtag_counts(posts(spark, data_dir))


def windowed_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word uses per sliding window."""
    return windows.windowed_word_counts(posts(spark, data_dir))


def daily_totals_from_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag uses per UTC day, rolled up from non-overlapping windows."""
    return rollups.daily_totals_from_posts(posts(spark, data_dir))


def monthly_totals_from_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag uses per UTC month, rolled up from non-overlapping windows."""
    return rollups.monthly_totals_from_posts(posts(spark, data_dir))


def post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of every post with its folded form and UTF-16 length."""
    return tokens.post_tokens(posts(spark, data_dir))


def post_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time of every post with text."""
    return quality.post_event_times(posts(spark, data_dir))


def timed_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hashtag use with its event time."""
    return tokens.timed_hashtags(posts(spark, data_dir))


def post_time_rejects(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Posts whose date or hour cannot be read, written to a quarantine table and read back.

    ``quarantine`` names a new table; an existing path is never overwritten.
    """
    quarantine = quarantine or new_folder(spark, "post_time_rejects")
    quality.post_time_rejects(posts(spark, data_dir)).write.parquet(quarantine)
    return spark.read.parquet(quarantine)


def approx_word_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated 20 most used words, with memory bounded independently of the vocabulary."""
    return sketches.approx_top_words(posts(spark, data_dir), TOP_N)


def approx_distinct_hashtags_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of different hashtags per posting date."""
    return sketches.approx_distinct_hashtags_by_date(posts(spark, data_dir))


def windowed_hashtag_backfill(
    spark: SparkSession, data_dir: str, export_folder: str | None = None
) -> DataFrame:
    """Recount all sliding windows from posts and write them as export JSON lines.

    Output supersedes earlier backfills of the same days in
    ``export_folder`` (see :func:`postpulse.sources.window_export.write_export`);
    the rows are read back through the export reader.
    """
    export_folder = export_folder or new_folder(spark, "windowed_hashtag_backfill")
    write_export(windows.windowed_hashtag_counts(posts(spark, data_dir)), export_folder)
    return export_rows(read_export_lines(spark, export_folder))


def rising_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, the ten hashtags whose uses grew most over the day before."""
    return trends.rising_hashtags(posts(spark, data_dir))


def hashtag_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last use of each hashtag and the outlet that used it first."""
    return trends.hashtag_first_seen(posts(spark, data_dir))


def outlet_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, records with text and hashtag uses per outlet and posting date."""
    return trends.outlet_daily_activity(posts(spark, data_dir))


def outlet_hashtag_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each outlet's share of a hashtag's uses per UTC day."""
    return trends.outlet_hashtag_share(posts(spark, data_dir))


def hashtag_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clock hours in which a hashtag's uses exceed three times its trailing 24-hour mean."""
    return trends.hashtag_spikes(posts(spark, data_dir))


def related_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hashtag, the ten hashtags most closely tied to it by use in the same posts."""
    return associations.related_hashtags(posts(spark, data_dir))


def daily_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that set each posting date apart from the others."""
    return associations.daily_keywords(posts(spark, data_dir))


def account_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts by influence: being mentioned by influential accounts counts for more."""
    return influence.account_influence(posts(spark, data_dir)).orderBy(F.desc("score"), "account")


def frequent_hashtag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of three or more hashtags that many posts carry together."""
    return associations.frequent_hashtag_sets(posts(spark, data_dir))


def distinct_hashtags_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of different hashtags in the seven days up to each day.

    The daily summaries are written first; any other range can be answered from them.
    """
    summaries = written(sketches.hashtag_summaries(posts(spark, data_dir)), "hashtag_summaries")
    return sketches.distinct_hashtags_in(summaries, sketches.weeks(summaries))
