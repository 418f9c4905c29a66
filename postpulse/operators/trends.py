"""Trend reports built on the counts: risers, first sightings and outlet activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.calendar import utc_date
from postpulse.functions.text import is_hashtag, split_tokens
from postpulse.operators.ranking import top_k_per_group
from postpulse.operators.tokens import STRICT_HASHTAG_UNITS, hashtag_tokens, with_event_time

RISERS_PER_DAY = 10


def daily_event_counts(posts: DataFrame) -> DataFrame:
    """``day`` (UTC DATE of the event time), ``hashtag``, ``occurrences`` for strict hashtags."""
    timed = hashtag_tokens(with_event_time(posts), keep=["event_time"])
    return (
        timed.where(F.col("event_time").isNotNull())
        .groupBy(utc_date(F.col("event_time")).alias("day"), "hashtag")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def rising_hashtags(posts: DataFrame, per_day: int = RISERS_PER_DAY) -> DataFrame:
    """Per UTC day, the hashtags whose uses grew most over the previous calendar day.

    ``previous`` is the hashtag's count on the day before (0 if it had
    none), ``rise = occurrences - previous``; only rises above zero rank.
    The previous day comes from ``lag`` over each hashtag's days: after the
    daily aggregation a hashtag has at most one row per day, so even the most
    used hashtag is a short partition.
    """
    daily = daily_event_counts(posts)
    w = Window.partitionBy("hashtag").orderBy("day")
    prev_day = F.lag("day").over(w)
    prev_count = F.lag("occurrences").over(w)
    with_prev = daily.select(
        "day",
        "hashtag",
        "occurrences",
        F.when(prev_day == F.date_sub(F.col("day"), 1), prev_count).otherwise(F.lit(0)).alias("previous"),
    ).withColumn("rise", F.col("occurrences") - F.col("previous"))
    order = [F.col("rise").desc(), F.col("hashtag").asc()]
    top = top_k_per_group(with_prev.where(F.col("rise") > 0), ["day"], order, per_day)
    return top.select(
        F.date_format("day", "yyyy-MM-dd").alias("day"),
        "rank", "hashtag", "occurrences", "previous", "rise",
    ).orderBy("day", "rank")


def hashtag_first_seen(posts: DataFrame) -> DataFrame:
    """When each hashtag was first and last used, and which outlet used it first.

    ``first_outlet`` is the smallest account name among uses at the first
    instant (uses without an account are skipped; null if none has one).
    One aggregation computes everything: the minimum of (event time,
    account) pairs is combined on the map side like any minimum.
    """
    timed = hashtag_tokens(with_event_time(posts), keep=["event_time", "username"]).where(
        F.col("event_time").isNotNull()
    )
    first_pair = F.struct(F.col("event_time").alias("t"), F.col("username").alias("u"))
    named_first = F.min(F.when(F.col("username").isNotNull(), first_pair))
    agg = timed.groupBy("hashtag").agg(
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        named_first.alias("_first"),
        F.count(F.lit(1)).alias("occurrences"),
        F.countDistinct("username").alias("outlets"),
    )
    return agg.select(
        "hashtag",
        "first_seen",
        F.when(F.col("_first.t") == F.col("first_seen"), F.col("_first.u")).alias("first_outlet"),
        "last_seen",
        "occurrences",
        "outlets",
    ).orderBy("first_seen", "hashtag")


def outlet_daily_activity(posts: DataFrame) -> DataFrame:
    """Per account and posting date string: records, records with text, strict hashtag uses."""
    tags_in_post = F.size(
        F.filter(split_tokens(F.col("text")), lambda t: is_hashtag(t, STRICT_HASHTAG_UNITS))
    )
    out = posts.groupBy("username", "date").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count("text").alias("posts_with_text"),
        F.coalesce(F.sum(F.when(F.col("text").isNotNull(), tags_in_post)), F.lit(0))
        .cast("long")
        .alias("hashtag_uses"),
    )
    return out.orderBy(F.col("username").asc_nulls_last(), F.col("date").desc_nulls_last())


def outlet_hashtag_share(posts: DataFrame) -> DataFrame:
    """Each outlet's share of a hashtag's uses per UTC day of event time.

    ``occurrences`` are the outlet's uses of the (strict, folded) hashtag that
    day, ``hashtag_total`` all outlets' uses, ``share`` their ratio.  The
    total is a window over one row per outlet of each day and hashtag, after
    the counts are aggregated, so even the most used hashtag's window is as
    small as the number of outlets.
    """
    timed = hashtag_tokens(with_event_time(posts), keep=["event_time", "username"]).where(
        F.col("event_time").isNotNull()
    )
    per_outlet = timed.groupBy(utc_date(F.col("event_time")).alias("day"), "hashtag", "username").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    total = F.sum("occurrences").over(Window.partitionBy("day", "hashtag"))
    out = per_outlet.withColumn("hashtag_total", total).select(
        F.date_format("day", "yyyy-MM-dd").alias("day"),
        "hashtag",
        "username",
        "occurrences",
        F.col("hashtag_total").cast("long").alias("hashtag_total"),
        (F.col("occurrences") / F.col("hashtag_total")).alias("share"),
    )
    return out.orderBy("day", "hashtag", F.col("occurrences").desc(), F.col("username").asc_nulls_last())


SPIKE_FACTOR = 3.0
SPIKE_MIN_USES = 5
TRAILING_HOURS = 24


def hashtag_spikes(
    posts: DataFrame, factor: float = SPIKE_FACTOR, min_uses: int = SPIKE_MIN_USES
) -> DataFrame:
    """Clock hours in which a hashtag's uses jump above its recent level.

    For each strict, folded hashtag and UTC clock hour: ``occurrences`` in
    the hour, ``trailing_mean`` = uses in the previous 24 clock hours divided
    by 24 (hours without uses count as zero).  An hour is a spike when it has
    at least ``min_uses`` uses and more than ``factor`` times the trailing
    mean.  The trailing sum is a range window over each hashtag's hourly
    counts, so even the most used hashtag is a short partition.
    """
    timed = hashtag_tokens(with_event_time(posts), keep=["event_time"]).where(
        F.col("event_time").isNotNull()
    )
    secs = F.unix_seconds(F.col("event_time"))
    hourly = timed.groupBy((secs - F.pmod(secs, F.lit(3600))).alias("hour"), "hashtag").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    trailing = Window.partitionBy("hashtag").orderBy("hour").rangeBetween(-TRAILING_HOURS * 3600, -3600)
    with_mean = hourly.withColumn(
        "trailing_mean", F.coalesce(F.sum("occurrences").over(trailing), F.lit(0)) / F.lit(TRAILING_HOURS)
    )
    spikes = with_mean.where(
        (F.col("occurrences") >= min_uses) & (F.col("occurrences") > F.col("trailing_mean") * factor)
    )
    return spikes.select(
        F.timestamp_seconds("hour").alias("window_start"),
        F.timestamp_seconds(F.col("hour") + 3600).alias("window_end"),
        "hashtag",
        "occurrences",
        "trailing_mean",
    ).orderBy("window_start", F.col("occurrences").desc(), "hashtag")
