"""Dashboard rollups of window counts to days, months and date ranges.

Sliding windows overlap by half, so summing all of them counts every use
twice.  Rollups keep only windows that start on the hour in UTC: with one-hour
windows those tile the timeline, and every use is counted once.  A window
belongs to the UTC day (or month) of its start.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.calendar import on_the_hour, utc_date, utc_day, utc_month
from postpulse.operators.counts import by_frequency
from postpulse.operators.tokens import timed_hashtags


def tiling_windows(counts: DataFrame) -> DataFrame:
    """Window counts whose window starts on the hour, in UTC."""
    return counts.where(on_the_hour(F.col("window_start")))


def daily_totals(counts: DataFrame) -> DataFrame:
    """``day, hashtag, occurrences`` summed over tiling windows."""
    out = (
        tiling_windows(counts)
        .groupBy(utc_day(F.col("window_start")).alias("day"), "hashtag")
        .agg(F.sum("occurrences").cast("long").alias("occurrences"))
    )
    return out.orderBy("day", *by_frequency("hashtag"))


def monthly_totals(counts: DataFrame) -> DataFrame:
    """``month, hashtag, occurrences`` summed over tiling windows."""
    out = (
        tiling_windows(counts)
        .groupBy(utc_month(F.col("window_start")).alias("month"), "hashtag")
        .agg(F.sum("occurrences").cast("long").alias("occurrences"))
    )
    return out.orderBy("month", *by_frequency("hashtag"))


def date_range_ranking(
    counts: DataFrame, first_day: str | dt.date, last_day: str | dt.date
) -> DataFrame:
    """``hashtag, occurrences`` over tiling windows starting between two UTC days, inclusive."""
    day = utc_date(F.col("window_start"))
    first = F.lit(str(first_day)).cast("date")
    last = F.lit(str(last_day)).cast("date")
    out = (
        tiling_windows(counts)
        .where(day.between(first, last))
        .groupBy("hashtag")
        .agg(F.sum("occurrences").cast("long").alias("occurrences"))
    )
    return out.orderBy(*by_frequency("hashtag"))


def daily_totals_from_posts(posts: DataFrame) -> DataFrame:
    """Daily hashtag totals of the tiling windows, computed straight from posts.

    The windows kept by a rollup are exactly the clock hours, and a use's
    clock hour lies in the UTC day of its event time, so the rollup equals a
    count of uses by that day.  One aggregation replaces the window
    expansion, the window count and the rollup.
    """
    timed = timed_hashtags(posts).where(F.col("event_time").isNotNull())
    out = timed.groupBy(utc_day(F.col("event_time")).alias("day"), "hashtag").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    return out.orderBy("day", *by_frequency("hashtag"))


def monthly_totals_from_posts(posts: DataFrame) -> DataFrame:
    """Monthly hashtag totals of the tiling windows, computed straight from posts."""
    timed = timed_hashtags(posts).where(F.col("event_time").isNotNull())
    out = timed.groupBy(utc_month(F.col("event_time")).alias("month"), "hashtag").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    return out.orderBy("month", *by_frequency("hashtag"))
