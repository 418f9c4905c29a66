"""Approximate answers with memory that does not grow with the data.

``approx_top_words`` asks Spark's frequent-items sketch.  With 10,000 tracked
words an estimate exceeds the exact count by less than ``N / 1000`` for ``N`` kept
uses, and any word whose count exceeds the 20th largest by more than that is in
the top 20.

``approx_distinct_hashtags_by_date`` uses Spark's HyperLogLog++
``approx_count_distinct`` with a 1% relative standard deviation: about 16 KB
of registers per date, merged on the map side.

Daily distinct counts can't be added up, but their sketches can be merged:
``hashtag_summaries`` keeps one of at most 16 KB for each day, and
``distinct_hashtags_in`` answers any range of days from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.event_time import post_day
from postpulse.operators.counts import by_frequency
from postpulse.operators.tokens import ANY_HASHTAG_UNITS, hashtag_tokens, word_tokens

TRACKED_WORDS = 10_000
#: Binary logarithm of a stored sketch's slots: a standard error of 0.8 %.
SKETCH_BITS = 14
DAYS_IN_RANGE = 7


def approx_top_words(posts: DataFrame, n: int = 20, tracked: int = TRACKED_WORDS) -> DataFrame:
    """Estimated ``n`` most used words: ``word, occurrences`` most used first.

    Spark's frequent-items sketch keeps at most ``tracked`` words per task and
    merges them on the way to one row, so the memory does not grow with the
    vocabulary.  An estimate is never below the exact count.
    """
    top = F.expr(f"approx_top_k(word, {n}, {tracked})")
    found = word_tokens(posts).agg(top.alias("top")).select(F.inline("top").alias("word", "occurrences"))
    return found.orderBy(*by_frequency("word"))


def approx_distinct_hashtags_by_date(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``date, distinct_hashtags``: estimated number of different hashtags per date string."""
    tags = hashtag_tokens(posts, keep=["date"], min_units=ANY_HASHTAG_UNITS)
    return tags.groupBy("date").agg(
        F.approx_count_distinct("hashtag", rsd).cast("long").alias("distinct_hashtags")
    )


def hashtag_summaries(posts: DataFrame) -> DataFrame:
    """``day, hashtags``: a sketch of the folded hashtags (bare ``#`` included) of each calendar day."""
    tags = hashtag_tokens(posts.withColumn("day", post_day(F.col("date"))), keep=["day"], min_units=ANY_HASHTAG_UNITS)
    sketch = F.hll_sketch_agg("hashtag", F.lit(SKETCH_BITS))
    return tags.where(F.col("day").isNotNull()).groupBy("day").agg(sketch.alias("hashtags"))


def weeks(summaries: DataFrame, days: int = DAYS_IN_RANGE) -> DataFrame:
    """``first_day, last_day`` of the ranges of ``days`` days that end on a day with hashtags."""
    return summaries.select(F.date_sub("day", days - 1).alias("first_day"), F.col("day").alias("last_day"))


def distinct_hashtags_in(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """``first_day, last_day, distinct_hashtags`` of every range, estimated from daily sketches."""
    spanned = ranges.distinct().withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    merged = spanned.join(summaries, "day").groupBy("first_day", "last_day").agg(F.hll_union_agg("hashtags").alias("hashtags"))
    return merged.select(
        *(F.date_format(c, "yyyy-MM-dd").alias(c) for c in ("first_day", "last_day")),
        F.hll_sketch_estimate("hashtags").alias("distinct_hashtags"),
    )
