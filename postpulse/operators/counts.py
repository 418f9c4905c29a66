"""Exact occurrence counts and their rankings.

Every count is a ``groupBy(...).count()``: Spark aggregates partially on
each map task before the shuffle, so a hashtag used in a large share of all
posts reaches the shuffle as one row per task, not one per use.  A tag used
twice in a post counts twice; repeated post records count each time unless a
function says otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse import POST_COLUMNS
from postpulse.operators.tokens import (
    ANY_HASHTAG_UNITS,
    STRICT_HASHTAG_UNITS,
    hashtag_spelling_tokens,
    hashtag_tokens,
    mention_tokens,
    word_tokens,
)


def count_by(tokens: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys`` plus ``occurrences`` (BIGINT), the number of rows per key."""
    return tokens.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))


def by_frequency(key: str) -> list[Column]:
    """Most used first, ties broken by key ascending."""
    return [F.col("occurrences").desc(), F.col(key).asc()]


def by_date_then_frequency(key: str) -> list[Column]:
    """Latest date first as text (null last), then most used, then key."""
    return [F.col("date").desc_nulls_last(), F.col("occurrences").desc(), F.col(key).asc()]


def hashtag_counts(posts: DataFrame, min_units: int = STRICT_HASHTAG_UNITS) -> DataFrame:
    """``hashtag, occurrences`` over all posts, most used first."""
    counts = count_by(hashtag_tokens(posts, min_units=min_units), ["hashtag"])
    return counts.orderBy(*by_frequency("hashtag"))


def hashtag_counts_by_date(posts: DataFrame, min_units: int = ANY_HASHTAG_UNITS) -> DataFrame:
    """``date, hashtag, occurrences`` with the date string as given; latest date first."""
    counts = count_by(hashtag_tokens(posts, keep=["date"], min_units=min_units), ["date", "hashtag"])
    return counts.orderBy(*by_date_then_frequency("hashtag"))


def hashtag_counts_by_outlet(posts: DataFrame) -> DataFrame:
    """``username, hashtag, occurrences``: strict hashtags per posting account."""
    counts = count_by(hashtag_tokens(posts, keep=["username"]), ["username", "hashtag"])
    return counts.orderBy(F.col("username").asc_nulls_last(), *by_frequency("hashtag"))


def hashtag_spellings(posts: DataFrame) -> DataFrame:
    """``hashtag, spelling, occurrences``: how each folded hashtag is written."""
    counts = count_by(hashtag_spelling_tokens(posts), ["hashtag", "spelling"])
    return counts.orderBy("hashtag", F.col("occurrences").desc(), "spelling")


def word_counts(posts: DataFrame) -> DataFrame:
    """``word, occurrences`` for words longer than three UTF-16 units, most used first."""
    return count_by(word_tokens(posts), ["word"]).orderBy(*by_frequency("word"))


def word_counts_by_date(posts: DataFrame) -> DataFrame:
    """``date, word, occurrences`` with the date string as given."""
    counts = count_by(word_tokens(posts, keep=["date"]), ["date", "word"])
    return counts.orderBy(*by_date_then_frequency("word"))


def mention_counts(posts: DataFrame) -> DataFrame:
    """``mention, occurrences``: mentioned accounts, most mentioned first."""
    return count_by(mention_tokens(posts), ["mention"]).orderBy(*by_frequency("mention"))


def distinct_records(posts: DataFrame) -> DataFrame:
    """Posts with records equal in all six fields kept once (null equals null)."""
    return posts.select(*POST_COLUMNS).dropDuplicates(list(POST_COLUMNS))


def distinct_record_hashtag_counts(posts: DataFrame) -> DataFrame:
    """``hashtag, occurrences`` over distinct records, so a re-sent post counts once."""
    return hashtag_counts(distinct_records(posts))
