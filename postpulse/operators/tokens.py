"""Token streams that the counts are built on.

Each function takes posts (batch or streaming) and returns one row per kept
token, carrying the columns its counts group by.  Filters run on the token
as written; the grouping key is the folded token.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.event_time import event_time
from postpulse.functions.text import (
    explode_tokens,
    fold,
    is_hashtag,
    is_mention,
    is_word,
    utf16_units,
)

# A ranking of hashtags drops a bare '#'; per-date and windowed counts keep it.
STRICT_HASHTAG_UNITS = 2
ANY_HASHTAG_UNITS = 1
WORD_LONGER_THAN = 3


def post_tokens(posts: DataFrame) -> DataFrame:
    """Every token of every post: ``date, hour, token, folded, units``."""
    return explode_tokens(posts, keep=["date", "hour"]).select(
        "date",
        "hour",
        "token",
        fold(F.col("token")).alias("folded"),
        utf16_units(F.col("token")).alias("units"),
    )


def hashtag_tokens(
    posts: DataFrame, keep: Iterable[str] = (), min_units: int = STRICT_HASHTAG_UNITS
) -> DataFrame:
    """Hashtag uses: ``keep`` columns plus folded ``hashtag``."""
    keep = list(keep)
    return (
        explode_tokens(posts, keep=keep)
        .where(is_hashtag(F.col("token"), min_units))
        .select(*keep, fold(F.col("token")).alias("hashtag"))
    )


def hashtag_spelling_tokens(posts: DataFrame, min_units: int = STRICT_HASHTAG_UNITS) -> DataFrame:
    """Hashtag uses with the spelling as written: ``hashtag, spelling``."""
    return (
        explode_tokens(posts)
        .where(is_hashtag(F.col("token"), min_units))
        .select(fold(F.col("token")).alias("hashtag"), F.col("token").alias("spelling"))
    )


def word_tokens(
    posts: DataFrame, keep: Iterable[str] = (), longer_than: int = WORD_LONGER_THAN
) -> DataFrame:
    """Words longer than ``longer_than`` UTF-16 units: ``keep`` columns plus folded ``word``."""
    keep = list(keep)
    return (
        explode_tokens(posts, keep=keep)
        .where(is_word(F.col("token"), longer_than))
        .select(*keep, fold(F.col("token")).alias("word"))
    )


def mention_tokens(posts: DataFrame, keep: Iterable[str | Column] = ()) -> DataFrame:
    """Mentions (``@`` tokens of at least two units), folded: ``keep`` columns plus ``mention``."""
    keep = list(keep)
    tokens = explode_tokens(posts, keep=keep).where(is_mention(F.col("token")))
    return tokens.select(*tokens.columns[: len(keep)], fold(F.col("token")).alias("mention"))


def with_event_time(posts: DataFrame) -> DataFrame:
    """Adds ``event_time`` computed from ``date`` and ``hour``."""
    return posts.withColumn("event_time", event_time(F.col("date"), F.col("hour")))


def timed_hashtags(posts: DataFrame, min_units: int = ANY_HASHTAG_UNITS) -> DataFrame:
    """Every hashtag use with its event time (null when unreadable): ``event_time, hashtag``."""
    return hashtag_tokens(with_event_time(posts), keep=["event_time"], min_units=min_units)


def timed_words(posts: DataFrame) -> DataFrame:
    """Every word use with its event time: ``event_time, word``."""
    return word_tokens(with_event_time(posts), keep=["event_time"])
