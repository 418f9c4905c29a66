"""Token rules for post text.

A post is split at every single space (U+0020) and nothing else: tabs, line
breaks and punctuation stay inside tokens, so ``#Tag,`` and ``#Tag`` are
different tokens.  Empty tokens (from runs of spaces or leading and trailing
spaces) are dropped.  Tokens are compared after full Unicode upper-casing
(``ß`` becomes ``SS``) with no other normalization.

Lengths are measured in UTF-16 code units on the token as written, before
folding: a character outside the Basic Multilingual Plane counts 2.  Spark's
``length`` counts code points, so the UTF-16 length is taken from the size of
the UTF-16 encoding, and only when the code-point length cannot decide.

Everything here is a Catalyst expression and runs inside whole-stage code
generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN_SEPARATOR = " "
HASHTAG_MARK = "#"
MENTION_MARK = "@"


def split_tokens(text: Column) -> Column:
    """Array of the space-separated pieces of ``text`` (empty pieces included)."""
    return F.split(text, TOKEN_SEPARATOR)


def fold(token: Column) -> Column:
    """Full Unicode upper case, the key that rankings group on."""
    return F.upper(token)


def utf16_units(token: Column) -> Column:
    """Length of ``token`` in UTF-16 code units."""
    return F.shiftright(F.octet_length(F.encode(token, "UTF-16BE")), 1).cast("int")


def utf16_longer_than(token: Column, n: int) -> Column:
    """``utf16_units(token) > n``, encoding only tokens whose code-point length is ambiguous.

    A token of more than ``n`` code points has more than ``n`` units; a token
    of ``c`` code points has at most ``2c`` units.
    """
    chars = F.char_length(token)
    return (
        F.when(chars > n, F.lit(True))
        .when(chars * 2 <= n, F.lit(False))
        .otherwise(utf16_units(token) > n)
    )


def utf16_at_least(token: Column, n: int) -> Column:
    """``utf16_units(token) >= n``."""
    return utf16_longer_than(token, n - 1)


def is_hashtag(token: Column, min_units: int = 1) -> Column:
    """Token starts with ``#`` (U+0023) and is at least ``min_units`` UTF-16 units long.

    ``min_units=2`` rejects a bare ``#``; ``min_units=1`` keeps it.
    """
    cond = token.startswith(HASHTAG_MARK)
    if min_units > 1:
        cond = cond & utf16_at_least(token, min_units)
    return cond


def is_mention(token: Column, min_units: int = 2) -> Column:
    """Token starts with ``@`` and is at least ``min_units`` UTF-16 units long."""
    return token.startswith(MENTION_MARK) & utf16_at_least(token, min_units)


def is_word(token: Column, longer_than: int = 3) -> Column:
    """Token is longer than ``longer_than`` UTF-16 units, measured before folding."""
    return utf16_longer_than(token, longer_than)


def explode_tokens(
    posts: DataFrame, keep: Iterable[str | Column] = (), text: str = "text"
) -> DataFrame:
    """One row per non-empty token of every post with non-null text.

    ``keep`` lists columns carried onto each token row (for example the date
    or the event time).  The token column is named ``token``.
    """
    keep = list(keep)
    return (
        posts.where(F.col(text).isNotNull())
        .select(*keep, F.explode(split_tokens(F.col(text))).alias("token"))
        .where(F.col("token") != "")
    )
