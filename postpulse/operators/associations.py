"""What belongs together: hashtags used in the same posts, and the words of a day."""

from __future__ import annotations

import math
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.event_time import post_day
from postpulse.functions.text import fold, is_hashtag, split_tokens
from postpulse.operators.ranking import top_k_per_group
from postpulse.operators.tokens import STRICT_HASHTAG_UNITS, hashtag_tokens, word_tokens
from postpulse.plans.workspace import written

MIN_POSTS_TOGETHER = 5
RELATED_PER_HASHTAG = 10
KEYWORDS_PER_DAY = 10
MIN_SET_POSTS = 5
MIN_SET_SHARE = 0.0012
LINK = "^HTTPS?://"


def related_hashtags(
    posts: DataFrame, min_together: int = MIN_POSTS_TOGETHER, per_hashtag: int = RELATED_PER_HASHTAG
) -> DataFrame:
    """For every hashtag, the others most closely tied to it by use in the same posts.

    ``posts_together`` are the posts with both hashtags, ``similarity`` is their
    share of the posts with at least one of the two.  Pairs with fewer than
    ``min_together`` posts are left out.  Posts with the same set of hashtags are
    counted first, so a set's pairs are spelled out once, not once per post.
    """
    tags = F.filter(split_tokens(F.col("text")), lambda t: is_hashtag(t, STRICT_HASHTAG_UNITS))
    sets = posts.select(F.array_sort(F.array_distinct(F.transform(tags, fold))).alias("tags"))
    sets = sets.where(F.size("tags") > 0).groupBy("tags").agg(F.count(F.lit(1)).alias("n"))
    single = sets.select("tags", F.explode("tags").alias("hashtag"), "n")
    totals = single.groupBy("hashtag").agg(F.sum("n").alias("posts"))
    others = F.filter("tags", lambda t: t > F.col("hashtag"))
    pairs = (
        single.select("hashtag", F.explode(others).alias("related"), "n")
        .groupBy("hashtag", "related")
        .agg(F.sum("n").alias("posts_together"))
        .where(F.col("posts_together") >= min_together)
        .join(totals, "hashtag")
        .join(totals.select(F.col("hashtag").alias("related"), F.col("posts").alias("related_posts")), "related")
    )
    either = F.col("posts") + F.col("related_posts") - F.col("posts_together")
    sides = F.array(
        F.struct(F.col("hashtag"), F.col("related")),
        F.struct(F.col("related").alias("hashtag"), F.col("hashtag").alias("related")),
    )
    both = pairs.select(
        F.inline(sides), "posts_together", (F.col("posts_together") / either).alias("similarity")
    )
    order = [F.col("similarity").desc(), F.col("related").asc()]
    return top_k_per_group(both, ["hashtag"], order, per_hashtag).orderBy("hashtag", "rank")


def daily_keywords(posts: DataFrame, per_day: int = KEYWORDS_PER_DAY) -> DataFrame:
    """The words that set each posting date apart from the others.

    A word's ``score`` is its uses on the date times the logarithm of all dates
    over the dates it occurs on, so words of every day score 0 and are left out.
    Links and posts without a ``yyyy-MM-dd`` date take no part.  The dates of a
    word are counted over one row per date, whatever its number of uses.
    """
    dated = posts.where(post_day(F.col("date")).isNotNull())
    words = word_tokens(dated, keep=["date"]).where(~F.col("word").rlike(LINK))
    daily = words.groupBy("date", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    all_dates = daily.agg(F.countDistinct("date")).scalar()
    own_dates = F.count(F.lit(1)).over(Window.partitionBy("word"))
    rarity = F.ln(all_dates / F.col("own_dates"))
    scored = daily.withColumn("own_dates", own_dates).select(
        "date", "word", "occurrences", F.round(F.col("occurrences") * rarity, 6).alias("score")
    )
    order = [F.col("score").desc(), F.col("word").asc()]
    top = top_k_per_group(scored.where(F.col("score") > 0), ["date"], order, per_day)
    return top.orderBy("date", "rank")


def frequent_hashtag_sets(
    posts: DataFrame, min_posts: int = MIN_SET_POSTS, min_share: float = MIN_SET_SHARE, min_size: int = 3
) -> DataFrame:
    """Sets of hashtags that many posts carry together: ``hashtags, size, posts``.

    A set is frequent if at least ``min_posts`` posts have all its members, and that is at
    least ``min_share`` of the posts with any hashtag.  Sets grow by one member at a time:
    only posts that have a frequent set, and only their frequent hashtags, are looked at
    for the next size, so the work ends where the frequent sets do.
    """
    tagged = posts.where(F.col("text").contains("#")).select(F.monotonically_increasing_id().alias("post"), "text")
    uses = written(hashtag_tokens(written(tagged, "tagged-posts"), keep=["post"]).distinct(), "post-hashtags")
    share = Decimal(str(min_share)) * uses.select("post").distinct().count()
    least = max(min_posts, math.ceil(share))

    def frequent(sets: DataFrame) -> DataFrame:
        counts = sets.groupBy("hashtags").agg(F.count("*").alias("posts"))
        return counts.where(F.col("posts") >= least)

    singles = uses.select("post", F.array("hashtag").alias("hashtags"), "hashtag")
    members = written(singles.join(frequent(singles), "hashtags").select("post", "hashtag"), "frequent-hashtags")
    sets, found, size = members.select("post", F.array("hashtag").alias("hashtags")), [], 1
    while size < min_size or not found[-1].isEmpty():
        size += 1
        longer = sets.join(members, "post").where(F.col("hashtag") > F.element_at("hashtags", -1))
        longer = written(longer.select("post", F.array_append("hashtags", F.col("hashtag")).alias("hashtags")), "hashtag-sets")
        known = written(frequent(longer), "frequent-sets")
        sets = longer.join(known.select("hashtags"), "hashtags")
        if size >= min_size:
            found.append(known.select(F.array_join("hashtags", " ").alias("hashtags"), F.lit(size).alias("size"), "posts"))
    return reduce(DataFrame.unionByName, found)
