"""Influence of accounts in the network of who mentions whom.

A random reader goes from an account to one that it mentions, or, now and then, to any
account.  An account's score is the share of time the reader spends there.  The score is
the sum of what reaches an account over paths of every length; each step extends all paths
by one mention, and steps end when the rest can no longer matter to any account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.text import fold
from postpulse.operators.tokens import mention_tokens
from postpulse.plans.workspace import written

#: Chance that the reader follows a mention instead of turning to any account.
FOLLOW = 0.85
#: Relative error of a score, at most.
TOLERANCE = 5e-5
#: Steps planned as one job, between which the scores are written.
STEPS_AT_ONCE = 8


def mention_links(posts: DataFrame) -> DataFrame:
    """How often each author mentions each other account: ``author, account, mentions``."""
    named = posts.where(F.col("username").isNotNull())
    uses = mention_tokens(named, keep=[fold(F.col("username")).alias("author")])
    uses = uses.select("author", F.expr("substring(mention, 2)").alias("account"))
    return uses.groupBy("author", "account").agg(F.count("*").alias("mentions"))


def account_influence(posts: DataFrame, follow: float = FOLLOW, tolerance: float = TOLERANCE) -> DataFrame:
    """``account, mentions, score`` for every author and every account they mention.

    Accounts are compared in upper case.  ``mentions`` counts uses by others; a
    mention of oneself makes no link.  Posts without a username are left out.  Scores
    add up to 1.  Where an author mentions nobody, the reader turns to any account.
    """
    links = written(mention_links(posts), "mention-links")
    authors = posts.where(F.col("username").isNotNull()).select(fold(F.col("username")).alias("account"))
    accounts = authors.union(links.select("account")).distinct()
    received = links.where("author <> account")
    share = F.col("mentions") / F.sum("mentions").over(Window.partitionBy("author"))
    shares = received.select("author", "account", share.alias("share"))
    # A link to itself without a share carries each account's total on to the next step.
    carried = accounts.select(F.col("account").alias("author"), "account", F.lit(None).cast("double").alias("share"))
    steps = written(shares.unionByName(carried), "mention-steps")

    # ``reached`` is what comes over paths of the latest length, ``total`` over all so far.
    scores = accounts.select("account", F.lit(1.0).alias("reached"), F.lit(1.0).alias("total"))
    to_come = float("inf")
    while to_come > tolerance:
        for _ in range(STEPS_AT_ONCE):
            moved = scores.withColumnRenamed("account", "author").join(steps, "author")
            reached = F.coalesce(F.col("reached") * F.col("share") * follow, F.lit(0.0))
            total = F.when(F.col("share").isNull(), F.col("total")).otherwise(reached)
            scores = moved.groupBy("account").agg(F.sum(reached).alias("reached"), F.sum(total).alias("total"))
        scores = written(scores, "account-scores")
        # Further steps bring less than this in all, and every account already has at least 1.
        to_come = (scores.agg(F.sum("reached")).first()[0] or 0.0) * follow / (1 - follow)
    whole = scores.agg(F.sum("total").alias("whole"))
    counted = received.groupBy("account").agg(F.sum("mentions").alias("mentions"))
    return (
        scores.join(counted, "account", "left").crossJoin(F.broadcast(whole))
        .select("account", F.coalesce("mentions", F.lit(0)).alias("mentions"), (F.col("total") / F.col("whole")).alias("score"))
    )
