"""Approximate answers stay within their stated error bounds."""

import helpers as H
from pyspark.sql import functions as F

from postpulse.operators import counts, sketches, tokens
from postpulse.plans import posts_jobs


def _check_top(exact: dict, got: list[tuple], n_tokens: int, n: int, slack: float):
    ordered = sorted(exact.values(), reverse=True)
    c_n = ordered[n - 1] if len(ordered) >= n else 0
    assert len(got) <= n
    for word, est in got:
        assert exact[word] <= est <= exact[word] + slack
    names = {w for w, _ in got}
    for word, c in exact.items():
        if c > c_n + slack:
            assert word in names
    assert got == sorted(got, key=lambda r: (-r[1], r[0]))


def test_approx_top_words_bounds(spark):
    posts = posts_jobs.posts(spark, H.sf_dir("sf0.01"))
    exact = dict(tuple(r) for r in counts.word_counts(posts).collect())
    n_tokens = sum(exact.values())
    got = [tuple(r) for r in sketches.approx_top_words(posts.repartition(8)).collect()]
    _check_top(exact, got, n_tokens, 20, n_tokens / 1000)


def test_approx_distinct_within_five_percent(spark):
    posts = posts_jobs.posts(spark, H.sf_dir("sf0.01"))
    exact = dict(
        tuple(r)
        for r in tokens.hashtag_tokens(posts, keep=["date"], min_units=1)
        .groupBy("date").agg(F.countDistinct("hashtag")).collect()
    )
    got = dict(tuple(r) for r in sketches.approx_distinct_hashtags_by_date(posts).collect())
    assert set(got) == set(exact)
    for d, c in exact.items():
        assert abs(got[d] - c) <= 0.05 * c, d


def test_any_range_of_days_is_close_to_exact(spark):
    posts = posts_jobs.posts(spark, H.sf_dir("sf0.01"))
    summaries = sketches.hashtag_summaries(posts)
    days = sorted(r.day for r in summaries.collect())
    ranges = spark.createDataFrame([(days[0], days[-1]), (days[3], days[3]), (days[2], days[40])], "first_day date, last_day date")
    found = sketches.distinct_hashtags_in(summaries, ranges.union(sketches.weeks(summaries))).collect()
    uses = tokens.hashtag_tokens(posts, keep=["date"], min_units=1).distinct().collect()
    assert len(found) == len(days) + 3
    for r in found:
        exact = len({u.hashtag for u in uses if u.date and len(u.date) == 10 and r.first_day <= u.date <= r.last_day})
        assert abs(r.distinct_hashtags - exact) <= 0.05 * exact
