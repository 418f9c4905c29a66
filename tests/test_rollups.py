"""Laws tying the counts together."""

from collections import Counter

import helpers as H
from pyspark.sql import functions as F
from postpulse.operators import counts, tokens
from postpulse.plans import posts_jobs


def _posts(spark):
    return posts_jobs.posts(spark, H.sf_dir("sf0.01"))


def test_strict_counts_by_date_sum_to_ranking(spark):
    posts = _posts(spark)
    by_date = counts.hashtag_counts_by_date(posts).where(F.col("hashtag") != "#")
    summed = by_date.groupBy("hashtag").agg(F.sum("occurrences").cast("long").alias("o"))
    assert Counter(tuple(r) for r in summed.collect()) == Counter(
        tuple(r) for r in counts.hashtag_counts(posts).collect()
    )


def test_outlet_and_spelling_counts_sum_to_ranking(spark):
    posts = _posts(spark)
    ranking = Counter(tuple(r) for r in counts.hashtag_counts(posts).collect())
    for df in (counts.hashtag_counts_by_outlet(posts), counts.hashtag_spellings(posts)):
        summed = df.groupBy("hashtag").agg(F.sum("occurrences").cast("long"))
        assert Counter(tuple(r) for r in summed.collect()) == ranking


def test_distinct_records_never_count_more(spark):
    posts = _posts(spark)
    all_counts = dict(tuple(r) for r in counts.hashtag_counts(posts).collect())
    distinct = dict(tuple(r) for r in counts.distinct_record_hashtag_counts(posts).collect())
    assert all(v <= all_counts[k] for k, v in distinct.items())
    assert sum(distinct.values()) < sum(all_counts.values())


def test_results_do_not_depend_on_the_session_time_zone(spark):
    from pyspark.sql import types as T

    def rows(df):
        cols = [F.unix_micros(c.name).alias(c.name) if isinstance(c.dataType, T.TimestampType) else F.col(c.name)
                for c in df.schema.fields]
        return Counter(tuple(r) for r in df.select(*cols).collect())

    jobs = (posts_jobs.windowed_hashtag_counts, posts_jobs.daily_totals_from_windows,
            posts_jobs.monthly_totals_from_windows, posts_jobs.rising_hashtags, posts_jobs.post_event_times)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/Sao_Paulo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append([rows(job(spark, H.sf_dir("sf0.01"))) for job in jobs])
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert results[0] == results[1]
