"""Physical plans keep the properties the jobs rely on at scale."""

import helpers as H

from postpulse.plans import posts_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _data():
    return H.sf_dir("sf0.01")


def test_scan_is_pruned_and_filtered(spark):
    plan = _plan(posts_jobs.hashtag_counts(spark, _data()))
    assert "ReadSchema: struct<text:string>" in plan
    assert "PushedFilters: [IsNotNull(text)]" in plan


def test_counts_combine_before_the_shuffle(spark):
    for job in (posts_jobs.hashtag_counts, posts_jobs.windowed_hashtag_counts, posts_jobs.word_counts_by_date):
        plan = _plan(job(spark, _data()))
        exchange = plan.index("Exchange hashpartitioning")
        partial = plan.rindex("HashAggregate")
        assert partial > exchange  # the map-side aggregate sits below the first hash exchange


def test_per_group_top_k_limits_before_the_shuffle(spark):
    plan = _plan(posts_jobs.daily_top_hashtags(spark, _data()))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_no_row_at_a_time_python(spark):
    for name in ("hashtag_counts", "word_counts", "windowed_hashtag_counts", "post_time_rejects",
                 "hashtag_first_seen", "rising_hashtags", "outlet_daily_activity"):
        df = getattr(posts_jobs, name)(spark, _data())
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_late_report_joins_aggregated_rows(spark, tmp_path):
    import feeds
    from postpulse.plans import feed_jobs

    feeds.stage(str(tmp_path))
    plan = _plan(feed_jobs.late_token_report(spark, str(tmp_path)))
    join = plan.index("Join")
    assert "HashAggregate" in plan[join:]  # uses are counted per file and bucket below the join
