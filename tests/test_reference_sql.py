"""Every posts job equals its DuckDB reference SQL over the same tables."""

import pytest

import helpers as H
from postpulse.plans import posts_jobs, reference_sql, reference_sql_names

POSTS_JOBS = [n for n in reference_sql_names() if hasattr(posts_jobs, n)]

# Jobs whose rows come in a fully determined order.
ORDERED = {
    "hashtag_counts", "hashtag_counts_by_date", "word_counts", "word_counts_by_date",
    "mention_counts", "hashtag_counts_by_outlet", "hashtag_spellings",
    "distinct_record_hashtag_counts", "hashtag_top20", "date_hashtag_top20", "word_top20",
    "daily_top_hashtags", "daily_totals_from_windows", "monthly_totals_from_windows",
    "rising_hashtags", "hashtag_first_seen", "outlet_daily_activity", "outlet_hashtag_share",
    "hashtag_spikes", "related_hashtags", "daily_keywords",
}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", POSTS_JOBS)
def test_job_equals_reference_sql(spark, name, data):
    d = H.sf_dir(data)
    cols, got = H.spark_rows(getattr(posts_jobs, name)(spark, d))
    want_cols, want = H.duck_rows(reference_sql(name), d)
    want = H.norm_rows(want)
    assert cols == want_cols
    assert len(got) > 0
    assert H.diff_multisets(got, want) == ""
    if name in ORDERED:
        assert got == want
