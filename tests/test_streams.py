"""Streaming jobs over invented feed folders, checked against the Python rules and batch jobs."""

import datetime as dt
import os
from collections import Counter

import feeds
import oracles
import pytest
from pyspark.sql import functions as F

from postpulse.operators import counts
from postpulse.plans import feed_jobs
from postpulse.sources.feed import good_records, read_feed

T = dt.datetime


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_paced_export_matches_simulation_and_replay(spark, scratch):
    feeds.stage(scratch)
    want, want_late = oracles.paced_export(feeds.oracle_files())
    got = feed_jobs.windowed_hashtag_export_stream(spark, scratch)
    assert {(r[0], r[2]): r[3] for r in got.collect()} == want
    replay = feed_jobs.paced_export_replay(spark, scratch)
    assert {(r[0], r[2]): r[3] for r in replay.collect()} == want
    late = {r[0]: (r[1], r[2], r[3]) for r in feed_jobs.late_token_report(spark, scratch).collect()}
    assert late == want_late
    assert late  # the invented feed has late uses


def test_hourly_export_matches_simulation(spark, scratch):
    feeds.stage(scratch)
    want, _ = oracles.paced_export(feeds.oracle_files(), size_min=60, slide_min=60)
    got = feed_jobs.windowed_hashtag_export_stream(spark, scratch, hourly=True)
    assert {(r[0], r[2]): r[3] for r in got.collect()} == want
    replay = feed_jobs.paced_export_replay(spark, scratch, hourly=True)
    assert {(r[0], r[2]): r[3] for r in replay.collect()} == want


def test_leaderboards_equal_batch_counts(spark, scratch):
    feeds.stage(scratch)
    records = [r for _, recs in feeds.oracle_files() for r in recs]
    batch = good_records(read_feed(spark, scratch))
    for per_trigger in (None, 1):
        tags = feed_jobs.hashtag_leaderboard_stream(spark, scratch, files_per_trigger=per_trigger)
        assert dict(tuple(r) for r in tags.collect()) == oracles.hashtag_counts(records)
        assert [tuple(r) for r in tags.collect()] == [tuple(r) for r in counts.hashtag_counts(batch).collect()]
        by_date = feed_jobs.date_hashtag_leaderboard_stream(spark, scratch, files_per_trigger=per_trigger)
        assert [tuple(r) for r in by_date.collect()] == [
            tuple(r) for r in counts.hashtag_counts_by_date(batch).collect()
        ]
        words = feed_jobs.word_leaderboard_stream(spark, scratch, files_per_trigger=per_trigger)
        assert dict(tuple(r) for r in words.collect()) == oracles.word_counts(records)


def test_upserts_and_updates_equal_counts(spark, scratch):
    feeds.stage(scratch)
    records = [r for _, recs in feeds.oracle_files() for r in recs]
    up = feed_jobs.hashtag_leaderboard_upsert(spark, scratch, files_per_trigger=1)
    assert dict(tuple(r) for r in up.collect()) == oracles.hashtag_counts(records)
    words = feed_jobs.word_counts_update_stream(spark, scratch, files_per_trigger=2)
    assert dict(tuple(r) for r in words.collect()) == oracles.word_counts(records)


def test_merge_keeps_each_distinct_record_once(spark, scratch):
    feeds.stage(scratch)
    records = [r for _, recs in feeds.oracle_files() for r in recs]
    for per_trigger in (None, 1):
        merged = feed_jobs.feed_dedup_merge(spark, scratch, files_per_trigger=per_trigger)
        assert _rows(merged) == Counter(set(records))


def test_ingest_keeps_good_and_quarantines_bad(spark, scratch):
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    feeds.stage(feed)
    posts, quarantine = os.path.join(scratch, "posts"), os.path.join(scratch, "bad")
    got = feed_jobs.feed_csv_ingest(spark, feed, posts_table=posts, quarantine=quarantine)
    want = Counter((name,) + r for name, recs in feeds.oracle_files() for r in recs)
    assert _rows(got) == want
    bad = spark.read.parquet(quarantine).collect()
    assert [(r["file_name"], r["record"].startswith('2024-01-01,"12:21"')) for r in bad] == [("f06.csv", True)]


def test_a_partly_committed_batch_is_not_written_again(spark, scratch):
    from postpulse.streaming.runner import write_batch_once

    path = os.path.join(scratch, "table", "batch=0")
    spark.range(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
    with pytest.raises(RuntimeError, match="unfinished commit"):
        write_batch_once(spark.range(5), path)
    assert spark.read.parquet(path).count() == 5


def test_console_leaderboard_shows_first_rows(spark, scratch, capsys):
    feeds.stage(scratch)
    shown = feed_jobs.console_leaderboard(spark, scratch)
    out = capsys.readouterr().out
    assert "=== hashtags after trigger" in out and "=== words after trigger" in out
    tags = shown.where(F.col("ranking") == "hashtags").orderBy("rank").collect()
    records = [r for _, recs in feeds.oracle_files() for r in recs]
    want = sorted(oracles.hashtag_counts(records).items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    assert [(r["key"], r["occurrences"]) for r in tags] == want


def test_batch_outputs_are_written_once(spark, scratch):
    from postpulse.streaming.runner import write_batch_once

    path = os.path.join(scratch, "table", "batch=3")
    df = spark.range(5)
    write_batch_once(df, path)
    write_batch_once(df, path)  # a retried trigger finds its committed output
    assert spark.read.parquet(path).count() == 5


def test_jobs_on_an_empty_feed_folder(spark, scratch):
    for name in ("feed_csv_ingest", "feed_file_audit", "repeated_records", "late_token_report",
                 "feed_dedup_merge", "hashtag_leaderboard_stream", "date_hashtag_leaderboard_stream",
                 "word_leaderboard_stream", "windowed_hashtag_export_stream", "hashtag_leaderboard_upsert",
                 "word_counts_update_stream", "console_leaderboard", "paced_export_replay"):
        assert getattr(feed_jobs, name)(spark, scratch).count() == 0, name
