"""Reference-style CSV reading, the native console sink and backfill replacement."""

import os

import feeds

from postpulse.operators import counts
from postpulse.sources.posts import read_post_csv
from postpulse.streaming.console import start_console_sink
from postpulse.streaming.runner import run_to_end

import helpers as H

BOM = "﻿"
# An invented export with a header, a doubled quote and a multi-line post.
IRREGULAR = BOM + "\t\t\r\n".join([
    'date,"hour","text","source","username","hashtags"',
    '2024-01-01,"1:02:03","plain #a","app","u",""',
    '2024-01-01,"2:00:00","say ""hi"", then #b","app","u","b"',
    '2024-01-01,"3:00:00","first #c',
    '',
    ' more #d","app","user","c"',
]) + "\t\t\r\n"


def _write(folder):
    with open(os.path.join(folder, "x.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write(IRREGULAR)


def test_default_options_read_line_by_line(spark, scratch):
    _write(scratch)
    texts = [r["text"] for r in read_post_csv(spark, scratch).collect()]
    assert "text" in texts  # the header line becomes a post
    assert "plain #a" in texts
    assert any(t and t.startswith('"say ""hi""') for t in texts)  # #b lost
    assert "user" in texts  # a continuation line puts the username in text


def test_export_options_read_records_whole(spark, scratch):
    _write(scratch)
    df = read_post_csv(spark, scratch, header="true", multiLine="true", escape='"')
    texts = sorted(r["text"] for r in df.collect())
    assert texts == sorted(["plain #a", 'say "hi", then #b', "first #c\t\t\n\t\t\n more #d"])


def test_native_console_sink_prints_ranking(spark, scratch):
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    feeds.stage(feed)
    stream = read_post_csv(spark, feed, stream=True, multiLine="true", escape='"')
    q = start_console_sink(counts.hashtag_counts(stream), os.path.join(scratch, "ck"), rows=5,
                           available_now=True)
    run_to_end(q, 300)
    # The sink prints from the JVM; its progress report shows what it consumed.
    progress = q.recentProgress
    assert "Console" in progress[0]["sink"]["description"]
    assert sum(p["numInputRows"] for p in progress) == sum(len(lines) for _, lines in feeds.PACED)


def _files(folder):
    return sorted(os.path.join(d, f) for d, _, fs in os.walk(folder) for f in fs if f.endswith(".json"))


def test_streams_read_files_however_old(spark, scratch):
    import os

    from postpulse.sources.feed import read_feed

    feed, table, checkpoint = (os.path.join(scratch, x) for x in ("feed", "table", "checkpoint"))
    os.makedirs(feed)
    for days, name in ((0, "new"), (8, "old")):  # invented posts
        path = os.path.join(feed, f"{name}.csv")
        with open(path, "w") as f:
            f.write(f'2025-05-01,"1:00:00","{name}","app","outlet","tag"\n')
        at = 1_750_000_000 - days * 86_400
        os.utime(path, (at, at))
        writer = read_feed(spark, feed, stream=True).writeStream.trigger(availableNow=True)
        writer.option("checkpointLocation", checkpoint).format("parquet").start(table).awaitTermination()
    assert {r.text for r in spark.read.parquet(table).collect()} == {"new", "old"}
