"""Frequent hashtag sets against brute force, and the arrival log across restarts; all rows are made up."""

import random
from collections import Counter
from itertools import combinations

from postpulse.operators.associations import frequent_hashtag_sets
from postpulse.plans import feed_jobs


def test_frequent_sets_equal_brute_force(spark):
    draw = random.Random(6)
    tags = ["#a", "#B", "#c", "#d", "#É", "#f"]
    texts = [" ".join(["post", *draw.choices(tags, k=draw.randint(0, 6)), "#"]) for _ in range(150)] + [None, "", "#A #b #C"]
    sets = [{t.upper() for t in (x or "").split(" ") if t.startswith("#") and len(t) > 1} for x in texts]
    expected = Counter(" ".join(c) for s in sets for k in range(3, 7) for c in combinations(sorted(s), k))
    expected = {c: n for c, n in expected.items() if n >= 9}
    assert max(c.count("#") for c in expected) > 3
    posts = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = frequent_hashtag_sets(posts, min_posts=9, min_share=0.05).collect()
    assert {r.hashtags: r.posts for r in rows} == expected and all(r.size == r.hashtags.count("#") for r in rows)
    assert frequent_hashtag_sets(posts.limit(0)).count() == 0


def test_each_file_is_logged_once(spark, scratch):
    def arrive(name, rows):
        frame = spark.createDataFrame(rows, "file_id long, file_name string, arrived_at string, body string")
        frame.selectExpr("file_id", "file_name", "timestamp(arrived_at) arrived_at", "body").coalesce(1).write.parquet(f"{scratch}/in/{name}")

    def log():
        found = feed_jobs.feed_arrival_log(spark, f"{scratch}/in/*", f"{scratch}/log", f"{scratch}/checkpoint")
        assert found.columns == ["file_id", "file_name", "arrived_at"]
        return sorted((r.file_id, r.file_name, r.arrived_at.hour) for r in found.collect())

    arrive("one", [(1, "a.csv", "2025-01-01 10:00:00", ""), (2, "b.csv", "2025-01-01 10:00:00", "x")])
    first = [(1, "a.csv", 10), (2, "b.csv", 10)]
    assert log() == first and log() == first
    arrive("two", [(2, "b.csv", "2025-01-01 12:00:00", "x"), (3, "c.csv", "2025-01-01 11:00:00", None)])
    assert log() == [*first, (3, "c.csv", 11)]
