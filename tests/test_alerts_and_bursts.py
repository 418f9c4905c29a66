"""Spike alerts and posting bursts against step-by-step simulations, with restarts.

All posts are made up for the tests.
"""

import datetime as dt
import random
from collections import Counter, defaultdict

import feeds
import helpers as H

from postpulse.plans import feed_jobs

START = dt.datetime(2025, 6, 10)
HOUR, DELAY, GAP = dt.timedelta(hours=1), dt.timedelta(minutes=10), dt.timedelta(minutes=10)


def made_up_files(seed: int, n_files: int = 14):
    """Files of ``(time, text, username)``, mostly in order, some hours late."""
    draw, files = random.Random(seed), []
    for n in range(n_files):
        posts = []
        for _ in range(draw.randint(0, 25)):
            minutes = 150 * n + draw.randint(0, 170) - (draw.randint(60, 400) if draw.random() < 0.15 else 0)
            text = draw.choice(["#storm #Storm", "#vote", "# quiet", "no tag", None])
            posts.append((START + dt.timedelta(minutes=max(0, minutes)), text, draw.choice(["ana", "bo", None])))
        if n % 5 == 4:  # many posts within an hour, ten minutes apart at most
            posts += [(START + dt.timedelta(minutes=150 * n + 10 * k), "#storm now", "ana") for k in range(6)]
        files.append(posts)
    return files


def simulated_alerts(files):
    kept, latest, watermark = Counter(), None, dt.datetime.min
    for posts in files:
        for time, text, _ in posts:
            for token in (text or "").split(" "):
                if token.startswith("#"):
                    hour = time.replace(minute=0, second=0)
                    if hour + HOUR > watermark:
                        kept[token.upper(), hour] += 1
                    latest = max(latest or time, time)
        watermark = latest - DELAY if latest else watermark
    found = set()
    for (tag, hour), n in kept.items():
        before = sum(kept[tag, hour - k * HOUR] for k in range(1, 25))
        if hour + HOUR <= watermark and n >= 5 and 24 * n > 3 * before:
            found.add((hour, hour + HOUR, tag, n, before / 24))
    return found


def simulated_bursts(files):
    kept, latest, watermark = defaultdict(list), None, dt.datetime.min
    for posts in files:
        for time, text, name in posts:
            if text is not None:
                if time + GAP > watermark:
                    kept[name].append(time)
                latest = max(latest or time, time)
        watermark = latest - DELAY if latest else watermark
    found = set()
    for name, times in kept.items():
        run = []
        for time in [*sorted(times), dt.datetime.max]:
            if run and time - run[-1] > GAP:
                if len(run) >= 3 and run[-1] + GAP <= watermark:
                    found.add((name, run[0], run[-1], len(run)))
                run = []
            run.append(time)
    return found


def staged(files, folder):
    feeds.stage(folder, [
        (f"f{n:02}.csv", [feeds.record(f"{t:%Y-%m-%d}", f"{t:%H:%M:%S}", text or "", name or "") for t, text, name in posts])
        for n, posts in enumerate(files)
    ])
    return folder


def test_alerts_equal_a_simulation_across_restarts(spark, scratch):
    files = made_up_files(1)
    expected = simulated_alerts(files)
    assert len(expected) > 2
    found = H.spark_rows(feed_jobs.hashtag_spike_alerts(spark, staged(files, scratch), restart_after=(4, 3)))[1]
    assert Counter(found) == Counter(expected)


def test_bursts_equal_a_simulation_across_restarts(spark, scratch):
    files = made_up_files(2)
    expected = simulated_bursts(files)
    assert len(expected) > 2
    found = H.spark_rows(feed_jobs.outlet_posting_bursts(spark, staged(files, scratch), restart_after=(4, 3)))[1]
    assert Counter(found) == Counter(expected)
