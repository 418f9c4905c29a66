"""The feed folder reader against the brute-force CSV rules, on invented export files."""

import os
from collections import Counter

import oracles

from postpulse.sources.feed import bad_records, good_records, list_feed_files, read_feed

BOM = "﻿"

# Exports made up for the test, imitating the feed's irregularities
# (some records are deliberately broken).
FILES = {
    "a_1.csv": BOM + "\t\t\r\n".join([
        'date,"hour","text","source","username","hashtags"',
        '2024-01-01,"1:02:03","plain #a","app","u",""',
        '2024-01-01,"2:00:00","say ""hi"", then #b","app","u","b"',
        '2024-01-01,"3:00:00","first #c\n\n more #d","app","user","c"',
        '2024-01-01,"4:00:00","x ""y z #e","app","u","e"',
    ]) + "\t\t\r\n",
    "b_2.csv": "\n".join([
        '2024-01-02,"5:00","five fields","app","u"',
        '2024-01-02,"6:00","seven","app","u","","extra"',
        '2024-01-02,"7:00"," spaced  text ","app","u",""',
        ',"8:00","no date","app","u",""',
        '2024-01-02,"9:00","cut off #f',
    ]),
    "c_3.csv": "",
    "d_4.csv": '2024-01-03,"10:00","crlf #g","app","u","g"\r\n\r\n2024-01-03,"11:00","lf","app","u",""\n',
}


def _write(folder):
    for name, body in FILES.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(body)


def test_records_match_rules(spark, scratch):
    _write(scratch)
    feed = read_feed(spark, scratch)
    got = Counter(tuple(r) for r in good_records(feed).collect())
    want, bad = Counter(), 0
    for name, body in FILES.items():
        g, b = oracles.good_and_bad(body)
        bad += b
        for rec in g:
            want[(name,) + rec] += 1
    assert got == want
    assert bad_records(feed).count() == bad == 3
    texts = {r[3] for r in got}
    assert 'say "hi", then #b' in texts
    assert "first #c\n\n more #d" in texts
    assert " spaced  text " in texts


def test_listing_includes_empty_files(spark, scratch):
    _write(scratch)
    names = {r["file_name"] for r in list_feed_files(spark, scratch).collect()}
    assert names == set(FILES)


def _random_export(rnd) -> str:
    """A made-up export body of the feed's shape: first field bare, the rest quoted."""
    pieces = ["a", "b c", "#t", " ", "  ", "\t", ",", '"', "\n", "\r\n", "\r", "é", "🍀", "'"]

    def text():
        return "".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 5)))

    def record():
        n = rnd.choice([6, 6, 6, 6, 6, 5, 7])
        bare = text().replace('"', "").replace(",", "").replace("\n", "")
        quoted = ['"' + text().replace('"', '""') + '"' for _ in range(n - 1)]
        return ",".join([bare] + quoted)

    bom = rnd.random() < 0.3
    if bom and rnd.random() < 0.1:
        return BOM
    eol = "\t\t\r\n" if bom else rnd.choice(["\n", "\r\n"])
    records = [record() for _ in range(rnd.randint(0, 6))]
    if rnd.random() < 0.3:
        records.insert(0, 'date,"hour","text","source","username","hashtags"')
    if records and rnd.random() < 0.2:
        records.insert(rnd.randint(0, len(records)), "")
    body = eol.join(records) + (eol if records else "")
    if rnd.random() < 0.1:
        body += '2025-01-01,"cut off'
    return (BOM if bom else "") + body


def test_random_exports_match_rules(spark, scratch):
    import random

    rnd = random.Random(20250101)
    bodies = {f"r{i:03d}.csv": _random_export(rnd) for i in range(300)}
    for name, body in bodies.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(body)
    feed = read_feed(spark, scratch)
    want, want_bad = Counter(), Counter()
    for name, body in bodies.items():
        good, bad = oracles.good_and_bad(body)
        want_bad[name] = bad
        for rec in good:
            want[(name,) + rec] += 1
    assert Counter(tuple(r) for r in good_records(feed).collect()) == want
    got_bad = Counter(r["file_name"] for r in bad_records(feed).collect())
    assert +got_bad == +want_bad
