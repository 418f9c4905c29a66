"""Event time from date and hour strings, read as UTC."""

import datetime as dt

import oracles
from pyspark.sql import functions as F

from postpulse.functions.event_time import event_time, reject_reason

HOURS = ["1:02", "1:02:03", "01:02:03", "23:59:59", "0:00", "hour", "25:00:00", "12h30", None,
         "", "1:2", "001:02", " 1:02", "1:02 ", "1:02:60", "1:60", "24:00", "1:02:03:04", "1:02\n"]
DATES = ["2024-01-01", "2025-02-29", "2024-02-29", "2025/05/03", "03/05/2025", None, "02024-01-01",
         "2024-1-01", " 2024-01-01", "2024-01-01\n"]


def test_event_time_examples(spark):
    df = spark.createDataFrame([("2024-01-01", h) for h in ["1:02", "1:02:03", "01:02:03", "23:59:59",
                                                             "hour", "25:00:00"]] + [("2024-01-01", None)],
                               "date string, hour string")
    got = {r["hour"]: r["t"] for r in df.select("hour", event_time(F.col("date"), F.col("hour")).alias("t")).collect()}
    assert got["1:02"] == dt.datetime(2024, 1, 1, 1, 2, 0)
    assert got["1:02:03"] == got["01:02:03"] == dt.datetime(2024, 1, 1, 1, 2, 3)
    assert got["23:59:59"] == dt.datetime(2024, 1, 1, 23, 59, 59)
    assert got["hour"] is None and got["25:00:00"] is None and got[None] is None


def test_event_time_matches_rule_on_grid(spark):
    rows = [(d, h) for d in DATES for h in HOURS]
    df = spark.createDataFrame(rows, "date string, hour string")
    out = df.select("date", "hour", event_time(F.col("date"), F.col("hour")).alias("t"),
                    reject_reason(F.col("date"), F.col("hour")).alias("why")).collect()
    for r in out:
        want = oracles.event_time(r["date"], r["hour"])
        assert r["t"] == want, (r["date"], r["hour"])
        bad_d = oracles.event_time(r["date"], "0:00") is None
        bad_h = oracles.event_time("2024-01-01", r["hour"]) is None
        want_why = {(True, True): "date_and_hour", (True, False): "date",
                    (False, True): "hour", (False, False): None}[(bad_d, bad_h)]
        assert r["why"] == want_why, (r["date"], r["hour"])


def test_event_time_ignores_session_zone(spark):
    df = spark.createDataFrame([("2024-01-01", "1:02")], "date string, hour string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        secs = df.select(F.unix_seconds(event_time(F.col("date"), F.col("hour")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert secs == int(dt.datetime(2024, 1, 1, 1, 2, tzinfo=dt.timezone.utc).timestamp())


def test_event_time_matches_rule_on_random_strings(spark):
    import random

    rnd = random.Random(3)

    def text(alphabet, n):
        return "".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, n)))

    dates = ["2025-0%d-%02d" % (rnd.randint(1, 9), rnd.randint(0, 32)) for _ in range(40)]
    dates += [text("0123456789-/ ", 11) for _ in range(40)]
    hours = ["%d:%02d" % (rnd.randint(0, 30), rnd.randint(0, 65)) for _ in range(30)]
    hours += ["%02d:%02d:%02d" % (rnd.randint(0, 26), rnd.randint(0, 61), rnd.randint(0, 61)) for _ in range(30)]
    hours += [text("0123456789: h", 9) for _ in range(40)]
    rows = [(d, h) for d in dates for h in rnd.sample(hours, 25)]
    df = spark.createDataFrame(rows, "date string, hour string")
    for r in df.select("date", "hour", event_time(F.col("date"), F.col("hour")).alias("t")).collect():
        assert r["t"] == oracles.event_time(r["date"], r["hour"]), (r["date"], r["hour"])
