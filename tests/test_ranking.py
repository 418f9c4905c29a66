"""Top-k rankings: ties broken by key, per-group limits applied before the shuffle."""

from pyspark.sql import functions as F

from postpulse.operators.counts import by_frequency
from postpulse.operators.ranking import top_k, top_k_per_group


def test_top_k_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 3), ("d", 1)], "k string, occurrences long")
    got = [tuple(r) for r in top_k(df, by_frequency("k"), 3).collect()]
    assert got == [(1, "c", 3), (2, "a", 2), (3, "b", 2)]


def test_top_k_per_group(spark):
    rows = [("x", f"k{i}", i % 4) for i in range(10)] + [(None, "z", 5)]
    df = spark.createDataFrame(rows, "g string, k string, occurrences long")
    got = top_k_per_group(df, ["g"], by_frequency("k"), 2).orderBy("g", "rank").collect()
    assert [tuple(r) for r in got] == [(None, 1, "z", 5), ("x", 1, "k3", 3), ("x", 2, "k7", 3)]


def test_group_limit_runs_before_the_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("g"), F.col("id").cast("string").alias("k"),
                                  (F.col("id") % 13).alias("occurrences"))
    plan = top_k_per_group(df, ["g"], by_frequency("k"), 10)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
