"""A SparkSession configured for the jobs in this package."""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    # No web UI: jobs report through their results, query progress and event logs.
    "spark.ui.enabled": "false",
    # Adaptive execution re-plans joins and shuffles from runtime sizes,
    # coalesces small shuffle partitions and splits skewed ones.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Event times and calendar days are defined in UTC.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Large state (every word seen so far) lives in RocksDB, not on the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "postpulse", master: str | None = None, **conf: str) -> SparkSession:
    """Get or create a session with the package defaults plus ``conf`` overrides.

    Set ``spark.sql.shuffle.partitions`` for the data size before the first
    streaming run: a streaming checkpoint fixes the state partitioning.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
