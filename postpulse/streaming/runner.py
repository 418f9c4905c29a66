"""Starting and bounding streaming queries."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

LATE_ROWS_KEY = "spark.sql.streaming.statefulOperator.allowMultiple"


def with_trigger(
    writer: DataStreamWriter, interval: str | None, available_now: bool
) -> DataStreamWriter:
    """Processing-time trigger every ``interval``, or one bounded run over available input."""
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


@contextmanager
def scoped_conf(spark: SparkSession, conf: dict[str, str]):
    """Set session options around a query's ``start()`` and restore them after.

    A streaming query clones the session when it starts, so options set here
    apply to that query only.
    """
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def start_options(state_partitions: int | None = None, late_rows_current: bool = False) -> dict[str, str]:
    """Session options for starting a stateful query.

    ``state_partitions`` sets the number of state-store partitions (the
    shuffle partitions of the stream's aggregation).  It is fixed by the
    checkpoint at the first run, so it only matters for a new checkpoint;
    choose it for the state's size, not the batch jobs' shuffle size.

    ``late_rows_current`` makes the query drop late rows by the watermark of
    their own trigger.  Since Spark 3.4, streams filter late rows against the
    previous micro-batch's watermark so that chained stateful operators stay
    correct; a windowed export with one aggregation keeps the stricter rule:
    a use is dropped from every window that ends at or before the watermark
    in force at its trigger.
    """
    conf = {}
    if state_partitions:
        conf["spark.sql.shuffle.partitions"] = str(state_partitions)
    if late_rows_current:
        conf[LATE_ROWS_KEY] = "false"
    return conf


def start(writer: DataStreamWriter, spark: SparkSession, **options) -> StreamingQuery:
    """Start ``writer`` with :func:`start_options` applied to this query only."""
    with scoped_conf(spark, start_options(**options)):
        return writer.start()


def run_to_end(query: StreamingQuery, timeout_seconds: float | None = None) -> StreamingQuery:
    """Wait for a bounded (available-now) query to finish; raise its error, if any."""
    finished = query.awaitTermination(timeout_seconds)
    if finished is False:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in time")
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")
    return query


def stop_after(query: StreamingQuery, triggers: int) -> StreamingQuery:
    """Stop ``query`` once it has finished ``triggers`` triggers, whatever it is doing then.

    ``triggers`` is at most the progress reports a session keeps (100 by default).
    """
    while query.isActive and len(query.recentProgress) < triggers:
        query.awaitTermination(0.05)
    query.stop()
    return run_to_end(query)


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as it takes it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return fs.exists(p)


def _names(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _file_system(spark, folder)
    return [found.getPath().getName() for found in fs.listStatus(p)] if fs.exists(p) else []


def claim_table(spark: SparkSession, table: str, query_id: str) -> None:
    """Mark ``table`` as written by one stream; raise if another one writes it.

    The id of a stream belongs to its checkpoint.  With a new checkpoint batch
    numbers start again at 0, so its batches would be taken for those already there.
    """
    mark = f"_stream-{query_id}"
    owners = [name for name in _names(spark, table) if name.startswith("_stream-")]
    if any(name != mark for name in owners):
        raise ValueError(f"{table} belongs to a stream with another checkpoint; use that one or a new table")
    if not owners:
        fs, p = _file_system(spark, f"{table}/{mark}")
        fs.mkdirs(p)


def write_batch_once(batch: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows to ``path``, a folder of its table, exactly once.

    A trigger retried after a failure runs again with the same batch id and
    rows.  If its earlier attempt committed (the ``_SUCCESS`` marker exists)
    nothing is written.  An attempt that stopped before its commit left no data
    files; one that stopped during it may have left some, which raises an error,
    as nothing is ever deleted here: remove the folder, then start the stream again.
    """
    spark = batch.sparkSession
    query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    if query_id:
        claim_table(spark, path.rpartition("/")[0], query_id)
    names = _names(spark, path)
    if "_SUCCESS" in names:
        return
    if any(name.startswith("part-") for name in names):
        raise RuntimeError(f"{path} holds part of an unfinished commit; remove it and start the stream again")
    batch.write.mode("append").format(fmt).save(path)


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table a stream writes, with ``schema``; empty if no trigger wrote it yet."""
    if not _path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
