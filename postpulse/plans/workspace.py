"""Where jobs put the tables and folders they write when the caller names none.

Outputs go under the folder that ``spark.checkpoint.dir`` names, which on a
cluster is shared storage every executor can reach.  Each call gets a new
sub-folder, so runs never collide.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required.  A local-mode session (one machine,
    as in tests) without it gets a fresh temporary folder, recorded in the
    session so later calls reuse it.
    """
    base = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getConf().get(
        CHECKPOINT_DIR_KEY, None
    )
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} is not set; set it to a folder on shared storage"
            )
        base = tempfile.mkdtemp(prefix="postpulse-")
        spark.conf.set(CHECKPOINT_DIR_KEY, base)
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path ``<checkpoint root>/postpulse/<name>-<id>``."""
    return f"{checkpoint_root(spark)}/postpulse/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back: long jobs resume from there."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
