"""Intermediate tables written between the steps of a long job.

They are Parquet files in the shared folder named by ``spark.checkpoint.dir``,
so a later step reads them again when an executor is lost.  They stay there
after the run, like checkpoints; remove them with the storage's lifecycle rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from postpulse.plans.workspace import new_folder


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint folder and read it back."""
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
