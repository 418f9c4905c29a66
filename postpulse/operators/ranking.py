"""Top-k rankings with an explicit ``rank`` column.

``row_number() <= k`` over a window is planned by Spark with a partial
``WindowGroupLimit`` before the shuffle: each task forwards at most ``k``
rows per group, so a top-k never moves more than ``k`` rows per group per
task whatever the size of the input or of one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k in front."""
    w = Window.orderBy(*order)
    ranked = df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("rank", *df.columns).orderBy("rank")


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with ``rank`` 1..k after the group columns."""
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    rest = [c for c in df.columns if c not in group]
    return ranked.select(*group, "rank", *rest)
