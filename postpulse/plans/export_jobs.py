"""Jobs over the folder of windowed JSON exports: loading and dashboard rollups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import rollups
from postpulse.plans.workspace import new_folder
from postpulse.sources.window_export import export_rejects, export_rows, read_export_lines

RANGE_FIRST_DAY = "2025-06-19"
RANGE_LAST_DAY = "2025-06-25"


def window_export_load(
    spark: SparkSession, export_folder: str, quarantine: str | None = None
) -> DataFrame:
    """Validated, de-duplicated export rows; bad lines are written to a new ``quarantine`` table."""
    lines = read_export_lines(spark, export_folder)
    quarantine = quarantine or new_folder(spark, "export_quarantine")
    export_rejects(lines).write.parquet(quarantine)
    return export_rows(lines)


def export_counts(spark: SparkSession, export_folder: str) -> DataFrame:
    return export_rows(read_export_lines(spark, export_folder))


def hashtag_date_range_ranking(
    spark: SparkSession,
    export_folder: str,
    first_day: str | dt.date = RANGE_FIRST_DAY,
    last_day: str | dt.date = RANGE_LAST_DAY,
) -> DataFrame:
    """Hashtags ranked by uses in windows starting between two UTC days, inclusive."""
    return rollups.date_range_ranking(export_counts(spark, export_folder), first_day, last_day)


def daily_hashtag_totals(spark: SparkSession, export_folder: str) -> DataFrame:
    """Uses of each hashtag per UTC day of the export's non-overlapping windows."""
    return rollups.daily_totals(export_counts(spark, export_folder))


def monthly_hashtag_totals(spark: SparkSession, export_folder: str) -> DataFrame:
    """Uses of each hashtag per UTC month of the export's non-overlapping windows."""
    return rollups.monthly_totals(export_counts(spark, export_folder))
