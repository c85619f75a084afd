"""Read the analysis tables stored as ``<folder>/<name>.parquet``.

Parquet scans are lazy: filters and column selections written later in a
plan reach the scan (``PushedFilters`` / ``ReadSchema`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "player", "game", "offense", "play", "sack", "injury", "projection",
    "expert_rank", "draft_market", "scoring_rule", "draws",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of ``folder`` by name."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Several tables of ``folder`` in the order named."""
    return [read_table(spark, folder, n) for n in names]
