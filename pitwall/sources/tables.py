"""The stored timing tables: one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "sessions", "drivers", "stints", "positions", "laps", "pit", "race_control",
    "weather", "intervals", "locations", "api_payloads",
)


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table `name` stored as `<root>/<name>.parquet`."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
