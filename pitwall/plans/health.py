"""Validation report over the stored timing datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions import instant
from pitwall.operators import dealt_out

# Table name and the column holding its time text (None: no time column).
CHECKED_TABLES = (
    ("drivers", None), ("stints", None), ("positions", "date"), ("laps", "date_start"),
    ("pit", "date"), ("race_control", "date"), ("weather", "date"), ("intervals", "date"),
    ("locations", "date"),
)


def table_health(name: str, df: DataFrame, time_col: str | None, session_keys: DataFrame) -> DataFrame:
    """One report row for `df`: rows, repeated rows, missing and unreadable times, orphan rows.

    Identical rows are first collapsed with a count, so every later measure runs over distinct rows
    only. Few rows repeat: they are dealt out before they are counted, as tables of nearly all rows of
    a file would take much memory and save nothing.
    """
    per_row = dealt_out(df, *df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    listed = session_keys.select(F.col("session_key").alias("__listed")).distinct()
    flagged = per_row.join(listed, per_row["session_key"] == listed["__listed"], "left")
    n = F.col("__n")
    if time_col:
        text = F.col(time_col).cast("string")
        missing = text.isNull() | (text == "")
        bad = ~missing & instant(text).isNull()
        null_times = F.sum(F.when(missing, n).otherwise(0))
        bad_times = F.sum(F.when(bad, n).otherwise(0))
    else:
        null_times = bad_times = F.lit(0)
    return flagged.agg(
        F.coalesce(F.sum(n), F.lit(0)).alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(null_times, F.lit(0)).alias("null_times"),
        F.coalesce(bad_times, F.lit(0)).alias("bad_times"),
        F.coalesce(F.sum(F.when(F.col("__listed").isNull(), n).otherwise(0)), F.lit(0)).alias("orphan_rows"),
    ).select(F.lit(name).alias("table_name"), F.col("rows").cast("long"),
             (F.col("rows") - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
             F.col("null_times").cast("long"), F.col("bad_times").cast("long"),
             F.col("orphan_rows").cast("long"))


def dataset_health(tables: dict[str, DataFrame], sessions: DataFrame) -> DataFrame:
    """Report rows for every checked table present in `tables`."""
    keys = sessions.select("session_key")
    parts = [table_health(name, tables[name], col, keys) for name, col in CHECKED_TABLES if name in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
