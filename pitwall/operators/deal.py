"""Rows dealt out by key, in parts that fit a task's memory."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Tables of many small files are not cut into more parts than this, unless the session says so.
MOST_BY_FILES = 2000


def dealt_out(df: DataFrame, *keys: str) -> DataFrame:
    """`df` with all rows of the same `keys` in one partition.

    Windows, counts and distinct rows by these and further columns then need no other shuffle. There
    are as many partitions as the session's shuffles have, or as `df` has files if those are more.
    They are not merged: small compressed parts can still take much memory where they are sorted.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(partitions, min(len(df.inputFiles()), MOST_BY_FILES)), *keys)
