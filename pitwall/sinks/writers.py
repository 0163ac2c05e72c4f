"""Write a DataFrame to a path, a partitioned path, a catalog table or a CSV folder.

Every writer is one Spark write action.  Partitioned writes use dynamic
partition overwrite so that only the partitions present in the new data are
replaced.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession

from pitwall.sources.readers import CSV_OPTIONS, CSV_WRITE_OPTIONS

SINK_KINDS = ("path", "partitioned", "table")
SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")


def _mode(mode: str) -> str:
    m = mode.lower()
    if m not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; expected one of {SAVE_MODES}")
    return m


def write_path(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet") -> None:
    """Write `df` to `path` in `fmt` with a save mode."""
    df.write.format(fmt).mode(_mode(mode)).save(path)


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str] | None,
                      mode: str = "overwrite", fmt: str = "parquet") -> None:
    """Write `df` partitioned by `partition_by`; overwrite replaces only written partitions.

    Rows are first gathered by partition, large partitions over several tasks, so that each
    holds a few files of good size. A missing or empty partition list is an error rather than
    an unpartitioned write.
    """
    if not partition_by:
        raise ValueError("write_partitioned needs at least one partition column")
    missing = [c for c in partition_by if c not in df.columns]
    if missing:
        raise ValueError(f"partition columns not in the data: {missing}")
    (df.hint("rebalance", *partition_by).write.format(fmt).mode(_mode(mode))
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).save(path))


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet") -> None:
    """Replace the partitions of `path` present in `df`, leaving all others untouched."""
    write_partitioned(df, path, partition_by, mode="overwrite", fmt=fmt)


def write_table(df: DataFrame, name: str, mode: str = "overwrite", provider: str = "parquet",
                partition_by: Sequence[str] | None = None, path: str | None = None) -> None:
    """Save `df` as the catalog table `name` (provider Parquet unless given), its files at `path` if given."""
    w = df.write.format(provider).mode(_mode(mode))
    if path:
        w = w.option("path", path)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.saveAsTable(name)


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Make the Parquet dataset at `path`, with all partitions it has by now, readable as the table `name`."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{path}'")
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def replace_table_if_rows(df: DataFrame, name: str, provider: str = "parquet",
                          partition_by: Sequence[str] | None = None) -> bool:
    """Overwrite the catalog table `name` with `df` unless `df` is empty (then keep it)."""
    if df.isEmpty():
        return False
    write_table(df, name, "overwrite", provider, partition_by)
    return True


def export_csv(df: DataFrame, path: str, mode: str = "overwrite") -> bool:
    """Write a headed CSV folder that reads back value for value; skip empty input.

    Returns False (and writes nothing) when `df` has no rows, so an earlier
    export stays in place.
    """
    if df.isEmpty():
        return False
    options = dict(CSV_WRITE_OPTIONS)
    if len(df.columns) == 1:
        # A NULL alone on its line would leave the line blank, and blank lines are not read.
        options["nullValue"] = CSV_OPTIONS["nullValue"]
    df.write.mode(_mode(mode)).options(**options).csv(path)
    return True


def write(df: DataFrame, kind: str, target: str, mode: str = "overwrite",
          partition_by: Sequence[str] | None = None) -> None:
    """Write by sink kind: `path`, `partitioned` (needs `partition_by`) or `table`."""
    k = kind.lower()
    if k == "path":
        write_path(df, target, mode)
    elif k == "partitioned":
        write_partitioned(df, target, partition_by, mode)
    elif k == "table":
        write_table(df, target, mode, partition_by=partition_by)
    else:
        raise ValueError(f"unknown sink kind {kind!r}; expected one of {SINK_KINDS}")
