"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once below `spark.checkpoint.dir` and return the written table.

    Cuts the lineage: later steps read files instead of repeating the work, also after
    an executor is lost.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession, rows: int = 1000, size: int = 8 << 20) -> None:
    """Hand rows to Python in batches of at most `rows` rows and about `size` bytes.

    Texts are long: Spark's default of 10,000 rows a batch would fill the memory that
    executors leave to Python. Holds for the session's later queries.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)
