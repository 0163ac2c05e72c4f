"""Rows of a stream kept by batch, for results that need all rows of a session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType


def with_earlier_rows(rows: DataFrame, store: str, batch_id: int) -> DataFrame:
    """Add `rows` to `store` and return all distinct rows stored for the sessions they belong to.

    Each batch has a folder of its own: one that runs again after a stop replaces its files, and
    nothing counts twice. Only the touched sessions' folders are read.
    """
    spark = rows.sparkSession
    (rows.distinct().write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("session_key").parquet(f"{store}/batch={batch_id}"))
    schema = StructType([*rows.schema.fields]).add("batch", LongType())
    stored = spark.read.schema(schema).parquet(store)
    touched = stored.where(F.col("batch") == batch_id).select("session_key").distinct()
    return stored.join(touched, "session_key", "left_semi").select(*rows.columns).distinct()
