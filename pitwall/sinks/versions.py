"""A stored table whose slices are replaced all together or not at all.

Every replacement writes its rows into a folder of its own,
`<path>/data/version=<id>/slice=<key>`, and then adds one file to `<path>/commits` that names
the slices it holds. A reader takes, for each slice, the version that was committed last. The
commit is a single file that appears whole, so a reader sees either all old slices or all new
ones, and a replacement that stopped midway is never seen. Earlier versions stay on disk.

One job at a time may replace slices of a table; any number may read it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import desc, top_per_key
from pitwall.sinks.writers import write_partitioned
from pitwall.sources.readers import read_stored

COMMITS = "slice string, version string, number bigint, source bigint"


class VersionedTable:
    """The table at `path` with the columns of `schema`, cut into slices by a column's value."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def commits(self) -> DataFrame:
        """The live version of every slice: slice, version, number of the commit, source."""
        stored = read_stored(self.spark, f"{self.path}/commits", COMMITS)
        if stored is None:
            return self.spark.createDataFrame([], COMMITS)
        return top_per_key(stored, ["slice"], [desc("number"), desc("version")])

    def read(self) -> DataFrame:
        """All rows of the live slices."""
        stored = read_stored(self.spark, f"{self.path}/data", f"{self.schema}, version string, slice string")
        if stored is None:
            return self.spark.createDataFrame([], self.schema)
        return stored.join(self.commits(), ["version", "slice"], "left_semi").drop("version", "slice")

    def replace(self, rows: DataFrame, slice_key: Column, source: Column) -> None:
        """Replace every slice that `rows` has rows of; other slices stay as they are.

        `source` tells where a slice's rows come from (the largest value counts).
        """
        version = uuid.uuid4().hex
        names = [f.name for f in self.spark.createDataFrame([], self.schema).schema]
        sliced = rows.select(*names, source.cast("long").alias("source"), F.lit(version).alias("version"),
                             F.coalesce(slice_key.cast("string"), F.lit("none")).alias("slice"))
        write_partitioned(sliced, f"{self.path}/data", ["version", "slice"], mode="append")
        stored = read_stored(self.spark, f"{self.path}/data", "source bigint, version string, slice string")
        if stored is None:
            return  # nothing to replace
        number = (self.commits().agg(F.max("number")).first()[0] or 0) + 1
        commit = stored.where(F.col("version") == version).groupBy("slice").agg(F.max("source").alias("source")).select(
            "slice", F.lit(version).alias("version"), F.lit(number).cast("long").alias("number"), "source")
        commit.coalesce(1).write.mode("append").parquet(f"{self.path}/commits")
