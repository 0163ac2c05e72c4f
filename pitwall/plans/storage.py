"""Storage jobs: CSV export round trip, partitioned positions, session upserts, race results from stored inputs."""

from __future__ import annotations

from typing import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans import race
from pitwall.plans.ingest import SEASON, SeasonIngest, declared_columns, type_records
from pitwall.sinks import export_csv, register_table, write_partitioned, write_path, write_table
from pitwall.sinks.versions import VersionedTable
from pitwall.sources.api import ok_body, parse_records
from pitwall.sources.readers import read, read_csv, read_table
from pitwall.sources.schemas import columns_ddl


def export_dataset_csv(spark: SparkSession, df: DataFrame, target: str) -> DataFrame:
    """Export `df` as a headed CSV folder (replacing an earlier export, skipping empty
    input) and return the export read back with the same schema and text options."""
    if not export_csv(df, target) and not _exists(spark, target):
        return spark.createDataFrame([], df.schema)
    return read_csv(spark, target, df.schema)


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.format("text").load(path).schema
        return True
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def write_dataset_partitioned(spark: SparkSession, df: DataFrame, target: str,
                              partition_by: Sequence[str] | None = ("meeting_key", "session_key")) -> DataFrame:
    """Store `df` partitioned by `partition_by`, replacing only the partitions it holds;
    return the whole target read back with `df`'s schema."""
    write_partitioned(df, target, partition_by, mode="overwrite")
    return spark.read.schema(df.schema).parquet(target).select(*df.columns)


SLICE = "slice_key"


def stints_table(spark: SparkSession, path: str) -> VersionedTable:
    """The stored stints at `path`, one slice for each session."""
    return VersionedTable(spark, path, columns_ddl("stints"))


def store_by_session(df: DataFrame, target: str) -> None:
    """Store stints in slices of one session each, ready for whole-session replacement."""
    stints_table(df.sparkSession, target).replace(df, F.col("session_key"), F.lit(0))


def new_stint_slices(payloads: DataFrame, merged: DataFrame) -> DataFrame:
    """Typed records of the newest 'stints' response per session key, when it has records.

    Responses that `merged` (slice, source) names as the source of their session are left out.
    """
    stints = payloads.where((F.col("dataset") == "stints") & F.col("session_key").isNotNull())
    newest = stints.groupBy("session_key").agg(F.max("request_id").alias("request_id"))
    due = newest.join(merged, (F.col("slice") == F.col("session_key").cast("string"))
                      & (F.col("source") == F.col("request_id")), "left_anti")
    latest = stints.join(due.select("request_id"), "request_id", "left_semi").where(ok_body())
    # The slice is the response's session key; each record keeps its own columns.
    records = parse_records(latest).select(F.col("session_key").alias(SLICE), "request_id", "fields")
    return type_records(records, "stints", keep=[SLICE, "request_id"])


def upsert_refetched_sessions(spark: SparkSession, table: str, payloads: DataFrame) -> DataFrame:
    """Replace, in the stints stored by session at `table`, every session whose newest
    stints response has records; other sessions stay as stored. All sessions change at
    once: readers never see part of a merge. Merging the same responses again writes nothing."""
    stored = stints_table(spark, table)
    fresh = new_stint_slices(payloads, stored.commits())
    stored.replace(fresh, F.col(SLICE), F.col("request_id"))
    return stored.read()


RACE_INPUTS = ("sessions", "stints", "positions", "drivers")


def race_result_etl(spark: SparkSession, inputs: dict[str, tuple[str, str]], target: str,
                    circuit: str = "Kestrel Bay", session_name: str = "Race",
                    patch_cars: Sequence[int] = (40,)) -> DataFrame:
    """Read the four race inputs by kind, compute the race result and overwrite `target`
    with it (one write); return the published result read back."""
    frames = {n: read(spark, *inputs[n]) for n in RACE_INPUTS}
    result = race.race_result(frames["sessions"], frames["stints"], frames["positions"],
                              frames["drivers"], circuit=circuit, session_name=session_name,
                              patch_cars=patch_cars)
    write_path(result, target, mode="overwrite")
    return spark.read.parquet(target)


# The race result's inputs and the datasets they come from.
RACE_DATASETS = {"sessions": "sessions", "stints": "stints", "positions": "position", "drivers": "drivers"}


def season_race_results(run: SeasonIngest, database: str, circuit: str = "", session_name: str = "Race",
                        patch_cars: Sequence[int] = (40,)) -> DataFrame:
    """Ingest a season's race inputs, compute its race results from the stored tables and publish them.

    The ingested datasets become tables of `database`, of which only the year's rows are read;
    a dataset for which nothing arrived counts as empty, whatever was stored before. The table
    `<database>.race_result` is replaced with the result and returned.
    """
    spark = run.spark
    report = run.run(list(RACE_DATASETS.values()))
    arrived = {r["dataset"] for r in report.where("outcome = 'stored'").collect()}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    frames = {}
    for name, dataset in RACE_DATASETS.items():
        if dataset not in arrived:
            frames[name] = spark.createDataFrame([], columns_ddl(dataset))
            continue
        register_table(spark, f"{database}.{dataset}", run.path("tables", dataset))
        frames[name] = read_table(spark, f"{database}.{dataset}").where(
            F.col(SEASON) == run.year).select(*declared_columns(dataset))
    result = race.race_result(**frames, circuit=circuit, session_name=session_name, patch_cars=patch_cars)
    write_table(result, f"{database}.race_result", path=run.path("published", "race_result"))
    return read_table(spark, f"{database}.race_result")
