"""Battles for position, kept up to date while gap readings arrive.

A battle is a run of readings within a second of the car ahead, without a long pause. Late readings
can make it longer or join it to another, so battles are found again from all close readings of the
sessions that a batch touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.functions import gap_seconds, instant
from pitwall.plans import ENTRY
from pitwall.sinks.versions import VersionedTable
from pitwall.streaming.batches import with_earlier_rows

BATTLE = ("meeting_key long, session_key long, driver_number int, started timestamp, ended timestamp, "
          "readings long, closest double")


def close_readings(intervals: DataFrame, within: float = 1.0) -> DataFrame:
    """Dated readings of at most `within` seconds to the car ahead."""
    gaps = intervals.select(*ENTRY, instant("date").alias("date"), gap_seconds("interval").alias("gap"))
    return gaps.where(F.col("date").isNotNull() & (F.col("gap") <= within))


def find_battles(readings: DataFrame, pause_seconds: int = 30) -> DataFrame:
    """Runs of close readings with at most `pause_seconds` between neighbours."""
    dates = readings.groupBy(*ENTRY, "date").agg(F.min("gap").alias("gap"))
    run = F.session_window("date", f"{pause_seconds} seconds")
    return dates.groupBy(*ENTRY, run).agg(
        F.min("date").alias("started"), F.max("date").alias("ended"), F.count(F.lit(1)).alias("readings"),
        F.min("gap").alias("closest")).drop("session_window")


def battles_table(spark: SparkSession, target: str) -> VersionedTable:
    """The battles found so far, one slice for each session."""
    return VersionedTable(spark, f"{target}/battles", BATTLE)


def battles_query(intervals: DataFrame, target: str, checkpoint: str, pause_seconds: int = 30,
                  trigger: dict | None = None) -> StreamingQuery:
    """Start the stream that keeps `battles_table(spark, target)` up to date."""
    spark = intervals.sparkSession

    def update(batch: DataFrame, batch_id: int) -> None:
        readings = with_earlier_rows(close_readings(batch), f"{target}/readings", batch_id)
        battles_table(spark, target).replace(find_battles(readings, pause_seconds), F.col("session_key"), F.lit(batch_id))

    return (intervals.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
