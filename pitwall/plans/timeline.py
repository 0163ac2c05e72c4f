"""One dated feed of a session: messages, pit visits, position changes and new fastest laps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import instant
from pitwall.operators import asof_join, with_previous
from pitwall.plans import ENTRY, SESSION
from pitwall.plans.duels import dated_positions
from pitwall.plans.laps import distinct_laps, lap_finish


def new_fastest_laps(laps: DataFrame) -> DataFrame:
    """Laps faster than every other lap of their session that ended no later.

    Equal laps that end at the same moment beat nobody.
    """
    ended = distinct_laps(laps).withColumn("date", lap_finish()).where(F.col("date").isNotNull()).groupBy(
        *SESSION, "date", "lap_duration").agg(F.min("driver_number").alias("driver_number"), F.count(F.lit(1)).alias("laps"))
    # The laps of one session: as many as its cars drove.
    before = Window.partitionBy(*SESSION).orderBy("date", "lap_duration").rowsBetween(Window.unboundedPreceding, -1)
    record = F.min("lap_duration").over(before)
    return ended.withColumn("record", record).where(
        (F.col("laps") == 1) & (F.col("record").isNull() | (F.col("lap_duration") < F.col("record")))).select(
        *ENTRY, "date", "lap_duration")


def race_laps(laps: DataFrame) -> DataFrame:
    """When each session's leading lap number went up: `began` and the `race_lap` from then on."""
    starts = distinct_laps(laps).where(F.col("date_start").isNotNull()).groupBy(*SESSION, "lap_number").agg(
        F.min("date_start").alias("began"))
    so_far = Window.partitionBy(*SESSION).orderBy("began")
    return starts.select(*SESSION, "began", F.max("lap_number").over(so_far).alias("race_lap")).distinct()


def session_timeline(race_control: DataFrame, pit: DataFrame, positions: DataFrame, laps: DataFrame,
                     bucket_seconds: int = 300) -> DataFrame:
    """All events with the lap that the session had reached by then."""
    def events(rows: DataFrame, kind: str, value=None, text=None) -> DataFrame:
        return rows.select(*ENTRY, "date", F.lit(kind).alias("kind"), F.lit(value).cast("double").alias("value"),
                           F.lit(text).cast("string").alias("text"))

    places = with_previous(dated_positions(positions), ENTRY, "date", ["position"], bucket_seconds=bucket_seconds)
    feed = (events(race_control.distinct().withColumn("date", instant("date")), "message", text=F.col("message"))
            .unionByName(events(pit.distinct().withColumn("date", instant("date")), "pit", value=F.col("pit_duration")))
            .unionByName(events(places.where(F.col("position") != F.col("prev_position")), "position", value=F.col("position")))
            .unionByName(events(new_fastest_laps(laps), "fastest_lap", value=F.col("lap_duration")))
            .where(F.col("date").isNotNull()))
    return asof_join(feed, race_laps(laps), SESSION, "date", "began", ["race_lap"], bucket_seconds=bucket_seconds).select(
        *SESSION, "date", "race_lap", "kind", "driver_number", "value", "text")
