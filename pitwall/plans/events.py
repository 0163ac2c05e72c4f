"""Pit visits, weather, race-control messages and timing gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions import gap_seconds, instant, laps_behind, seconds_between
from pitwall.operators import asc, asof_join, desc, top_per_key
from pitwall.plans import ENTRY, SESSION


def pit_stop_summary(pit: DataFrame) -> DataFrame:
    """Pit visits, timed visits, total and shortest pit-lane time, first stop lap per entry."""
    p = pit.distinct()
    timed = F.col("pit_duration").isNotNull()
    return p.groupBy(*ENTRY).agg(
        F.count(F.lit(1)).alias("pit_stops"),
        F.count_if(timed).alias("timed_stops"),
        F.sum("pit_duration").alias("total_pit_duration"),
        F.min("pit_duration").alias("shortest_pit_duration"),
        F.min("lap_number").cast("int").alias("first_stop_lap"))


def pit_stop_position_loss(pit: DataFrame, positions: DataFrame, bucket_seconds: int = 900) -> DataFrame:
    """Running position just before and just after each pit visit, and the places lost."""
    p = (pit.distinct().select(*ENTRY, F.col("lap_number").cast("int"), instant("date").alias("pit_date"),
                                "pit_duration")
         .where(F.col("pit_date").isNotNull()))
    pos = (positions.select(*ENTRY, instant("date").alias("date"), F.col("position").cast("int"))
           .where(F.col("date").isNotNull() & F.col("position").isNotNull()))
    before = asof_join(p, pos, ENTRY, "pit_date", "date", ["position"], ties=[asc("position")],
                       prefix="before_", bucket_seconds=bucket_seconds)
    both = asof_join(before, pos, ENTRY, "pit_date", "date", ["position"], ties=[asc("position")],
                     forward=True, prefix="after_", bucket_seconds=bucket_seconds)
    return both.select(*ENTRY, "lap_number", "pit_date", "pit_duration",
                       F.col("before_position").alias("position_before"),
                       F.col("after_position").alias("position_after"),
                       (F.col("after_position") - F.col("before_position")).alias("places_lost"))


def weather_summary(weather: DataFrame) -> DataFrame:
    """Temperature ranges, strongest wind, share of rainy readings and time span per session."""
    w = weather.withColumn("t", instant("date"))
    rainy = F.count_if(F.col("rainfall") > 0)
    rated = F.count("rainfall")
    return w.groupBy(*SESSION).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("air_temperature").alias("min_air"), F.max("air_temperature").alias("max_air"),
        F.avg("air_temperature").alias("mean_air"),
        F.min("track_temperature").alias("min_track"), F.max("track_temperature").alias("max_track"),
        F.max("wind_speed").alias("max_wind"),
        F.when(rated > 0, rainy / rated).alias("rain_share"),
        F.min("t").alias("first_reading"), F.max("t").alias("last_reading"))


def race_control_summary(race_control: DataFrame) -> DataFrame:
    """Messages, flags shown, time span and longest message per session and category."""
    rc = race_control.distinct().withColumn("t", instant("date"))
    g = rc.groupBy(*SESSION, "category").agg(
        F.count(F.lit(1)).alias("messages"),
        F.array_sort(F.collect_set("flag")).alias("flags"),
        F.min("t").alias("first_message"), F.max("t").alias("last_message"),
        F.max(F.char_length("message")).cast("int").alias("longest_message"))
    return g


def track_limit_deletions(race_control: DataFrame) -> DataFrame:
    """Lap times deleted for track limits per session and car, read from steward messages."""
    rc = race_control.distinct().withColumn("msg", F.upper("message"))
    car = F.regexp_extract("msg", r"^CAR ([0-9]+)", 1)
    deleted = (rc.where(F.col("msg").contains("DELETED") & F.col("msg").contains("TRACK LIMITS") & (car != ""))
               .select(*SESSION, car.try_cast("int").alias("car_number"),
                       F.regexp_extract_all("msg", F.lit(r"TURN ([0-9]+)"), 1).alias("turn_texts")))
    numbers = F.transform(F.flatten(F.collect_set("turn_texts")), lambda turn: turn.try_cast("int"))
    return deleted.groupBy(*SESSION, "car_number").agg(
        F.count(F.lit(1)).alias("deletions"), F.array_sort(F.array_distinct(F.array_compact(numbers))).alias("turns"))


def neutralised_periods(race_control: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Safety-car (SC) and virtual safety-car (VSC) periods: each start with the next end of its kind."""
    rc = (race_control.distinct().withColumn("t", instant("date")).where(F.col("t").isNotNull())
          .withColumn("msg", F.upper("message")))
    vsc_start = F.col("msg").contains("VIRTUAL SAFETY CAR DEPLOYED")
    sc_start = ~vsc_start & F.col("msg").contains("SAFETY CAR DEPLOYED")
    vsc_end = F.col("msg").contains("VIRTUAL SAFETY CAR ENDING")
    sc_end = F.col("msg").contains("SAFETY CAR IN THIS LAP") & ~F.col("msg").contains("VIRTUAL")
    starts = rc.select(*SESSION, F.when(vsc_start, "VSC").when(sc_start, "SC").alias("kind"),
                       F.col("t").alias("started")).where(F.col("kind").isNotNull())
    ends = (rc.select(*SESSION, F.when(vsc_end, "VSC").alias("kind"), F.col("t").alias("ended"))
            .unionByName(rc.select(*SESSION, F.when(sc_end, "SC").alias("kind"), F.col("t").alias("ended")))
            .where(F.col("kind").isNotNull()))
    j = asof_join(starts, ends, [*SESSION, "kind"], "started", "ended", [], forward=True,
                  bucket_seconds=bucket_seconds)
    return j.select(*SESSION, "kind", "started", "ended",
                    seconds_between("ended", "started").alias("seconds"))


def final_intervals(intervals: DataFrame) -> DataFrame:
    """Each entry's last recorded gap to the leader, as seconds or laps behind."""
    i = intervals.withColumn("date", instant("date"))
    last = top_per_key(i, ENTRY, [desc("date"), asc("gap_to_leader")])
    return last.select(*ENTRY, "date", F.col("gap_to_leader").alias("gap_text"),
                       gap_seconds("gap_to_leader").alias("gap_seconds"),
                       laps_behind("gap_to_leader").alias("laps_behind"))


def following_distance(intervals: DataFrame, within: float = 1.0) -> DataFrame:
    """Readings, readings within `within` seconds of the car ahead, and the closest interval."""
    i = intervals.distinct().withColumn("v", gap_seconds("interval"))
    g = i.groupBy(*ENTRY).agg(
        F.count("v").alias("readings"),
        F.count_if(F.col("v") <= within).alias("close"),
        F.min("v").alias("min_interval"))
    return g.select(*ENTRY, "readings", "close",
                    F.when(F.col("readings") > 0, F.col("close") / F.col("readings")).alias("close_share"),
                    "min_interval")


def minute_grid(readings: DataFrame, time_col: str = "date") -> DataFrame:
    """Every whole UTC minute between each entry's first and last reading (inclusive).

    Days are listed first and minutes day by day, so a stray date far from the others makes
    many rows but no long array.
    """
    span = readings.groupBy(*ENTRY).agg(F.min(time_col).alias("first"), F.max(time_col).alias("last"))
    start = F.date_trunc("minute", "first")
    start = F.when(start < F.col("first"), start + F.expr("INTERVAL 1 MINUTE")).otherwise(start)
    stop = F.date_trunc("minute", "last")
    days = F.sequence(F.date_trunc("day", "m0"), F.date_trunc("day", "m1"), F.expr("INTERVAL 1 DAY"))
    day_end = F.col("day") + F.expr("INTERVAL 1439 MINUTE")
    return (span.select(*ENTRY, start.alias("m0"), stop.alias("m1")).where(F.col("m0") <= F.col("m1"))
            .select(*ENTRY, "m0", "m1", F.explode(days).alias("day"))
            .select(*ENTRY, F.explode(F.sequence(F.greatest("m0", "day"), F.least("m1", day_end),
                                                 F.expr("INTERVAL 1 MINUTE"))).alias("minute")))


def position_per_minute(positions: DataFrame, bucket_seconds: int = 900) -> DataFrame:
    """Running position in effect at every whole UTC minute of each entry's dated positions."""
    p = (positions.select(*ENTRY, instant("date").alias("date"), F.col("position").cast("int"))
         .where(F.col("date").isNotNull() & F.col("position").isNotNull()))
    j = asof_join(minute_grid(p), p, ENTRY, "minute", "date", ["position"], ties=[asc("position")],
                  prefix="r_", bucket_seconds=bucket_seconds)
    return j.select(*ENTRY, "minute", F.col("r_position").alias("position"),
                    F.col("r_date").alias("reading_date"))


def gap_per_minute(intervals: DataFrame, bucket_seconds: int = 900) -> DataFrame:
    """Gap to the leader in effect at every whole UTC minute of each entry's time span."""
    i = intervals.select(*ENTRY, instant("date").alias("date"), "gap_to_leader").where(
        F.col("date").isNotNull())
    grid = minute_grid(i)
    j = asof_join(grid, i, ENTRY, "minute", "date", ["gap_to_leader"], ties=[asc("gap_to_leader")],
                  prefix="r_", bucket_seconds=bucket_seconds)
    return j.select(*ENTRY, "minute", F.col("r_gap_to_leader").alias("gap_text"),
                    gap_seconds("r_gap_to_leader").alias("gap_seconds"),
                    F.col("r_date").alias("reading_date"))
