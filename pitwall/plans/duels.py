"""Cars against each other: who passed whom, what a pit stop cost and whether an undercut worked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import gap_seconds, instant
from pitwall.operators import asc, asof_join, desc, top_per_key, with_previous
from pitwall.operators.spans import join_spans
from pitwall.plans import ENTRY, SESSION
from pitwall.plans.events import neutralised_periods


def dated_positions(positions: DataFrame) -> DataFrame:
    """The position each car took at every date it has one for (several at one date: the lowest)."""
    p = positions.select(*ENTRY, instant("date").alias("date"), F.col("position").cast("int").alias("position"))
    return p.where(F.col("date").isNotNull() & F.col("position").isNotNull()).groupBy(*ENTRY, "date").agg(
        F.min("position").alias("position"))


def position_spells(positions: DataFrame, bucket_seconds: int = 300) -> DataFrame:
    """How long each car held which position: taken at `since`, lost at `until` (NULL: never), with
    the positions `before` and `after` (NULL at either end of the car's history)."""
    rows = with_previous(dated_positions(positions), ENTRY, "date", ["position"], bucket_seconds=bucket_seconds)
    moves = rows.where(F.col("prev_position").isNull() | (F.col("prev_position") != F.col("position"))).select(
        *ENTRY, "date", "position", F.col("prev_position").alias("before"))
    ended = with_previous(moves, ENTRY, "date", ["position", "before"], bucket_seconds=bucket_seconds)
    last = top_per_key(moves, ENTRY, [desc("date")])
    return (ended.where(F.col("prev_date").isNotNull()).select(
        *ENTRY, F.col("prev_position").alias("position"), F.col("prev_before").alias("before"),
        F.col("position").alias("after"), F.col("prev_date").alias("since"), F.col("date").alias("until"))
        .unionByName(last.select(*ENTRY, "position", "before", F.lit(None).cast("int").alias("after"),
                                 F.col("date").alias("since"), F.lit(None).cast("timestamp").alias("until"))))


def _order(own: Column, other: Column) -> Column:
    """-1: ahead of the other, 1: behind, 0: same position."""
    return F.signum(own - other).cast("int")


def overtakes(positions: DataFrame, bucket_seconds: int = 300) -> DataFrame:
    """How often each car got ahead of each other car of its session, with the first and last time.

    When a car moves, its order can only change towards cars that hold a position between its
    old and its new one, before or after the move; only these are compared. Two cars at the same
    position are in no order: what counts is who was ahead before that.
    """
    spells = position_spells(positions, bucket_seconds)
    moves = spells.where(F.col("before").isNotNull()).select(
        *SESSION, F.col("driver_number").alias("mover"), F.col("since").alias("date"), F.col("before").alias("old"),
        F.col("position").alias("new"),
        F.explode(F.sequence(F.least("before", "position"), F.greatest("before", "position"))).alias("position"))
    met = join_spans(moves, spells, [*SESSION, "position"], "date", "since", "until").where("mover <> driver_number")
    left, took = F.col("date") == F.col("until"), F.col("date") == F.col("since")
    other_old = F.when(took, F.col("before")).otherwise(F.col("position"))
    other_new = F.when(left, F.col("after")).otherwise(F.col("position"))
    was, now = _order(F.col("old"), other_old), _order(F.col("new"), other_new)
    turn = F.when(F.col("mover") < F.col("driver_number"), 1).otherwise(-1)
    changes = met.select(*SESSION, F.least("mover", "driver_number").alias("a"), F.greatest("mover", "driver_number").alias("b"),
                         "date", (was * turn).alias("was"), (now * turn).alias("now")).where(
        ~F.col("was").eqNullSafe(F.col("now"))).distinct()
    # The last order of two cars that is no tie: usually that of just before, else the one before the tie.
    known = changes.withColumn("known", F.when(F.col("now") != 0, F.col("now")).otherwise(F.col("was")))
    told = with_previous(known, [*SESSION, "a", "b"], "date", ["known"], bucket_seconds=bucket_seconds)
    earlier = F.when(F.col("was") != 0, F.col("was")).when(F.col("was") == 0, F.col("prev_known"))
    passed = told.where((F.col("now") != 0) & (earlier == -F.col("now")))
    ahead = F.col("now") < 0
    return passed.select(*SESSION, F.when(ahead, F.col("a")).otherwise(F.col("b")).alias("driver_number"),
                         F.when(ahead, F.col("b")).otherwise(F.col("a")).alias("passed_driver_number"), "date").groupBy(
        *SESSION, "driver_number", "passed_driver_number").agg(
        F.count(F.lit(1)).alias("passes"), F.min("date").alias("first_pass"), F.max("date").alias("last_pass"))


def slow_periods(race_control: DataFrame) -> DataFrame:
    """Neutralised periods (`started`, `over`), ended by the track's green flag if that comes first."""
    green = race_control.where((F.col("flag") == "GREEN") & (F.col("scope") == "Track")).select(
        *SESSION, instant("date").alias("green"))
    periods = asof_join(neutralised_periods(race_control), green, SESSION, "started", "green", [], forward=True)
    return periods.select(*SESSION, "started", F.least("ended", "green").alias("over")).distinct()


def pit_window_loss(pit: DataFrame, laps: DataFrame, race_control: DataFrame) -> DataFrame:
    """What each pit stop cost: the in-lap and out-lap against two median green laps of the phase before.

    The phase leaves out the out-lap after the previous stop. A lap that touches a neutralised
    period, an out-lap and a lap without times are not green.
    """
    stops = pit.groupBy(*ENTRY, F.col("lap_number").cast("int").alias("lap_number")).agg(
        F.max("pit_duration").alias("pit_duration"))
    previous = F.lag("lap_number", 1, 0).over(Window.partitionBy(*ENTRY).orderBy("lap_number"))
    stops = stops.withColumn("previous", previous)
    driven = laps.select(*ENTRY, F.col("lap_number").cast("int").alias("lap"), instant("date_start").alias("began"),
                         "lap_duration", "is_pit_out_lap").distinct()

    timed = driven.where(F.col("began").isNotNull() & F.col("lap_duration").isNotNull() & ~F.col("is_pit_out_lap")).withColumn(
        "finished", F.timestamp_micros(F.unix_micros("began") + F.round(F.col("lap_duration") * 1_000_000).cast("long")))
    slow = slow_periods(race_control)
    begun = join_spans(timed, slow, SESSION, "began", "started", "over").where(F.col("over").isNull() | (F.col("began") < F.col("over")))
    caught = join_spans(slow, timed, SESSION, "started", "began", "finished").where("started < finished")
    slowed = begun.select(*ENTRY, "lap").union(caught.select(*ENTRY, "lap"))
    green = timed.join(slowed, [*ENTRY, "lap"], "left_anti").select(*ENTRY, "lap", "lap_duration")
    phase = stops.select(*ENTRY, "lap_number", "previous").join(green, list(ENTRY)).where(
        (F.col("lap") > F.col("previous") + 1) & (F.col("lap") < F.col("lap_number"))).groupBy(*ENTRY, "lap_number").agg(
        F.count(F.lit(1)).alias("green_laps"), F.median("lap_duration").alias("median_lap"))

    own = driven.select(*ENTRY, "lap", "lap_duration")
    in_lap = own.select(*ENTRY, F.col("lap").alias("lap_number"), F.col("lap_duration").alias("in_lap"))
    out_lap = own.select(*ENTRY, (F.col("lap") - 1).alias("lap_number"), F.col("lap_duration").alias("out_lap"))
    keys = [*ENTRY, "lap_number"]
    return stops.join(phase, keys, "left").join(in_lap, keys, "left").join(out_lap, keys, "left").select(
        *keys, "pit_duration", F.coalesce("green_laps", F.lit(0)).alias("green_laps"), "median_lap",
        (F.col("in_lap") + F.col("out_lap") - 2 * F.col("median_lap")).alias("time_lost"))


def undercut_outcome(pit: DataFrame, positions: DataFrame, intervals: DataFrame, within: float = 2.0,
                     bucket_seconds: int = 900) -> DataFrame:
    """Whether a car that pits within `within` seconds of the car ahead is ahead once that one has stopped too.

    Each match in time decides where to look next: the gap at the first stop picks the stops,
    the order then the rivals, their next stop the moment at which the order is compared.
    """
    stops = pit.select(*ENTRY, instant("date").alias("date"), "pit_duration").where(F.col("date").isNotNull()).groupBy(
        *ENTRY, "date").agg(F.max("pit_duration").alias("pit_duration"))
    gaps = intervals.select(*ENTRY, instant("date").alias("date"), "interval")
    near = asof_join(stops.select(*ENTRY, F.col("date").alias("first_stop")), gaps, ENTRY, "first_stop", "date", ["interval"],
                     ties=[asc("interval")], prefix="gap_", bucket_seconds=bucket_seconds).withColumn(
        "gap", gap_seconds("gap_interval")).where(F.col("gap") <= within).select(*ENTRY, "first_stop", "gap")

    places = dated_positions(positions)
    placed = asof_join(near, places, ENTRY, "first_stop", "date", ["position"], prefix="own_", bucket_seconds=bucket_seconds)
    spells = position_spells(positions).select(*SESSION, F.col("driver_number").alias("rival_number"), "position", "since", "until")
    rivals = join_spans(placed.withColumn("position", F.col("own_position") - 1), spells, [*SESSION, "position"],
                        "first_stop", "since", "until").where(F.col("until").isNull() | (F.col("first_stop") < F.col("until")))
    pairs = rivals.select(*ENTRY, "rival_number", "first_stop", "gap")

    rival = [*SESSION, "rival_number"]
    of_rival = lambda df: df.withColumnRenamed("driver_number", "rival_number")
    both = asof_join(pairs, of_rival(stops), rival, "first_stop", "date", ["pit_duration"], forward=True, prefix="rival_",
                     bucket_seconds=bucket_seconds).where(F.col("rival_date").isNotNull())
    pause = F.round(F.coalesce("rival_pit_duration", F.lit(0.0)) * 1_000_000).cast("long")
    left = both.select(*ENTRY, "rival_number", "first_stop", F.col("rival_date").alias("rival_stop"), "gap",
                       F.timestamp_micros(F.unix_micros("rival_date") + pause).alias("left"))
    own = asof_join(left, places, ENTRY, "left", "date", ["position"], prefix="own_", bucket_seconds=bucket_seconds)
    end = asof_join(own, of_rival(places), rival, "left", "date", ["position"], prefix="rival_", bucket_seconds=bucket_seconds)
    return end.select(*ENTRY, "rival_number", "first_stop", "rival_stop", "gap",
                      (F.col("own_position") < F.col("rival_position")).alias("gained"))
