"""Season tables: championship standings, duels between team-mates, drivers' seats and form."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.plans import ENTRY
from pitwall.plans.race import typed_drivers, typed_positions, typed_sessions

#: Points of the first finishers by session name; all others score none.
POINTS = {"Race": [25, 18, 15, 12, 10, 8, 6, 4, 2, 1], "Sprint": [8, 7, 6, 5, 4, 3, 2, 1]}


def finishes(positions: DataFrame) -> DataFrame:
    """Each entry's latest dated position (ties: lowest); entries without one are left out."""
    p = typed_positions(positions).where(F.col("date").isNotNull() & F.col("position").isNotNull())
    latest = p.groupBy(*ENTRY).agg(F.max(F.struct("date", (-F.col("position")).alias("neg"))).alias("latest"))
    return latest.select(*ENTRY, (-F.col("latest.neg")).alias("finish"))


def people(drivers: DataFrame) -> DataFrame:
    """Driver and team of every car in every session."""
    return typed_drivers(drivers).select(
        "session_key", "driver_number", F.trim("full_name").alias("driver"), F.trim("team_name").alias("team")
    ).dropDuplicates(["session_key", "driver_number"])


def championship_standings(sessions: DataFrame, positions: DataFrame, drivers: DataFrame) -> DataFrame:
    """Points, running total and rank of every driver and team after each meeting with finishes.

    A name appears from its first finish on, also after meetings that it misses.
    """
    listed = typed_sessions(sessions)
    scoring = listed.where(F.col("session_name").isin(*POINTS)).select("session_key", "session_name").distinct()
    place = F.col("finish") - 1
    points = F.coalesce(*[F.when(F.col("session_name") == name, F.get(F.array(*map(F.lit, scale)), place))
                          for name, scale in POINTS.items()], F.lit(0))
    names = F.explode(F.array(F.struct(F.lit("driver").alias("kind"), F.col("driver").alias("name")),
                              F.struct(F.lit("team").alias("kind"), F.col("team").alias("name"))))
    scored = (finishes(positions).join(scoring, "session_key").join(people(drivers), ["session_key", "driver_number"])
              .select("meeting_key", points.alias("points"), names.alias("who"))
              .groupBy("meeting_key", "who.kind", "who.name").agg(F.sum("points").alias("points")))

    # One row for each meeting, so the windows over all of them stay small.
    starts = listed.groupBy("meeting_key").agg(F.min("date_start").alias("start"))
    rounds = scored.select("meeting_key").distinct().join(starts, "meeting_key", "left").select(
        "meeting_key", F.row_number().over(Window.orderBy(F.col("start").asc_nulls_last(), "meeting_key")).alias("round"),
        F.count(F.lit(1)).over(Window.partitionBy()).cast("int").alias("rounds"))
    by_round = scored.join(rounds, "meeting_key").select("kind", "name", "round", "points", "rounds")
    every = by_round.groupBy("kind", "name").agg(F.min("round").alias("first"), F.max("rounds").alias("last")).select(
        "kind", "name", F.explode(F.sequence("first", "last")).alias("round"))
    so_far = Window.partitionBy("kind", "name").orderBy("round")
    totals = (every.join(by_round.drop("rounds"), ["kind", "name", "round"], "left")
              .withColumn("points", F.coalesce("points", F.lit(0)).cast("long"))
              .withColumn("total", F.sum("points").over(so_far)))
    rank = F.rank().over(Window.partitionBy("round", "kind").orderBy(F.desc("total")))
    return totals.withColumn("rank", rank).join(rounds, "round").select(
        "meeting_key", "kind", "name", "points", "total", "rank")


def teammate_duels(sessions: DataFrame, drivers: DataFrame, laps: DataFrame, positions: DataFrame) -> DataFrame:
    """Season score between team-mates: best laps in qualifying, finishes in races.

    The lower value wins a duel; equal values are a duel that nobody wins.
    """
    kinds = typed_sessions(sessions).where(F.col("session_type").isin("Qualifying", "Race")).select(
        "session_key", F.col("session_type").alias("kind")).distinct()
    best = laps.groupBy(*ENTRY).agg(F.min("lap_duration").alias("value")).where(F.col("value").isNotNull())
    values = best.select(*ENTRY, F.lit("Qualifying").alias("kind"), "value").unionByName(
        finishes(positions).select(*ENTRY, F.lit("Race").alias("kind"), F.col("finish").cast("double").alias("value")))
    cars = values.join(kinds, ["session_key", "kind"]).join(people(drivers), ["session_key", "driver_number"]).select(
        "meeting_key", "session_key", "kind", "team", "driver", "value")
    # A team enters a handful of cars, so its pairs in one session are few.
    same = ["meeting_key", "session_key", "kind", "team"]
    a = cars.withColumnsRenamed({"driver": "driver_a", "value": "a"})
    b = cars.withColumnsRenamed({"driver": "driver_b", "value": "b"})
    duels = a.join(b, same).where(F.col("driver_a") < F.col("driver_b"))
    qualifying, race = F.col("kind") == "Qualifying", F.col("kind") == "Race"
    a_won, b_won = F.col("a") < F.col("b"), F.col("b") < F.col("a")
    return duels.groupBy(F.col("team").alias("team_name"), "driver_a", "driver_b").agg(
        F.count_if(qualifying).alias("qualifying_duels"), F.count_if(qualifying & a_won).alias("qualifying_a"),
        F.count_if(qualifying & b_won).alias("qualifying_b"),
        F.avg(F.when(qualifying, F.col("a") - F.col("b"))).alias("mean_gap"),
        F.count_if(race).alias("race_duels"), F.count_if(race & a_won).alias("race_a"),
        F.count_if(race & b_won).alias("race_b"))


def driver_history(drivers: DataFrame, sessions: DataFrame) -> DataFrame:
    """The car number and team each driver had, from when until when.

    A period is an unbroken run of a driver's sessions with one number and team; missed sessions
    do not end it, and a return to an earlier number or team begins a new one.
    """
    dated = typed_sessions(sessions).groupBy("session_key").agg(F.min("date_start").alias("date")).where(F.col("date").isNotNull())
    entries = people(drivers).join(dated, "session_key")
    # A driver's entries of a season: a row for each session.
    order = Window.partitionBy("driver").orderBy("date", "session_key", "driver_number")
    seat = F.struct("driver_number", "team")
    moved = (~seat.eqNullSafe(F.lag(seat).over(order))).cast("int")
    periods = entries.withColumn("moved", moved).withColumn("period", F.sum("moved").over(order)).groupBy(
        "driver", "period", "driver_number", "team").agg(
        F.min(F.struct("date", "session_key")).alias("first"), F.count_distinct("session_key").alias("sessions"))
    until = F.lead("first.date").over(Window.partitionBy("driver").orderBy("period"))
    return periods.select(F.col("driver").alias("full_name"), "driver_number", F.col("team").alias("team_name"),
                          F.col("first.session_key").alias("first_session"), F.col("first.date").alias("valid_from"),
                          until.alias("valid_to"), "sessions")


def form_guide(sessions: DataFrame, drivers: DataFrame, positions: DataFrame, laps: DataFrame, recent: int = 5) -> DataFrame:
    """Every race entry with the driver's qualifying rank and earlier finishes, beside the finish that followed.

    Only races that began before count, so later ones never change a row.
    """
    listed = typed_sessions(sessions).dropDuplicates(["session_key"])
    races = listed.where(F.col("session_name") == "Race").select(
        "session_key", "circuit_key", F.unix_micros("date_start").alias("began"))
    qualifying = listed.where(F.col("session_name") == "Qualifying").select("session_key")
    best = laps.join(qualifying, "session_key", "left_semi").groupBy("meeting_key", "driver_number").agg(
        F.min("lap_duration").alias("best")).where(F.col("best").isNotNull())
    grid = best.select("meeting_key", "driver_number", F.rank().over(
        Window.partitionBy("meeting_key").orderBy("best")).alias("qualifying_rank"))
    entries = (typed_drivers(drivers).select(*ENTRY, F.trim("full_name").alias("full_name")).dropDuplicates(["session_key", "driver_number"])
               .join(races, "session_key").join(finishes(positions), list(ENTRY), "left")
               .join(grid, ["meeting_key", "driver_number"], "left"))

    # A driver's races of a season. A race without a date is neither earlier nor later than another.
    counted = F.col("began").isNotNull() & F.col("finish").isNotNull()
    in_order = Window.partitionBy("full_name", counted).orderBy("began", "session_key", "driver_number")
    form = F.when(counted, F.struct("began", "session_key", "driver_number", F.avg("finish").over(
        in_order.rowsBetween(1 - recent, Window.currentRow)).alias("mean")))
    earlier = Window.partitionBy("full_name").orderBy("began").rangeBetween(Window.unboundedPreceding, -1)
    there = Window.partitionBy("full_name", "circuit_key").orderBy("began").rangeBetween(Window.unboundedPreceding, -1)
    return entries.withColumn("form", form).withColumn("counted", F.when(counted, F.col("finish"))).select(
        *ENTRY, "full_name", "qualifying_rank", F.count("counted").over(earlier).alias("earlier_races"),
        F.max("form").over(earlier)["mean"].alias("recent_mean"), F.min("counted").over(there).alias("circuit_best"), "finish")
