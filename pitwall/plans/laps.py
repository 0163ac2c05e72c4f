"""Lap, sector, speed-trap and tyre-stint analytics.

Laps rows with the same entry key and lap number are copies of one lap and
count once.  A stint is one (entry, stint_number); when several snapshots of a
stint exist, the one that ran longest counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import instant, seconds_between
from pitwall.operators import asc, asof_join, desc, top_per_key
from pitwall.plans import ENTRY, SESSION
from pitwall.sources.schemas import DATASET_SCHEMAS, conform

LAP_KEY = (*ENTRY, "lap_number")
STINT_KEY = (*ENTRY, "stint_number")
# Of several snapshots of one stint: the longest-running, then a stated order.
STINT_SNAPSHOT = (desc("lap_end"), desc("lap_start"), asc("compound"), asc("tyre_age_at_start"))


def distinct_laps(laps: DataFrame) -> DataFrame:
    """One row per (entry, lap_number), typed."""
    return conform(laps, DATASET_SCHEMAS["laps"]).dropDuplicates(list(LAP_KEY))


def distinct_stints(stints: DataFrame) -> DataFrame:
    """One row per (entry, stint_number): the snapshot with the highest lap_end."""
    s = conform(stints, DATASET_SCHEMAS["stints"])
    return top_per_key(s, STINT_KEY, STINT_SNAPSHOT)


def fastest_laps(laps: DataFrame) -> DataFrame:
    """Each entry's fastest timed lap and its rank in the session (equal times share a rank)."""
    timed = distinct_laps(laps).where(F.col("lap_duration").isNotNull())
    best = timed.groupBy(*ENTRY).agg(
        F.min(F.struct("lap_duration", "lap_number")).alias("best"),
        F.count(F.lit(1)).alias("timed_laps"))
    rank = F.rank().over(Window.partitionBy(*SESSION).orderBy(F.col("best.lap_duration")))
    return best.select(*ENTRY, F.col("best.lap_number").alias("lap_number"),
                       F.col("best.lap_duration").alias("lap_duration"), "timed_laps",
                       rank.cast("int").alias("session_rank"))


def best_sectors(laps: DataFrame) -> DataFrame:
    """Best time per sector (from any laps), their sum as the ideal lap, and the best lap."""
    l = conform(laps, DATASET_SCHEMAS["laps"])
    g = l.groupBy(*ENTRY).agg(
        F.min("duration_sector_1").alias("best_sector_1"),
        F.min("duration_sector_2").alias("best_sector_2"),
        F.min("duration_sector_3").alias("best_sector_3"),
        F.min("lap_duration").alias("best_lap"))
    ideal = F.col("best_sector_1") + F.col("best_sector_2") + F.col("best_sector_3")
    return g.select(*ENTRY, "best_sector_1", "best_sector_2", "best_sector_3",
                    ideal.alias("ideal_lap"), "best_lap")


def lap_time_quantiles(laps: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of timed laps per session.

    `percentile_approx` keeps a mergeable sketch per session, so the work is
    partial-aggregated before the shuffle; the rank error is 1 / `accuracy`.
    """
    timed = distinct_laps(laps).where(F.col("lap_duration").isNotNull())
    g = timed.groupBy(*SESSION).agg(
        F.count(F.lit(1)).alias("timed_laps"),
        F.percentile_approx("lap_duration", [0.1, 0.5, 0.9], accuracy).alias("q"))
    return g.select(*SESSION, "timed_laps", F.col("q")[0].alias("p10"),
                    F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


def _car_teams(drivers: DataFrame) -> DataFrame:
    d = conform(drivers, DATASET_SCHEMAS["drivers"])
    return (d.select("session_key", "driver_number", F.trim("team_name").alias("team_name"))
            .where(F.col("team_name").isNotNull())
            .dropDuplicates(["session_key", "driver_number"]))


def team_session_pace(drivers: DataFrame, laps: DataFrame) -> DataFrame:
    """Per session and team: best lap, who set it, cars with timed laps, mean of car bests."""
    l = conform(laps, DATASET_SCHEMAS["laps"]).where(F.col("lap_duration").isNotNull())
    car_best = l.groupBy(*ENTRY).agg(F.min("lap_duration").alias("car_best"))
    with_team = car_best.join(_car_teams(drivers), ["session_key", "driver_number"], "inner")
    g = with_team.groupBy(*SESSION, "team_name").agg(
        F.min(F.struct("car_best", "driver_number")).alias("best"),
        F.count_distinct("driver_number").alias("cars"),
        F.avg("car_best").alias("mean_best"))
    return g.select(*SESSION, "team_name", F.col("best.car_best").alias("best_lap"),
                    F.col("best.driver_number").alias("best_driver_number"), "cars", "mean_best")


def speed_trap_ranking(laps: DataFrame) -> DataFrame:
    """Top speed-trap and intermediate speeds per entry, ranked within the session."""
    l = conform(laps, DATASET_SCHEMAS["laps"])
    g = (l.groupBy(*ENTRY).agg(F.max("st_speed").alias("top_speed"), F.max("i1_speed").alias("max_i1"),
                               F.max("i2_speed").alias("max_i2"))
         .where(F.col("top_speed").isNotNull()))
    rank = F.rank().over(Window.partitionBy(*SESSION).orderBy(F.col("top_speed").desc()))
    return g.select(*ENTRY, "top_speed", "max_i1", "max_i2", rank.cast("int").alias("speed_rank"))


def laps_in_stints(stints: DataFrame, laps: DataFrame) -> DataFrame:
    """Pairs of a stint and each lap in its lap range (an open stint runs to the entry's last lap).

    Each stint is expanded to its lap numbers, capped at the entry's highest
    recorded lap, and equi-joined to the laps: the output is exactly the
    matching pairs, with no per-entry cross product.
    """
    last_lap = laps.groupBy(*ENTRY).agg(F.max("lap_number").alias("__last_lap"))
    end = F.least(F.coalesce(F.col("lap_end"), F.col("__last_lap")), F.col("__last_lap"))
    expanded = (stints.join(last_lap, list(ENTRY), "inner")
                .where(F.col("lap_start") <= end)
                .withColumn("lap_number", F.explode(F.sequence(F.col("lap_start"), end)))
                .drop("__last_lap"))
    lap_cols = [c for c in laps.columns if c not in (*LAP_KEY,)]
    return expanded.join(laps.select(*LAP_KEY, *lap_cols), list(LAP_KEY), "inner")


def stint_lap_pace(stints: DataFrame, laps: DataFrame) -> DataFrame:
    """Laps found, pace laps, mean and best lap of every stint, matching laps by lap range."""
    s = distinct_stints(stints).select(*STINT_KEY, "compound", "lap_start", "lap_end")
    l = distinct_laps(laps).select(*LAP_KEY, "lap_duration", "is_pit_out_lap")
    pairs = laps_in_stints(s.select(*STINT_KEY, "lap_start", "lap_end"), l)
    pace = F.col("lap_duration").isNotNull() & ~F.coalesce(F.col("is_pit_out_lap"), F.lit(False))
    g = pairs.groupBy(*STINT_KEY).agg(
        F.count(F.lit(1)).alias("laps_found"),
        F.count_if(pace).alias("pace_laps"),
        F.avg(F.when(pace, F.col("lap_duration"))).alias("mean_lap"),
        F.min(F.when(pace, F.col("lap_duration"))).alias("best_lap"))
    out = s.join(g, list(STINT_KEY), "left")
    return out.select(*STINT_KEY, "compound", "lap_start", "lap_end",
                      F.coalesce("laps_found", F.lit(0)).alias("laps_found"),
                      F.coalesce("pace_laps", F.lit(0)).alias("pace_laps"), "mean_lap", "best_lap")


def compound_usage(stints: DataFrame) -> DataFrame:
    """Stints, cars, laps covered and open stints per session and compound."""
    s = distinct_stints(stints)
    covered = F.when(F.col("lap_end").isNotNull() & F.col("lap_start").isNotNull(),
                     F.col("lap_end") - F.col("lap_start") + 1)
    g = s.groupBy(*SESSION, "compound").agg(
        F.count(F.lit(1)).alias("stints"),
        F.count_distinct("driver_number").alias("cars"),
        F.coalesce(F.sum(covered), F.lit(0)).cast("long").alias("laps"),
        F.count_if(F.col("lap_end").isNull()).alias("open_stints"))
    return g.select(*SESSION, "compound", "stints", "cars", "laps", "open_stints")


def tyre_age_points(stints: DataFrame, laps: DataFrame) -> DataFrame:
    """Timed laps on tyres of known compound and age; lap 1 and out-laps are left out.

    A lap that falls into several stints is a point in each.
    """
    s = (top_per_key(conform(stints, DATASET_SCHEMAS["stints"]), STINT_KEY, STINT_SNAPSHOT)
         .where(F.col("compound").isNotNull() & F.col("tyre_age_at_start").isNotNull())
         .select(*STINT_KEY, "compound", "lap_start", "lap_end", "tyre_age_at_start"))
    l = (distinct_laps(laps)
         .where(F.col("lap_duration").isNotNull() & (F.col("lap_number") > 1)
                & ~F.coalesce(F.col("is_pit_out_lap"), F.lit(False)))
         .select(*LAP_KEY, "lap_duration"))
    return laps_in_stints(s, l).select(
        *LAP_KEY, "stint_number", "compound",
        (F.col("tyre_age_at_start") + F.col("lap_number") - F.col("lap_start")).alias("tyre_age"), "lap_duration")


def tyre_degradation(stints: DataFrame, laps: DataFrame) -> DataFrame:
    """Least-squares lap time against tyre age per session and compound."""
    pts = tyre_age_points(stints, laps).select(
        *SESSION, "compound", F.col("tyre_age").cast("double").alias("x"), F.col("lap_duration").alias("y"))
    g = pts.groupBy(*SESSION, "compound").agg(
        F.count(F.lit(1)).alias("points"),
        F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
        F.avg("x").alias("mx"), F.avg("y").alias("my"))
    fitted = F.col("sxx") > 0
    slope = F.when(fitted, F.col("sxy") / F.col("sxx"))
    intercept = F.when(fitted, F.col("my") - F.col("sxy") / F.col("sxx") * F.col("mx"))
    r2 = F.when(fitted & (F.col("syy") > 0), F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy")))
    return g.select(*SESSION, "compound", "points", slope.alias("slope"), intercept.alias("intercept"),
                    r2.alias("r2"))


def laps_with_weather(laps: DataFrame, weather: DataFrame, bucket_seconds: int = 900) -> DataFrame:
    """Every lap with the session's latest weather reading at or before the lap's start."""
    l = distinct_laps(laps).select(*LAP_KEY, "date_start", "lap_duration")
    w = conform(weather, DATASET_SCHEMAS["weather"]).select(
        *SESSION, "date", "air_temperature", "track_temperature", "rainfall", "wind_speed")
    j = asof_join(l, w, SESSION, "date_start", "date",
                  ["air_temperature", "track_temperature", "rainfall", "wind_speed"],
                  ties=[asc("air_temperature")], prefix="w_", bucket_seconds=bucket_seconds)
    return j.select(*LAP_KEY, "lap_duration", F.col("w_date").alias("weather_date"),
                    F.col("w_air_temperature").alias("air_temperature"),
                    F.col("w_track_temperature").alias("track_temperature"),
                    F.col("w_rainfall").alias("rainfall"), F.col("w_wind_speed").alias("wind_speed"))


def position_at_lap(laps: DataFrame, positions: DataFrame, bucket_seconds: int = 900) -> DataFrame:
    """Lap chart: each lap with the car's running position at the lap's start."""
    l = distinct_laps(laps).select(*LAP_KEY, "date_start")
    p = (positions.select(*ENTRY, instant("date").alias("date"), F.col("position").cast("int"))
         .where(F.col("position").isNotNull()))
    j = asof_join(l, p, ENTRY, "date_start", "date", ["position"], ties=[asc("position")],
                  prefix="p_", bucket_seconds=bucket_seconds)
    return j.select(*LAP_KEY, F.col("p_position").alias("position"),
                    F.col("p_date").alias("position_date"))


def entry_summary(laps: DataFrame, stints: DataFrame, pit: DataFrame, positions: DataFrame) -> DataFrame:
    """Laps run, fastest lap, stints, pit visits and final position per entry, in one shuffle.

    The four inputs are narrowed, unioned and aggregated together by entry key
    instead of being aggregated separately and joined.
    """
    def part(df: DataFrame, **cols) -> DataFrame:
        names = ["lap_number", "lap_duration", "stint_number", "pit_row", "pos"]
        typed = {"lap_number": "int", "lap_duration": "double", "stint_number": "int", "pit_row": "int"}
        pos_type = "struct<dated:boolean,date:timestamp,placed:boolean,neg:int>"
        return df.select(*ENTRY, *[cols.get(n, F.lit(None).cast(typed.get(n, pos_type))).alias(n)
                                   for n in names])

    l = conform(laps, DATASET_SCHEMAS["laps"])
    s = conform(stints, DATASET_SCHEMAS["stints"])
    p = pit.distinct()
    pos = typed_dated_positions(positions)
    # Rows without a readable date still make the entry appear, but never set its position.
    pos_key = F.when(F.col("date").isNotNull(), F.struct(
        F.lit(True).alias("dated"), F.col("date"),
        F.col("position").isNotNull().alias("placed"), (-F.col("position")).alias("neg")))
    allrows = (part(l, lap_number=F.col("lap_number"), lap_duration=F.col("lap_duration"))
               .unionByName(part(s, stint_number=F.col("stint_number")))
               .unionByName(part(p, pit_row=F.lit(1)))
               .unionByName(part(pos, pos=pos_key)))
    g = allrows.groupBy(*ENTRY).agg(
        F.max("lap_number").alias("laps_run"),
        F.min("lap_duration").alias("fastest_lap"),
        F.count_distinct("stint_number").alias("stints"),
        F.count("pit_row").alias("pit_stops"),
        F.max("pos").alias("latest"))
    return g.select(*ENTRY, "laps_run", "fastest_lap", "stints", "pit_stops",
                    (-F.col("latest.neg")).cast("int").alias("final_position"))


def typed_dated_positions(positions: DataFrame) -> DataFrame:
    return positions.select(*ENTRY, instant("date").alias("date"), F.col("position").cast("int"))


def stint_strategy(stints: DataFrame) -> DataFrame:
    """Tyre strategy per entry: compounds in stint order, stints, stops and distinct compounds.

    Stints are de-duplicated per (entry, stint_number) first, so the list holds
    at most one element per stint of the car (a handful per session).
    """
    s = distinct_stints(stints)
    g = s.groupBy(*ENTRY).agg(
        F.array_sort(F.collect_list(F.struct("stint_number", "compound"))).alias("seq"),
        F.count(F.lit(1)).alias("stints"),
        F.count_distinct("compound").alias("distinct_compounds"))
    return g.select(*ENTRY, F.transform("seq", lambda x: x["compound"]).alias("compounds"),
                    "stints", (F.col("stints") - 1).alias("pit_stops"), "distinct_compounds")


def lap_gaps(laps: DataFrame, intervals: DataFrame, bucket_seconds: int = 900) -> DataFrame:
    """Each lap with the car's latest gap reading (to the leader and to the car ahead) at its start."""
    from pitwall.functions import gap_seconds

    l = distinct_laps(laps).select(*LAP_KEY, "date_start")
    i = intervals.select(*ENTRY, instant("date").alias("date"), "gap_to_leader", "interval")
    j = asof_join(l, i, ENTRY, "date_start", "date", ["gap_to_leader", "interval"],
                  ties=[asc("gap_to_leader"), asc("interval")], prefix="g_", bucket_seconds=bucket_seconds)
    return j.select(*LAP_KEY, F.col("g_date").alias("reading_date"),
                    F.col("g_gap_to_leader").alias("gap_text"), gap_seconds("g_gap_to_leader").alias("gap_seconds"),
                    F.col("g_interval").alias("interval_text"), gap_seconds("g_interval").alias("interval_seconds"))


def lap_finish(duration="lap_duration") -> Column:
    """When a lap that began at `date_start` was over, to the nearest microsecond."""
    seconds = F.col(duration) if isinstance(duration, str) else duration
    return F.timestamp_micros(F.unix_micros("date_start") + F.round(seconds * 1_000_000).cast("long"))


def race_classification(sessions: DataFrame, laps: DataFrame, session_name: str = "Race") -> DataFrame:
    """Laps completed, finishing time, gap to the winner and rank of every car, from its lap records.

    A lap without any times ends where the car's next lap begins. Cars with less than 90% of the
    winner's laps (rounded down) are ranked but not classified.
    """
    races = conform(sessions, DATASET_SCHEMAS["sessions"]).where(F.col("session_name") == session_name).select("session_key").distinct()
    sectors = F.col("duration_sector_1") + F.col("duration_sector_2") + F.col("duration_sector_3")
    following = F.lead("date_start").over(Window.partitionBy(*ENTRY).orderBy("lap_number"))
    ended = distinct_laps(laps).join(races, "session_key", "left_semi").select(
        *LAP_KEY, F.coalesce(lap_finish(F.coalesce("lap_duration", sectors)), following).alias("ended"))
    last = ended.where(F.col("ended").isNotNull()).groupBy(*ENTRY).agg(F.max(F.struct("lap_number", "ended")).alias("last"))

    # One row for each car of a session.
    order = Window.partitionBy(*SESSION).orderBy(F.desc("laps"), "finished")
    ranked = last.select(*ENTRY, F.col("last.lap_number").alias("laps"), F.col("last.ended").alias("finished")).select(
        "*", F.rank().over(order).alias("rank"), F.first("laps").over(order).alias("most"), F.first("finished").over(order).alias("won"))
    behind = F.col("most") - F.col("laps")
    return ranked.select(*ENTRY, "rank", "laps", "finished", behind.alias("laps_behind"),
                         F.when(behind == 0, seconds_between("finished", "won")).alias("gap"),
                         (F.col("laps") >= F.floor(F.col("most") * 9 / 10)).alias("classified"))
