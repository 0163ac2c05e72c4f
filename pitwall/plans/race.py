"""Race result and the position and stint stages it is built from.

The race result reports, for every selected race session, each car's final
running position, its last tyre stint and how many position records it has,
with the driver's name and team from the season roster.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.operators import asc, desc, top_per_key, with_previous
from pitwall.plans import ENTRY
from pitwall.sources.schemas import RACE_SCHEMAS, conform

RESULT_COLUMNS = (
    "meeting_key", "session_key", "position", "full_name", "driver_number", "team_name",
    "stint_number", "stint_duration", "compound", "number_of_positions",
)
ROSTER_COLUMNS = (
    "broadcast_name", "country_code", "driver_number", "first_name", "full_name",
    "headshot_url", "last_name", "name_acronym", "team_name",
)
DRIVER_COLUMNS = (
    "session_key", "meeting_key", "driver_number", "broadcast_name", "country_code", "first_name",
    "full_name", "headshot_url", "last_name", "name_acronym", "team_colour", "team_name",
)


def typed_positions(positions: DataFrame) -> DataFrame:
    """Position records with `date` read as an instant; repeats kept."""
    t = conform(positions, RACE_SCHEMAS["positions"])
    return t.select("meeting_key", "session_key", "driver_number", "date", "position")


def typed_stints(stints: DataFrame) -> DataFrame:
    return conform(stints, RACE_SCHEMAS["stints"])


def typed_sessions(sessions: DataFrame) -> DataFrame:
    return conform(sessions, RACE_SCHEMAS["sessions"])


def typed_drivers(drivers: DataFrame) -> DataFrame:
    return conform(drivers, RACE_SCHEMAS["drivers"])


# Latest row first: real dates before NULL ones, then the lowest position.
LATEST_POSITION = (desc("date"), asc("position"))


def final_position(positions: DataFrame) -> DataFrame:
    """Each entry's latest running position (NULL dates rank last, ties: lowest position)."""
    p = typed_positions(positions)
    return top_per_key(p, ENTRY, LATEST_POSITION).select(*ENTRY, "date", "position")


# Last stint first: highest number, then the longest-running snapshot.
LAST_STINT = (desc("stint_number"), desc("lap_end"), desc("lap_start"),
              asc("compound"), asc("tyre_age_at_start"))


def stint_duration(lap_start="lap_start", lap_end="lap_end") -> Column:
    """Laps between start and end lap (a one-lap stint gives 0)."""
    return (F.col(lap_end) - F.col(lap_start)).alias("stint_duration")


def last_stint(stints: DataFrame) -> DataFrame:
    """Each entry's highest-numbered stint with its length in laps."""
    s = typed_stints(stints)
    top = top_per_key(s, ENTRY, LAST_STINT)
    return top.select(*ENTRY, "stint_number", "compound", "lap_start", "lap_end",
                      "tyre_age_at_start", stint_duration())


def distinct_positions(positions: DataFrame) -> DataFrame:
    """Number of different non-NULL positions each entry held."""
    p = typed_positions(positions).select(*ENTRY, "position")
    return p.groupBy(*ENTRY).agg(F.count_distinct("position").alias("distinct_positions"))


def position_changes(positions: DataFrame, bucket_seconds: int = 300) -> DataFrame:
    """Times each entry's position changed between neighbouring records in time order."""
    p = (typed_positions(positions).where(F.col("date").isNotNull() & F.col("position").isNotNull()))
    seq = with_previous(p, ENTRY, "date", ["position"], order=["position"],
                        bucket_seconds=bucket_seconds)
    changed = F.col("prev_position").isNotNull() & (F.col("position") != F.col("prev_position"))
    return seq.groupBy(*ENTRY).agg(
        F.count_if(changed).alias("position_changes"),
        F.count(F.lit(1)).alias("records"),
    )


def positions_gained(positions: DataFrame) -> DataFrame:
    """First and last running position of each entry and the places gained between them."""
    p = typed_positions(positions).where(F.col("date").isNotNull() & F.col("position").isNotNull())
    # Aggregates (not windows), so partial aggregation runs before the shuffle.
    g = p.groupBy(*ENTRY).agg(
        F.min(F.struct("date", "position")).alias("first"),
        F.max(F.struct(F.col("date"), (-F.col("position")).alias("neg"))).alias("last"),
        F.min("position").alias("best_position"),
    )
    start = F.col("first.position")
    final = -F.col("last.neg")
    return g.select(*ENTRY, start.alias("start_position"), final.cast("int").alias("final_position"),
                    (start - final).cast("int").alias("gained"), "best_position")


def complete_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows with no NULL in any of `columns` (default: all); empty text is kept."""
    return df.na.drop("any", subset=list(columns or df.columns))


def driver_roster(drivers: DataFrame) -> DataFrame:
    """One complete drivers row per broadcast name (lowest session, then car number)."""
    d = typed_drivers(drivers).select(*DRIVER_COLUMNS)
    full = complete_rows(d)
    order = [asc("session_key"), asc("driver_number")] + [
        asc(c) for c in DRIVER_COLUMNS if c not in ("session_key", "driver_number", "broadcast_name")]
    return top_per_key(full, ["broadcast_name"], order).select(*ROSTER_COLUMNS)


def select_sessions(sessions: DataFrame, circuit: str, session_name: str) -> DataFrame:
    """Distinct session keys whose circuit name contains `circuit` and whose name is `session_name`."""
    s = typed_sessions(sessions)
    return (s.where(F.col("circuit_short_name").contains(circuit) & (F.col("session_name") == session_name))
            .select("session_key").distinct())


def position_record_count(positions: DataFrame) -> DataFrame:
    """Non-NULL position records per entry, repeats included."""
    return typed_positions(positions).groupBy(*ENTRY).agg(F.count("position").alias("number_of_positions"))


def stints_with_sessions(stints: DataFrame, sessions: DataFrame) -> DataFrame:
    """Typed stints with their session's attributes (stints of unlisted sessions keep NULLs)."""
    s = typed_sessions(sessions).drop("circuit_key", "country_code", "country_key", "year", "gmt_offset")
    return typed_stints(stints).join(s.dropDuplicates(["session_key"]), ["session_key", "meeting_key"], "left")


def stints_with_roster(stints: DataFrame, drivers: DataFrame) -> DataFrame:
    """Typed stints with the season roster joined by car number alone.

    A number carried under several broadcast names fans out to one row per name;
    `race_result` first cuts the roster to one row per number.
    """
    return typed_stints(stints).join(driver_roster(drivers), "driver_number", "left")


def race_stints(sessions: DataFrame, stints: DataFrame, circuit: str = "Kestrel Bay",
                session_name: str = "Race") -> DataFrame:
    """Stints of the selected sessions with their duration in laps."""
    chosen = select_sessions(sessions, circuit, session_name)
    return typed_stints(stints).join(chosen, "session_key", "left_semi").withColumn(
        "stint_duration", F.col("lap_end") - F.col("lap_start"))


def race_result(sessions: DataFrame, stints: DataFrame, positions: DataFrame, drivers: DataFrame,
                circuit: str = "Kestrel Bay", session_name: str = "Race",
                patch_cars: Sequence[int] = (40,)) -> DataFrame:
    """Final position, last stint and position-record count per car of each selected session.

    Cars in `patch_cars` take name and team from their drivers row of the lowest
    session instead of the roster (the roster drops incomplete rows).
    """
    chosen = select_sessions(sessions, circuit, session_name)

    stints_t = typed_stints(stints).join(chosen, "session_key", "left_semi")
    last = top_per_key(stints_t, ENTRY, LAST_STINT).select(
        *ENTRY, "stint_number", "compound", stint_duration())

    pos = typed_positions(positions).join(chosen, "session_key", "left_semi")
    # One pass over the positions: the latest row and the count of non-NULL positions.
    latest = pos.groupBy(*ENTRY).agg(
        F.max(F.struct(F.col("date").isNotNull().alias("dated"), F.col("date"),
                       F.col("position").isNotNull().alias("placed"),
                       (-F.col("position")).alias("neg"))).alias("latest"),
        F.count("position").alias("number_of_positions"),
    ).select(*ENTRY, (-F.col("latest.neg")).cast("int").alias("position"), "number_of_positions")

    out = (last.join(latest, list(ENTRY), "left")
           .join(names_by_number(drivers, patch_cars, ["full_name", "team_name"]), "driver_number", "left"))
    return out.select(*RESULT_COLUMNS).orderBy(
        "meeting_key", "session_key", F.col("position").asc_nulls_first(), "driver_number")


def names_by_number(drivers: DataFrame, patch_cars: Sequence[int], columns: Sequence[str]) -> DataFrame:
    """`columns` of the person behind every car number: one row per number.

    They come from the roster (several people: the lowest broadcast name), for `patch_cars` from the
    car's drivers row of the lowest session, NULLs included.
    """
    wanted = typed_drivers(drivers).select(*DRIVER_COLUMNS).where(F.col("driver_number").isin([int(c) for c in patch_cars]))
    order = [asc("session_key")] + [asc(c) for c in DRIVER_COLUMNS if c not in ("session_key", "driver_number")]
    patch = top_per_key(wanted, ["driver_number"], order).select("driver_number", *columns)
    roster = top_per_key(driver_roster(drivers), ["driver_number"], [asc("broadcast_name")]).select("driver_number", *columns)
    return roster.join(patch, "driver_number", "left_anti").unionByName(patch)


def stint_details(stints: DataFrame, sessions: DataFrame, drivers: DataFrame, patch_cars: Sequence[int] = (40,)) -> DataFrame:
    """Every stints row, repeats kept, with its length and the details of its session and driver."""
    session = ["session_name", "session_type", "circuit_short_name", "country_name", "location", "date_start", "date_end"]
    person = ["full_name", "name_acronym", "country_code", "team_name"]
    listed = typed_sessions(sessions).select("meeting_key", "session_key", *session).dropDuplicates(["meeting_key", "session_key"])
    return (typed_stints(stints).join(listed, ["meeting_key", "session_key"], "left")
            .join(names_by_number(drivers, patch_cars, person), "driver_number", "left")
            .select(*ENTRY, "stint_number", "compound", "lap_start", "lap_end", "tyre_age_at_start", stint_duration(),
                    *session, *person))


def season_finishes(sessions: DataFrame, positions: DataFrame, drivers: DataFrame,
                    session_name: str = "Race") -> DataFrame:
    """Races finished with a position, wins, podiums and best finish per driver."""
    races = typed_sessions(sessions).where(F.col("session_name") == session_name).select("session_key").distinct()
    p = (typed_positions(positions).join(races, "session_key", "left_semi")
         .where(F.col("date").isNotNull() & F.col("position").isNotNull()))
    finish = p.groupBy(*ENTRY).agg(
        F.max(F.struct(F.col("date"), (-F.col("position")).alias("neg"))).alias("latest")
    ).select(*ENTRY, (-F.col("latest.neg")).cast("int").alias("finish"))
    who = (typed_drivers(drivers).select("session_key", "driver_number", F.trim("full_name").alias("full_name"))
           .dropDuplicates(["session_key", "driver_number"]))
    return (finish.join(who, ["session_key", "driver_number"], "left")
            .groupBy("full_name", "driver_number").agg(
                F.count(F.lit(1)).alias("races"),
                F.count_if(F.col("finish") == 1).alias("wins"),
                F.count_if(F.col("finish") <= 3).alias("podiums"),
                F.min("finish").alias("best_finish")))


def roster_conflicts(drivers: DataFrame) -> DataFrame:
    """Car numbers shared by several people, and people with several numbers or teams."""
    d = typed_drivers(drivers).select(
        "session_key", "driver_number", F.trim("full_name").alias("person"),
        F.trim("team_name").alias("team"))

    def conflicts(kind: str, subject: Column, value: Column, rows: DataFrame) -> DataFrame:
        g = rows.groupBy(subject.alias("subject")).agg(
            F.array_sort(F.collect_set(value)).alias("values"),
            F.count_distinct("session_key").alias("sessions"))
        return g.where(F.size("values") >= 2).select(F.lit(kind).alias("kind"), "subject", "values", "sessions")

    with_person = d.where(F.col("person").isNotNull())
    number = conflicts("number", F.col("driver_number").cast("string"), F.col("person"),
                       with_person.where(F.col("driver_number").isNotNull()))
    person_number = conflicts("person_number", F.col("person"), F.col("driver_number").cast("string"),
                              with_person.where(F.col("driver_number").isNotNull()))
    person_team = conflicts("person_team", F.col("person"), F.col("team"),
                            with_person.where(F.col("team").isNotNull()))
    return number.unionByName(person_number).unionByName(person_team)
