"""Hand-sized race result worked out from the rules, with text inputs.

All rows below are made up for the test.  Inputs are all-text, as a CSV
export would be: integers written as '21.0', dates with '+08:00' offsets and
an unreadable date.
"""

import pandas as pd
import pytest

from conftest import assert_same_rows
from pitwall.plans import race
from pitwall.plans.storage import race_result_etl
from pitwall.sinks import export_csv

SESSIONS = [
    # session_key, meeting_key, circuit_short_name, session_name
    ("9165", "1219", "Singapore", "Race"),
    ("9161", "1219", "Singapore", "Qualifying"),
    ("9173", "1220", "Lakeside", "Race"),
]
DRIVERS = [
    # session_key, driver_number, broadcast_name, full_name, team_name, headshot_url
    ("9161", "1", "A ASH", "Ari ASH", "Red", "u1"),
    ("9165", "1", "A ASH", "Ari ASH", "Red", "u1"),
    ("9161", "2", "B BIRCH", "Bo BIRCH", "Green", "u2"),
    ("9165", "2", "B BIRCH", "Bo BIRCH", "Blue", "u2"),
    ("9165", "3", "C CEDAR", "Cy CEDAR", "Blue", None),
    ("9165", "5", "E ELM", "Em ELM", "Gold", "u5"),
    ("9165", "6", "F FIR", "Fen FIR", "Red", "u6"),
    ("9165", "40", "D DUNE", "Di DUNE", "Gold", None),
]
STINTS = [
    # session_key, meeting_key, driver_number, stint_number, lap_start, lap_end, compound
    ("9165", "1219", "1", "1", "1", "20", "MEDIUM"),
    ("9165", "1219", "1", "2", "21.0", "62.0", "HARD"),
    ("9165", "1219", "2", "9", "40", "44", "HARD"),
    ("9165", "1219", "2", "10", "45", "62", "SOFT"),
    ("9165", "1219", "3", "1", "1", None, "MEDIUM"),
    ("9165", "1219", "5", "1", "1", "1", "SOFT"),
    ("9165", "1219", "40", "1", "1", "62", "HARD"),
    ("9161", "1219", "1", "3", "1", "3", "SOFT"),
    ("9173", "1220", "1", "4", "30", "53", "HARD"),
    ("9999", "1219", "1", "5", "1", "9", "WET"),
]
POSITIONS = [
    # session_key, meeting_key, driver_number, date, position
    ("9165", "1219", "1", "2023-09-17T12:00:00+00:00", "1"),
    ("9165", "1219", "1", "2023-09-17T12:30:00.250000+00:00", "2"),
    ("9165", "1219", "1", "2023-09-17T13:00:00+00:00", "1"),
    ("9165", "1219", "2", "2023-09-17T20:10:00+08:00", "3"),
    ("9165", "1219", "2", "2023-09-17T13:00:00+00:00", "2"),
    ("9165", "1219", "3", "2023-09-17T12:00:00+00:00", None),
    ("9165", "1219", "3", "2023-09-17T13:00:00+00:00", "10"),
    ("9165", "1219", "6", "2023-09-17T13:00:00+00:00", "4"),
    ("9165", "1219", "40", "2023-09-17T13:00:00+00:00", "9"),
    ("9165", "1219", "40", "not-a-date", "7"),
    ("9161", "1219", "1", "2023-09-18T13:00:00+00:00", "15"),
]
EXPECTED = pd.DataFrame(
    [
        (1219, 9165, None, "Em ELM", 5, "Gold", 1, 0, "SOFT", None),
        (1219, 9165, 1, "Ari ASH", 1, "Red", 2, 41, "HARD", 3),
        (1219, 9165, 2, "Bo BIRCH", 2, "Green", 10, 17, "SOFT", 2),
        (1219, 9165, 9, "Di DUNE", 40, "Gold", 1, 61, "HARD", 2),
        (1219, 9165, 10, None, 3, None, 1, None, "MEDIUM", 1),
    ],
    columns=list(race.RESULT_COLUMNS),
)


def _frames(spark):
    sessions = spark.createDataFrame(SESSIONS, "session_key string, meeting_key string, "
                                               "circuit_short_name string, session_name string")
    drivers = (spark.createDataFrame(DRIVERS, "session_key string, driver_number string, broadcast_name string, "
                                              "full_name string, team_name string, headshot_url string")
               .selectExpr("*", "'1219' AS meeting_key", "'X' AS first_name", "'Y' AS last_name",
                           "'ZZZ' AS name_acronym", "'NRL' AS country_code", "'FFFFFF' AS team_colour"))
    stints = spark.createDataFrame(STINTS, "session_key string, meeting_key string, driver_number string, "
                                           "stint_number string, lap_start string, lap_end string, compound string")
    positions = spark.createDataFrame(POSITIONS, "session_key string, meeting_key string, "
                                                 "driver_number string, date string, position string")
    return sessions, stints, positions, drivers


def test_race_result_golden(spark):
    out = race.race_result(*_frames(spark), circuit="Singapore", session_name="Race", patch_cars=[40])
    assert_same_rows(out.toPandas(), EXPECTED, ordered=True)


def test_patch_key_absent_changes_nothing(spark):
    out = race.race_result(*_frames(spark), circuit="Singapore", patch_cars=[77]).toPandas()
    row40 = out[out.driver_number == 40].iloc[0]
    assert pd.isna(row40.full_name) and pd.isna(row40.team_name)


def test_counts_by_rule(spark):
    _, _, positions, _ = _frames(spark)
    d = {(r.session_key, r.driver_number): r.distinct_positions
         for r in race.distinct_positions(positions).collect()}
    c = {(r.session_key, r.driver_number): (r.position_changes, r.records)
         for r in race.position_changes(positions).collect()}
    assert d[(9165, 1)] == 2 and c[(9165, 1)] == (2, 3)
    assert d[(9165, 3)] == 1 and c[(9165, 3)] == (0, 1)
    assert c[(9165, 40)] == (0, 1) and (9165, 5) not in c


@pytest.mark.parametrize("kind", ["csv", "parquet"])
def test_race_result_etl_reads_by_kind(spark, scratch, kind):
    inputs = {}
    for name, df in zip(("sessions", "stints", "positions", "drivers"), _frames(spark)):
        path = str(scratch / name)
        if kind == "csv" and name != "drivers":
            export_csv(df, path)
            inputs[name] = ("csv", path)
        else:
            df.write.parquet(path)
            inputs[name] = ("parquet", path)
    target = str(scratch / "published")
    first = race_result_etl(spark, inputs, target, "Singapore", "Race", [40]).toPandas()
    again = race_result_etl(spark, inputs, target, "Singapore", "Race", [40]).toPandas()
    assert_same_rows(first, EXPECTED)
    assert_same_rows(again, EXPECTED)


def test_empty_selection_publishes_empty_result(spark, scratch):
    inputs = {}
    for name, df in zip(("sessions", "stints", "positions", "drivers"), _frames(spark)):
        df.write.parquet(str(scratch / name))
        inputs[name] = ("parquet", str(scratch / name))
    out = race_result_etl(spark, inputs, str(scratch / "none"), "Nowhere", "Race", [40])
    assert out.count() == 0 and out.columns == list(race.RESULT_COLUMNS)


def test_stage_functions(spark):
    sessions, stints, positions, drivers = _frames(spark)
    assert race.stints_with_sessions(stints, sessions).where("circuit_short_name IS NULL").count() == 1
    assert race.race_stints(sessions, stints, circuit="Singapore").count() == 7
    counts = {r.driver_number: r.number_of_positions for r in
              race.position_record_count(positions).where("session_key = 9165").collect()}
    assert counts == {1: 3, 2: 2, 3: 1, 6: 1, 40: 2}
    assert race.stints_with_roster(stints, drivers).count() == stints.count()
