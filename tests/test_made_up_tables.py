"""Every SQL-defined query on small made-up tables full of edge cases.

All rows are made up for the test: numbers carried by two people, a person
with two numbers and two teams, tied timestamps, NULL and unreadable dates,
safety-car periods, track-limit messages, garage samples and close cars.
"""

import datetime as dt
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import PLANS_DIR, assert_same_rows, duck, plan_sql
from pitwall import jobs

S = pa.string()
I64 = pa.int64()
I32 = pa.int32()
F64 = pa.float64()

T0 = "2025-05-30T11:00:00+00:00"


def ts(sec: int, zone: str = "+00:00") -> str:
    h, rem = divmod(sec, 3600)
    m, s = divmod(rem, 60)
    if zone == "+08:00":
        h += 8
    return f"2025-05-30T{11 + h:02d}:{m:02d}:{s:02d}.000000{zone}"


TABLES = {
    "sessions": (
        [("session_key", I64), ("meeting_key", I64), ("year", I32), ("session_name", S), ("session_type", S),
         ("circuit_key", I32), ("circuit_short_name", S), ("country_code", S), ("country_key", I32),
         ("country_name", S), ("location", S), ("date_start", S), ("date_end", S), ("gmt_offset", S)],
        [(1, 10, 2025, "Race", "Race", 7, "Kestrel Bay", "SGP", 1, "Kestrel Bay", "Marina", T0, None, "08:00:00"),
         (1, 10, 2025, "Race", "Race", 7, "Kestrel Bay", "SGP", 1, "Kestrel Bay", "Marina", T0, None, "08:00:00"),
         (2, 10, 2025, "Qualifying", "Qualifying", 7, "Kestrel Bay", "SGP", 1, "Kestrel Bay", "Marina", T0, T0,
          "08:00:00"),
         (3, 20, 2025, "Race", "Race", 9, "Lakeside", "LKS", 2, "Lakeland", "Lake", T0, T0, "-03:00:00")],
    ),
    "drivers": (
        [("session_key", I64), ("meeting_key", I64), ("driver_number", I32), ("broadcast_name", S), ("full_name", S),
         ("first_name", S), ("last_name", S), ("name_acronym", S), ("country_code", S), ("team_name", S),
         ("team_colour", S), ("headshot_url", S)],
        [(1, 10, 1, "A ASH", "Ari ASH", "Ari", "Ash", "ASH", "NRL", "Red", "FF0000", "u1"),
         (1, 10, 1, "A ASH", "Ari ASH", "Ari", "Ash", "ASH", "NRL", "Red", "FF0000", "u1"),
         (3, 20, 1, "B BIRCH", "Bo BIRCH", "Bo", "Birch", "BIR", "NRL", "Blue ", "0000FF", "u2"),
         (1, 10, 4, "C CEDAR", " Cy CEDAR ", "Cy", "Cedar", "CED", None, "Green", "00FF00", "u4"),
         (2, 10, 5, "C CEDAR", "Cy CEDAR", "Cy", "Cedar", "CED", "NRL", "Gold", "00FF00", "u4"),
         (1, 10, 40, "D DUNE", "Di DUNE", None, None, "DUN", None, "Gold", "FFD700", None),
         (2, 10, 40, "D DUNE", "Di DUNE", "Di", "Dune", "DUN", "NRL", "Gold", "FFD700", "u40"),
         (3, 20, 9, "E ELM", None, "Em", "Elm", "ELM", "NRL", None, "000000", "u9")],
    ),
    "stints": (
        [("session_key", I64), ("meeting_key", I64), ("driver_number", I32), ("stint_number", I32), ("compound", S),
         ("lap_start", I32), ("lap_end", I32), ("tyre_age_at_start", I32)],
        [(1, 10, 1, 1, "SOFT", 1, 3, 0), (1, 10, 1, 2, "HARD", 4, None, 3), (1, 10, 1, 2, "HARD", 4, 5, 3),
         (1, 10, 1, 2, "HARD", 4, 6, 3), (1, 10, 4, 1, None, 1, 6, None), (1, 10, 4, 1, None, 1, 6, None),
         (1, 10, 40, 10, "MEDIUM", 2, 2, 1), (1, 10, 40, 9, "SOFT", 1, 1, 0), (3, 20, 1, 1, "WET", 1, None, 2),
         (99, 10, 1, 1, "SOFT", 1, 2, 0)],
    ),
    "positions": (
        [("session_key", I64), ("meeting_key", I64), ("driver_number", I32), ("date", S), ("position", I32)],
        [(1, 10, 1, ts(0), 2), (1, 10, 1, ts(60), 1), (1, 10, 1, ts(60), 3), (1, 10, 1, ts(120, "+08:00"), 2),
         (1, 10, 1, ts(120), 2), (1, 10, 4, ts(30), None), (1, 10, 4, ts(90), 4), (1, 10, 4, "not-a-date", 1),
         (1, 10, 40, None, 5), (1, 10, 40, "", None), (1, 10, 40, ts(5), 6), (3, 20, 1, ts(10), 1),
         (3, 20, 9, "2025-02-30T10:00:00+00:00", 2), (2, 10, 5, ts(50), 3)],
    ),
    "laps": (
        [("session_key", I64), ("meeting_key", I64), ("driver_number", I32), ("lap_number", I32), ("date_start", S),
         ("lap_duration", F64), ("duration_sector_1", F64), ("duration_sector_2", F64), ("duration_sector_3", F64),
         ("i1_speed", F64), ("i2_speed", F64), ("st_speed", F64), ("is_pit_out_lap", pa.bool_()),
         ("segments_sector_1", S), ("segments_sector_2", S), ("segments_sector_3", S)],
        [(1, 10, 1, 1, ts(0), None, None, 30.0, 31.0, 200.0, None, 300.0, False, "[1]", None, None),
         (1, 10, 1, 2, ts(61), 90.5, 29.0, 30.5, 31.0, 210.0, 220.0, 310.0, True, "[2]", None, None),
         (1, 10, 1, 2, ts(61), 90.5, 29.0, 30.5, 31.0, 210.0, 220.0, 310.0, True, "[2]", None, None),
         (1, 10, 1, 3, ts(152), 88.0, 28.5, 29.5, 30.0, None, 215.0, None, False, None, None, None),
         (1, 10, 1, 4, None, 87.5, 28.0, 29.0, 30.5, 205.0, 210.0, 305.0, False, None, None, None),
         (1, 10, 1, 5, ts(240), 89.0, 28.2, 29.9, 30.9, 205.0, 210.0, 315.0, False, None, None, None),
         (1, 10, 4, 1, ts(0), 88.0, 29.0, 29.0, 30.0, 199.0, 201.0, 315.0, False, None, None, None),
         (1, 10, 4, 2, ts(88), 88.0, 29.5, 28.5, 30.0, 199.0, 201.0, 300.0, False, None, None, None),
         (1, 10, 40, 1, ts(2), 95.0, None, None, None, None, None, None, False, None, None, None),
         (3, 20, 1, 1, ts(5), 100.0, 33.0, 33.0, 34.0, 180.0, 190.0, 280.0, False, None, None, None)],
    ),
    "pit": (
        [("session_key", I64), ("meeting_key", I64), ("driver_number", I32), ("lap_number", I32), ("date", S),
         ("pit_duration", F64)],
        [(1, 10, 1, 2, ts(60), 22.5), (1, 10, 1, 2, ts(60), 22.5), (1, 10, 1, 4, ts(200), None),
         (1, 10, 4, 1, "bad", 30.0), (1, 10, 40, 1, ts(3), 25.0)],
    ),
    "race_control": (
        [("session_key", I64), ("meeting_key", I64), ("date", S), ("category", S), ("flag", S), ("scope", S),
         ("sector", I32), ("driver_number", I32), ("lap_number", I32), ("message", S)],
        [(1, 10, ts(10), "SafetyCar", None, "Track", None, None, 1, "SAFETY CAR DEPLOYED"),
         (1, 10, ts(10), "SafetyCar", None, "Track", None, None, 1, "SAFETY CAR DEPLOYED"),
         (1, 10, ts(70), "SafetyCar", None, "Track", None, None, 2, "Safety Car In This Lap"),
         (1, 10, ts(80), "SafetyCar", None, "Track", None, None, 3, "VIRTUAL SAFETY CAR DEPLOYED"),
         (1, 10, ts(95), "SafetyCar", None, "Track", None, None, 3, "VIRTUAL SAFETY CAR ENDING"),
         (1, 10, ts(99), "SafetyCar", None, "Track", None, None, 4, "SAFETY CAR DEPLOYED"),
         (1, 10, ts(30), "Other", None, "Driver", None, None, 2,
          "CAR 4 (CED) TIME 1:28.759 DELETED - TRACK LIMITS AT TURN 7 LAP 2 14:01:02"),
         (1, 10, ts(31), "Other", None, "Driver", None, 4, 3,
          "car 4 (ced) time 1:29.000 deleted - track limits at turn 12 lap 3"),
         (1, 10, ts(32), "Other", None, "Driver", None, None, 3, "CAR 1 LAP DELETED - TRACK LIMITS"),
         (1, 10, ts(33), "Flag", "YELLOW", "Sector", 3, None, 3, "YELLOW IN TRACK SECTOR 3"),
         (1, 10, ts(40), "Flag", "GREEN", "Track", None, None, 3, 'GREEN LIGHT, "GO"\nNOW'),
         (3, 20, "bad-date", "Flag", "RED", "Track", None, None, None, "RED FLAG")],
    ),
    "weather": (
        [("session_key", I64), ("meeting_key", I64), ("date", S), ("air_temperature", F64), ("humidity", F64),
         ("pressure", F64), ("rainfall", F64), ("track_temperature", F64), ("wind_direction", F64),
         ("wind_speed", F64)],
        [(1, 10, ts(0), 30.0, 70.0, 1010.0, 0.0, 45.0, 90.0, 2.0),
         (1, 10, ts(60), 29.5, 70.0, 1010.0, 1.0, None, 90.0, 3.5),
         (1, 10, ts(60, "+08:00"), 29.0, 71.0, 1010.0, None, 44.0, 91.0, 1.0),
         (1, 10, "oops", None, None, None, None, None, None, None)],
    ),
    "intervals": (
        [("session_key", I64), ("meeting_key", I64), ("driver_number", I32), ("date", S), ("gap_to_leader", S),
         ("interval", S)],
        [(1, 10, 1, ts(0), None, None), (1, 10, 4, ts(0), "+0.8", "0.8"), (1, 10, 4, ts(75), "+1 LAP", "+1 LAP"),
         (1, 10, 4, ts(75), " 12.5 ", "+0.950"), (1, 10, 4, ts(75), "+2 LAPS", "1.0"),
         (1, 10, 4, ts(75), "+2 LAPS", "1.0"), (1, 10, 40, ts(150), "3.25", "x"),
         (1, 10, 40, ts(190), None, "1.5")],
    ),
    "locations": (
        [("session_key", I64), ("meeting_key", I64), ("driver_number", I32), ("date", S), ("x", F64), ("y", F64),
         ("z", F64)],
        [(1, 10, 1, ts(0), 0.0, 0.0, 0.0), (1, 10, 1, ts(1), 100.0, 100.0, 5.0), (1, 10, 1, ts(1), 100.0, 100.0, 5.0),
         (1, 10, 1, ts(2), 103.0, 104.0, 5.0), (1, 10, 1, ts(2), 99.0, 100.0, 5.0), (1, 10, 1, ts(5), 130.0, 100.0, 6.0),
         (1, 10, 4, ts(1), 119.0, 100.0, 5.0), (1, 10, 4, ts(1), 121.0, 100.0, 5.0), (1, 10, 4, ts(2), 100.0, 119.0, 5.0),
         (1, 10, 40, ts(2), 80.0, 81.0, 5.0), (1, 10, 40, "bad", 1.0, 1.0, 1.0), (1, 10, 40, ts(9), -150.0, -1.0, 2.0),
         (99, 10, 1, ts(3), 5.0, 5.0, 5.0)],
    ),
    "api_payloads": (
        [("request_id", I64), ("dataset", S), ("year", I32), ("session_key", I64),
         ("requested_at", pa.timestamp("us", tz="UTC")), ("status", I32), ("body", S)],
        [(1, "sessions", 2025, None, dt.datetime(2025, 11, 28, 0, 0, 1), 200, "session_key,meeting_key\n1,10\n3,20\n"),
         (2, "stints", 2025, 1, dt.datetime(2025, 11, 28, 0, 0, 2), None, None),
         (3, "stints", 2025, 1, dt.datetime(2025, 11, 28, 0, 0, 3), 200, ""),
         (4, "stints", 2025, 3, dt.datetime(2025, 11, 28, 0, 0, 4), 200, " \n\t"),
         (5, "pit", 2025, 3, dt.datetime(2025, 11, 28, 0, 0, 5), 502, "<html>Bad Gateway</html>"),
         (6, "pit", 2025, 1, dt.datetime(2025, 11, 28, 0, 0, 6), 200,
          '"session_key",meeting_key,"a,b"\r\n1,10,x\r\n')],
    ),
}


@pytest.fixture(scope="module")
def made_up_root(tmp_path_factory) -> Path:
    root = tmp_path_factory.mktemp("made_up")
    for name, (fields, rows) in TABLES.items():
        schema = pa.schema(fields)
        cols = list(zip(*rows))
        table = pa.table({f.name: pa.array(list(c), type=f.type) for f, c in zip(schema, cols)}, schema=schema)
        pq.write_table(table, root / f"{name}.parquet")
    return root


SQL_QUERIES = sorted(p.stem for p in PLANS_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", SQL_QUERIES)
def test_matches_sql_on_made_up_rows(spark, made_up_root, name):
    actual = getattr(jobs, name)(spark, str(made_up_root)).toPandas()
    expected = duck(made_up_root, plan_sql(name))
    assert_same_rows(actual, expected)


def test_made_up_rows_reach_every_branch(spark, made_up_root):
    root = str(made_up_root)
    kinds = {r.kind for r in jobs.roster_conflicts(spark, root).collect()}
    assert kinds == {"number", "person_number", "person_team"}
    periods = {(r.kind, r.ended is None) for r in jobs.neutralised_periods(spark, root).collect()}
    assert periods == {("SC", False), ("VSC", False), ("SC", True)}
    turns = {r.car_number: r.turns for r in jobs.track_limit_deletions(spark, root).collect()}
    assert turns == {4: [7, 12], 1: []}
    assert jobs.close_encounters(spark, root).count() > 0
    assert jobs.race_result(spark, root).count() == 3


def test_schema_drift_reads_quoted_header(spark, made_up_root):
    rows = {r.dataset: r for r in jobs.payload_schema_drift(spark, str(made_up_root)).collect()}
    pit = rows["pit"]
    assert pit.header_line == '"session_key",meeting_key,"a,b"'
    assert pit.columns == ["session_key", "meeting_key", "a,b"]
    assert "stints" in rows and rows["stints"].header_line == " "
    assert sorted(r.session_key for r in jobs.discover_sessions(spark, str(made_up_root)).collect()) == [1, 3]
