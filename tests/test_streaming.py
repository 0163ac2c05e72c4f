"""Streaming jobs fed in several batches, with late rows, re-sent rows and restarts.

Rows are made up for the test.  After every batch the job is stopped and
restarted from its checkpoint; the final table must equal the batch answer.
"""

import pytest
from conftest import assert_same_rows
from pyspark.sql import functions as F

from pitwall import jobs
from pitwall.plans import race
from pitwall.streaming import (
    file_stream,
    leaderboard_query,
    leaderboard_table,
    locations_dedup_query,
    run_to_end,
    track_status_query,
    track_status_table,
)

POS = "session_key bigint, meeting_key bigint, driver_number int, date string, position int"
BATCHES = [
    [(1, 10, 1, "2025-05-30T11:00:00+00:00", 3), (1, 10, 2, "2025-05-30T11:00:00+00:00", 1),
     (1, 10, 3, None, 5)],
    [(1, 10, 1, "2025-05-30T11:05:00+00:00", 2), (1, 10, 1, "2025-05-30T11:05:00+00:00", 1),
     (1, 10, 2, "not-a-date", 9), (1, 10, 3, "2025-05-30T11:01:00+00:00", None)],
    # Late rows: older than what is already seen, and a repeat.
    [(1, 10, 1, "2025-05-30T11:02:00+00:00", 7), (1, 10, 1, "2025-05-30T19:04:00+08:00", 8),
     (1, 10, 2, "2025-05-30T11:00:00+00:00", 1), (2, 11, 1, "2025-05-30T12:00:00.5+00:00", 4)],
]


def _feed(spark, src, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)


def test_leaderboard_survives_restarts(spark, scratch):
    src, out, ck = str(scratch / "src"), str(scratch / "out"), str(scratch / "ck")
    schema = spark.createDataFrame([], POS).schema
    for rows in BATCHES:
        _feed(spark, src, rows, POS)
        run_to_end(leaderboard_query(file_stream(spark, src, schema, files_per_batch=1), out, ck))
    got = sorted(tuple(r) for r in leaderboard_table(spark, out).read().collect())
    every = spark.createDataFrame([r for b in BATCHES for r in b], POS)
    want = sorted(tuple(r) for r in race.final_position(every).collect())
    assert got == want


LOC = ("session_key bigint, meeting_key bigint, driver_number int, date string, x double, y double, z double")


def test_location_dedup_exactly_once(spark, scratch):
    src, out, ck = str(scratch / "src"), str(scratch / "out"), str(scratch / "ck")
    a = (1, 10, 1, "2025-05-30T11:00:00.1+00:00", 1.0, 2.0, 3.0)
    b = (1, 10, 1, "2025-05-30T11:00:00.2+00:00", 1.0, 2.0, 3.0)
    c = (2, 10, 7, "2025-05-30T11:00:00.1+00:00", 0.0, 0.0, 0.0)
    schema = spark.createDataFrame([], LOC).schema
    for rows in ([a, a, b], [b, c], [a, c, c]):
        _feed(spark, src, rows, LOC)
        run_to_end(locations_dedup_query(file_stream(spark, src, schema), out, ck))
    # A replay of the same files with a fresh checkpoint must not add anything either.
    run_to_end(locations_dedup_query(file_stream(spark, src, schema), out, str(scratch / "ck2")))
    got = spark.read.schema(schema).parquet(out).select(*schema.fieldNames()).collect()
    assert sorted(map(tuple, got)) == sorted([a, b, c])


RC = "session_key bigint, meeting_key bigint, date string, category string, flag string, scope string, message string"


def test_track_status_counts_distinct_and_keeps_newest_flag(spark, scratch):
    src, out, ck = str(scratch / "src"), str(scratch / "out"), str(scratch / "ck")
    g = (1, 10, "2025-05-30T11:10:00+00:00", "Flag", "GREEN", "Track", "GREEN LIGHT")
    y = (1, 10, "2025-05-30T11:05:00+00:00", "Flag", "YELLOW", "Track", "YELLOW")
    r = (1, 10, "2025-05-30T11:10:00+00:00", "Flag", "CLEAR", "Track", "TRACK CLEAR")
    s = (1, 10, "2025-05-30T11:20:00+00:00", "Flag", "BLUE", "Driver", "BLUE FLAG CAR 4")
    o = (2, 11, None, "Other", None, None, "NOTE")
    schema = spark.createDataFrame([], RC).schema
    for rows in ([g, o], [y, g, s], [r, o]):
        _feed(spark, src, rows, RC)
        run_to_end(track_status_query(file_stream(spark, src, schema), out, ck))
    got = {row.session_key: (row.messages, row.track_flag, row.flag_date)
           for row in track_status_table(spark, out).read().collect()}
    assert got[1][0] == 4 and got[1][1] == "CLEAR" and got[1][2].minute == 10
    assert got[2] == (1, None, None)


@pytest.mark.parametrize("table, job", [
    ("positions", jobs.live_leaderboard_stream), ("locations", jobs.stream_locations_dedup),
    ("race_control", jobs.track_status_stream), ("intervals", jobs.live_battles),
])
def test_tables_of_one_file_or_many(spark, scratch, data_root, table, job):
    whole = data_root / "sf0.001"
    stored = spark.read.parquet(f"{whole}/{table}.parquet")
    stored.repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    got = job(spark, str(scratch), workdir=f"{scratch}/many")
    assert got.count() > 0
    assert_same_rows(got.toPandas(), job(spark, str(whole), workdir=f"{scratch}/one").toPandas())
