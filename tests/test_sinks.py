"""Writers and readers: CSV round trip, partition replacement, session upserts, kinds.

Text values below are made up for the test.
"""

import datetime as dt

import pytest

from pitwall.plans.storage import (
    export_dataset_csv,
    store_by_session,
    upsert_refetched_sessions,
    write_dataset_partitioned,
)
from pitwall.sinks import export_csv, write, write_partitioned
from pitwall.sources.readers import read

RC_SCHEMA = ("session_key bigint, meeting_key bigint, date string, category string, flag string, "
             "scope string, sector int, driver_number int, lap_number int, message string")
RC_ROWS = [
    (9000, 1200, "2025-05-28T09:00:00+00:00", "Flag", None, "Track", 3, None, 1, 'CAR 1 "FAST", SLOW\nLINE 2'),
    (9000, 1200, "2025-05-28T09:00:00+00:00", "Flag", None, "Track", 3, None, 1, 'CAR 1 "FAST", SLOW\nLINE 2'),
    (9001, 1200, None, "Other", "", "Driver", None, 44, None, "  padded  "),
    (9001, 1200, "", "Other", "BLUE", None, None, 44, None, "ZÉPHYR ØRN"),
]


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=str)


def test_csv_export_round_trip(spark, scratch):
    df = spark.createDataFrame(RC_ROWS, RC_SCHEMA)
    back = export_dataset_csv(spark, df, str(scratch / "rc"))
    assert back.schema == df.schema
    assert _sorted(back.collect()) == _sorted(df.collect())


def test_csv_export_overwrites_and_skips_empty(spark, scratch):
    target = str(scratch / "rc")
    df = spark.createDataFrame(RC_ROWS, RC_SCHEMA)
    export_dataset_csv(spark, df, target)
    export_dataset_csv(spark, df.limit(1), target)
    assert read(spark, "csv", target, df.schema).count() == 1
    assert export_csv(df.where("false"), target) is False
    assert read(spark, "csv", target, df.schema).count() == 1


POS_SCHEMA = "session_key bigint, meeting_key bigint, driver_number int, date string, position int"


def test_partitioned_write_replaces_only_written_sessions(spark, scratch):
    target = str(scratch / "pos")
    old = spark.createDataFrame([(1, 10, 1, "a", 1), (2, 10, 1, "b", 2), (2, 10, 1, "b", 2)], POS_SCHEMA)
    write_dataset_partitioned(spark, old, target)
    new = spark.createDataFrame([(2, 10, 5, "c", None), (2, 10, 5, "c", None), (3, 11, 7, "d", 4)], POS_SCHEMA)
    got = write_dataset_partitioned(spark, new, target)
    assert got.columns == ["session_key", "meeting_key", "driver_number", "date", "position"]
    assert _sorted(got.collect()) == _sorted([(1, 10, 1, "a", 1), (2, 10, 5, "c", None),
                                              (2, 10, 5, "c", None), (3, 11, 7, "d", 4)])


def test_partitioned_write_needs_columns(spark, scratch):
    df = spark.createDataFrame([(1, 10, 1, "a", 1)], POS_SCHEMA)
    with pytest.raises(ValueError):
        write_partitioned(df, str(scratch / "x"), None)
    with pytest.raises(ValueError):
        write_partitioned(df, str(scratch / "x"), [])


def test_unknown_kinds_raise(spark, scratch):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(ValueError):
        write(df, "delta-lake", str(scratch / "y"))
    with pytest.raises(ValueError):
        read(spark, "avro", str(scratch / "y"))


STINTS = ("session_key bigint, meeting_key bigint, driver_number int, stint_number int, compound string, "
          "lap_start int, lap_end int, tyre_age_at_start int")
HEADER = "session_key,meeting_key,driver_number,stint_number,compound,lap_start,lap_end,tyre_age_at_start,extra"


def test_upsert_replaces_whole_sessions_idempotently(spark, scratch):
    table = str(scratch / "stints")
    stored = spark.createDataFrame([(1, 10, 1, 1, "SOFT", 1, 5, 0), (1, 10, 1, 1, "SOFT", 1, 5, 0),
                                    (2, 10, 1, 1, "HARD", 1, 9, 0), (3, 10, 4, 1, "WET", 1, 2, 0)], STINTS)
    store_by_session(stored, table)
    at = dt.datetime(2025, 11, 28)
    payloads = spark.createDataFrame([
        (1, "stints", 2025, 2, at, 200, HEADER + "\n2,10,1,1,MEDIUM,1.0,7.0,2,x\n2,10,1,2,SOFT,8,,oops,y\n"),
        (2, "stints", 2025, 3, at, 200, HEADER + "\n3,10,4,1,WET,1,3,0,z\n"),
        (3, "stints", 2025, 3, at, 200, HEADER + "\n"),
        (4, "stints", 2025, 1, at, 500, "down"),
    ], "request_id bigint, dataset string, year int, session_key bigint, requested_at timestamp, "
       "status int, body string")
    expected = [(1, 10, 1, 1, "SOFT", 1, 5, 0), (1, 10, 1, 1, "SOFT", 1, 5, 0),
                (2, 10, 1, 1, "MEDIUM", 1, 7, 2), (2, 10, 1, 2, "SOFT", 8, None, None),
                (3, 10, 4, 1, "WET", 1, 2, 0)]
    first = upsert_refetched_sessions(spark, table, payloads).collect()
    second = upsert_refetched_sessions(spark, table, payloads).collect()
    assert _sorted(first) == _sorted(expected) == _sorted(second)


def test_catalog_table_round_trip_and_empty_guard(spark):
    from pitwall.sinks import replace_table_if_rows

    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    assert replace_table_if_rows(df, "pitwall_test_tbl")
    assert replace_table_if_rows(df.where("false"), "pitwall_test_tbl") is False
    back = read(spark, "table", "pitwall_test_tbl")
    assert _sorted(back.collect()) == _sorted(df.collect())
    spark.sql("DROP TABLE pitwall_test_tbl")


def test_union_by_name_fills_missing(spark):
    from pitwall.operators import union_by_name

    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([("y", 2, True)], "v string, k int, extra boolean")
    out = union_by_name([a, b, a], columns=["k", "v", "w"])
    assert out.columns == ["k", "v", "w", "extra"]
    assert _sorted(out.collect()) == _sorted([(1, "x", None, None), (2, "y", None, True), (1, "x", None, None)])


def test_empty_export_without_earlier_one_reads_empty(spark, scratch):
    df = spark.createDataFrame(RC_ROWS, RC_SCHEMA).where("false")
    back = export_dataset_csv(spark, df, str(scratch / "never"))
    assert back.count() == 0 and back.schema == df.schema


def test_missing_table_provider_fails_instead_of_falling_back(spark):
    from pitwall.sinks import write_table

    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(Exception):
        write_table(df, "pitwall_needs_delta", provider="delta")
    assert not spark.catalog.tableExists("pitwall_needs_delta")


def test_csv_keeps_null_rows_of_a_single_column(spark, scratch):
    df = spark.createDataFrame([("a",), (None,), ("",)], "only string")
    back = export_dataset_csv(spark, df, str(scratch / "one"))
    assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))
