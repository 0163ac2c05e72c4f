"""Response parsing, lenient typing and the season ingest on made-up responses.

Every response body below is made up for the test.
"""

import datetime as dt

import pytest

from pitwall.functions import instant, lenient_double, whole_number
from pitwall.plans.ingest import SeasonIngest, ingest_season, type_records
from pitwall.sources.api import discover_sessions, fetch_failures, parse_records, payload_schema_drift

AT = dt.datetime(2025, 11, 28)
LISTING = "session_key,meeting_key,year\n9000,1200,2025\n9001.0,1200,2025\n9000,1200,2025\n,1200,2025\n"
STINTS_A = "session_key,meeting_key,driver_number,stint_number,compound,lap_start,lap_end,tyre_age_at_start\n" \
           "9000,1200,1,1,SOFT,1,20,0\n9000,1200,40,2.0,HARD,21.0,NA,3.9\n"
# Reordered columns, one missing (tyre_age_at_start), one extra (note).
STINTS_B = "lap_end,compound,session_key,meeting_key,driver_number,stint_number,lap_start,note\n" \
           "5,\"MED,IUM\",9001,1200,7,1,1,\"said \"\"hi\"\"\nthen left\"\n\n" \
           ",None,9001,1200,7,2,6,x\n"
RC = 'session_key,meeting_key,date,category,message\n9000,1200,2025-05-28T17:00:00+08:00,Flag,"A, ""B""\nC"\n'


def payloads(spark, rows):
    return spark.createDataFrame(
        [(i, d, 2025, k, AT + dt.timedelta(seconds=i), s, b) for i, d, k, s, b in rows],
        "request_id bigint, dataset string, year int, session_key bigint, requested_at timestamp, "
        "status int, body string")


def base_rows():
    return [
        (1, "sessions", None, 500, "<html>oops</html>"),
        (2, "sessions", None, 200, LISTING),
        (3, "stints", 9000, 200, STINTS_A),
        (4, "stints", 9001, 429, '{"detail":"slow down"}'),
        (5, "stints", 9001, 200, STINTS_B),
        (6, "race_control", 9000, 200, RC),
        (7, "race_control", 9001, None, None),
        (8, "pit", 9000, 200, ""),
        (9, "pit", 9001, 200, "  \n"),
        (10, "weather", 9000, 200, "session_key,meeting_key,date\n"),
    ]


def test_parse_records_by_header(spark):
    p = payloads(spark, base_rows())
    recs = parse_records(p.where("request_id = 5")).orderBy("record").collect()
    assert [r.record for r in recs] == [1, 2]
    first, second = recs[0].fields, recs[1].fields
    assert first["compound"] == "MED,IUM"
    assert first["note"] == 'said "hi"\nthen left'
    assert first["lap_end"] == "5" and "tyre_age_at_start" not in first
    assert second["lap_end"] is None and second["compound"] is None


def test_header_only_body_gives_no_rows(spark):
    p = payloads(spark, base_rows())
    assert parse_records(p.where("request_id = 10")).count() == 0


def test_type_records_lenient(spark):
    p = payloads(spark, base_rows())
    rows = type_records(parse_records(p.where("request_id = 3")), "stints").orderBy("driver_number").collect()
    assert rows[1].stint_number == 2 and rows[1].lap_start == 21 and rows[1].lap_end is None
    assert rows[1].tyre_age_at_start == 3
    assert rows[0].extra == {}


def test_discover_sessions_latest_listing(spark):
    p = payloads(spark, base_rows())
    keys = sorted(r.session_key for r in discover_sessions(p, 2025).collect())
    assert keys == [9000, 9001]
    failed_last = payloads(spark, base_rows() + [(11, "sessions", None, 502, "bad gateway")])
    assert discover_sessions(failed_last, 2025).count() == 0


def test_fetch_failure_reasons(spark):
    p = payloads(spark, base_rows())
    got = {r.request_id: r.reason for r in fetch_failures(p).collect()}
    assert got == {1: "http_error", 4: "http_error", 7: "no_response", 8: "empty_body", 9: "unreadable"}


def test_schema_drift_layouts(spark):
    p = payloads(spark, base_rows())
    rows = {r.header_line: r for r in payload_schema_drift(p).where("dataset = 'stints'").collect()}
    assert len(rows) == 2 and all(r.layouts == 2 for r in rows.values())
    assert rows[STINTS_B.split("\n")[0]].columns[-1] == "note"


def test_season_report_and_tables(spark, scratch):
    p = payloads(spark, base_rows())
    wh = str(scratch / "wh")
    report = {r.dataset: r for r in ingest_season(
        spark, p, wh, 2025, ["stints", "race_control", "pit", "weather", "tyres", "stints"]).collect()}
    assert set(report) == {"stints", "race_control", "pit", "weather", "tyres"}
    s = report["stints"]
    assert (s.sessions_listed, s.responses_ok, s.responses_failed, s.rows_stored, s.outcome) == (2, 2, 0, 4, "stored")
    rc = report["race_control"]
    assert (rc.responses_ok, rc.responses_failed, rc.rows_stored, rc.outcome) == (1, 1, 1, "stored")
    assert report["pit"].outcome == "empty" and report["pit"].responses_ok == 1
    assert report["weather"].outcome == "empty" and report["weather"].rows_stored == 0
    assert report["tyres"].outcome == "unknown" and report["tyres"].sessions_listed == 0
    run = SeasonIngest(spark, p, wh, 2025)
    stints = run.stored("stints").collect()
    assert len(stints) == 4
    extra = spark.read.parquet(run.path("tables", "stints")).where("extra['note'] IS NOT NULL").count()
    assert extra == 2
    msg = run.stored("race_control").collect()[0]
    assert msg.message == 'A, "B"\nC' and msg.date == dt.datetime(2025, 5, 28, 9, 0)


def test_no_listing_means_nothing_stored(spark, scratch):
    rows = [r for r in base_rows() if r[0] != 2]
    report = ingest_season(spark, payloads(spark, rows), str(scratch / "wh"), 2025, ["stints"]).collect()
    assert report[0].outcome == "no_sessions" and report[0].rows_stored == 0


def test_empty_rerun_keeps_earlier_table(spark, scratch):
    wh = str(scratch / "wh")
    ingest_season(spark, payloads(spark, base_rows()), wh, 2025, ["stints"]).collect()
    newer = base_rows() + [(20, "stints", 9000, 500, "x"), (21, "stints", 9001, 500, "x")]
    report = ingest_season(spark, payloads(spark, newer), wh, 2025, ["stints"]).collect()
    assert report[0].outcome == "empty"
    assert SeasonIngest(spark, payloads(spark, newer), wh, 2025).stored("stints").count() == 4


def test_resume_equals_uninterrupted(spark, scratch):
    p = payloads(spark, base_rows())
    names = ["stints", "race_control", "pit"]
    full = ingest_season(spark, p, str(scratch / "full"), 2025, names).collect()
    wh = str(scratch / "resumed")
    run = SeasonIngest(spark, p, wh, 2025)
    keys = run.read_listing()
    run.stage(["stints"], keys, resume=False)
    resumed = ingest_season(spark, p, wh, 2025, names, resume=True).collect()
    again = ingest_season(spark, p, wh, 2025, names, resume=True).collect()
    key = lambda r: r.dataset
    assert sorted(full, key=key) == sorted(resumed, key=key) == sorted(again, key=key)
    for d in ("stints", "race_control"):
        a = SeasonIngest(spark, p, str(scratch / "full"), 2025).stored(d).collect()
        b = SeasonIngest(spark, p, wh, 2025).stored(d).collect()
        assert sorted(map(str, a)) == sorted(map(str, b))


@pytest.mark.parametrize("text,expected", [
    ("21", 21), ("21.0", 21), ("-3.9", -3), (".5", 0), (" 7 ", 7), ("1e2", None), ("abc", None),
    ("", None), (None, None), ("99999999999", None),
])
def test_whole_number(spark, text, expected):
    assert spark.createDataFrame([(text,)], "s string").select(whole_number("s")).first()[0] == expected


@pytest.mark.parametrize("text,expected", [
    ("2025-07-31T17:07:33.328335+08:00", dt.datetime(2025, 7, 31, 9, 7, 33, 328335)),
    ("2025-07-31T09:07:33+00:00", dt.datetime(2025, 7, 31, 9, 7, 33)),
    ("2025-07-31T09:07:33.328Z", dt.datetime(2025, 7, 31, 9, 7, 33, 328000)),
    ("2025-07-31T09:07:33.123456789+00:00", dt.datetime(2025, 7, 31, 9, 7, 33, 123456)),
    ("2025-07-31T17:07:33.1234567+0800", dt.datetime(2025, 7, 31, 9, 7, 33, 123456)),
    ("2025-07-31T17:07:33+08", dt.datetime(2025, 7, 31, 9, 7, 33)),
    ("2025-02-30T10:00:00+00:00", None), ("not-a-date", None), ("", None), ("2025-07-31T09:07:33", None),
])
def test_instant(spark, text, expected):
    assert spark.createDataFrame([(text,)], "s string").select(instant("s")).first()[0] == expected


def test_listing_skips_non_integer_keys(spark):
    body = "session_key,x\n9000.0,a\n9000.5,b\nabc,c\n,d\n 9002 ,e\n"
    p = payloads(spark, [(1, "sessions", None, 200, body)])
    assert sorted(r.session_key for r in discover_sessions(p, 2025).collect()) == [9000, 9002]


def test_waves_give_the_same_tables(spark, scratch):
    p = payloads(spark, base_rows())
    names = ["stints", "race_control", "pit"]
    one = ingest_season(spark, p, str(scratch / "one"), 2025, names).collect()
    waves = ingest_season(spark, p, str(scratch / "waves"), 2025, names, wave_size=1).collect()
    assert sorted(one) == sorted(waves)
    a = SeasonIngest(spark, p, str(scratch / "one"), 2025).stored("stints").collect()
    b = SeasonIngest(spark, p, str(scratch / "waves"), 2025).stored("stints").collect()
    assert sorted(map(str, a)) == sorted(map(str, b))


@pytest.mark.parametrize("text,expected", [
    ("12.5", 12.5), (" -3 ", -3.0), (".5", 0.5), ("1e3", 1000.0), ("12.5d", None), ("7f", None),
    ("Infinity", None), ("", None), (None, None),
])
def test_lenient_double(spark, text, expected):
    assert spark.createDataFrame([(text,)], "s string").select(lenient_double("s")).first()[0] == expected


def test_field_of_a_million_characters(spark):
    body = "session_key,message\n9000," + "x" * 1_000_000 + "\n"
    rows = parse_records(payloads(spark, [(1, "race_control", 9000, 200, body)])).collect()
    assert len(rows[0].fields["message"]) == 1_000_000


def contents(spark, warehouse, names):
    """Stored rows and rejects of a season, in a comparable order."""
    run = SeasonIngest(spark, None, warehouse, 2025)
    rejects = spark.read.parquet(run.path("rejects")).select("dataset", "session_key", "request_id", "reason")
    return ([sorted(map(str, run.stored(d).collect())) for d in names], sorted(map(str, rejects.collect())))


def test_resume_after_a_stop_over_an_older_season(spark, scratch):
    """A newer run stops between staging and manifest; the older manifest must not hide sessions."""
    names = ["stints", "race_control"]
    newer = payloads(spark, base_rows() + [(20, "stints", 9000, 200, STINTS_A.replace("SOFT", "HARD")),
                                           (21, "race_control", 9000, 200, RC.replace("Flag", "Drs"))])
    wh = str(scratch / "wh")
    ingest_season(spark, payloads(spark, base_rows()), wh, 2025, names).collect()

    class Stopped(SeasonIngest):
        def staged_counts(self):
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        Stopped(spark, newer, wh, 2025).run(names)
    resumed = sorted(ingest_season(spark, newer, wh, 2025, names, resume=True).collect())
    whole = sorted(ingest_season(spark, newer, str(scratch / "whole"), 2025, names).collect())
    assert resumed == whole
    assert contents(spark, wh, names) == contents(spark, str(scratch / "whole"), names)


def test_repeated_resumes_and_a_failure_that_later_succeeds(spark, scratch):
    names, wh = ["stints", "race_control"], str(scratch / "wh")
    first = payloads(spark, base_rows())
    ingest_season(spark, first, wh, 2025, names).collect()
    once = contents(spark, wh, names)
    assert len(once[1]) == 1
    for _ in range(2):
        ingest_season(spark, first, wh, 2025, names, resume=True).collect()
        assert contents(spark, wh, names) == once
    mended = payloads(spark, base_rows() + [(30, "race_control", 9001, 200, RC.replace("9000", "9001"))])
    ingest_season(spark, mended, wh, 2025, names, resume=True).collect()
    stored, rejects = contents(spark, wh, names)
    assert len(stored[1]) == 2 and rejects == []


def test_shorter_listing_drops_delisted_sessions(spark, scratch):
    wh = str(scratch / "wh")
    ingest_season(spark, payloads(spark, base_rows()), wh, 2025, ["stints"]).collect()
    shorter = payloads(spark, base_rows() + [(40, "sessions", None, 200, "session_key,year\n9001,2025\n")])
    report = ingest_season(spark, shorter, wh, 2025, ["stints"], resume=True).first()
    assert (report.sessions_listed, report.responses_ok, report.responses_failed, report.rows_stored) == (1, 1, 0, 2)
    assert {r.session_key for r in SeasonIngest(spark, shorter, wh, 2025).stored("stints").collect()} == {9001}
