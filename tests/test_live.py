"""Seasons asked from the API, audits and race results of stored seasons, and merges that stop midway.

Every response body below is made up for the test.
"""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from pitwall.plans import race, storage
from pitwall.plans.ingest import SeasonIngest, ingest_season
from pitwall.plans.live import live_season_ingest
from pitwall.sources.schemas import columns_ddl
from pitwall.sources.transport import HttpApi, RecordedApi, listing_request, season_requests
from test_ingest import AT, LISTING, STINTS_A, base_rows, contents, payloads

NAMES = ["stints", "race_control", "pit", "weather", "tyres", "stints"]


def counting(log, bodies, stop_at=""):
    """A transport that answers from `bodies` and leaves one file in `log` for each request it gets."""

    class Counting:  # defined here, so that it travels to the workers with its code
        def ask(self, request):
            if request == stop_at:
                raise SystemExit("the worker is lost")
            with open(os.path.join(str(log), uuid.uuid4().hex), "w") as file:
                file.write(request)
            return (200, bodies[request], None) if request in bodies else (404, "not found", None)

    return Counting()


def asked(log):
    return sorted((log / name).read_text() for name in os.listdir(log))


def test_recorded_answers_give_the_tables_of_a_plain_ingest(spark, scratch):
    p = payloads(spark, base_rows())
    live, plain = str(scratch / "live"), str(scratch / "plain")
    report = {r.request: r for r in live_season_ingest(spark, RecordedApi(p), live, 2025, NAMES).collect()}
    ingest_season(spark, p, plain, 2025, NAMES).collect()
    assert contents(spark, live, ["stints", "race_control"]) == contents(spark, plain, ["stints", "race_control"])
    assert len(report) == 1 + 2 * 4
    of = lambda name, key: tuple(report[f"{name}?session_key={key}&csv=true"])[1:]
    assert tuple(report["sessions?year=2025&csv=true"])[1:] == ("sessions", None, 200, 4)
    assert of("stints", 9000) == ("stints", 9000, 200, 2) and of("stints", 9001) == ("stints", 9001, 200, 2)
    assert of("race_control", 9001) == ("race_control", 9001, None, 0)
    assert of("pit", 9000)[2:] == (200, 0) and of("weather", 9001)[2:] == (None, 0)


def test_each_request_goes_out_once(spark, scratch):
    log = scratch / "log"
    log.mkdir()
    bodies = {"sessions?year=2025&csv=true": LISTING, "stints?session_key=9000&csv=true": STINTS_A}
    api = HttpApi(counting(log, bodies), connections=3)
    for _ in range(2):
        report = live_season_ingest(spark, api, str(scratch / "wh"), 2025, NAMES)
        assert report.count() == 9
        assert report.where("status = 200").agg(F.sum("records")).first()[0] == 6
    assert len(asked(log)) == 9 == len(set(asked(log)))
    assert SeasonIngest(spark, None, str(scratch / "wh"), 2025).stored("stints").count() == 2


def test_a_stopped_run_asks_only_for_what_is_missing(spark, scratch):
    log = scratch / "log"
    log.mkdir()
    bodies = {"sessions?year=2025&csv=true": LISTING, "stints?session_key=9000&csv=true": STINTS_A}
    stopped = HttpApi(counting(log, bodies, "stints?session_key=9001&csv=true"), connections=1)
    with pytest.raises(Exception):
        live_season_ingest(spark, stopped, str(scratch / "wh"), 2025, NAMES)
    assert 0 < len(asked(log)) < 9
    whole = HttpApi(counting(log, bodies), connections=2)
    live_season_ingest(spark, whole, str(scratch / "wh"), 2025, NAMES)
    assert len(asked(log)) == 9 == len(set(asked(log)))


def test_a_failed_listing_asks_for_nothing_else(spark, scratch):
    p = payloads(spark, [(1, "sessions", None, 500, "down"), *base_rows()[2:]])
    rows = live_season_ingest(spark, RecordedApi(p), str(scratch / "wh"), 2025, NAMES).collect()
    assert [tuple(r) for r in rows] == [("sessions?year=2025&csv=true", "sessions", None, 500, 0)]


def test_recorded_api_takes_the_newest_response(spark):
    api = RecordedApi(payloads(spark, base_rows()))
    keys = spark.createDataFrame([(9000,), (9001,)], "session_key bigint")
    got = {r.request: (r.request_id, r.status) for r in api.answer(season_requests(keys, ["stints", "laps"], 2025)).collect()}
    assert got == {"stints?session_key=9000&csv=true": (3, 200), "stints?session_key=9001&csv=true": (5, 200),
                   "laps?session_key=9000&csv=true": (None, None), "laps?session_key=9001&csv=true": (None, None)}
    assert api.answer(listing_request(spark, 2025)).first().request_id == 2
    assert api.answer(listing_request(spark, 2024)).first().request_id is None


def season(year, key, name):
    """Responses of a season with one race: two cars, of which the driver called `name` wins."""
    sessions = (f"session_key,meeting_key,year,session_name,circuit_short_name\n{key},{year},{year},Race,Kestrel Bay\n")
    drivers = ("session_key,meeting_key,driver_number,broadcast_name,full_name,first_name,last_name,name_acronym,"
               f"country_code,team_name,team_colour,headshot_url\n"
               f"{key},{year},1,{name},{name} Full,F,L,ABC,NRL,Team {year},FFFFFF,http://x\n")
    stints = ("session_key,meeting_key,driver_number,stint_number,compound,lap_start,lap_end\n"
              f"{key},{year},1,1,SOFT,1,9\n{key},{year},2,1,HARD,1,8\n")
    position = ("session_key,meeting_key,driver_number,date,position\n"
                f"{key},{year},1,{year}-05-01T10:00:00Z,1\n{key},{year},2,{year}-05-01T10:00:00Z,2\n")
    return [("sessions", None, sessions), ("sessions", key, sessions), ("drivers", key, drivers),
            ("stints", key, stints), ("position", key, position)]


def recorded(spark, years):
    rows = [(year, *r) for year, key, name in years for r in season(year, key, name)]
    return spark.createDataFrame([(i, d, year, k, AT, 200, b) for i, (year, d, k, b) in enumerate(rows, 1)],
                                 "request_id bigint, dataset string, year int, session_key bigint, "
                                 "requested_at timestamp, status int, body string")


def test_race_results_of_one_of_two_stored_seasons(spark, scratch):
    both = recorded(spark, [(2024, 100, "A Early"), (2025, 200, "B Late")])
    wh, database = str(scratch / "wh"), "two_seasons"
    storage.season_race_results(SeasonIngest(spark, both, wh, 2024), database, patch_cars=[])
    got = storage.season_race_results(SeasonIngest(spark, both, wh, 2025), database, patch_cars=[]).toPandas()
    alone = SeasonIngest(spark, recorded(spark, [(2025, 200, "B Late")]), str(scratch / "alone"), 2025)
    alone.run(["sessions", "stints", "position", "drivers"])
    expected = race.race_result(*[alone.stored(d) for d in ("sessions", "stints", "position", "drivers")],
                                circuit="", patch_cars=[])
    assert_same_rows(got, expected.toPandas())
    assert list(got.sort_values("driver_number").full_name)[0] == "B Late Full" and len(got) == 2
    assert spark.table(f"{database}.position").count() == 4
    again = storage.season_race_results(SeasonIngest(spark, both, wh, 2025), database, patch_cars=[]).toPandas()
    assert_same_rows(again, got)


def test_a_dataset_that_no_longer_arrives_counts_as_empty(spark, scratch):
    one = recorded(spark, [(2025, 200, "B Late")])
    wh = str(scratch / "wh")
    assert storage.season_race_results(SeasonIngest(spark, one, wh, 2025), "no_positions").count() == 2
    failed = one.unionByName(one.where("dataset = 'position'").select(
        (F.col("request_id") + 100).alias("request_id"), "dataset", "year", "session_key", "requested_at",
        F.lit(500).alias("status"), "body"))
    rows = storage.season_race_results(SeasonIngest(spark, failed, wh, 2025), "no_positions").collect()
    assert [(r.position, r.number_of_positions) for r in rows] == [(None, None)] * 2


def test_a_merge_stopped_midway_reads_as_whole_sessions(spark, scratch, monkeypatch):
    table = str(scratch / "stints")
    before = [(9000, 1, 1, 1, "WET", 1, 5, 0), (9001, 1, 1, 1, "WET", 1, 5, 0), (8999, 1, 1, 1, "WET", 1, 5, 0)]
    storage.store_by_session(spark.createDataFrame(before, columns_ddl("stints")), table)
    p = payloads(spark, base_rows())
    stored = storage.stints_table(spark, table)

    def stop(self, *args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:  # the rows are written, the commit is not
        patch.setattr("pyspark.sql.classic.dataframe.DataFrame.coalesce", stop)
        with pytest.raises(KeyboardInterrupt):
            storage.upsert_refetched_sessions(spark, table, p)
    assert sorted(map(tuple, stored.read().collect())) == sorted(before)
    merged = storage.upsert_refetched_sessions(spark, table, p).collect()
    assert {r.session_key: r.compound for r in merged if r.session_key == 8999} == {8999: "WET"}
    assert len(merged) == 5 and "WET" not in {r.compound for r in merged if r.session_key != 8999}
    commits = spark.read.parquet(f"{table}/commits").count()
    assert len(storage.upsert_refetched_sessions(spark, table, p).collect()) == 5
    assert spark.read.parquet(f"{table}/commits").count() == commits
