"""Plan properties: building a query starts no Spark job, runs no Python in the plan,
never windows without a partition key, and its result ignores input order and partitioning."""

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from pitwall import jobs
from pitwall.plans import events, laps, race, track
from pitwall.sources.tables import TABLES, load

PURE = [
    "race_result", "final_position", "last_stint", "distinct_positions", "position_changes", "positions_gained",
    "driver_roster", "season_finishes", "roster_conflicts", "fastest_laps", "best_sectors", "lap_time_quantiles",
    "team_session_pace", "speed_trap_ranking", "stint_lap_pace", "compound_usage", "tyre_degradation",
    "stint_strategy", "laps_with_weather", "position_at_lap", "lap_gaps", "entry_summary", "pit_stop_summary",
    "pit_stop_position_loss", "weather_summary", "race_control_summary", "track_limit_deletions",
    "neutralised_periods", "final_intervals", "following_distance", "gap_per_minute", "position_per_minute",
    "distance_travelled",
    "telemetry_coverage", "sample_interval_quantiles", "track_occupancy_grid", "close_encounters",
    "dataset_health", "fetch_failures", "payload_schema_drift",
    "race_classification", "driver_history", "form_guide", "session_timeline", "track_dominance",
]


@pytest.mark.parametrize("name", PURE)
def test_building_starts_no_job_and_plan_is_jvm_only(spark, data_root, name, monkeypatch):
    root = str(data_root / "sf0.001")
    # Load (and so infer the schema of) every table first: only building is checked.
    loaded = {t: load(spark, root, t) for t in TABLES}
    monkeypatch.setattr(jobs, "load", lambda _s, _r, t: loaded[t])
    tracker = spark.sparkContext.statusTracker()
    group = f"build-{name}"
    spark.sparkContext.setJobGroup(group, "plan building only")
    try:
        df = getattr(jobs, name)(spark, root)
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert tracker.getJobIdsForGroup(group) == []
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    for line in plan.splitlines():
        if "Window [" in line and "windowspecdefinition(" in line:
            assert "windowspecdefinition(ORDER BY" not in line.replace(" ", "").replace("(ORDERBY", "(ORDER BY")


def _shuffled(df, n):
    return df.repartition(n).orderBy(F.rand(7))


@pytest.mark.parametrize("query,tables", [
    (race.final_position, ["positions"]),
    (race.position_changes, ["positions"]),
    (laps.position_at_lap, ["laps", "positions"]),
    (events.pit_stop_position_loss, ["pit", "positions"]),
    (track.distance_travelled, ["locations"]),
    (laps.stint_lap_pace, ["stints", "laps"]),
])
def test_result_ignores_order_and_partitioning(spark, data_root, query, tables):
    root = str(data_root / "odd")
    inputs = [load(spark, root, t) for t in tables]
    base = query(*inputs).toPandas()
    moved = query(*[_shuffled(df, 5) for df in inputs]).toPandas()
    assert_same_rows(moved, base)


def _scan_lines(df):
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    return [line for line in plan.splitlines() if "FileScan parquet" in line]


def test_session_selection_reaches_the_scan(spark, data_root):
    df = jobs.race_result(spark, str(data_root / "sf0.001"), circuit="Kestrel Bay")
    sessions_scans = [s for s in _scan_lines(df) if "sessions.parquet" in s]
    assert sessions_scans and all("StringContains(circuit_short_name,Kestrel Bay)" in s
                                  and "EqualTo(session_name,Race)" in s for s in sessions_scans)


def test_scans_read_only_needed_columns(spark, data_root):
    df = jobs.pit_stop_summary(spark, str(data_root / "sf0.001"))
    (scan,) = _scan_lines(df)
    assert "pit_duration" in scan and "lap_number" in scan
    df = jobs.speed_trap_ranking(spark, str(data_root / "sf0.001"))
    for scan in _scan_lines(df):
        assert "segments_sector_1" not in scan and "lap_duration" not in scan
