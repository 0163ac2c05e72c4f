"""Entry points taking (spark, root): read the stored tables under `root`, run a query.

`root` is a folder holding one Parquet dataset per table (`<root>/<table>.parquet`).
Jobs that store results write under the session's shared checkpoint folder
(`spark.checkpoint.dir`) unless a target is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall import streaming as streams
from pitwall.plans import audit, duels, events, fits, health, ingest, live, race, ratings, season, storage, timeline, track
from pitwall.plans import laps as laps_plans
from pitwall.session import work_dir
from pitwall.sinks import write_path
from pitwall.sources import api, transport
from pitwall.sources.schemas import DATASET_SCHEMAS, DATASETS
from pitwall.sources.tables import load


def typed_positions(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store the typed position records and return the stored copy."""
    target = target or work_dir(spark, "typed_positions")
    write_path(race.typed_positions(load(spark, root, "positions")), target, mode="overwrite")
    return spark.read.parquet(target)


def final_position(spark: SparkSession, root: str) -> DataFrame:
    return race.final_position(load(spark, root, "positions"))


def last_stint(spark: SparkSession, root: str) -> DataFrame:
    return race.last_stint(load(spark, root, "stints"))


def distinct_positions(spark: SparkSession, root: str) -> DataFrame:
    return race.distinct_positions(load(spark, root, "positions"))


def position_changes(spark: SparkSession, root: str) -> DataFrame:
    return race.position_changes(load(spark, root, "positions"))


def positions_gained(spark: SparkSession, root: str) -> DataFrame:
    return race.positions_gained(load(spark, root, "positions"))


def driver_roster(spark: SparkSession, root: str) -> DataFrame:
    return race.driver_roster(load(spark, root, "drivers"))


def race_result(spark: SparkSession, root: str, circuit: str = "Kestrel Bay",
                session_name: str = "Race", patch_cars=(40,)) -> DataFrame:
    return race.race_result(load(spark, root, "sessions"), load(spark, root, "stints"),
                            load(spark, root, "positions"), load(spark, root, "drivers"),
                            circuit=circuit, session_name=session_name, patch_cars=patch_cars)


def season_finishes(spark: SparkSession, root: str) -> DataFrame:
    return race.season_finishes(load(spark, root, "sessions"), load(spark, root, "positions"),
                                load(spark, root, "drivers"))


def roster_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return race.roster_conflicts(load(spark, root, "drivers"))


def championship_standings(spark: SparkSession, root: str) -> DataFrame:
    return season.championship_standings(load(spark, root, "sessions"), load(spark, root, "positions"),
                                         load(spark, root, "drivers"))


def teammate_duels(spark: SparkSession, root: str) -> DataFrame:
    return season.teammate_duels(load(spark, root, "sessions"), load(spark, root, "drivers"),
                                 load(spark, root, "laps"), load(spark, root, "positions"))


def driver_ratings(spark: SparkSession, root: str) -> DataFrame:
    return ratings.driver_ratings(load(spark, root, "sessions"), load(spark, root, "positions"), load(spark, root, "drivers"))


def driver_history(spark: SparkSession, root: str) -> DataFrame:
    return season.driver_history(load(spark, root, "drivers"), load(spark, root, "sessions"))


def form_guide(spark: SparkSession, root: str) -> DataFrame:
    return season.form_guide(load(spark, root, "sessions"), load(spark, root, "drivers"), load(spark, root, "positions"),
                             load(spark, root, "laps"))


def stint_details(spark: SparkSession, root: str, target: str | None = None, patch_cars=(40,)) -> DataFrame:
    """Store every stint with the details of its session and driver and return the stored copy."""
    target = target or work_dir(spark, "stint_details")
    write_path(race.stint_details(load(spark, root, "stints"), load(spark, root, "sessions"), load(spark, root, "drivers"),
                                  patch_cars), target, mode="overwrite")
    return spark.read.parquet(target)


def race_classification(spark: SparkSession, root: str, session_name: str = "Race") -> DataFrame:
    return laps_plans.race_classification(load(spark, root, "sessions"), load(spark, root, "laps"), session_name)


# Laps, sectors, speed traps and stints -------------------------------------------------

def fastest_laps(spark: SparkSession, root: str) -> DataFrame:
    return laps_plans.fastest_laps(load(spark, root, "laps"))


def best_sectors(spark: SparkSession, root: str) -> DataFrame:
    return laps_plans.best_sectors(load(spark, root, "laps"))


def lap_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return laps_plans.lap_time_quantiles(load(spark, root, "laps"))


def team_session_pace(spark: SparkSession, root: str) -> DataFrame:
    return laps_plans.team_session_pace(load(spark, root, "drivers"), load(spark, root, "laps"))


def speed_trap_ranking(spark: SparkSession, root: str) -> DataFrame:
    return laps_plans.speed_trap_ranking(load(spark, root, "laps"))


def stint_lap_pace(spark: SparkSession, root: str) -> DataFrame:
    return laps_plans.stint_lap_pace(load(spark, root, "stints"), load(spark, root, "laps"))


def compound_usage(spark: SparkSession, root: str) -> DataFrame:
    return laps_plans.compound_usage(load(spark, root, "stints"))


def tyre_degradation(spark: SparkSession, root: str) -> DataFrame:
    return laps_plans.tyre_degradation(load(spark, root, "stints"), load(spark, root, "laps"))


def expected_lap_times(spark: SparkSession, root: str) -> DataFrame:
    return fits.expected_lap_times(load(spark, root, "sessions"), load(spark, root, "stints"), load(spark, root, "laps"))


def laps_with_weather(spark: SparkSession, root: str) -> DataFrame:
    return laps_plans.laps_with_weather(load(spark, root, "laps"), load(spark, root, "weather"))


def position_at_lap(spark: SparkSession, root: str) -> DataFrame:
    return laps_plans.position_at_lap(load(spark, root, "laps"), load(spark, root, "positions"))


def entry_summary(spark: SparkSession, root: str) -> DataFrame:
    return laps_plans.entry_summary(load(spark, root, "laps"), load(spark, root, "stints"),
                                    load(spark, root, "pit"), load(spark, root, "positions"))


# Pit, weather, race control and gaps ------------------------------------------------------

def pit_stop_summary(spark: SparkSession, root: str) -> DataFrame:
    return events.pit_stop_summary(load(spark, root, "pit"))


def pit_stop_position_loss(spark: SparkSession, root: str) -> DataFrame:
    return events.pit_stop_position_loss(load(spark, root, "pit"), load(spark, root, "positions"))


def weather_summary(spark: SparkSession, root: str) -> DataFrame:
    return events.weather_summary(load(spark, root, "weather"))


def race_control_summary(spark: SparkSession, root: str) -> DataFrame:
    return events.race_control_summary(load(spark, root, "race_control"))


def track_limit_deletions(spark: SparkSession, root: str) -> DataFrame:
    return events.track_limit_deletions(load(spark, root, "race_control"))


def neutralised_periods(spark: SparkSession, root: str) -> DataFrame:
    return events.neutralised_periods(load(spark, root, "race_control"))


def final_intervals(spark: SparkSession, root: str) -> DataFrame:
    return events.final_intervals(load(spark, root, "intervals"))


def following_distance(spark: SparkSession, root: str) -> DataFrame:
    return events.following_distance(load(spark, root, "intervals"))


def gap_per_minute(spark: SparkSession, root: str) -> DataFrame:
    return events.gap_per_minute(load(spark, root, "intervals"))


def session_timeline(spark: SparkSession, root: str) -> DataFrame:
    return timeline.session_timeline(load(spark, root, "race_control"), load(spark, root, "pit"),
                                     load(spark, root, "positions"), load(spark, root, "laps"))


# Car locations ----------------------------------------------------------------------------

def clean_locations(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store the cleaned samples and the rejected rows; return the stored cleaned table."""
    target = target or work_dir(spark, "clean_locations")
    clean, rejects = track.clean_locations(load(spark, root, "locations"))
    write_path(clean, f"{target}/clean", mode="overwrite")
    write_path(rejects, f"{target}/rejects", mode="overwrite")
    return spark.read.parquet(f"{target}/clean")


def distance_travelled(spark: SparkSession, root: str) -> DataFrame:
    return track.distance_travelled(load(spark, root, "locations"))


def telemetry_coverage(spark: SparkSession, root: str) -> DataFrame:
    return track.telemetry_coverage(load(spark, root, "locations"))


def sample_interval_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return track.sample_interval_quantiles(load(spark, root, "locations"))


def track_occupancy_grid(spark: SparkSession, root: str) -> DataFrame:
    return track.track_occupancy_grid(load(spark, root, "locations"), load(spark, root, "sessions"))


def close_encounters(spark: SparkSession, root: str, radius: float = 20.0) -> DataFrame:
    return track.close_encounters(load(spark, root, "locations"), radius=radius)


def lap_traces(spark: SparkSession, root: str) -> DataFrame:
    return track.lap_traces(load(spark, root, "locations"), load(spark, root, "laps"))


def track_dominance(spark: SparkSession, root: str) -> DataFrame:
    return track.track_dominance(load(spark, root, "locations"), load(spark, root, "laps"))


# Cars against each other -------------------------------------------------------------------

def overtakes(spark: SparkSession, root: str) -> DataFrame:
    return duels.overtakes(load(spark, root, "positions"))


def pit_window_loss(spark: SparkSession, root: str) -> DataFrame:
    return duels.pit_window_loss(load(spark, root, "pit"), load(spark, root, "laps"), load(spark, root, "race_control"))


def undercut_outcome(spark: SparkSession, root: str) -> DataFrame:
    return duels.undercut_outcome(load(spark, root, "pit"), load(spark, root, "positions"), load(spark, root, "intervals"))


# Season ingest from the API's responses ---------------------------------------------------

def _warehouse(spark: SparkSession, name: str, warehouse: str | None) -> str:
    return warehouse or work_dir(spark, name)


def ingest_season(spark: SparkSession, root: str, year: int = 2025, datasets=None,
                  warehouse: str | None = None, resume: bool = False, wave_size: int | None = None) -> DataFrame:
    """Ingest every dataset of the season and return the per-dataset report.

    Datasets are staged `wave_size` at a time (all at once unless given); `resume` continues a stopped run in the same
    `warehouse` and repeats at most the wave in which it stopped.
    """
    return ingest.ingest_season(spark, load(spark, root, "api_payloads"),
                                _warehouse(spark, "ingest_season", warehouse), year,
                                datasets or DATASETS, resume=resume, wave_size=wave_size)


def _ingest_one(spark: SparkSession, root: str, dataset: str, year: int, warehouse: str | None) -> DataFrame:
    return ingest.ingest_dataset(spark, load(spark, root, "api_payloads"),
                                 _warehouse(spark, f"ingest_{dataset}", warehouse), dataset, year)


def ingest_drivers(spark: SparkSession, root: str, year: int = 2025, warehouse: str | None = None) -> DataFrame:
    return _ingest_one(spark, root, "drivers", year, warehouse)


def ingest_intervals(spark: SparkSession, root: str, year: int = 2025, warehouse: str | None = None) -> DataFrame:
    return _ingest_one(spark, root, "intervals", year, warehouse)


def ingest_stints(spark: SparkSession, root: str, year: int = 2025, warehouse: str | None = None) -> DataFrame:
    return _ingest_one(spark, root, "stints", year, warehouse)


def ingest_laps(spark: SparkSession, root: str, year: int = 2025, warehouse: str | None = None) -> DataFrame:
    return _ingest_one(spark, root, "laps", year, warehouse)


def ingest_location(spark: SparkSession, root: str, year: int = 2025, warehouse: str | None = None) -> DataFrame:
    return _ingest_one(spark, root, "location", year, warehouse)


def ingest_meetings(spark: SparkSession, root: str, year: int = 2025, warehouse: str | None = None) -> DataFrame:
    return _ingest_one(spark, root, "meetings", year, warehouse)


def ingest_pit(spark: SparkSession, root: str, year: int = 2025, warehouse: str | None = None) -> DataFrame:
    return _ingest_one(spark, root, "pit", year, warehouse)


def ingest_position(spark: SparkSession, root: str, year: int = 2025, warehouse: str | None = None) -> DataFrame:
    return _ingest_one(spark, root, "position", year, warehouse)


def ingest_race_control(spark: SparkSession, root: str, year: int = 2025,
                        warehouse: str | None = None) -> DataFrame:
    return _ingest_one(spark, root, "race_control", year, warehouse)


def ingest_sessions(spark: SparkSession, root: str, year: int = 2025, warehouse: str | None = None) -> DataFrame:
    return _ingest_one(spark, root, "sessions", year, warehouse)


def ingest_car_data(spark: SparkSession, root: str, year: int = 2025, warehouse: str | None = None) -> DataFrame:
    return _ingest_one(spark, root, "car_data", year, warehouse)


def ingest_team_radio(spark: SparkSession, root: str, year: int = 2025,
                      warehouse: str | None = None) -> DataFrame:
    return _ingest_one(spark, root, "team_radio", year, warehouse)


def ingest_weather(spark: SparkSession, root: str, year: int = 2025, warehouse: str | None = None) -> DataFrame:
    return _ingest_one(spark, root, "weather", year, warehouse)


def fetch_by_key(spark: SparkSession, root: str, year: int = 2025, service=None) -> DataFrame:
    """Every dataset of every listed session, asked from `service` (default: the recorded responses)."""
    payloads = load(spark, root, "api_payloads")
    requests = transport.season_requests(api.discover_sessions(payloads, year), DATASETS, year)
    return (service or transport.RecordedApi(payloads)).answer(requests)


def live_season_ingest(spark: SparkSession, root: str, year: int = 2025, datasets=DATASETS,
                       warehouse: str | None = None, service=None) -> DataFrame:
    """Ask `service` (default: the recorded responses) for a season, ingest it and list the requests."""
    service = service or transport.RecordedApi(load(spark, root, "api_payloads"))
    return live.live_season_ingest(spark, service, _warehouse(spark, "live_season_ingest", warehouse), year, datasets)


def audit_stored_season(spark: SparkSession, root: str, year: int = 2025, warehouse: str | None = None) -> DataFrame:
    """Rows of the stored tables and of the API's latest responses that the other side lacks, per session."""
    run = ingest.SeasonIngest(spark, load(spark, root, "api_payloads"),
                              _warehouse(spark, "audit_stored_season", warehouse), year)
    return audit.audit_stored_season(
        run, {d: load(spark, root, audit.TABLE_NAMES.get(d, d)) for d in DATASET_SCHEMAS})


def season_race_results(spark: SparkSession, root: str, year: int = 2025, circuit: str = "", session_name: str = "Race",
                        patch_cars=(40,), warehouse: str | None = None, database: str | None = None) -> DataFrame:
    """Ingest a season and publish the results of its races; tables go to `database` (default: named after
    the warehouse folder)."""
    warehouse = _warehouse(spark, "season_race_results", warehouse)
    run = ingest.SeasonIngest(spark, load(spark, root, "api_payloads"), warehouse, year)
    database = database or warehouse.rstrip("/").rsplit("/", 1)[-1].replace("-", "_")
    return storage.season_race_results(run, database, circuit, session_name, patch_cars)


def discover_sessions(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    return api.discover_sessions(load(spark, root, "api_payloads"), year)


def payloads_to_rows(spark: SparkSession, root: str, dataset: str = "race_control") -> DataFrame:
    return api.payloads_to_rows(load(spark, root, "api_payloads"), dataset)


def fetch_failures(spark: SparkSession, root: str) -> DataFrame:
    return api.fetch_failures(load(spark, root, "api_payloads"))


def payload_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    return api.payload_schema_drift(load(spark, root, "api_payloads"))


# Storage jobs -----------------------------------------------------------------------------

def export_dataset_csv(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Export race control as headed CSV and return the export read back."""
    target = target or _warehouse(spark, "export_dataset_csv", None)
    return storage.export_dataset_csv(spark, load(spark, root, "race_control"), target)


def write_dataset_partitioned(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store positions partitioned by meeting and session; return the target read back."""
    target = target or _warehouse(spark, "write_dataset_partitioned", None)
    return storage.write_dataset_partitioned(spark, load(spark, root, "positions"), target)


def upsert_refetched_sessions(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Store stints by session, merge the newest stints responses into it, return the table."""
    table = table or _warehouse(spark, "upsert_refetched_sessions", None)
    if storage.stints_table(spark, table).commits().isEmpty():
        storage.store_by_session(load(spark, root, "stints"), table)
    return storage.upsert_refetched_sessions(spark, table, load(spark, root, "api_payloads"))


def race_result_etl(spark: SparkSession, root: str, target: str | None = None,
                    circuit: str = "Kestrel Bay", session_name: str = "Race", patch_cars=(40,),
                    inputs: dict | None = None) -> DataFrame:
    """Race result from stored inputs (Parquet under `root` unless `inputs` names others),
    published to `target`."""
    target = target or _warehouse(spark, "race_result_etl", None)
    inputs = inputs or {n: ("parquet", f"{root.rstrip('/')}/{n}.parquet") for n in storage.RACE_INPUTS}
    return storage.race_result_etl(spark, inputs, target, circuit, session_name, patch_cars)


def dataset_health(spark: SparkSession, root: str) -> DataFrame:
    names = [n for n, _ in health.CHECKED_TABLES]
    return health.dataset_health({n: load(spark, root, n) for n in names}, load(spark, root, "sessions"))


# Streaming --------------------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, name: str, workdir: str | None) -> tuple[str, str]:
    base = _warehouse(spark, name, workdir)
    return f"{base}/result", f"{base}/checkpoint"


def _table_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The files of a stored table as a stream, whether it is one file or a folder of them."""
    # Named by a pattern: the plain path of a stream has to be a folder.
    return streams.file_stream(spark, f"{root.rstrip('/')}/{name}.parque[t]", load(spark, root, name).schema)


def live_leaderboard_stream(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    """Stream the positions table through the leaderboard and return the result table."""
    target, checkpoint = _stream_dirs(spark, "live_leaderboard_stream", workdir)
    source = _table_stream(spark, root, "positions")
    streams.run_to_end(streams.leaderboard_query(source, target, checkpoint))
    return streams.leaderboard_table(spark, target).read()


def track_status_stream(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    """Stream race control through the track-status job and return the result table."""
    target, checkpoint = _stream_dirs(spark, "track_status_stream", workdir)
    source = _table_stream(spark, root, "race_control")
    streams.run_to_end(streams.track_status_query(source, target, checkpoint))
    return streams.track_status_table(spark, target).read()


def stream_locations_dedup(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    """Stream the locations table into the de-duplicated store and return the stored rows."""
    target, checkpoint = _stream_dirs(spark, "stream_locations_dedup", workdir)
    source = _table_stream(spark, root, "locations")
    streams.run_to_end(streams.locations_dedup_query(source, target, checkpoint))
    return spark.read.schema(source.schema).parquet(target).select(*source.columns)


def live_battles(spark: SparkSession, root: str, workdir: str | None = None, pause_seconds: int = 30) -> DataFrame:
    """Stream the intervals table through the battles job and return the result table."""
    target, checkpoint = _stream_dirs(spark, "live_battles", workdir)
    source = _table_stream(spark, root, "intervals")
    streams.run_to_end(streams.battles_query(source, target, checkpoint, pause_seconds))
    return streams.battles_table(spark, target).read()


# Strategy and lap-by-lap gaps -------------------------------------------------------------

def stint_strategy(spark: SparkSession, root: str) -> DataFrame:
    return laps_plans.stint_strategy(load(spark, root, "stints"))


def lap_gaps(spark: SparkSession, root: str) -> DataFrame:
    return laps_plans.lap_gaps(load(spark, root, "laps"), load(spark, root, "intervals"))


def position_per_minute(spark: SparkSession, root: str) -> DataFrame:
    return events.position_per_minute(load(spark, root, "positions"))
