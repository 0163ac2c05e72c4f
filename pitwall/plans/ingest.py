"""Season ingest: from the API's CSV responses to one typed, stored table per dataset.

For a year and a list of dataset names, the ingest

1. reads the year's session listing once and keeps its distinct session keys;
2. takes, for every dataset and listed key (a *slice*), the newest response;
3. parses successful bodies by header name on the executors and stages the
   raw records of all datasets in one job, partitioned by dataset and session,
   under `<warehouse>/staging`;
4. records every listed slice in a manifest (`<warehouse>/slices`) only after
   its records are committed.  A resumed run skips the slices whose newest
   response the manifest names and whose staged records are all there, stages
   the others again and writes the manifest anew;
5. publishes each dataset: the year's partition of `<warehouse>/tables/<dataset>`
   is replaced with the typed records (declared columns typed leniently, other
   body columns kept in the `extra` map), a headed CSV export is written to
   `<warehouse>/exports/<dataset>/season=<year>`, and failed slices go to
   `<warehouse>/rejects/<dataset>`.  A dataset that received no records leaves
   its earlier table and export untouched.

The report has one row per requested name: sessions listed, successful and
failed responses, records stored and the outcome (`stored`, `empty`,
`no_sessions` or `unknown`).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pitwall.functions import integral_number, typed
from pitwall.sinks import replace_partitions
from pitwall.sources.api import discover_sessions, fetch_failures, latest_slices, ok_body, parse_records
from pitwall.sources.readers import CSV_WRITE_OPTIONS, read_stored
from pitwall.sources.schemas import DATASET_SCHEMAS, DATASETS, KEY_ONLY_DATASETS, columns_ddl

SEASON = "season"
REPORT_COLUMNS = ("dataset", "year", "sessions_listed", "responses_ok", "responses_failed",
                  "rows_stored", "outcome")
REJECT_COLUMNS = "session_key bigint, request_id bigint, status int, reason string"
REJECTS_SCHEMA = f"{REJECT_COLUMNS}, dataset string, season int"


def type_records(records: DataFrame, dataset: str, keep: Sequence[str] = ()) -> DataFrame:
    """Typed rows of one dataset from raw records (`fields` map of header name to text).

    Declared columns are typed with the lenient casts; undeclared body columns
    stay as text in `extra`.  Key-only datasets keep every other column in `fields`.
    Columns named in `keep` pass through unchanged.
    """
    fields = F.col("fields")
    passed = [F.col(c) for c in keep]
    if dataset in KEY_ONLY_DATASETS:
        keys = F.array(F.lit("meeting_key"), F.lit("session_key"))
        return records.select(
            integral_number(fields["meeting_key"], "bigint").alias("meeting_key"),
            integral_number(fields["session_key"], "bigint").alias("session_key"),
            F.map_filter(fields, lambda k, v: ~F.array_contains(keys, k)).alias("fields"), *passed)
    schema = DATASET_SCHEMAS[dataset]
    names = F.array(*[F.lit(n) for n in schema.fieldNames()])
    cols = [typed(fields[f.name], f.dataType).alias(f.name) if not isinstance(f.dataType, StringType)
            else fields[f.name].alias(f.name) for f in schema.fields]
    return records.select(*cols, F.map_filter(fields, lambda k, v: ~F.array_contains(names, k)).alias("extra"),
                          *passed)


def declared_columns(dataset: str) -> list[str]:
    """Columns a dataset's stored table is read back with (undeclared ones dropped)."""
    if dataset in KEY_ONLY_DATASETS:
        return ["meeting_key", "session_key", "fields"]
    return DATASET_SCHEMAS[dataset].fieldNames()


class SeasonIngest:
    """One season's ingest into a warehouse folder; see the module docstring."""

    def __init__(self, spark: SparkSession, payloads: DataFrame, warehouse: str, year: int = 2025,
                 publish_threads: int = 4):
        self.spark = spark
        self.publish_threads = publish_threads
        self.payloads = payloads
        self.warehouse = warehouse.rstrip("/")
        self.year = int(year)

    # Locations -----------------------------------------------------------------------------
    def path(self, kind: str, dataset: str | None = None) -> str:
        return f"{self.warehouse}/{kind}" + (f"/{dataset}" if dataset else "")

    # Listing -------------------------------------------------------------------------------
    def read_listing(self) -> DataFrame:
        """Store the year's listed session keys once and return the stored copy."""
        target = f"{self.path('listings')}/{SEASON}={self.year}"
        discover_sessions(self.payloads, self.year).select("session_key").write.mode("overwrite").parquet(target)
        return self.spark.read.parquet(target)

    # Manifest ------------------------------------------------------------------------------
    def manifest(self, dataset: str | None = None) -> DataFrame:
        m = read_stored(self.spark, self.path("slices"))
        if m is None:
            return self.spark.createDataFrame(
                [], "session_key bigint, request_id bigint, status int, ok boolean, rows bigint, "
                    "dataset string, season int")
        m = m.where(F.col(SEASON) == self.year)
        return m.where(F.col("dataset") == dataset) if dataset else m

    # Staging -------------------------------------------------------------------------------
    def stage(self, datasets: Sequence[str], keys: DataFrame, resume: bool) -> None:
        """Parse and stage the newest responses of the listed keys, then record every slice.

        The choice of responses is stored first, so bodies are read once to choose and once
        to parse.  One parse job writes all records (replacing any earlier copy of the same
        slice); the manifest is written after it has committed.
        """
        names = F.explode(F.array(*[F.lit(d) for d in datasets])).alias("dataset")
        slices = keys.select(names, "session_key")
        chosen = latest_slices(self.payloads, list(datasets), slices).select(
            "dataset", "session_key", "request_id", "status", ok_body().alias("ok"))
        choice = f"{self.path('responses')}/{SEASON}={self.year}"
        chosen.write.mode("overwrite").parquet(choice)
        chosen = self.spark.read.schema(chosen.schema).parquet(choice)

        todo = chosen.where("ok")
        if resume:
            todo = todo.join(self.finished(), ["dataset", "session_key", "request_id"], "left_anti")
        bodies = self.payloads.join(todo.select("request_id"), "request_id", "left_semi")
        records = (parse_records(bodies).join(todo.select("request_id", "dataset"), "request_id")
                   .withColumn(SEASON, F.lit(self.year)))
        replace_partitions(records, self.path("staging"), ["dataset", SEASON, "session_key"])

        entries = (slices.join(chosen, ["dataset", "session_key"], "left")
                   .join(self.staged_counts(), ["dataset", "session_key", "request_id"], "left")
                   .select("session_key", "request_id", "status", F.coalesce("ok", F.lit(False)).alias("ok"),
                           F.when(F.col("ok"), F.coalesce("rows", F.lit(0))).otherwise(F.lit(0))
                           .cast("long").alias("rows"),
                           "dataset", F.lit(self.year).alias(SEASON)))
        replace_partitions(entries, self.path("slices"), ["dataset", SEASON])

    def staged_counts(self) -> DataFrame:
        """Staged records of each response, counted from the committed files."""
        return self.staged_records().groupBy("dataset", "session_key", "request_id").agg(
            F.count(F.lit(1)).alias("rows"))

    def finished(self) -> DataFrame:
        """Recorded slices whose records are all staged: (dataset, session_key, request_id)."""
        keys = ["dataset", "session_key", "request_id"]
        staged = self.staged_counts().withColumnRenamed("rows", "staged")
        return (self.manifest().where("ok").join(staged, keys, "left")
                .where(F.col("rows") == F.coalesce("staged", F.lit(0))).select(*keys))

    def staged_records(self, dataset: str | None = None) -> DataFrame:
        """Staged raw records of the year (empty when nothing was ever staged)."""
        staged = read_stored(self.spark, self.path("staging"))
        if staged is None:
            return self.spark.createDataFrame(
                [], "request_id bigint, record int, fields map<string,string>, dataset string, "
                    "season int, session_key bigint")
        staged = staged.where(F.col(SEASON) == self.year)
        return staged.where(F.col("dataset") == dataset) if dataset else staged

    # Publishing ----------------------------------------------------------------------------
    def typed_rows(self, dataset: str) -> DataFrame:
        """Typed rows of the year's counting responses, straight from the staged records."""
        kept = self.manifest(dataset).where("ok").select("session_key", "request_id")
        records = self.staged_records(dataset).join(kept, ["session_key", "request_id"], "left_semi")
        return type_records(records, dataset)

    def publish(self, dataset: str) -> None:
        """Replace the year's rows of the stored table and write its CSV export."""
        rows = self.typed_rows(dataset).withColumn(SEASON, F.lit(self.year))
        table = self.path("tables", dataset)
        replace_partitions(rows, table, [SEASON])
        stored = self.spark.read.parquet(table).where(F.col(SEASON) == self.year).drop(SEASON)
        _text_safe(stored).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(
            f"{self.path('exports', dataset)}/{SEASON}={self.year}")

    def store_rejects(self, datasets: Sequence[str]) -> None:
        """Failed slices of the year, with the reason, for every dataset in one write."""
        failed = self.manifest().where(~F.col("ok") & F.col("dataset").isin(list(datasets)))
        reasons = fetch_failures(self.payloads).select("request_id", "reason")
        rejects = (failed.join(reasons, "request_id", "left")
                   .select("session_key", "request_id", "status",
                           F.coalesce("reason", F.when(F.col("request_id").isNull(), "missing")
                                      .otherwise("empty_body")).alias("reason"),
                           "dataset", SEASON))
        failing = {r["dataset"] for r in failed.select("dataset").distinct().collect()}
        replace_partitions(rejects, self.path("rejects"), ["dataset", SEASON])
        # A partition without new rows is not replaced: empty those of datasets that succeeded since.
        earlier = read_stored(self.spark, self.path("rejects"), REJECTS_SCHEMA)
        if earlier is not None:
            mended = earlier.where((F.col(SEASON) == self.year) & F.col("dataset").isin(list(datasets)))
            for name in {r["dataset"] for r in mended.select("dataset").distinct().collect()} - failing:
                self.spark.createDataFrame([], REJECT_COLUMNS).write.mode("overwrite").parquet(
                    f"{self.path('rejects')}/dataset={name}/{SEASON}={self.year}")

    def stored(self, dataset: str) -> DataFrame:
        """The year's rows of a stored dataset table with its declared columns."""
        return (self.spark.read.parquet(self.path("tables", dataset))
                .where(F.col(SEASON) == self.year).select(*declared_columns(dataset)))

    # Whole run -----------------------------------------------------------------------------
    def run(self, datasets: Sequence[str] = DATASETS, resume: bool = False,
            wave_size: int | None = None) -> DataFrame:
        """Ingest `datasets`; `resume` skips slices a stopped run recorded as finished.

        Slices are staged in waves of `wave_size` datasets (all at once by
        default); each wave is recorded when it commits, so a stop loses at
        most the wave in flight.
        """
        requested = list(dict.fromkeys(datasets))
        known = [d for d in requested if d in DATASETS]
        keys = self.read_listing()
        listed = keys.count()
        if listed and known:
            step = wave_size or len(known)
            for first in range(0, len(known), step):
                self.stage(known[first:first + step], keys, resume)
            got = {r["dataset"]: r["rows"] for r in self.manifest().where(F.col("dataset").isin(known))
                   .groupBy("dataset").agg(F.sum("rows").alias("rows")).collect()}
            # Datasets publish independently; a few concurrent jobs keep the
            # cluster busy while small datasets write.
            ready = [d for d in known if (got.get(d) or 0) > 0]
            with ThreadPoolExecutor(max_workers=self.publish_threads) as pool:
                for done in [pool.submit(self.publish, d) for d in ready]:
                    done.result()
            self.store_rejects(known)
        return self.report(requested, listed)

    def report(self, requested: Sequence[str], listed: int) -> DataFrame:
        names = self.spark.createDataFrame([(d,) for d in requested], "dataset string")
        per = (self.manifest().groupBy("dataset").agg(
            F.count_if("ok").alias("responses_ok"), F.sum("rows").alias("rows_stored")))
        known = F.col("dataset").isin(list(DATASETS))
        counted = known & F.lit(listed > 0)
        ok = F.when(counted, F.coalesce("responses_ok", F.lit(0))).otherwise(F.lit(0)).cast("long")
        rows = F.when(counted, F.coalesce("rows_stored", F.lit(0))).otherwise(F.lit(0)).cast("long")
        listed_col = F.when(counted, F.lit(listed)).otherwise(F.lit(0)).cast("long")
        outcome = (F.when(~known, "unknown").when(F.lit(listed == 0), "no_sessions")
                   .when(rows == 0, "empty").otherwise("stored"))
        return (names.join(per, "dataset", "left")
                .select("dataset", F.lit(self.year).cast("int").alias("year"),
                        listed_col.alias("sessions_listed"), ok.alias("responses_ok"),
                        (listed_col - ok).alias("responses_failed"), rows.alias("rows_stored"),
                        outcome.alias("outcome")))


def _text_safe(df: DataFrame) -> DataFrame:
    """Map columns as JSON text, so every column can be written to CSV."""
    return df.select(*[F.to_json(c).alias(c) if dict(df.dtypes)[c].startswith("map") else F.col(c)
                       for c in df.columns])


def ingest_season(spark: SparkSession, payloads: DataFrame, warehouse: str, year: int = 2025,
                  datasets: Sequence[str] = DATASETS, resume: bool = False,
                  wave_size: int | None = None) -> DataFrame:
    """Run (or resume) a season ingest and return its report."""
    return SeasonIngest(spark, payloads, warehouse, year).run(datasets, resume=resume, wave_size=wave_size)


def ingest_dataset(spark: SparkSession, payloads: DataFrame, warehouse: str, dataset: str,
                   year: int = 2025) -> DataFrame:
    """Ingest one dataset of a season and return its stored rows for that year."""
    run = SeasonIngest(spark, payloads, warehouse, year)
    report = run.run([dataset])
    if report.where(F.col("outcome") == "stored").isEmpty():
        return spark.createDataFrame([], columns_ddl(dataset))
    return run.stored(dataset)
