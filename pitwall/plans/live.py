"""A season straight from the timing API: every request asked once, every answer kept.

Answers are stored before anything is parsed, in `<warehouse>/answers/season=<year>`, and
that table is also the record of what was asked: only requests without a stored answer go
out. A live service is asked in waves of as many requests as it takes connections, one
request to a task, and each wave's answers are committed together. So a second run asks for
nothing again, a retried task repeats only its own unanswered request, and a run that stopped
loses at most the answers of its last wave. (Leave Spark's speculative execution off, as it
is by default: it would ask a slow request twice.)

The season is then ingested from the stored answers like from any recorded responses. To
load a season anew, take a new warehouse folder.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.asof import null_safe_left_join
from pitwall.plans.ingest import SEASON, SeasonIngest
from pitwall.sources.api import discover_sessions, ok_body, parse_records
from pitwall.sources.readers import read_stored
from pitwall.sources.schemas import DATASETS
from pitwall.sources.transport import RESPONSES_SCHEMA, listing_request, season_requests


class Answers:
    """The stored answers to one season's requests."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        stored = read_stored(self.spark, self.path, RESPONSES_SCHEMA)
        return self.spark.createDataFrame([], RESPONSES_SCHEMA) if stored is None else stored

    def ask(self, requests: DataFrame, api) -> None:
        """Store the API's answer to each of the requests that has none yet."""
        while True:
            due = requests.join(self.read().select("request"), "request", "left_anti")
            if due.isEmpty():
                return
            wave = due.orderBy("request").limit(api.connections) if api.connections else due
            api.answer(wave).write.mode("append").parquet(self.path)


def live_season_ingest(spark: SparkSession, api, warehouse: str, year: int = 2025,
                       datasets: Sequence[str] = DATASETS) -> DataFrame:
    """Ask `api` for a year's sessions and their datasets, ingest the answers and list all requests.

    One row per request with its status and the number of data records in its body. Names
    that are no known dataset are never asked for; without a listing nothing else is.
    """
    answers = Answers(spark, f"{warehouse.rstrip('/')}/answers/{SEASON}={year}")
    answers.ask(listing_request(spark, year), api)
    known = [d for d in dict.fromkeys(datasets) if d in DATASETS]
    answers.ask(season_requests(discover_sessions(answers.read(), year), known, year), api)

    stored = answers.read()
    run = SeasonIngest(spark, stored, warehouse, year)
    run.run(datasets, resume=True)
    listing = parse_records(stored.where(F.col("session_key").isNull() & ok_body())).agg(
        F.lit("sessions").alias("dataset"), F.lit(None).cast("long").alias("session_key"), F.count(F.lit(1)).alias("rows"))
    counts = run.manifest().select("dataset", "session_key", "rows").unionByName(listing)
    asked = stored.select("request", "dataset", "session_key", "status")
    return null_safe_left_join(asked, counts, ["dataset", "session_key"]).select(
        "request", "dataset", "session_key", "status", F.coalesce("rows", F.lit(0)).alias("records"))
