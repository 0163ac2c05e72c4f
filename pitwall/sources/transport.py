"""The timing API: requests as rows in, one response row for each of them out.

An API object answers a DataFrame of requests (`request`, `dataset`, `year`, `session_key`)
with one row per request, shaped like a recorded response table (request_id, dataset, year,
session_key, requested_at, status, body) plus the request's text and the transport's error.
Failures are rows too; a request that nothing answered has no `request_id`.

* `HttpApi` asks the live service through `HttpTransport`: GET `{base_url}/{request}` with a
  timeout and bounded retries on connection errors, 429 and 5xx. The requests are dealt
  evenly to `connections` tasks, each asking one after another, so that number also caps the
  concurrent connections to the service.
* `RecordedApi` answers from a table of recorded responses with the newest one for the same
  dataset and session, for offline runs and for loading a season again.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.parse
import urllib.request
from dataclasses import dataclass
from typing import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

REQUEST_COLUMNS = ("request", "dataset", "year", "session_key")
RESPONSES_SCHEMA = ("request_id bigint, request string, dataset string, year int, session_key bigint, "
                    "requested_at timestamp, status int, body string, error string")

Answer = tuple[int | None, str | None, str | None]


def season_requests(keys: DataFrame, datasets: Sequence[str], year: int) -> DataFrame:
    """The request for every dataset of each session in `keys`."""
    names = F.array(*[F.lit(d) for d in datasets]).cast("array<string>")
    return keys.select(F.explode(names).alias("dataset"), F.lit(year).alias("year"), "session_key").select(
        F.format_string("%s?session_key=%d&csv=true", "dataset", "session_key").alias("request"),
        *REQUEST_COLUMNS[1:])


def listing_request(spark: SparkSession, year: int) -> DataFrame:
    """The request for a year's session listing."""
    return spark.createDataFrame([(f"sessions?year={year:d}&csv=true", "sessions", year, None)],
                                 "request string, dataset string, year int, session_key bigint")


@dataclass(frozen=True)
class HttpTransport:
    base_url: str
    timeout_seconds: float = 30.0
    retries: int = 3
    backoff_seconds: float = 1.0

    def url(self, dataset: str, session_key) -> str:
        query = urllib.parse.urlencode({"session_key": session_key, "csv": "true"})
        return f"{self.base_url.rstrip('/')}/{urllib.parse.quote(dataset)}?{query}"

    def get(self, dataset: str, session_key) -> Answer:
        """(status, body, error) for one dataset of one session."""
        return self._open(self.url(dataset, session_key))

    def ask(self, request: str) -> Answer:
        """(status, body, error) for a request's text, such as `sessions?year=2025&csv=true`."""
        return self._open(f"{self.base_url.rstrip('/')}/{request}")

    def _open(self, url: str) -> Answer:
        last: Answer = (None, None, "not requested")
        for attempt in range(self.retries + 1):
            try:
                with urllib.request.urlopen(url, timeout=self.timeout_seconds) as r:
                    return r.status, r.read().decode("utf-8"), None
            except urllib.error.HTTPError as exc:
                body = exc.read().decode("utf-8", errors="replace") if exc.fp else None
                if exc.code != 429 and exc.code < 500:
                    return exc.code, body, None
                last = (exc.code, body, f"HTTP {exc.code}")
            except (urllib.error.URLError, TimeoutError, OSError) as exc:
                last = (None, None, f"{type(exc).__name__}: {exc}")
            if attempt < self.retries:
                time.sleep(self.backoff_seconds * (2 ** attempt))
        return last


@dataclass(frozen=True)
class HttpApi:
    """The live service, asked over `connections` connections at a time."""

    transport: HttpTransport
    connections: int = 16

    def answer(self, requests: DataFrame) -> DataFrame:
        """One response row per request; request ids follow the clock, so later answers are newer."""
        number = F.row_number().over(Window.partitionBy("year").orderBy("request")) - 1
        started = time.time_ns() // 1000
        dealt = requests.select(*REQUEST_COLUMNS, number.alias("number")).repartitionById(
            self.connections, (F.col("number") % self.connections).cast("int"))
        ask = self.transport.ask

        def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for row in batch.itertuples(index=False):
                    at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                    try:
                        status, body, error = ask(row.request)
                    except Exception as exc:  # any transport failure, undecodable bodies too, becomes a response row
                        status, body, error = None, None, f"{type(exc).__name__}: {exc}"
                    # Each response leaves at once, so a task holds one body at a time.
                    yield pd.DataFrame({
                        "request_id": [started + row.number], "request": [row.request], "dataset": [row.dataset],
                        "year": pd.array([row.year], "Int64"),
                        "session_key": pd.array([None if pd.isna(row.session_key) else int(row.session_key)], "Int64"),
                        "requested_at": [at], "status": pd.array([status], "Int64"), "body": [body], "error": [error]})

        return dealt.mapInPandas(fetch, RESPONSES_SCHEMA)


@dataclass(frozen=True)
class RecordedApi:
    """A table of recorded responses in the place of the live service."""

    payloads: DataFrame
    connections = None

    def answer(self, requests: DataFrame) -> DataFrame:
        """One row per request: the newest recorded response, or none (no request id, no status)."""
        recorded = self.payloads.select(*[F.col(c).alias(f"of_{c}") for c in ("dataset", "year", "session_key")], "request_id")
        same = ((F.col("dataset") == F.col("of_dataset")) & F.col("session_key").eqNullSafe(F.col("of_session_key"))
                & (F.col("session_key").isNotNull() | (F.col("year") == F.col("of_year"))))
        newest = recorded.join(requests, same).groupBy("request").agg(F.max("request_id").alias("request_id"))
        found = self.payloads.select("request_id", "requested_at", "status", "body").join(newest, "request_id")
        return requests.join(found, "request", "left").select(
            "request_id", *REQUEST_COLUMNS, "requested_at", "status", "body", F.lit(None).cast("string").alias("error"))
