"""Raw timing-API responses: selection, failure reasons, header layouts and CSV parsing.

A response table has one row per HTTP request: `request_id` (increasing with
time), `dataset`, `year`, `session_key` (NULL for a year's session listing),
`requested_at`, `status` (NULL when no response came) and `body` (CSV text
with a header row on success).

Bodies are parsed on the executors with `mapInPandas`: each task reads its
responses one at a time with Python's CSV reader and emits one row per data
record, fields keyed by the body's own header names.  No response passes
through the driver.
"""

from __future__ import annotations

import csv
import io
import sys
from typing import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions import integral_number

# Field text read as a missing value (a NULL), as the API's CSV writer emits them.
MISSING_TOKENS = frozenset(["", "NA", "NaN", "None", "null"])

RECORDS_SCHEMA = "request_id bigint, session_key bigint, record int, fields map<string,string>"

# Records emitted per Arrow batch by the parser, to bound task memory on large bodies.
_PARSE_BATCH = 20_000


def ok_body() -> Column:
    """A counting response: status 200 with a body of at least one character."""
    return (F.col("status") == 200) & F.col("body").isNotNull() & (F.length("body") > 0)


def _parse_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    csv.field_size_limit(sys.maxsize)  # fields may be of any length
    out = {"request_id": [], "session_key": [], "record": [], "fields": []}

    def flush():
        frame = pd.DataFrame(out)
        for v in out.values():
            v.clear()
        return frame

    for batch in batches:
        for request_id, session_key, body in zip(batch["request_id"], batch["session_key"], batch["body"]):
            if body is None or not isinstance(body, str) or body == "":
                continue
            rows = csv.reader(io.StringIO(body, newline=""))
            header = next(rows, None)
            if header is None:
                continue
            sk = None if pd.isna(session_key) else int(session_key)
            number = 0
            for fields in rows:
                if not fields:
                    continue  # blank line
                number += 1
                values = {}
                for i, name in enumerate(header):
                    text = fields[i] if i < len(fields) else None
                    values[name] = None if text is None or text in MISSING_TOKENS else text
                out["request_id"].append(int(request_id))
                out["session_key"].append(sk)
                out["record"].append(number)
                out["fields"].append(values)
                if len(out["record"]) >= _PARSE_BATCH:
                    yield flush()
    if out["record"]:
        yield flush()


def parse_records(responses: DataFrame) -> DataFrame:
    """One row per CSV data record of each response body, fields keyed by header name.

    Output: request_id, session_key, record (1-based within its body) and
    fields (map of header name to raw text; NULL for missing-value tokens and
    for columns the record lacks).  A body with only a header gives no rows.
    """
    src = responses.select(F.col("request_id").cast("long"), F.col("session_key").cast("long"), "body")
    return src.mapInPandas(_parse_partition, RECORDS_SCHEMA)


def payloads_to_rows(payloads: DataFrame, dataset: str) -> DataFrame:
    """Every successful response of `dataset` (all requests, repeats included) as raw records."""
    chosen = payloads.where((F.col("dataset") == dataset) & ok_body())
    return parse_records(chosen)


def fetch_failures(payloads: DataFrame) -> DataFrame:
    """Every request that failed, with the reason: no_response, http_error, empty_body, unreadable."""
    reason = (F.when(F.col("status").isNull(), "no_response")
              .when(F.col("status") != 200, "http_error")
              .when(F.col("body").isNull() | (F.length("body") == 0), "empty_body")
              .when(F.col("body").rlike(r"^\s*$"), "unreadable"))
    return (payloads.select("request_id", "dataset", "session_key", "status", "requested_at",
                            reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def latest_listing(payloads: DataFrame, year: int) -> DataFrame:
    """The year's session listing: the newest 'sessions' request without a session key."""
    cands = payloads.where((F.col("dataset") == "sessions") & F.col("session_key").isNull()
                           & (F.col("year") == year))
    newest = cands.agg(F.max("request_id").alias("request_id"))
    return cands.join(newest, "request_id", "left_semi")


def discover_sessions(payloads: DataFrame, year: int) -> DataFrame:
    """Distinct session keys of the year's listing; empty unless its status is 200."""
    listing = latest_listing(payloads, year).where(ok_body())
    keys = (parse_records(listing)
            .select(integral_number(F.col("fields")["session_key"], "bigint").alias("session_key"))
            .where(F.col("session_key").isNotNull()).distinct())
    return keys.select("session_key", F.lit(year).cast("int").alias("year"))


def latest_responses(payloads: DataFrame, datasets: list[str], keys: DataFrame) -> DataFrame:
    """For each dataset and listed key, the newest request's row (bodies included).

    The newest request id is found on the narrow (dataset, key, id) columns;
    the bodies are then picked with a semi-join, so they are never shuffled
    by the grouping.
    """
    narrow = (payloads.where(F.col("dataset").isin(datasets) & F.col("session_key").isNotNull())
              .select("dataset", "session_key", "request_id")
              .join(keys.select("session_key"), "session_key", "left_semi"))
    newest = narrow.groupBy("dataset", "session_key").agg(F.max("request_id").alias("request_id"))
    return payloads.join(newest.select("request_id"), "request_id", "left_semi")


def latest_slices(payloads: DataFrame, datasets: list[str], slices: DataFrame) -> DataFrame:
    """The newest response row of every (dataset, session_key) in `slices` (bodies included)."""
    narrow = (payloads.where(F.col("dataset").isin(datasets) & F.col("session_key").isNotNull())
              .select("dataset", "session_key", "request_id")
              .join(slices.select("dataset", "session_key"), ["dataset", "session_key"], "left_semi"))
    newest = narrow.groupBy("dataset", "session_key").agg(F.max("request_id").alias("request_id"))
    return payloads.join(newest.select("request_id"), "request_id", "left_semi")


def payload_schema_drift(payloads: DataFrame) -> DataFrame:
    """Distinct header layouts per dataset with their request ranges and the layout count."""
    ok = payloads.where(ok_body()).select(
        "dataset", "request_id", F.regexp_extract("body", r"^([^\r\n]*)", 1).alias("header_line"))
    g = ok.groupBy("dataset", "header_line").agg(
        F.count(F.lit(1)).alias("responses"),
        F.min("request_id").alias("first_request"), F.max("request_id").alias("last_request"))
    layouts = g.groupBy("dataset").agg(F.count(F.lit(1)).alias("layouts"))
    return (g.join(layouts, "dataset")
            .select("dataset", "header_line", _header_names("header_line").alias("columns"),
                    "responses", "first_request", "last_request", "layouts"))


def _header_names(col: str) -> Column:
    """Field names of a CSV header line, in order, quotes removed (`"a,b"` stays one name)."""
    parts = F.split(F.col(col), r',(?=(?:[^"]*"[^"]*")*[^"]*$)')
    return F.transform(parts, lambda p: F.when(
        (F.length(p) >= 2) & p.startswith('"') & p.endswith('"'),
        F.replace(p.substr(F.lit(2), F.length(p) - 2), F.lit('""'), F.lit('"'))).otherwise(p))
