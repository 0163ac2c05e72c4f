"""Content-addressed WARC archive of web pages.

Each page becomes one WARC record. A record's header block is kept exactly as it was written;
its payload is stored once under its digest, however many records have it. Joining the two on
the digest gives the original records back.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Digits of base 32 as Spark's `conv` writes them, and as digests are written.
CONV, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
#: Payloads of fewer bytes are not worth a reference: each record counts as a response.
MIN_REVISIT_BYTES = 0
#: When a page has no capture time of its own.
CAPTURED = "1970-01-01T00:00:00Z"
END = "\r\n"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in base 32: each 5 of its 40 hex digits are 4 digits."""
    digits = F.sha1(data)
    parts = [F.lpad(F.upper(F.conv(F.substring(digits, i, 5), 16, 32)), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), CONV, BASE32)


@dataclass
class Archive:
    """Two Parquet tables below `path`: records (id, digest, header) and payloads (digest, payload)."""

    spark: SparkSession
    path: str

    def records(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/records")

    def payloads(self) -> DataFrame:
        """Stored payloads with their length and whether their bytes still have the stored digests."""
        held = self.spark.read.parquet(f"{self.path}/payloads")
        return held.select("digest", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
                           F.sha2("payload", 256).eqNullSafe(F.col("digest")).alias("intact"))

    def read(self) -> DataFrame:
        """(id, header, payload, payload_bytes, intact) of every record, fields read from its header."""
        def value(name: str) -> Column:
            return F.nullif(F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)", 1), F.lit(""))

        joined = self.records().join(self.payloads(), "digest")
        return joined.select(
            "id", "header", "payload", "payload_bytes", "intact", value("WARC-Type").alias("record_type"),
            F.regexp_replace(value("WARC-Payload-Digest"), "^sha1:", "").alias("payload_digest"),
            value("WARC-Target-URI").alias("url"), value("WARC-Record-ID").alias("record_id"),
            value("WARC-Refers-To").alias("refers_to"))

    def warc(self) -> DataFrame:
        """(id, record): the bytes of each record as in a WARC file; a revisit has no payload."""
        body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
        return self.read().select("id", F.concat(F.encode("header", "UTF-8"), body, F.lit(b"\r\n\r\n")).alias("record"))


def record_name(key: Column) -> Column:
    """Record id made from the page's key, so that other records can refer to it."""
    return F.concat(F.lit("<urn:page:"), F.coalesce(key.cast("string"), F.lit("none")), F.lit(">"))


def write_archive(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html",
                  min_revisit_bytes: int = MIN_REVISIT_BYTES) -> Archive:
    """Write one record for each page into a new folder below `path` and return the archive.

    Of pages with equal payloads, the one with the largest key is a response and the others
    are revisits that refer to it. NULL keys are smallest. A NULL page has an empty payload.
    Payloads are equal if their SHA-256 digests are. Line breaks in a URL become spaces.
    Rows that share the largest key of a payload are all responses; the payload is still
    stored once.
    """
    folder = f"{path.rstrip('/')}/{uuid.uuid4().hex}"
    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), payload.alias("payload"))
    marked = rows.select("id", "url", F.sha2("payload", 256).alias("digest"), base32_sha1(F.col("payload")).alias("sha1"),
                         F.octet_length("payload").alias("size"))
    latest = marked.groupBy("digest").agg(F.max("id").alias("last"))
    known = marked.join(latest, "digest")
    first = F.col("id").eqNullSafe(F.col("last")) | (F.col("size") < min_revisit_bytes)

    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=UTF-8{END}Content-Length: "),
                    F.col("size"), F.lit(END + END))
    kind = F.when(first, "response").otherwise("revisit")
    lines = [
        F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind),
        F.concat(F.lit("WARC-Record-ID: "), record_name(F.col("id"))), F.lit(f"WARC-Date: {CAPTURED}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " ")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(~first, F.concat(F.lit("WARC-Refers-To: "), record_name(F.col("last")))),
        F.when(~first, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(http) + F.when(first, F.col("size")).otherwise(0))]
    header = F.concat(F.concat_ws(END, *lines), F.lit(END + END), http)
    known.select("id", "digest", header.alias("header")).write.parquet(f"{folder}/records")

    # Equal payloads are folded before the shuffle and again after it.
    rows.select(F.sha2("payload", 256).alias("digest"), "payload").dropDuplicates(["digest"]).write.option(
        "compression", "zstd").parquet(f"{folder}/payloads")
    return Archive(pages.sparkSession, folder)
