"""Read a dataset by kind: headed CSV text, Parquet files, or a catalog table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Text options that make a CSV export read back value for value: RFC 4180
# quoting with doubled quotes, line breaks inside quotes, blanks kept, and
# empty text (written as "") distinct from NULL (written as nothing).
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # An unquoted empty field reads as this marker, which then reads as NULL;
    # a quoted empty field ("") stays empty text.
    "nullValue": "\u0000",
    "emptyValue": "",
    "encoding": "UTF-8",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "mode": "PERMISSIVE",
}

KINDS = ("csv", "parquet", "table")


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Headed CSV; every column is text unless a schema is given."""
    reader = spark.read.options(**CSV_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_stored(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at `path`, or None if nothing was ever stored there; other failures raise."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table by name, whatever its storage format."""
    return spark.read.table(name)


def read(spark: SparkSession, kind: str, location: str, schema=None) -> DataFrame:
    """Read `location` as `kind` (`csv`, `parquet` or `table`); other kinds raise."""
    kind = kind.lower()
    if kind == "csv":
        return read_csv(spark, location, schema)
    if kind == "parquet":
        return read_parquet(spark, location)
    if kind in ("table", "delta"):
        return read_table(spark, location)
    raise ValueError(f"unknown source kind {kind!r}; expected one of {KINDS}")
