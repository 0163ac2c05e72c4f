"""Declared schema of every timing dataset, and `conform` to apply one.

Column names and types are those the timing API documents for its CSV
responses.  `meetings`, `car_data` and `team_radio` declare only their keys;
their other columns are kept as a text map taken from each response header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from pitwall.functions.casts import typed


_TYPES = {
    "bigint": LongType(), "int": IntegerType(), "double": DoubleType(),
    "boolean": BooleanType(), "string": StringType(), "timestamp": TimestampType(),
}


def _schema(columns: str) -> StructType:
    """`"name type, name type"` to a StructType (works before a session exists)."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


DATASET_SCHEMAS: dict[str, StructType] = {
    "sessions": _schema(
        "session_key bigint, meeting_key bigint, year int, session_name string, session_type string, "
        "circuit_key int, circuit_short_name string, country_code string, country_key int, "
        "country_name string, location string, date_start timestamp, date_end timestamp, "
        "gmt_offset string"),
    "drivers": _schema(
        "session_key bigint, meeting_key bigint, driver_number int, broadcast_name string, "
        "country_code string, first_name string, full_name string, headshot_url string, "
        "last_name string, name_acronym string, team_colour string, team_name string"),
    "stints": _schema(
        "session_key bigint, meeting_key bigint, driver_number int, stint_number int, "
        "compound string, lap_start int, lap_end int, tyre_age_at_start int"),
    "position": _schema(
        "session_key bigint, meeting_key bigint, driver_number int, date timestamp, position int"),
    "laps": _schema(
        "session_key bigint, meeting_key bigint, driver_number int, lap_number int, "
        "date_start timestamp, lap_duration double, duration_sector_1 double, "
        "duration_sector_2 double, duration_sector_3 double, i1_speed double, i2_speed double, "
        "st_speed double, is_pit_out_lap boolean, segments_sector_1 string, "
        "segments_sector_2 string, segments_sector_3 string"),
    "pit": _schema(
        "session_key bigint, meeting_key bigint, driver_number int, lap_number int, "
        "date timestamp, pit_duration double"),
    "race_control": _schema(
        "session_key bigint, meeting_key bigint, date timestamp, category string, flag string, "
        "scope string, sector int, driver_number int, lap_number int, message string"),
    "weather": _schema(
        "session_key bigint, meeting_key bigint, date timestamp, air_temperature double, "
        "humidity double, pressure double, rainfall double, track_temperature double, "
        "wind_direction double, wind_speed double"),
    "intervals": _schema(
        "session_key bigint, meeting_key bigint, driver_number int, date timestamp, "
        "gap_to_leader string, interval string"),
    "location": _schema(
        "session_key bigint, meeting_key bigint, driver_number int, date timestamp, "
        "x double, y double, z double"),
}

# Datasets whose columns are not declared: only the keys are typed.
KEY_ONLY_DATASETS = ("meetings", "car_data", "team_radio")

# The thirteen datasets a season ingest knows, in the order it runs them.
DATASETS = (
    "drivers", "intervals", "stints", "laps", "location", "meetings", "pit", "position",
    "race_control", "sessions", "car_data", "team_radio", "weather",
)

# Typed versions of the stored tables read by the race result.
RACE_SCHEMAS = {
    "sessions": DATASET_SCHEMAS["sessions"],
    "stints": DATASET_SCHEMAS["stints"],
    "positions": DATASET_SCHEMAS["position"],
    "drivers": DATASET_SCHEMAS["drivers"],
}


def columns_ddl(dataset: str) -> str:
    """The stored columns of a dataset as schema text."""
    if dataset in KEY_ONLY_DATASETS:
        return "meeting_key bigint, session_key bigint, fields map<string,string>"
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in DATASET_SCHEMAS[dataset].fields)


def conform(df: DataFrame, schema: StructType, keep_extra: bool = False) -> DataFrame:
    """Select `schema`'s columns, typed leniently; missing columns become NULL.

    Text columns go through the lenient casts of `pitwall.functions.casts`;
    columns that already have the declared type pass unchanged.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif present[field.name] == field.dataType:
            cols.append(F.col(field.name))
        elif isinstance(present[field.name], StringType):
            cols.append(typed(F.col(field.name), field.dataType).alias(field.name))
        else:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
    if keep_extra:
        declared = set(schema.fieldNames())
        cols += [F.col(c) for c in df.columns if c not in declared]
    return df.select(*cols)
