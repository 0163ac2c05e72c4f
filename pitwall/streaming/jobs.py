"""Streaming leaderboard, exactly-once location ingest and live track status.

* `leaderboard_query`: each car's current running position.  Every batch is
  merged with the stored board of the sessions it touches; the latest position
  wins, so late rows can never replace a newer one and a batch that runs again
  changes nothing.
* `track_status_query`: per session, distinct messages seen and the current
  track-wide flag, found again from the stored messages of the sessions that a
  batch touches.
* `locations_dedup_query`: appends each distinct location sample exactly once
  to a table partitioned by session and hour of the sample's date text.  The
  table itself is the memory of what was stored: every micro-batch is
  de-duplicated and anti-joined with the stored rows of the (session, hour)
  partitions it touches only, so the job keeps no unbounded state, a batch
  reads a bounded slice of the table, and a replayed batch writes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from pitwall.functions import instant
from pitwall.operators import dealt_out
from pitwall.sources.readers import read_stored
from pitwall.plans import SESSION
from pitwall.plans.race import final_position
from pitwall.sinks.versions import VersionedTable
from pitwall.streaming.batches import with_earlier_rows


def file_stream(spark: SparkSession, source: str, schema: StructType, glob: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """Parquet files under `source` (optionally only names matching `glob`) as a stream."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def leaderboard_table(spark: SparkSession, target: str) -> VersionedTable:
    """The current position of every entry, one slice for each session."""
    return VersionedTable(spark, target, "meeting_key long, session_key long, driver_number int, date timestamp, position int")


def leaderboard_query(positions: DataFrame, target: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Start the stream that keeps `leaderboard_table(spark, target)` up to date."""
    board = leaderboard_table(positions.sparkSession, target)

    def update(batch: DataFrame, batch_id: int) -> None:
        latest = final_position(batch)
        known = board.read().join(latest.select("session_key").distinct(), "session_key", "left_semi")
        board.replace(final_position(latest.unionByName(known)), F.col("session_key"), F.lit(batch_id))

    return (positions.writeStream.foreachBatch(update)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def track_status_table(spark: SparkSession, target: str) -> VersionedTable:
    """Messages and track-wide flag, one slice for each session."""
    return VersionedTable(spark, f"{target}/status",
                          "meeting_key long, session_key long, messages long, track_flag string, flag_date timestamp")


def track_status(race_control: DataFrame) -> DataFrame:
    """Distinct messages and the latest track-wide flag of every session."""
    rc = race_control.distinct().withColumn("t", instant("date"))
    is_flag = ((F.col("category") == "Flag") & (F.col("scope") == "Track")
               & F.col("flag").isNotNull() & F.col("t").isNotNull())
    # Smallest (-time, flag) = latest time, then the alphabetically first flag.
    key = F.when(is_flag, F.struct((-F.unix_micros("t")).alias("neg_t"), F.col("flag").alias("flag")))
    return (rc.groupBy(*SESSION).agg(F.count(F.lit(1)).alias("messages"), F.min(key).alias("k"))
            .select(*SESSION, "messages", F.col("k.flag").alias("track_flag"),
                    F.timestamp_micros(-F.col("k.neg_t")).alias("flag_date")))


def track_status_query(race_control: DataFrame, target: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Start the stream that keeps `track_status_table(spark, target)` up to date."""
    table = track_status_table(race_control.sparkSession, target)

    def update(batch: DataFrame, batch_id: int) -> None:
        messages = with_earlier_rows(batch, f"{target}/messages", batch_id)
        table.replace(track_status(messages), F.col("session_key"), F.lit(batch_id))

    return (race_control.writeStream.foreachBatch(update)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def locations_dedup_query(locations: DataFrame, target: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Start the exactly-once location ingest into the session-partitioned table `target`."""
    cols = ["meeting_key", "session_key", "driver_number", "date", "x", "y", "z"]
    parts = ["session_key", SAMPLE_HOUR]
    spark = locations.sparkSession
    stored_schema = StructType(locations.select(*cols).schema.fields + [StructField(SAMPLE_HOUR, StringType())])

    def append_new(batch: DataFrame, batch_id: int) -> None:
        # Dealt out by partition of the table: repeats meet there, and each partition gets one file.
        hour = F.coalesce(F.substring("date", 1, 13), F.lit("none"))
        rows = dealt_out(batch.select(*cols, hour.alias(SAMPLE_HOUR)), *parts).dropDuplicates()
        stored = read_stored(spark, target, stored_schema)
        if stored is not None:
            # Only the touched partitions are read (dynamic partition pruning).
            touched = rows.select(*parts).distinct()
            seen = stored.select(*cols, SAMPLE_HOUR).join(touched, parts, "left_semi")
            cond = [rows[c].eqNullSafe(seen[c]) for c in cols + [SAMPLE_HOUR]]
            rows = dealt_out(rows.join(seen, cond, "left_anti"), *parts)
        rows.write.mode("append").partitionBy(*parts).parquet(target)

    return (locations.writeStream.foreachBatch(append_new)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


SAMPLE_HOUR = "sample_hour"


def run_to_end(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait for a stream started with an `availableNow` trigger to drain its input."""
    query.awaitTermination(timeout_seconds)
    if query.exception() is not None:
        raise query.exception()
