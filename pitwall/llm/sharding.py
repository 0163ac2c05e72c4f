"""Contiguous shards of near-equal size, cut from global prefix sums of bytes.

Rows are ordered by id. Only (id, size, checksum) is moved: it is range-partitioned and
numbered once, each block of consecutive rows is reduced to its total, the totals are
summed up over the blocks, and every row adds what lies before it in its own block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.storage import stored

#: Fixed bytes counted for a row beside its text.
ROW_BYTES = 16
#: Rows whose running sum one task builds at a time.
BLOCK_ROWS = 1 << 14


def text_bytes(text: Column, row_bytes: int = ROW_BYTES) -> Column:
    """UTF-8 bytes of the text (NULL: none) plus the fixed share of a row."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + F.lit(row_bytes)


def balanced_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text",
                    block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Shard and slot of every row: (key, size, text_crc32, shard, slot).

    Shard k takes the rows whose middle byte falls in the k-th of `shards` equal parts of
    all bytes, so a shard misses its target by one row at most and shards follow the key's
    order. `slot` numbers a shard's rows from 0 without gaps.

    NULL keys come first; rows with equal keys stay neighbours, in the order of their
    texts' checksums. A NULL text counts no bytes and has the checksum of an empty one.
    Fewer rows than shards leave shards empty; an empty table gives no rows.
    """
    narrow = docs.select(
        F.col(key).alias("key"), text_bytes(F.col(text)).alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit(""))).alias("text_crc32"))
    # The number holds the range partition in its high bits and the row in its low ones.
    rows = stored(
        narrow.repartitionByRange("key", "text_crc32").sortWithinPartitions("key", "text_crc32")
        .withColumn("number", F.monotonically_increasing_id()), "shard_rows")
    block = F.floor(F.col("number") / F.lit(block_rows)).cast("long")
    rows = rows.withColumn("block", block).withColumn("part", F.shiftright("number", 33))

    totals = rows.groupBy("part", "block").agg(
        F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    # Sums over whole partitions first: one row for each task of the sort.
    parts = totals.groupBy("part").agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"))
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "part", F.coalesce(F.sum("bytes").over(ahead), F.lit(0)).alias("part_bytes"),
        F.coalesce(F.sum("rows").over(ahead), F.lit(0)).alias("part_rows"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"))
    inside = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.join(parts, "part").select(
        "block", "all_bytes",
        (F.col("part_bytes") + F.coalesce(F.sum("bytes").over(inside), F.lit(0))).alias("bytes_before"),
        (F.col("part_rows") + F.coalesce(F.sum("rows").over(inside), F.lit(0))).alias("rows_before"))

    within = Window.partitionBy("block").orderBy("number")
    placed = rows.join(starts, "block").select(
        "key", "size", "text_crc32",
        (F.col("rows_before") + F.row_number().over(within) - 1).alias("row"),
        # Twice the row's middle byte, so that it stays a whole number.
        (2 * (F.col("bytes_before") + F.sum("size").over(within)) - F.col("size")).alias("twice_middle"),
        "all_bytes")
    sharded = placed.select(
        "key", "size", "text_crc32", "row",
        F.least(F.lit(shards - 1), F.floor(F.col("twice_middle").cast("decimal(38,0)") * shards
                                          / (2 * F.col("all_bytes")))).cast("int").alias("shard"))
    first = sharded.groupBy("shard").agg(F.min("row").alias("first"))
    return sharded.join(F.broadcast(first), "shard").select(
        F.col("key").alias(key), "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot"))
