"""Join points in time with the spans that contain them, without comparing every pair.

A span is looked up in time slices about as long as itself, so it lies in at most two of
them, however long it is; a point is looked up in one slice of each length. The join is an
equality of keys and slices, and no key's time line has to fit in one task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Slice lengths: five minutes, and each next one 16 times as long, up to 160 years.
_SHORTEST = 300 * 1_000_000
_LEVELS = 7
_SLICE = "__span_slice"


def _slices(start: Column, end: Column, level: int) -> Column:
    size = F.lit(_SHORTEST * 16 ** level)
    number = lambda micros: F.floor(micros / size).cast("long")
    return F.transform(F.sequence(number(start), number(end)), lambda n: F.struct(F.lit(level).alias("level"), n.alias("n")))


def join_spans(points: DataFrame, spans: DataFrame, by: Sequence[str], at: str, start: str, end: str) -> DataFrame:
    """Every pair of a point and a span of the same `by` with `start` <= `at` <= `end`.

    A NULL `end` is an open one. Besides `by`, the two sides must not share column names.
    """
    first, last = F.unix_micros(start), F.unix_micros(end)
    lengths = [F.lit(_SHORTEST * 16 ** level) for level in range(_LEVELS - 1)]
    where = F.when(last.isNull(), F.transform(  # an open span: this slice of the longest kind and the next
        F.sequence(F.lit(0), F.lit(1)), lambda n: F.struct(F.lit(_LEVELS - 1).alias("level"), (
            F.floor(first / (_SHORTEST * 16 ** (_LEVELS - 1))).cast("long") + n).alias("n"))))
    for level, length in enumerate(lengths):
        where = where.when(last - first <= length, _slices(first, last, level))
    where = where.otherwise(_slices(first, last, _LEVELS - 1))
    placed = spans.where(last.isNull() | (first <= last)).withColumn(_SLICE, F.explode(where))
    asked = points.where(F.col(at).isNotNull()).withColumn(_SLICE, F.explode(F.array(*[
        F.struct(F.lit(level).alias("level"),
                 F.floor(F.unix_micros(at) / F.lit(_SHORTEST * 16 ** level)).cast("long").alias("n"))
        for level in range(_LEVELS)])))
    return asked.join(placed, [*by, _SLICE]).where(
        (F.col(start) <= F.col(at)) & (F.col(end).isNull() | (F.col(at) <= F.col(end)))).drop(_SLICE)
