"""As-of join: attach to each left row the latest (or next) right row of its key.

Plan, for a time line cut into buckets of `bucket_seconds`:

1. Left and right rows are unioned and windowed per (key, bucket), ordered by
   time; a running `last(..., ignoreNulls)` finds the match inside the bucket.
2. Each bucket's last (or first) right row is summarised -- a small table of
   keys x buckets -- and carried into the neighbouring buckets with a window
   over that summary.
3. Carried rows take part in the window of step 1, at the near end of their
   bucket, so the left rows are shuffled once and joined with nothing.

No key's time line has to fit in one task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.top import SortKey

_SIDE = "__asof_side"
_TIME = "__asof_time"
_BUCKET = "__asof_bucket"
_MATCH = "__asof_match"
_LEFT = "__asof_left"
_FOUND = "__asof_found"
_CARRY = "__asof_carry"
_LAST = "__asof_last"


def time_bucket(time_col, bucket_seconds: int):
    """Bucket number of a timestamp: whole multiples of `bucket_seconds` since the epoch."""
    return F.floor(F.unix_micros(time_col) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def asof_join(left: DataFrame, right: DataFrame, by: Sequence[str], left_time: str,
              right_time: str, right_cols: Sequence[str], *, ties: Sequence[SortKey] = (),
              forward: bool = False, prefix: str = "", bucket_seconds: int = 900,
              drop_repeats: bool = False) -> DataFrame:
    """Left rows with the matching right row's columns added (NULL without a match).

    backward (default): the right row with the latest `right_time <= left_time`;
    forward: the right row with the earliest `right_time > left_time`.
    Among right rows at the matched time, the first under `ties` (terms naming
    right columns) wins.  Right rows with a NULL time never match; left rows
    with a NULL time get NULLs.  The added columns are `prefix + name` for the
    right time and each of `right_cols`.  With `drop_repeats`, left rows that
    are equal in every column are kept once.
    """
    by = list(by)
    names = [right_time, *[c for c in right_cols if c != right_time]]
    out_names = [prefix + n for n in names]
    clash = set(out_names) & set(left.columns)
    if clash:
        raise ValueError(f"as-of output columns already exist on the left: {sorted(clash)}")
    for t in ties:
        if not isinstance(t.column, str):
            raise TypeError("as-of tie terms must name right-side columns")

    r = right.where(F.col(right_time).isNotNull()).select(
        *by, F.col(right_time).alias(_TIME), F.struct(*[F.col(n) for n in names]).alias(_MATCH))
    match_type = r.schema[_MATCH].dataType
    others = [c for c in left.columns if c not in by] or by
    l = left.select(*by, F.col(left_time).alias(_TIME), F.struct(*others).alias(_LEFT))
    left_type = l.schema[_LEFT].dataType
    l = l.withColumn(_MATCH, F.lit(None).cast(match_type)).withColumn(_SIDE, F.lit(1))
    r = r.withColumn(_LEFT, F.lit(None).cast(left_type)).withColumn(_SIDE, F.lit(0))

    # Right rows precede left rows at equal times: a backward frame (up to the
    # current row) then includes them, a forward frame (from the current row)
    # excludes them, as the match must be strictly later.  The preferred tie comes
    # last backward and first forward.
    terms = [t if forward else t.reversed() for t in ties]
    tie_sort = [SortKey(F.col(_MATCH)[t.column], t.descending, t.nulls_last).expr() for t in terms]
    side_sort = F.col(_SIDE).asc()

    # Each bucket's boundary right row: its last (backward) or first (forward).
    edge = [F.col(_TIME).asc() if forward else F.col(_TIME).desc()]
    edge += [SortKey(F.col(_MATCH)[t.column], t.descending, t.nulls_last).expr() for t in ties]
    summary = (r.withColumn(_BUCKET, time_bucket(F.col(_TIME), bucket_seconds))
               .withColumn("__rank", F.row_number().over(Window.partitionBy(*by, _BUCKET).orderBy(*edge)))
               .where(F.col("__rank") == 1)
               .select(*by, _BUCKET, _MATCH, F.lit(0).alias(_SIDE)))
    # Buckets that may need a carried match: every bucket holding left rows,
    # taken from the left input (small after de-duplication) rather than from
    # the windowed union, so the union is computed only once.
    wanted = (l.select(*by, time_bucket(F.col(_TIME), bucket_seconds).alias(_BUCKET))
              .where(F.col(_BUCKET).isNotNull()).distinct()
              .withColumn(_MATCH, F.lit(None).cast(match_type)).withColumn(_SIDE, F.lit(1)))
    # A bucket's own summary lies on the wrong side of an unmatched row, so the
    # frame must exclude it: the wanted row sorts before it (backward) or after
    # it (forward) within the same bucket.
    if forward:
        cw = Window.partitionBy(*by).orderBy(F.col(_BUCKET).asc(), F.col(_SIDE).asc())
        carry = F.first(_MATCH, ignorenulls=True).over(
            cw.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    else:
        cw = Window.partitionBy(*by).orderBy(F.col(_BUCKET).asc(), F.col(_SIDE).desc())
        carry = F.last(_MATCH, ignorenulls=True).over(
            cw.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = (summary.unionByName(wanted).withColumn(_CARRY, carry)
               .where(F.col(_SIDE) == 1).select(*by, _BUCKET, _CARRY))

    # Carried rows have no time: they sort before (backward) or after (forward) all others of their bucket.
    carried = carried.where(F.col(_CARRY).isNotNull()).select(
        *by, F.lit(None).cast(l.schema[_TIME].dataType).alias(_TIME), F.lit(None).cast(left_type).alias(_LEFT),
        F.col(_CARRY).alias(_MATCH), F.lit(0).alias(_SIDE), _BUCKET)
    both = l.unionByName(r).withColumn(_BUCKET, time_bucket(F.col(_TIME), bucket_seconds)).unionByName(carried)
    time_sort = F.col(_TIME).asc_nulls_last() if forward else F.col(_TIME).asc_nulls_first()
    repeats_sort = [F.col(_LEFT)] if drop_repeats else []
    w = Window.partitionBy(*by, _BUCKET).orderBy(time_sort, side_sort, *tie_sort, *repeats_sort)
    if forward:
        found = F.first(_MATCH, ignorenulls=True).over(
            w.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    else:
        found = F.last(_MATCH, ignorenulls=True).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = both.withColumn(_FOUND, found)
    if drop_repeats:
        matched = matched.withColumn(_LAST, F.lag(_LEFT).over(w)).where(~F.col(_LAST).eqNullSafe(F.col(_LEFT)) | (F.col(_SIDE) == 0))
    return matched.where(F.col(_SIDE) == 1).select(
        *[F.col(c) if c in by else F.col(_LEFT)[c].alias(c) for c in left.columns],
        *[F.col(_FOUND)[n].alias(o) for n, o in zip(names, out_names)],
    )


def null_safe_left_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on `keys` with NULL-safe equality, keeping the left key columns only.

    NULL-safe keys stop Spark from inferring NOT NULL filters on one branch
    only, so identical sub-plans on both sides can share one exchange.
    """
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    return left.join(renamed, cond, "left").drop(*[f"__r_{k}" for k in keys])
