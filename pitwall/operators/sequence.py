"""Previous row within a key's time line, without sending the whole key to one task.

`with_previous` adds, for every row, columns of the row before it in
(`time`, *`order`) order within `by`.  Rows are windowed per (key, time
bucket); the first row of each bucket takes the last row of the nearest
earlier bucket that has rows, found with a window over a per-bucket summary
that is only keys x buckets in size.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.asof import null_safe_left_join, time_bucket

_BUCKET = "__seq_bucket"
_POS = "__seq_pos"
_PREV = "__seq_prev"
_LAST = "__seq_last"
_CARRY = "__seq_carry"


def with_previous(df: DataFrame, by: Sequence[str], time: str, columns: Sequence[str],
                  order: Sequence[str] = (), prefix: str = "prev_",
                  bucket_seconds: int = 900) -> DataFrame:
    """`df` plus `prefix + c` for `time` and each of `columns`, from the previous row.

    Order is `time`, then the `order` columns, all ascending with NULLs first;
    rows with a NULL `time` must be removed by the caller.  The first row of
    each key gets NULLs.
    """
    by = list(by)
    values = F.struct(*[F.col(c) for c in [time, *columns]])
    names = [time, *order]
    sort = [F.col(c).asc_nulls_first() for c in names]
    staged = df.withColumn(_BUCKET, time_bucket(F.col(time), bucket_seconds))
    w = Window.partitionBy(*by, _BUCKET).orderBy(*sort)
    staged = (staged.withColumn(_POS, F.row_number().over(w))
              .withColumn(_PREV, F.lag(values).over(w)))

    # Last row of every bucket, then the previous non-empty bucket's last row.
    rw = Window.partitionBy(*by, _BUCKET).orderBy(*[F.col(c).desc_nulls_last() for c in names])
    last_rows = (staged.withColumn("__rank", F.row_number().over(rw)).where(F.col("__rank") == 1)
                 .select(*by, _BUCKET, values.alias(_LAST)))
    carry = last_rows.withColumn(
        _CARRY, F.lag(_LAST).over(Window.partitionBy(*by).orderBy(_BUCKET))).select(*by, _BUCKET, _CARRY)

    joined = null_safe_left_join(staged, carry, [*by, _BUCKET])
    prev = F.when(F.col(_POS) == 1, F.col(_CARRY)).otherwise(F.col(_PREV))
    out = joined.select(*df.columns, prev.alias("__seq_prev_row"))
    return out.select(*df.columns, *[F.col("__seq_prev_row")[c].alias(prefix + c) for c in [time, *columns]
                                      if prefix + c not in df.columns])

