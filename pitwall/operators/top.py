"""Top-1 per key with a total, stated order.

`row_number() == 1` over a window is planned by Spark with a partial
`WindowGroupLimit` before the shuffle, so each map task sends at most one row
per key; a key holding a large share of the rows does not travel whole.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SortKey:
    """One term of an ordering: column, direction and where NULLs go."""

    column: Column | str
    descending: bool = False
    nulls_last: bool = True

    def expr(self) -> Column:
        c = F.col(self.column) if isinstance(self.column, str) else self.column
        if self.descending:
            return c.desc_nulls_last() if self.nulls_last else c.desc_nulls_first()
        return c.asc_nulls_last() if self.nulls_last else c.asc_nulls_first()

    def reversed(self) -> "SortKey":
        return SortKey(self.column, not self.descending, not self.nulls_last)


def asc(column, nulls_last: bool = True) -> SortKey:
    return SortKey(column, False, nulls_last)


def desc(column, nulls_last: bool = True) -> SortKey:
    return SortKey(column, True, nulls_last)


def order_exprs(order: Sequence[SortKey | Column | str]) -> list[Column]:
    out = []
    for term in order:
        if isinstance(term, SortKey):
            out.append(term.expr())
        elif isinstance(term, str):
            out.append(F.col(term).asc_nulls_last())
        else:
            out.append(term)
    return out


def top_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[SortKey | Column | str]) -> DataFrame:
    """The first row of every key under `order` (which should be total)."""
    w = Window.partitionBy(*keys).orderBy(*order_exprs(order))
    rank = "__top_rank"
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) == 1).drop(rank)
