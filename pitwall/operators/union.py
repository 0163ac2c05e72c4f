"""Append frames by column name."""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame


def union_by_name(frames: Sequence[DataFrame], columns: Sequence[str] = ()) -> DataFrame:
    """Append `frames` by column name: `columns` first (NULL where a frame lacks one),
    then every other column in first-seen order; repeated rows are kept."""
    if not frames:
        raise ValueError("union_by_name needs at least one frame")
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    for c in columns:
        if c not in out.columns:
            out = out.selectExpr("*", f"CAST(NULL AS STRING) AS `{c}`")
    rest = [c for c in out.columns if c not in columns]
    return out.select(*columns, *rest)
