"""Relational building blocks used by several queries.

All of them are compositions of built-in DataFrame operations.  The ordered
operators (as-of join, previous row) split every key's time line into
buckets, so one car that holds a large share of the rows is processed by many
tasks instead of one.
"""

from pitwall.operators.asof import asof_join
from pitwall.operators.deal import dealt_out
from pitwall.operators.sequence import with_previous
from pitwall.operators.top import SortKey, asc, desc, top_per_key
from pitwall.operators.union import union_by_name

__all__ = ["asof_join", "with_previous", "top_per_key", "SortKey", "asc", "dealt_out", "desc", "union_by_name"]
