"""Bucketed as-of join and previous-row operator against brute force.

Small random tables with tied times, NULL times and NULL values; tiny buckets
so that most matches cross bucket boundaries.
"""

import datetime as dt
import random

import pytest

from pitwall.operators import asc, asof_join, top_per_key, desc, with_previous

BASE = dt.datetime(2025, 5, 30, 11, 0, 0)


def _t(sec):
    return None if sec is None else BASE + dt.timedelta(seconds=sec)


def _tables(seed):
    rnd = random.Random(seed)
    left = [(k, i, _t(rnd.choice([None] + list(range(0, 120, 3)))))
            for i, k in enumerate(rnd.choice([1, 2, 3]) for _ in range(60))]
    right = [(rnd.choice([1, 2]), _t(rnd.choice([None] + list(range(0, 120, 7)))),
              rnd.choice([None, 1, 2, 3, 4]), rnd.choice(["a", "b", None]))
             for _ in range(40)]
    return left, right


def _brute(left, right, forward):
    out = {}
    for k, i, t in left:
        best = None
        if t is not None:
            for rk, rt, v, s in right:
                if rk != k or rt is None:
                    continue
                if (rt > t) if forward else (rt <= t):
                    key = (rt.timestamp() if forward else -rt.timestamp(), v is None, v or 0)
                    if best is None or key < best[0]:
                        best = (key, rt, v)
        out[i] = (best[1], best[2]) if best else (None, None)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("bucket", [5, 40, 3600])
def test_asof_matches_brute_force(spark, seed, forward, bucket):
    left, right = _tables(seed)
    l = spark.createDataFrame(left, "k int, i int, t timestamp")
    r = spark.createDataFrame(right, "k int, rt timestamp, v int, s string")
    got = asof_join(l, r, ["k"], "t", "rt", ["v"], ties=[asc("v")], forward=forward,
                    prefix="m_", bucket_seconds=bucket)
    rows = {row.i: (row.m_rt, row.m_v) for row in got.collect()}
    assert len(rows) == len(left)
    assert rows == _brute(left, right, forward)


@pytest.mark.parametrize("seed", [4, 5])
@pytest.mark.parametrize("bucket", [5, 3600])
def test_previous_row_matches_brute_force(spark, seed, bucket):
    rnd = random.Random(seed)
    rows = [(rnd.choice([1, 2]), _t(rnd.choice(range(0, 200, 3))), rnd.choice([1, 2, 3])) for _ in range(80)]
    df = spark.createDataFrame(rows, "k int, t timestamp, p int")
    got = with_previous(df, ["k"], "t", ["p"], order=["p"], bucket_seconds=bucket).collect()
    expect = {}
    for k in (1, 2):
        seq = sorted((t, p) for kk, t, p in rows if kk == k)
        for n, (t, p) in enumerate(seq):
            expect.setdefault((k, t, p), []).append(seq[n - 1] if n else (None, None))
    seen = {}
    for row in got:
        seen.setdefault((row.k, row.t, row.p), []).append((row.prev_t, row.prev_p))
    assert {k: sorted(v, key=str) for k, v in seen.items()} == {k: sorted(v, key=str) for k, v in expect.items()}


def test_top_per_key_orders_nulls_last(spark):
    df = spark.createDataFrame([(1, None, 5), (1, 3, None), (1, 3, 2), (2, None, None)], "k int, a int, b int")
    got = {r.k: (r.a, r.b) for r in top_per_key(df, ["k"], [desc("a"), asc("b")]).collect()}
    assert got == {1: (3, 2), 2: (None, None)}
