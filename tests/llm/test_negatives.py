"""Hard negatives against brute force, over blocks and buckets small enough to matter."""

import math
import random

import pytest
from pyspark.sql import functions as F

from pitwall.llm import negatives

ROWS = "vec_id long, embedding array<float>, label int, id long, vector string"


def expected(rows, positives=5, count=10):
    seen = {}
    for key, vector, label, *_ in rows:
        if key is None or vector is None or label is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        seen[key] = min(seen.get(key, (label, vector)), (label, vector))
    whole = {k: (label, [math.floor(256 * x) for x in v]) for k, (label, v) in seen.items()}
    score = lambda a, b: sum(x * y for x, y in zip(whole[a][1], whole[b][1]))
    out = []
    for a in (k for k in whole if k % 10 == 0):
        ranked = sorted(((-score(a, k), k) for k in whole if k != a))
        same = [(k, -s) for s, k in ranked if whole[k][0] == whole[a][0]][:positives]
        for p, ps in same:
            fits = [(k, -s) for s, k in ranked if whole[k][0] != whole[a][0] and 30 * ps <= -100 * s <= 90 * ps][:count]
            out += [(a, p, i, k, ps, s) for i, (k, s) in enumerate(fits, 1)]
    return sorted(out)


def vectors(seed, n, width, spread):
    """Clusters of made-up vectors of very different lengths, in halves and quarters for many ties."""
    pick = random.Random(seed)
    centres = [[pick.gauss(0, 1) for _ in range(width)] for _ in range(4)]
    rows = []
    for i in range(n):
        size = pick.choice(spread)
        rows.append((i, [round(4 * size * (c + pick.gauss(0, 0.7))) / 4 for c in centres[i % 4]],
                     (i + (i % 7 == 0)) % 4, 1, "x"))
    return rows


@pytest.mark.parametrize("spread", [[1], [0.25, 1, 20]])
def test_equals_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(negatives, "ROW_BLOCK", 150)
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", 20)
    rows = vectors(3, 400, 6, spread)
    rows += [(400, None, 1, 1, "x"), (401, [1.0, None], 1, 1, "x"), (402, [math.nan] * 6, 1, 1, "x"), (410, [0.0] * 6, 1, 1, "x"),
             (403, [math.inf] * 6, 1, 1, "x"), (404, rows[1][1], None, 1, "x"), (None, rows[1][1], 1, 1, "x"),
             (405, [2.0, 2.0], 1, 1, "x"), (406, [], 1, 1, "x"), rows[20], rows[21], (22, [9.0] * 6, 0, 1, "x")]
    df = spark.createDataFrame(rows, ROWS).repartition(5)
    got = negatives.hard_negatives(df, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == expected(rows)


def test_small_buckets_skip_rows_without_losing_any(monkeypatch):
    import numpy as np

    monkeypatch.setattr(negatives, "BUCKET", 64)
    pick = np.random.default_rng(5)
    rows = np.round(pick.normal(size=(2000, 3)) * pick.choice([5, 50, 500], size=(2000, 1)))
    index = negatives.buckets(rows, np.arange(2000), np.zeros(2000))
    looked_at = 0
    for anchor in rows[:40]:
        scores = rows @ anchor
        low, high = np.quantile(scores, [0.9, 0.95])
        length = float(np.sqrt(anchor @ anchor))
        found = [b.ids[b.candidates(anchor, length, low, high)] for b in index]
        looked_at += sum(map(len, found))
        assert set(np.flatnonzero((scores >= low) & (scores <= high))) <= set(np.concatenate(found).tolist())
    assert looked_at < 0.5 * 40 * 2000


def test_no_rows_and_no_anchors(spark):
    df = spark.createDataFrame(vectors(1, 30, 4, [1]), ROWS)
    assert negatives.hard_negatives(df.where("false"), F.col("vec_id") % 10 == 0).count() == 0
    assert negatives.hard_negatives(df, F.lit(False)).count() == 0
