"""Approximate quantiles checked against the exact rank bounds, plus queries without SQL."""

import numpy as np
import pandas as pd
import pytest

from pitwall import jobs


def _rank_ok(values, q, v, eps=0.01):
    n = len(values)
    less = int(np.sum(values < v))
    leq = int(np.sum(values <= v))
    return less <= (q + eps) * n and leq >= (q - eps) * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lap_time_quantiles_within_rank_error(spark, data_root, scale):
    root = data_root / scale
    laps = pd.read_parquet(root / "laps.parquet").drop_duplicates(
        ["meeting_key", "session_key", "driver_number", "lap_number"])
    timed = laps[laps.lap_duration.notna()]
    got = jobs.lap_time_quantiles(spark, str(root)).toPandas()
    assert len(got) == timed.groupby(["meeting_key", "session_key"]).ngroups
    for row in got.itertuples():
        vals = timed[(timed.session_key == row.session_key)].lap_duration.to_numpy()
        assert row.timed_laps == len(vals)
        for q, v in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert _rank_ok(vals, q, v) and vals.min() <= v <= vals.max()


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_sample_interval_quantiles_within_rank_error(spark, data_root, scale):
    root = data_root / scale
    loc = pd.read_parquet(root / "locations.parquet", columns=["meeting_key", "session_key", "driver_number", "date"])
    loc["t"] = pd.to_datetime(loc["date"], format="ISO8601", utc=True, errors="coerce")
    got = jobs.sample_interval_quantiles(spark, str(root)).toPandas()
    checked = 0
    for (m, s, d), g in loc.dropna(subset=["t"]).groupby(["meeting_key", "session_key", "driver_number"]):
        ts = np.sort(g["t"].drop_duplicates().to_numpy())
        gaps = np.diff(ts).astype("timedelta64[us]").astype(np.int64) / 1e6
        if len(gaps) == 0:
            continue
        row = got[(got.session_key == s) & (got.driver_number == d)].iloc[0]
        assert row.gaps == len(gaps) and abs(row.max_gap - gaps.max()) < 1e-6
        assert _rank_ok(gaps, 0.5, row.p50) and _rank_ok(gaps, 0.99, row.p99)
        checked += 1
    assert checked == len(got) > 0


def test_clean_locations_rejects_unreadable_dates(spark, scratch):
    from pitwall.plans.track import clean_locations

    rows = [(1, 10, 1, "2025-05-30T11:00:00+00:00", 0.0, 0.0, 0.0), (1, 10, 1, "2025-05-30T11:00:00+00:00", 0.0, 0.0, 0.0),
            (1, 10, 1, "bad", 5.0, 1.0, 1.0), (1, 10, 1, "bad", 5.0, 1.0, 1.0), (1, 10, 1, None, 5.0, 1.0, 1.0),
            (1, 10, 1, "2025-05-30T19:00:01+08:00", 5.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "session_key bigint, meeting_key bigint, driver_number int, date string, "
                                     "x double, y double, z double")
    clean, rejects = clean_locations(df)
    got = sorted((r.date.isoformat(), r.in_garage) for r in clean.collect())
    assert got == [("2025-05-30T11:00:00", True), ("2025-05-30T11:00:01", False)]
    assert sorted((str(r.date_text), r.rows) for r in rejects.collect()) == [("None", 1), ("bad", 2)]


def test_payloads_to_rows_counts_data_lines(spark, data_root):
    import csv
    import io

    root = data_root / "odd"
    p = pd.read_parquet(root / "api_payloads.parquet")
    ok = p[(p.dataset == "race_control") & (p.status == 200) & p.body.notna() & (p.body.str.len() > 0)]
    expected = sum(sum(1 for r in list(csv.reader(io.StringIO(b, newline="")))[1:] if r) for b in ok.body)
    assert jobs.payloads_to_rows(spark, str(root), "race_control").count() == expected
