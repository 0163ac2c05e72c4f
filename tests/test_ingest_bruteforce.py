"""Season ingest of recorded responses against a plain pandas reading of the same bodies."""

import datetime as dt
import io
import re

import pandas as pd
import pytest

from pitwall import jobs

MISSING = {"", "NA", "NaN", "None", "null"}


def _int(text):
    """Integer part of integer or decimal text, else None."""
    if text is None:
        return None
    m = re.fullmatch(r"\s*([+-]?)(\d*)(\.\d*)?\s*", text)
    if not m or (m.group(2) == "" and not m.group(3)):
        return None
    value = int(m.group(2) or "0")
    return -value if m.group(1) == "-" else value


def _number(text):
    return float(text) if re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text) else None


def _instant(text):
    try:
        at = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    return at.astimezone(dt.timezone.utc).replace(tzinfo=None) if at.tzinfo else None


READ = {"bigint": _int, "int": _int, "double": _number, "timestamp": _instant, "string": str,
        "boolean": lambda text: {"true": True, "false": False}.get(text.strip().lower())}


def _records(root, dataset):
    """Every data line of the newest usable responses, as text by column name."""
    p = pd.read_parquet(root / "api_payloads.parquet")
    listing = p[(p.dataset == "sessions") & p.session_key.isna() & (p.year == 2025)].sort_values("request_id").iloc[-1]
    keys = set()
    if listing.status == 200 and listing.body:
        lst = pd.read_csv(io.StringIO(listing.body), dtype=str, keep_default_na=False)
        for v in lst["session_key"]:
            m = re.fullmatch(r"\s*([+-]?\d+)(\.0*)?\s*", v)
            if m:
                keys.add(int(m.group(1)))
    rows = []
    d = p[(p.dataset == dataset) & p.session_key.notna()]
    for key in keys:
        cand = d[d.session_key == key]
        if cand.empty:
            continue
        last = cand.sort_values("request_id").iloc[-1]
        if last.status != 200 or not isinstance(last.body, str) or last.body == "":
            continue
        body = pd.read_csv(io.StringIO(last.body), dtype=str, keep_default_na=False, skip_blank_lines=True)
        rows += [{c: None if v is None or v in MISSING else v for c, v in rec.items()} for rec in body.to_dict("records")]
    return rows


DECLARED = ["drivers", "intervals", "stints", "laps", "location", "pit", "position", "race_control", "sessions", "weather"]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("dataset", DECLARED)
def test_every_column_matches_pandas(spark, data_root, scale, dataset):
    stored = getattr(jobs, f"ingest_{dataset}")(spark, str(data_root / scale))
    expected = [tuple(None if rec.get(c) is None else READ[kind](rec[c]) for c, kind in stored.dtypes)
                for rec in _records(data_root / scale, dataset)]
    assert expected and sorted(map(tuple, stored.collect()), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("dataset", ["meetings", "car_data", "team_radio"])
def test_undeclared_columns_match_pandas(spark, data_root, dataset):
    stored = getattr(jobs, f"ingest_{dataset}")(spark, str(data_root / "odd"))
    keys = ["meeting_key", "session_key"]
    expected = [(*[_int(rec.get(k) or "") for k in keys], sorted((c, v) for c, v in rec.items() if c not in keys))
                for rec in _records(data_root / "odd", dataset)]
    got = [(r.meeting_key, r.session_key, sorted(r.fields.items())) for r in stored.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
