"""Overtakes, pit losses, undercuts and lap traces against plain Python over whole histories.

Besides the stored tables, each is tried on made-up races on a coarse clock, where many
things happen at once and cars often share a position.
"""

import datetime as dt
import math
import random
from itertools import combinations
from statistics import median

import pandas as pd
import pytest

from conftest import assert_same_rows
from pitwall import jobs
from pitwall.plans import duels, track

START = dt.datetime(2025, 5, 1, 12, tzinfo=dt.timezone.utc)
KEYS = ["meeting_key", "session_key", "driver_number"]
CAR = "meeting_key long, session_key long, driver_number int"


def when(text):
    try:
        at = dt.datetime.fromisoformat(text)
    except (TypeError, ValueError):
        return None
    return at.astimezone(dt.timezone.utc).replace(tzinfo=None) if at.tzinfo else None


def clock(steps):
    """A time of the made-up races, written in one of two zones."""
    at = START + dt.timedelta(seconds=97 * steps)
    return (at.astimezone(dt.timezone(dt.timedelta(hours=8))) if steps % 2 else at).isoformat()


def clean(value):
    return None if value is None or value != value else value


def rows_of(df, columns):
    return [tuple(clean(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]


def histories(positions):
    """{(meeting, session): {car: sorted [(date, position)]}} with the lowest position of each date."""
    found = {}
    for m, s, car, date, position in rows_of(positions, [*KEYS, "date", "position"]):
        if when(date) is not None and position is not None:
            at = found.setdefault((m, s), {}).setdefault(car, {})
            at[when(date)] = min(position, at.get(when(date), position))
    return {k: {car: sorted(h.items()) for car, h in cars.items()} for k, cars in found.items()}


def held(history, at):
    return next((p for t, p in reversed(history) if t <= at), None)


def expected_overtakes(positions):
    out = []
    for session, cars in histories(positions).items():
        for a, b in combinations(sorted(cars), 2):
            ahead, passes = None, {}
            for t in sorted({t for c in (a, b) for t, _ in cars[c]}):
                pa, pb = held(cars[a], t), held(cars[b], t)
                if pa is None or pb is None or pa == pb:
                    continue
                first = a if pa < pb else b
                if ahead not in (None, first):
                    passes.setdefault((first, ahead), []).append(t)
                ahead = first
            out += [(*session, *pair, len(ts), min(ts), max(ts)) for pair, ts in passes.items()]
    return pd.DataFrame(out, columns=["meeting_key", "session_key", "driver_number", "passed_driver_number", "passes",
                                      "first_pass", "last_pass"])


def made_up_positions(seed, cars=6, steps=60):
    pick = random.Random(seed)
    rows = []
    for t in range(steps):
        for car in pick.sample(range(1, cars + 1), pick.choice([0, 1, 2, 2, cars])):
            rows.append((1, seed, car, clock(t), pick.choice([pick.randint(1, cars), pick.randint(1, cars), None])))
    rows += [(1, seed, 1, "no date", 1), (1, seed, 2, "1999-01-01T00:00:00+00:00", 3), rows[3], rows[5]]
    pick.shuffle(rows)
    return pd.DataFrame(rows, columns=[*KEYS, "date", "position"], dtype=object)


def test_overtakes_equal_a_replay(spark):
    positions = pd.concat([made_up_positions(seed) for seed in range(6)])
    df = spark.createDataFrame(rows_of(positions, list(positions)), f"{CAR}, date string, position int")
    expected = expected_overtakes(positions)
    assert len(expected) > 60
    assert_same_rows(duels.overtakes(df, bucket_seconds=300).toPandas(), expected)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_overtakes_of_stored_positions(spark, data_root, scale):
    expected = expected_overtakes(pd.read_parquet(data_root / scale / "positions.parquet"))
    assert_same_rows(jobs.overtakes(spark, str(data_root / scale)).toPandas(), expected)


def expected_undercuts(pit, positions, intervals):
    places, out = histories(positions), set()
    stops, gaps = {}, {}
    for m, s, car, date, seconds in rows_of(pit, [*KEYS, "date", "pit_duration"]):
        if when(date) is not None:
            at = stops.setdefault((m, s, car), {})
            at[when(date)] = max(seconds or 0, at.get(when(date), 0))
    for m, s, car, date, text in rows_of(intervals, [*KEYS, "date", "interval"]):
        if when(date) is not None:
            gaps.setdefault((m, s, car), []).append((when(date), text is None, text or ""))
    for (m, s, car), own in stops.items():
        cars = places.get((m, s), {})
        for first in own:
            known = [g for g in gaps.get((m, s, car), []) if g[0] <= first]
            latest = min((g for g in known if g[0] == max(known)[0]), key=lambda g: g[1:], default=None)
            try:
                gap = float(latest[2].strip().removeprefix("+"))
            except (TypeError, ValueError):
                continue
            if gap > 2 or car not in cars:
                continue
            for rival, history in cars.items():
                later = [t for t in stops.get((m, s, rival), {}) if t > first]
                mine, theirs = held(cars[car], first), held(history, first)
                if later and mine is not None and theirs == mine - 1:
                    left = min(later) + dt.timedelta(seconds=stops[m, s, rival][min(later)])
                    out.add((m, s, car, rival, first, min(later), gap, held(cars[car], left) < held(history, left)))
    return pd.DataFrame(sorted(out), columns=[*KEYS, "rival_number", "first_stop", "rival_stop", "gap", "gained"])


def test_undercuts_equal_a_replay(spark):
    positions = pd.concat([made_up_positions(seed) for seed in range(4)])
    pick = random.Random(1)
    # Car 6 never stops; some stops repeat with another duration or none.
    pit = pd.DataFrame([(1, pick.randrange(4), pick.randint(1, 5), clock(pick.randrange(60)), pick.choice([None, 25.5, 200.0]))
                        for _ in range(70)] + [(1, 1, 2, "soon", 20.0)], columns=[*KEYS, "date", "pit_duration"])
    intervals = pd.DataFrame([(1, pick.randrange(4), pick.randint(1, 6), clock(pick.randrange(60)),
                               pick.choice(["1.5", " +0.7 ", "2.0", "2.001", "+1 LAP", None])) for _ in range(500)],
                             columns=[*KEYS, "date", "interval"])
    frames = [spark.createDataFrame(rows_of(t, list(t)), f"{CAR}, date string, {last}") for t, last in (
        (pit, "pit_duration double"), (positions, "position int"), (intervals, "interval string"))]
    expected = expected_undercuts(pit, positions, intervals)
    assert len(expected) > 10 and set(expected.gained) == {True, False}
    assert_same_rows(duels.undercut_outcome(*frames, bucket_seconds=300).toPandas(), expected)


def expected_losses(pit, laps, race_control):
    periods, greens = {}, {}
    control = rows_of(race_control, ["meeting_key", "session_key", "date", "flag", "scope", "message"])
    kinds = lambda text: ("VSC" if "VIRTUAL SAFETY CAR DEPLOYED" in text else "SC" if "SAFETY CAR DEPLOYED" in text else None,
                          "VSC" if "VIRTUAL SAFETY CAR ENDING" in text else
                          "SC" if "SAFETY CAR IN THIS LAP" in text and "VIRTUAL" not in text else None)
    for m, s, date, flag, scope, _ in control:
        if flag == "GREEN" and scope == "Track" and when(date):
            greens.setdefault((m, s), []).append(when(date))
    for m, s, date, _, _, text in control:
        if when(date) and kinds(text.upper())[0]:
            ends = [when(d) for m2, s2, d, _, _, other in control if (m2, s2) == (m, s) and when(d) and when(d) > when(date)
                    and kinds(other.upper())[1] == kinds(text.upper())[0]]
            ends += [g for g in greens.get((m, s), []) if g > when(date)]
            periods.setdefault((m, s), []).append((when(date), min(ends, default=dt.datetime.max)))
    driven, stops, out = {}, {}, []
    for *car, lap, date, seconds, leaving in rows_of(laps, [*KEYS, "lap_number", "date_start", "lap_duration", "is_pit_out_lap"]):
        driven[(*car, lap)] = (when(date), seconds, leaving)
    for *car, lap, seconds in rows_of(pit, [*KEYS, "lap_number", "pit_duration"]):
        known = stops.setdefault(tuple(car), {})
        known[lap] = max((x for x in (seconds, known.get(lap)) if x is not None), default=None)
    for car, own in stops.items():
        previous = 0
        for n in sorted(own):
            times = []
            for lap in range(previous + 2, n):
                began, seconds, leaving = driven.get((*car, lap), (None, None, True))
                if began and seconds is not None and not leaving:
                    end = began + dt.timedelta(seconds=seconds)
                    if not any(a < end and began < b for a, b in periods.get(car[:2], [])):
                        times.append(seconds)
            middle = median(times) if times else None
            parts = [driven.get((*car, lap), (None, None))[1] for lap in (n, n + 1)]
            lost = sum(parts) - 2 * middle if None not in (*parts, middle) else None
            out.append((*car, n, own[n], len(times), middle, lost))
            previous = n
    return pd.DataFrame(out, columns=[*KEYS, "lap_number", "pit_duration", "green_laps", "median_lap", "time_lost"])


def test_pit_losses_with_early_green_flags_and_open_periods(spark):
    pick = random.Random(2)
    laps, pit, control = [], [], []
    for session in (1, 2):
        for car in (1, 2, 3):
            for lap in range(1, 41):
                laps.append((1, session, car, lap, pick.choice([clock(lap)] * 9 + [None]), pick.choice([80.0, 97.0, 110.25, None]),
                             pick.random() < 0.05))
            pit += [(1, session, car, lap, pick.choice([None, 22.5, 30.0])) for lap in pick.sample(range(2, 41), 4)]
        for t, flag, scope, text in ((5, None, None, "SAFETY CAR DEPLOYED"), (8, "GREEN", "Track", "GREEN LIGHT"),
                                     (11, None, None, "SAFETY CAR IN THIS LAP"), (15, None, None, "VIRTUAL SAFETY CAR DEPLOYED"),
                                     (16, "GREEN", "Sector", "CLEAR"), (17, None, None, "Virtual safety car ending")):
            control.append((1, session, clock(t), flag, scope, text))
    control.append((1, 2, clock(30), None, None, "SAFETY CAR DEPLOYED"))
    laps, pit = laps + laps[:9], pit + [(*pit[0][:4], 99.0)]
    frames = [pd.DataFrame(rows, columns=columns) for rows, columns in (
        (pit, [*KEYS, "lap_number", "pit_duration"]),
        (laps, [*KEYS, "lap_number", "date_start", "lap_duration", "is_pit_out_lap"]),
        (control, ["meeting_key", "session_key", "date", "flag", "scope", "message"]))]
    dfs = [spark.createDataFrame(rows, ddl) for rows, ddl in (
        (pit, f"{CAR}, lap_number int, pit_duration double"),
        (laps, f"{CAR}, lap_number int, date_start string, lap_duration double, is_pit_out_lap boolean"),
        (control, "meeting_key long, session_key long, date string, flag string, scope string, message string"))]
    expected = expected_losses(*frames)
    assert expected.time_lost.notna().sum() > 8
    assert_same_rows(duels.pit_window_loss(*dfs).toPandas(), expected)


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_stops_of_stored_tables(spark, data_root, scale):
    root = data_root / scale
    table = lambda name: pd.read_parquet(root / f"{name}.parquet")
    assert_same_rows(jobs.pit_window_loss(spark, str(root)).toPandas(), expected_losses(table("pit"), table("laps"), table("race_control")))
    assert_same_rows(jobs.undercut_outcome(spark, str(root)).toPandas(),
                     expected_undercuts(table("pit"), table("positions"), table("intervals")))


def expected_traces(locations, laps):
    begun, out, paths = {}, [], {}
    for *car, lap, date, seconds in rows_of(laps, [*KEYS, "lap_number", "date_start", "lap_duration"]):
        if when(date):
            begun.setdefault(tuple(car), set()).add((when(date), lap, seconds))
    order = lambda r: (r[:3], when(r[3]), r[4:])
    for *car, date, x, y, z in sorted({r for r in rows_of(locations, [*KEYS, "date", "x", "y", "z"]) if when(r[3]) and any(r[4:])}, key=order):
        at = when(date)
        last = max((b for b in begun.get(tuple(car), ()) if b[0] <= at), key=lambda b: b[:2], default=None)
        if last is None or (last[2] is not None and at >= last[0] + dt.timedelta(seconds=last[2])):
            out.append((*car, at, x, y, z, None, None, None))
            continue
        length, point = paths.get((*car, last[1]), (0.0, (x, y, z)))
        length += math.dist(point, (x, y, z))
        paths[(*car, last[1])] = (length, (x, y, z))
        out.append((*car, at, x, y, z, last[1], (at - last[0]).total_seconds(), length))
    return pd.DataFrame(out, columns=[*KEYS, "date", "x", "y", "z", "lap_number", "lap_seconds", "lap_distance"])


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_lap_traces_equal_a_replay(spark, data_root, scale):
    root = data_root / scale
    expected = expected_traces(pd.read_parquet(root / "locations.parquet"), pd.read_parquet(root / "laps.parquet"))
    laps, locations = (spark.read.parquet(str(root / f"{t}.parquet")) for t in ("laps", "locations"))
    assert expected.lap_number.notna().any()
    # Buckets shorter than a lap: its distance is carried on.
    assert_same_rows(track.lap_traces(locations, laps, bucket_seconds=20).toPandas(), expected)


def test_lap_traces_keep_one_of_equal_samples(spark):
    # Made-up rows: the first three are equal, the fourth writes the same instant in another zone.
    at = [("2025-05-30T11:00:01+00:00", 0.0), ("2025-05-30T11:00:01+00:00", -0.0), ("2025-05-30T11:00:01+00:00", 0.0),
          ("2025-05-30T13:00:01+02:00", 0.0), ("2025-05-30T11:00:02+00:00", 3.0)]
    locations = spark.createDataFrame([(10, 1, 4, date, x, 1.0, 0.0) for date, x in at],
                                      "meeting_key long, session_key long, driver_number int, date string, x double, y double, z double")
    laps = spark.createDataFrame([(10, 1, 4, 1, "2025-05-30T11:00:00+00:00", 90.0)] * 2,
                                 "meeting_key long, session_key long, driver_number int, lap_number int, date_start string, lap_duration double")
    got = track.lap_traces(locations, laps, bucket_seconds=2).select("x", "lap_seconds", "lap_distance").collect()
    assert sorted(map(str, map(tuple, got))) == ["(0.0, 1.0, 0.0)", "(0.0, 1.0, 0.0)", "(3.0, 2.0, 3.0)"]
