"""Season reports on a made-up season of many races, and fits and lap pieces against plain Python.

The season is made up for the test, on a coarse clock: drivers change cars and teams, miss races,
share finishing places and set equal lap times that end at the same moment.
"""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest

from conftest import assert_same_rows, duck, plan_sql
from pitwall import jobs
from pitwall.streaming import battles_query, battles_table, file_stream, run_to_end
from test_duels import KEYS, rows_of, when

START = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)


def clock(seconds):
    """A time in one of two zones, or now and then unreadable text."""
    at = START + dt.timedelta(seconds=seconds)
    return at.astimezone(dt.timezone(dt.timedelta(hours=8 * random.randrange(2)))).isoformat() if random.random() < 0.97 else "soon"


def season():
    """Tables of 14 race weekends with a qualifying and a race session each."""
    random.seed(11)
    people = [f"Driver {c}" for c in "ABCDEF"]
    seats = {name: (i + 1, f"Team {i // 2}") for i, name in enumerate(people)}
    tables = {name: [] for name in ("sessions", "drivers", "stints", "positions", "laps", "pit", "race_control", "intervals")}
    for key in range(28):
        meeting, race, begin = 100 + key // 2, key % 2, 86_400 * (key // 3)  # some sessions begin together
        tables["sessions"].append((key, meeting, "Race" if race else "Qualifying", "Race", key % 5 // 2, "Bay", "Land", "Town",
                                   clock(begin), None))
        for name in people:
            if random.random() < 0.2:
                seats[name] = (seats[name][0] + 10 * random.randrange(2), f"Team {random.randrange(3)}")
            number, team = seats[name]
            if random.random() < 0.15 or any(d[0] == key and d[2] == number for d in tables["drivers"]):
                continue
            car = (key, meeting, number)
            tables["drivers"].append((*car, name[-3:], name + " " * random.randrange(2), "X", "Y", "ACR",
                                      random.choice([None, "NRL"]), team, "FFF", "url"))
            for _ in range(6):
                tables["positions"].append((*car, clock(begin + 10 * random.randrange(30)), random.choice([None, 1, 2, 3, 4])))
                tables["intervals"].append((*car, clock(begin + 15 * random.randrange(20) + random.choice([0, 0.000001])), None,
                                            random.choice(["0.4", "+1.0", "1.001", "+1 LAP", None, " 0.9 "])))
            for lap in range(1, random.choice([8, 11, 12])):
                sectors = [random.choice([None, 9.5, 10.0]) for _ in range(3)]
                tables["laps"].append((*car, lap, clock(begin + 30 * lap), random.choice([None, 28.0, 29.0, 30.0, 30.5]), *sectors,
                                       lap == 5))
            tables["stints"] += [(*car, 1, "SOFT", 1, 4, random.randrange(4)), (*car, 2, random.choice(["HARD", "SOFT"]), 5, None, 0)]
            tables["pit"].append((*car, 4, clock(begin + 150), random.choice([None, 20.5])))
        tables["race_control"].append((key, meeting, clock(begin + 45), None, "NOTE, \"A\""))
    return tables


CAR = ["session_key", "meeting_key", "driver_number"]
COLUMNS = {
    "sessions": ["session_key", "meeting_key", "session_name", "session_type", "circuit_key", "circuit_short_name",
                 "country_name", "location", "date_start", "date_end"],
    "drivers": [*CAR, "broadcast_name", "full_name", "first_name", "last_name", "name_acronym", "country_code", "team_name",
                "team_colour", "headshot_url"],
    "stints": [*CAR, "stint_number", "compound", "lap_start", "lap_end", "tyre_age_at_start"],
    "positions": [*CAR, "date", "position"],
    "laps": [*CAR, "lap_number", "date_start", "lap_duration", "duration_sector_1", "duration_sector_2", "duration_sector_3",
             "is_pit_out_lap"],
    "pit": [*CAR, "lap_number", "date", "pit_duration"],
    "race_control": ["session_key", "meeting_key", "date", "driver_number", "message"],
    "intervals": [*CAR, "date", "gap_to_leader", "interval"]}
WHOLE = ("driver_number", "position", "lap_number", "lap_start", "lap_end", "tyre_age_at_start", "circuit_key", "stint_number")
TEXT = ("date_end", "gap_to_leader")


@pytest.fixture(scope="module")
def made_up(tmp_path_factory):
    root = tmp_path_factory.mktemp("season")
    for name, rows in season().items():
        df = pd.DataFrame(rows + rows[::5], columns=COLUMNS[name])  # every fifth row arrives twice
        types = {c: "Int32" for c in WHOLE if c in df} | {c: "string" for c in TEXT if c in df}
        df.astype(types).to_parquet(root / f"{name}.parquet", index=False)
    return root


@pytest.mark.parametrize("name", ["stint_details", "race_classification", "driver_history", "form_guide", "session_timeline",
                                  "live_battles"])
def test_many_races(spark, made_up, name):
    expected = duck(made_up, plan_sql(name))
    assert len(expected) > 20
    assert_same_rows(getattr(jobs, name)(spark, str(made_up)).toPandas(), expected)


def test_battles_grow_and_join_across_restarts(spark, made_up, scratch):
    rows = pd.read_parquet(made_up / "intervals.parquet").sample(frac=1, random_state=3)
    source, target, checkpoint = (str(scratch / part) for part in ("source", "target", "checkpoint"))
    schema = spark.read.parquet(str(made_up / "intervals.parquet")).schema
    for part in range(4):
        batch = pd.concat([rows[part::4], rows[:20]])  # shuffled, and some rows come every time
        spark.createDataFrame(batch.astype(object).where(batch.notna(), None).values.tolist(), schema).coalesce(1).write.mode(
            "append").parquet(source)
        run_to_end(battles_query(file_stream(spark, source, schema), target, checkpoint))
    assert_same_rows(battles_table(spark, target).read().toPandas(), duck(made_up, plan_sql("live_battles")))


@pytest.mark.parametrize("table", ["made_up", "sf0.1"])
def test_expected_lap_times(spark, data_root, made_up, table):
    root = made_up if table == "made_up" else data_root / table
    got = jobs.expected_lap_times(spark, str(root)).toPandas()
    points = duck(root, plan_sql("tyre_degradation").split("g AS (")[0].rstrip(" ,\n") + " SELECT count(*) AS n FROM pts "
                  "WHERE session_key IN (SELECT session_key FROM sessions WHERE session_name = 'Race')")
    assert len(got) == points["n"][0] > 0
    for _, race in got.groupby("session_key"):
        design = np.column_stack([pd.get_dummies(race.driver_number), pd.get_dummies(race.compound), race.tyre_age,
                                  race.lap_number]).astype(float)
        fitted = design @ np.linalg.lstsq(design, race.lap_duration.to_numpy(), rcond=1e-10)[0]
        assert np.allclose(race.expected, fitted, rtol=0, atol=1e-6)
        left = race.lap_duration - race.expected
        assert left.groupby(race.driver_number).sum().abs().max() < 1e-6 and left.groupby(race.compound).sum().abs().max() < 1e-6


@pytest.mark.parametrize("table", ["made_up", "odd"])
def test_driver_ratings(spark, data_root, made_up, table):
    """Newton's method on the stated objective, over duels listed one by one."""
    root = made_up if table == "made_up" else data_root / table
    read = lambda name: pd.read_parquet(root / f"{name}.parquet").astype(object).replace({pd.NA: None})
    races = set(read("sessions").query("session_name == 'Race'").session_key)
    names = {(s, n): name.strip() for s, n, name in rows_of(read("drivers"), ["session_key", "driver_number", "full_name"])}
    finish = {}
    for s, n, date, position in rows_of(read("positions"), ["session_key", "driver_number", "date", "position"]):
        if s in races and (s, n) in names and when(date) and position is not None:
            finish[s, n] = max(finish.get((s, n), (when(date), -position)), (when(date), -position))
    duels = [(names[a], names[b]) for a in finish for b in finish
             if a[0] == b[0] and -finish[a][1] < -finish[b][1] and names[a] != names[b]]
    people = sorted({name for duel in duels for name in duel})
    won, lost = ([people.index(d[i]) for d in duels] for i in (0, 1))
    sides = np.eye(len(people))[won] - np.eye(len(people))[lost]
    rating = np.zeros(len(people))
    for _ in range(50):
        miss = 1 / (1 + np.exp(sides @ rating))
        slope = sides.T @ miss - rating
        rating += np.linalg.solve(sides.T @ (sides * (miss * (1 - miss))[:, None]) + np.eye(len(people)), slope)
    assert np.abs(slope).max() < 1e-9
    got = jobs.driver_ratings(spark, str(root)).toPandas().sort_values("full_name")
    assert list(got.full_name) == people and got.duels.sum() == 2 * len(duels)
    assert list(got.wins) == [won.count(i) for i in range(len(people))]
    assert np.allclose(np.log(got.strength), rating, rtol=0, atol=1e-7)


def lap_pieces(locations, laps, pieces=25):
    """{car: seconds of each piece of its fastest lap}, walked sample by sample."""
    best, samples, found = {}, {}, {}
    for *car, lap, start, seconds in rows_of(laps, [*KEYS, "lap_number", "date_start", "lap_duration"]):
        if seconds is not None:
            best[tuple(car)] = min(best.get(tuple(car), (seconds, lap, start)), (seconds, lap, start), key=lambda b: b[:2])
    for *car, date, x, y, z in rows_of(locations, [*KEYS, "date", "x", "y", "z"]):
        seconds, _, start = best.get(tuple(car), (0, 0, None))
        if when(start) and when(date) and (x, y, z) != (0, 0, 0):
            at = (when(date) - when(start)).total_seconds()
            if 0 <= at < seconds:
                samples.setdefault(tuple(car), {}).setdefault(at, []).append((x, y, z))
    for car, seen in samples.items():
        times = sorted(seen)
        if max(b - a for a, b in zip([0, *times], [*times, best[car][0]])) > 10:
            continue
        steps = [np.linalg.norm(np.subtract(min(seen[b]), min(seen[a]))) for a, b in zip(times, times[1:])]
        way = np.concatenate([[0.0], np.cumsum(steps)])
        moving = np.concatenate([[True], np.diff(way) > 0])  # of samples at one distance, the first
        reached = np.interp(np.linspace(0, way[-1], pieces + 1), way[moving], np.array(times)[moving])
        # A car that waited goes on from its last moment there.
        for k, end in enumerate(np.linspace(0, way[-1], pieces + 1)):
            i = int(np.searchsorted(way, end, side="left"))
            if 0 < i < len(way):
                reached[k] = times[i - 1] + (end - way[i - 1]) / (way[i] - way[i - 1]) * (times[i] - times[i - 1])
        found[car] = np.diff(reached)
    return found


def check_pieces(got, expected):
    assert len(got) == 25 * len(expected)
    for car, rows in got.groupby(KEYS):
        assert np.allclose(rows.sort_values("piece").seconds, expected[car], atol=1e-5)
    ranks = got.groupby(["session_key", "piece"]).seconds.rank(method="min")
    assert (ranks == got["rank"]).all()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_track_dominance(spark, data_root, scale):
    read = lambda name: pd.read_parquet(data_root / scale / f"{name}.parquet")
    expected = lap_pieces(read("locations"), read("laps"))
    assert expected
    check_pieces(jobs.track_dominance(spark, str(data_root / scale)).toPandas(), expected)


def test_laps_with_waits_and_without_movement(spark, scratch):
    """Car 1 waits on its way, car 2 never moves, car 3 is not seen for 11 seconds."""
    at = lambda s: (START + dt.timedelta(seconds=s)).isoformat()
    places = {1: [(1, 0), (5, 40), (12, 40), (20, 100), (28, 100)], 2: [(5, 7), (14, 7), (23, 7)],
              3: [(1, 0), (12, 50), (22, 100)], 4: [(0, 0), (10, 10), (20, 90), (29.5, 100)]}
    locations = pd.DataFrame([(9, 1, car, at(s), float(x), 1.0, 0.0) for car, seen in places.items() for s, x in seen for _ in "ab"],
                             columns=[*CAR, "date", "x", "y", "z"])
    laps = pd.DataFrame([(9, 1, car, 2, at(0), 30.0) for car in places], columns=[*CAR, "lap_number", "date_start", "lap_duration"])
    locations.to_parquet(scratch / "locations.parquet")
    laps.to_parquet(scratch / "laps.parquet")
    got = jobs.track_dominance(spark, str(scratch)).toPandas()
    seconds = got.pivot(index="piece", columns="driver_number", values="seconds")
    assert list(seconds.columns) == [1, 2, 4] and (seconds[2] == 0).all()
    assert np.isclose(seconds[1].sum(), 19) and np.isclose(seconds[1][11], 7 + 4 * 8 / 60)
    check_pieces(got[got.driver_number != 2].assign(rank=got[got.driver_number != 2].groupby("piece").seconds.rank(method="min")),
                 {k: v for k, v in lap_pieces(locations, laps).items() if k[2] != 2})
