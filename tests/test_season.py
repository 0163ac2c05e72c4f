"""Season tables worked out by hand. All names and rows are made up for the test."""

import pytest

from pitwall.plans import season


@pytest.fixture(scope="module")
def tables(spark):
    sessions = [(1, 10, "Race", "Race", "2025-05-01T10:00:00+00:00"), (2, 20, "Sprint", "Race", "2025-04-01T10:00:00+00:00"),
                (3, 10, "Qualifying", "Qualifying", "2025-04-30T10:00:00+00:00")]
    drivers = [(s, n, name, team) for s in (1, 2, 3) for n, name, team in
               ((5, "Ari ASH ", "Red"), (6, "Bo BIRCH", "Red"), (7, "Cy CEDAR", "Blue")) if (s, n) != (2, 7)]
    positions = [(10, 1, 5, "2025-05-01T11:00:00+00:00", 1), (10, 1, 5, "2025-05-01T12:00:00+00:00", 2),
                 (10, 1, 6, "2025-05-01T12:00:00+00:00", 11), (10, 1, 7, "2025-05-01T12:00:00+00:00", 1),
                 (10, 1, 7, "someday", 9), (20, 2, 5, "2025-04-01T12:00:00+00:00", 3),
                 (20, 2, 6, "2025-04-01T12:00:00+00:00", 1), (20, 2, 7, "2025-04-01T12:00:00+00:00", 2)]
    laps = [(10, 3, 5, 80.5), (10, 3, 5, 79.5), (10, 3, 6, 79.0), (10, 3, 7, None)]
    entry = "meeting_key long, session_key long, driver_number int"
    return {
        "sessions": spark.createDataFrame(sessions + sessions[:1], "session_key long, meeting_key long, session_name string, "
                                          "session_type string, date_start string"),
        "drivers": spark.createDataFrame(drivers + drivers[:2], "session_key long, driver_number int, full_name string, "
                                         "team_name string"),
        "positions": spark.createDataFrame(positions + positions[:3], f"{entry}, date string, position int"),
        "laps": spark.createDataFrame(laps + laps[:1], f"{entry}, lap_duration double")}


def test_championship_standings(tables):
    rows = season.championship_standings(tables["sessions"], tables["positions"], tables["drivers"]).collect()
    assert sorted(map(tuple, rows)) == [
        (10, "driver", "Ari ASH", 18, 24, 2), (10, "driver", "Bo BIRCH", 0, 8, 3), (10, "driver", "Cy CEDAR", 25, 25, 1),
        (10, "team", "Blue", 25, 25, 2), (10, "team", "Red", 18, 32, 1),
        (20, "driver", "Ari ASH", 6, 6, 2), (20, "driver", "Bo BIRCH", 8, 8, 1), (20, "team", "Red", 14, 14, 1)]


def test_teammate_duels(tables):
    rows = season.teammate_duels(tables["sessions"], tables["drivers"], tables["laps"], tables["positions"]).collect()
    assert list(map(tuple, rows)) == [("Red", "Ari ASH", "Bo BIRCH", 1, 0, 1, 0.5, 2, 1, 1)]
