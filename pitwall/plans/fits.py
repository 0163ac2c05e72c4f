"""Lap times that a race's own laps make likely, to see where cars lost time."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.plans import SESSION
from pitwall.plans.laps import tyre_age_points
from pitwall.plans.race import typed_sessions

CELL = (*SESSION, "driver_number", "compound")
# Relative size below which a direction of the fit counts as not determined by the laps.
UNDETERMINED = 1e-11


def _fit(cells: pd.DataFrame) -> pd.DataFrame:
    """Least squares of one race from the sums of each car and compound: one constant for each
    cell, and the seconds for a lap of tyre age and of race distance."""
    columns = pd.concat([pd.get_dummies(cells["driver_number"]), pd.get_dummies(cells["compound"])], axis=1).to_numpy(float)
    laps, slopes = cells["laps"].to_numpy(float), cells[["age", "lap"]].to_numpy(float)
    squares = cells[["age_age", "age_lap", "lap_lap"]].sum()
    cross = columns.T @ slopes
    normal = np.block([[columns.T @ (laps[:, None] * columns), cross],
                       [cross.T, np.array([[squares["age_age"], squares["age_lap"]], [squares["age_lap"], squares["lap_lap"]]])]])
    right = np.concatenate([columns.T @ cells["time"].to_numpy(), cells[["age_time", "lap_time"]].sum().to_numpy()])
    # Equal scales first. What the laps leave open has no influence on the fitted times.
    scale = 1 / np.sqrt(np.maximum(np.diag(normal), 1))
    found = scale * (np.linalg.pinv(normal * np.outer(scale, scale), rcond=UNDETERMINED, hermitian=True) @ (scale * right))
    return cells[list(CELL)].assign(constant=columns @ found[:-2], by_age=found[-2], by_lap=found[-1])


def expected_lap_times(sessions: DataFrame, stints: DataFrame, laps: DataFrame, session_name: str = "Race") -> DataFrame:
    """Every timed race lap with the time expected from its car, compound, tyre age and lap number.

    Laps are summed up for each car and compound of a race before the fit, so a task gets a row for
    each of these, however many laps there are.
    """
    races = typed_sessions(sessions).where(F.col("session_name") == session_name).select("session_key").distinct()
    points = tyre_age_points(stints, laps.join(races, "session_key", "left_semi"))
    age, lap, time = F.col("tyre_age").cast("double"), F.col("lap_number").cast("double"), F.col("lap_duration")
    cells = points.groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("laps"), F.sum(age).alias("age"), F.sum(lap).alias("lap"), F.sum(time).alias("time"),
        F.sum(age * age).alias("age_age"), F.sum(age * lap).alias("age_lap"), F.sum(lap * lap).alias("lap_lap"),
        F.sum(age * time).alias("age_time"), F.sum(lap * time).alias("lap_time"))
    fits = cells.groupBy(*SESSION).applyInPandas(
        _fit, "meeting_key long, session_key long, driver_number int, compound string, constant double, by_age double, by_lap double")
    return points.join(fits, list(CELL)).select(
        *SESSION, "driver_number", "lap_number", "stint_number", "compound", "tyre_age", "lap_duration",
        (F.col("constant") + F.col("by_age") * F.col("tyre_age") + F.col("by_lap") * F.col("lap_number")).alias("expected"))
