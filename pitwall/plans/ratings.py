"""Season rating of drivers from who beat whom, fair to those who met different rivals."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.plans.race import typed_sessions
from pitwall.plans.season import finishes, people


def race_duels(sessions: DataFrame, positions: DataFrame, drivers: DataFrame, session_name: str = "Race") -> DataFrame:
    """How often each driver finished a race ahead of each other one: winner, loser, duels."""
    races = typed_sessions(sessions).where(F.col("session_name") == session_name).select("session_key").distinct()
    placed = (finishes(positions).join(races, "session_key", "left_semi").join(people(drivers), ["session_key", "driver_number"])
              .where(F.col("driver").isNotNull()).select("session_key", "driver", "finish"))
    # A race has a few dozen cars at most.
    ahead = placed.select("session_key", F.col("driver").alias("winner"), F.col("finish").alias("won"))
    behind = placed.select("session_key", F.col("driver").alias("loser"), F.col("finish").alias("lost"))
    met = ahead.join(behind, "session_key").where((F.col("won") < F.col("lost")) & (F.col("winner") != F.col("loser")))
    return met.groupBy("winner", "loser").agg(F.count(F.lit(1)).alias("duels"))


def driver_ratings(sessions: DataFrame, positions: DataFrame, drivers: DataFrame) -> DataFrame:
    """Duels, wins and strength of every driver; strengths 2 and 1 mean two wins in three duels.

    Strengths are a logistic regression of the winner on the two drivers, with a penalty of half the
    sum of squared ratings. Every duel is told from both sides, at half weight each: then a
    driver's coefficient as the rival is that as the driver with the other sign, and each is the rating.
    The model holds two numbers for each driver.
    """
    duels = race_duels(sessions, positions, drivers)
    sides = duels.select(F.col("duels"), F.explode(F.array(
        F.struct(F.col("winner").alias("full_name"), F.col("loser").alias("rival"), F.lit(1).alias("won")),
        F.struct(F.col("loser").alias("full_name"), F.col("winner").alias("rival"), F.lit(0).alias("won")))).alias("side")).select(
        "side.*", "duels", (F.col("duels") / 2).alias("weight"))
    totals = sides.groupBy("full_name").agg(F.sum("duels").alias("duels"), F.sum(F.col("duels") * F.col("won")).alias("wins"))
    count = duels.agg(F.sum("duels")).first()[0]
    if not count:
        return totals.withColumn("strength", F.lit(None).cast("double"))

    names = StringIndexer(inputCols=["full_name", "rival"], outputCols=["own", "other"], stringOrderType="alphabetAsc")
    columns = OneHotEncoder(inputCols=["own", "other"], outputCols=["own_column", "other_column"], dropLast=False)
    together = VectorAssembler(inputCols=["own_column", "other_column"], outputCol="features")
    # The penalty is on both coefficients of a driver, and the loss is a mean over duels.
    winner = LogisticRegression(labelCol="won", weightCol="weight", fitIntercept=False, standardization=False,
                                regParam=1 / (2 * count), maxIter=1000, tol=1e-15)
    model = Pipeline(stages=[names, columns, together, winner]).fit(sides)
    people_found = model.stages[0].labelsArray[0]
    ratings = model.stages[-1].coefficients.toArray()
    own, other = ratings[:len(people_found)], ratings[len(people_found):]
    strengths = duels.sparkSession.createDataFrame(
        [(name, float(r)) for name, r in zip(people_found, (own - other) / 2)], "full_name string, rating double")
    return totals.join(strengths, "full_name").select("full_name", "duels", "wins", F.exp("rating").alias("strength"))
