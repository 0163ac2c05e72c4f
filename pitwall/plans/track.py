"""Car location samples: cleaning, coverage, distance, track map and close encounters.

`locations` is the largest table and one car can hold a large share of it,
so every per-car computation here is either a partial aggregation or goes
through the bucketed `with_previous` operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import instant, seconds_between
from pitwall.operators import asof_join, dealt_out, desc, with_previous
from pitwall.operators.asof import time_bucket
from pitwall.plans import ENTRY, SESSION
from pitwall.plans.laps import distinct_laps

SAMPLE = (*ENTRY, "date", "x", "y", "z")


def in_garage():
    return (F.col("x") == 0) & (F.col("y") == 0) & (F.col("z") == 0)


def clean_locations(locations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cleaned, rejects): distinct samples with typed dates and a garage flag, and the distinct
    rows whose date text is unreadable, with that text and how often each arrived."""
    d = locations.groupBy(*SAMPLE).agg(F.count(F.lit(1)).alias("rows")).withColumn("t", instant("date"))
    clean = d.where(F.col("t").isNotNull()).select(
        *ENTRY, F.col("t").alias("date"), "x", "y", "z", in_garage().alias("in_garage"))
    rejects = d.where(F.col("t").isNull()).select(*ENTRY, F.col("date").alias("date_text"), "x", "y", "z", "rows")
    return clean, rejects


def on_track_samples(locations: DataFrame) -> DataFrame:
    """Distinct samples with a readable date, garage samples left out."""
    return (locations.select(*SAMPLE).distinct().where(~in_garage())
            .withColumn("date", instant("date")).where(F.col("date").isNotNull()))


def in_slices(samples: DataFrame, bucket_seconds: int) -> DataFrame:
    """`samples` with `slice`, the time bucket of `t`, dealt out by entry and slice.

    All that is done for each car and slice afterwards needs no further shuffle.
    """
    return dealt_out(samples.withColumn("slice", time_bucket("t", bucket_seconds)), *ENTRY, "slice")


def distance_travelled(locations: DataFrame, bucket_seconds: int = 300) -> DataFrame:
    """3-D distance each car covered per session, summed between consecutive samples.

    Steps are summed within time slices; the steps from one slice to the next come from their ends.
    """
    s = in_slices(locations.select(*SAMPLE, instant("date").alias("t")).where(~in_garage() & F.col("t").isNotNull()),
                  bucket_seconds).withColumn("at", F.struct(F.col("t").alias("date"), "x", "y", "z"))
    order = Window.partitionBy(*ENTRY, "slice").orderBy("t", "x", "y", "z", "date")
    # A repeated row follows its first copy: it adds no distance and is not counted.
    s = s.withColumn("last", F.lag("at").over(order)).withColumn("last_text", F.lag("date").over(order))
    repeated = F.col("last").eqNullSafe(F.col("at")) & F.col("last_text").eqNullSafe(F.col("date"))
    slices = s.groupBy(*ENTRY, "slice").agg(
        F.count(F.when(~repeated, 1)).alias("samples"), F.sum(_distance("at", "last")).alias("inside"),
        F.min("at").alias("first"), F.max("at").alias("end"))
    slices = slices.withColumn("left", F.lag("end").over(Window.partitionBy(*ENTRY).orderBy("slice")))
    return slices.groupBy(*ENTRY).agg(
        F.sum("samples").alias("samples"),
        (F.coalesce(F.sum("inside"), F.lit(0.0)) + F.coalesce(F.sum(_distance("first", "left")), F.lit(0.0))).alias("distance"),
        F.min("first.date").alias("first_sample"), F.max("end.date").alias("last_sample"))


def _distance(a: str, b: str):
    return F.sqrt(sum((F.col(f"{a}.{c}") - F.col(f"{b}.{c}")) ** 2 for c in "xyz"))


def with_path_length(samples: DataFrame, by) -> DataFrame:
    """`samples` with `path`: the length of the way through the samples of the same `by`, in order of
    date, x, y and z, from the first one up to each. `by` should name single laps, not whole sessions."""
    order = Window.partitionBy(*by).orderBy("at")
    s = samples.withColumn("at", F.struct("date", "x", "y", "z")).withColumn("last", F.lag("at").over(order))
    step = F.coalesce(_distance("at", "last"), F.lit(0.0))
    return s.withColumn("step", step).select(*samples.columns, F.sum("step").over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("path"))


def lap_traces(locations: DataFrame, laps: DataFrame, bucket_seconds: int = 300) -> DataFrame:
    """Every sample on the track with its lap, and the seconds and distance since that lap began.

    A sample belongs to the car's last lap begun by then, unless that lap was over already.
    """
    begun = laps.select(*ENTRY, F.col("lap_number").cast("int"), instant("date_start").alias("date_start"), "lap_duration")
    # Adding 0.0 makes a plain zero of -0.0.
    samples = (locations.select(*ENTRY, F.col("date").alias("text"), instant("date").alias("date"),
                                *[(F.col(c) + F.lit(0.0)).alias(c) for c in "xyz"])
               .where(~in_garage() & F.col("date").isNotNull()))
    s = asof_join(samples, begun.distinct(), ENTRY, "date", "date_start", ["lap_number", "lap_duration"],
                  ties=[desc("lap_number"), desc("lap_duration")], bucket_seconds=bucket_seconds, drop_repeats=True)
    since = F.unix_micros("date") - F.unix_micros("date_start")
    driven = F.col("lap_duration").isNull() | (since < F.round(F.col("lap_duration") * 1_000_000))
    on_lap = lambda c: F.when(driven, F.col(c)).alias(c)
    # Samples on no lap need no distance; their time slices keep them from meeting in one task.
    apart = F.when(F.coalesce(driven & F.col("lap_number").isNotNull(), F.lit(False)), F.lit(None)).otherwise(
        time_bucket("date", bucket_seconds))
    s = s.select(*SAMPLE, on_lap("lap_number"), on_lap("date_start"), apart.alias("apart"))
    return with_path_length(s, [*ENTRY, "lap_number", "apart"]).select(
        *SAMPLE, "lap_number", seconds_between("date", "date_start").alias("lap_seconds"),
        F.when(F.col("lap_number").isNotNull(), F.col("path")).alias("lap_distance"))


def track_dominance(locations: DataFrame, laps: DataFrame, pieces: int = 25, longest_gap: float = 10.0,
                    bucket_seconds: int = 60) -> DataFrame:
    """Each car's fastest lap cut into `pieces` of equal length, timed and ranked against the other cars.

    Cars move evenly along straight lines between samples. A lap with more than `longest_gap` seconds
    without a sample is left out. On a lap without any movement every piece takes no time.
    """
    timed = distinct_laps(laps).where(F.col("lap_duration").isNotNull())
    fastest = timed.groupBy(*ENTRY).agg(F.min(F.struct("lap_duration", "lap_number", "date_start")).alias("lap")).select(
        *ENTRY, F.unix_micros("lap.date_start").alias("began"), F.round(F.col("lap.lap_duration") * 1_000_000).cast("long").alias("lasted"))
    since = F.unix_micros("date") - F.col("began")
    driven = (locations.select(*SAMPLE).where(~in_garage()).withColumn("date", instant("date")).join(fastest, list(ENTRY))
              .where((since >= 0) & (since < F.col("lasted"))).groupBy(*ENTRY, "date", "began", "lasted")
              .agg(F.min(F.struct("x", "y", "z")).alias("at")).select(*ENTRY, "date", "began", "lasted", "at.*"))
    # Rounded to a millionth of a millimetre: a car that stands still is then at one distance.
    way = with_path_length(driven, ENTRY).select(
        *ENTRY, "date", "lasted", since.alias("since"), F.round("path", 9).alias("path"))
    lines = with_previous(way, ENTRY, "date", ["since", "path"], bucket_seconds=bucket_seconds)
    pause = F.col("since") - F.coalesce("prev_since", F.lit(0))
    whole = lines.groupBy(*ENTRY).agg(F.max("path").alias("length"), F.greatest(
        F.max(pause), F.max("lasted") - F.max("since")).alias("pause")).where(
        F.col("pause") <= longest_gap * 1_000_000).drop("pause")

    # The ends of pieces on each line: those after its start, up to its end.
    ends = lambda first, last: F.sequence(F.lit(first), F.lit(last))
    share = F.when(F.col("length") > 0, pieces / F.col("length"))
    near = ends(F.greatest(F.floor(F.col("prev_path") * share), F.lit(1)).cast("int"),
                F.least(F.ceil(F.col("path") * share) + 1, F.lit(pieces)).cast("int"))
    distance = lambda n: F.col("length") * (n / F.lit(float(pieces)))
    passed = (F.when(F.col("prev_path").isNull(), F.when(F.col("length") == 0, ends(0, pieces)).otherwise(ends(0, 0)))
              .when(F.col("path") > F.col("prev_path"), F.filter(
                  near, lambda n: (distance(n) > F.col("prev_path")) & (distance(n) <= F.col("path")))))
    part = (distance(F.col("piece")) - F.col("prev_path")) / (F.col("path") - F.col("prev_path"))
    reached = lines.join(whole, list(ENTRY)).select("*", F.explode(passed).alias("piece")).select(
        *ENTRY, "piece", F.when(F.col("prev_path").isNull(), F.col("since")).otherwise(
            F.col("prev_since") + part * (F.col("since") - F.col("prev_since"))).alias("micros"))
    seconds = (F.col("micros") - F.lag("micros").over(Window.partitionBy(*ENTRY).orderBy("piece"))) / 1_000_000
    rank = F.rank().over(Window.partitionBy(*SESSION, "piece").orderBy("seconds"))
    return reached.withColumn("seconds", seconds).where(F.col("piece") > 0).select(*ENTRY, "piece", "seconds", rank.alias("rank"))


def telemetry_coverage(locations: DataFrame, bucket_seconds: int = 300) -> DataFrame:
    """Rows, distinct samples, re-sent rows, time span and longest gap per entry."""
    s = in_slices(locations.select(*SAMPLE, instant("date").alias("t")), bucket_seconds)
    order = Window.partitionBy(*ENTRY, "slice").orderBy("t", "date", "x", "y", "z")
    values = F.struct("t", "date", "x", "y", "z")
    s = s.withColumn("last", F.lag(values).over(order))
    slices = s.groupBy(*ENTRY, "slice").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(~F.col("last").eqNullSafe(values), 1)).alias("samples"),
        F.min("t").alias("first"), F.max("t").alias("end"), F.max(seconds_between("t", "last.t")).alias("inside"))
    before = seconds_between("first", F.lag("end").over(Window.partitionBy(*ENTRY).orderBy("slice")))
    g = slices.withColumn("before", before).groupBy(*ENTRY).agg(
        F.sum("rows").alias("rows"), F.sum("samples").alias("samples"), F.min("first").alias("first_sample"),
        F.max("end").alias("last_sample"), F.max(F.greatest("inside", "before")).alias("gap"))
    return g.select(*ENTRY, "rows", "samples", (F.col("rows") - F.col("samples")).alias("resent"),
                    "first_sample", "last_sample", F.when(F.col("gap") > 0, F.col("gap")).alias("longest_gap_s"))


def _gaps(locations: DataFrame, bucket_seconds: int) -> DataFrame:
    """Seconds between neighbouring distinct dates of each entry: within time slices and from one to the next."""
    s = in_slices(locations.select(*ENTRY, instant("date").alias("t")).where(F.col("t").isNotNull()), bucket_seconds)
    inside = s.withColumn("last", F.lag("t").over(Window.partitionBy(*ENTRY, "slice").orderBy("t")))
    ends = s.groupBy(*ENTRY, "slice").agg(F.min("t").alias("t"), F.max("t").alias("end"))
    between = ends.withColumn("last", F.lag("end").over(Window.partitionBy(*ENTRY).orderBy("slice")))
    both = inside.select(*ENTRY, "t", "last").union(between.select(*ENTRY, "t", "last"))
    return both.where(F.col("t") > F.col("last")).select(*ENTRY, seconds_between("t", "last").alias("gap"))


def sample_interval_quantiles(locations: DataFrame, accuracy: int = 10_000,
                              bucket_seconds: int = 300) -> DataFrame:
    """Median and 99th percentile (approximate) and exact maximum of the gaps between samples."""
    g = _gaps(locations, bucket_seconds).groupBy(*ENTRY).agg(
        F.count(F.lit(1)).alias("gaps"),
        F.percentile_approx("gap", [0.5, 0.99], accuracy).alias("q"),
        F.max("gap").alias("max_gap"))
    return g.select(*ENTRY, "gaps", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"), "max_gap")


def track_occupancy_grid(locations: DataFrame, sessions: DataFrame, cell: float = 100.0) -> DataFrame:
    """Samples per square cell of the track map, per circuit, over all its sessions."""
    circuits = sessions.select(F.col("session_key").cast("long"), F.col("circuit_key").cast("int")).distinct()
    s = (locations.select(*SAMPLE).distinct().where(~in_garage())
         .join(circuits, "session_key", "inner"))
    cell_of = lambda c: F.floor(F.col(c) / cell).cast("long").alias(f"cell_{c}")
    # Counted for each car and session first: the distinct counts then see few rows.
    visits = s.groupBy("circuit_key", cell_of("x"), cell_of("y"), "session_key", "driver_number").agg(
        F.count(F.lit(1)).alias("samples"), F.sum("z").alias("z"))
    return visits.groupBy("circuit_key", "cell_x", "cell_y").agg(
        F.sum("samples").alias("samples"), F.count_distinct("session_key").alias("sessions"),
        F.count_distinct("driver_number").alias("cars"), (F.sum("z") / F.sum("samples")).alias("mean_z"))


def close_encounters(locations: DataFrame, radius: float = 20.0) -> DataFrame:
    """Pairs of cars within `radius` (horizontal) of each other in the same second.

    Samples are hashed to (session, second, grid cell). Each lies in all cells that a square of side
    `radius` around it touches: most often one, at most four. The squares of two close samples
    overlap, so the samples share a cell; only samples of one cell are ever paired -- never all cars
    of a session or a second. Pairs that share several cells change neither result.
    """
    if radius <= 0:
        raise ValueError("radius must be positive")
    # A little over half the side, so that rounding parts no pair.
    side, reach = 5 * radius, 0.505 * radius
    cells = lambda c: F.explode(F.sequence(F.floor((F.col(c) - reach) / side), F.floor((F.col(c) + reach) / side)))
    place = [*SESSION, "sec", "cx", "cy"]
    s = (locations.where(~in_garage()).select(*SESSION, F.unix_seconds(instant("date")).alias("sec"), "driver_number", "x", "y")
         .where(F.col("sec").isNotNull()).withColumn("cx", cells("x")).withColumn("cy", cells("y")))
    s = dealt_out(s, *place).distinct()
    dist = F.sqrt((F.col("a.x") - F.col("b.x")) ** 2 + (F.col("a.y") - F.col("b.y")) ** 2)
    pairs = (s.alias("a").join(s.alias("b"), place).where(F.col("a.driver_number") < F.col("b.driver_number"))
             .where(dist <= radius)
             .select(*SESSION, F.col("a.driver_number").alias("car_a"), F.col("b.driver_number").alias("car_b"), "sec", dist.alias("dist")))
    return pairs.groupBy(*SESSION, "car_a", "car_b").agg(
        F.count_distinct("sec").alias("seconds"), F.min("dist").alias("min_distance"))
