"""How often, and in what parts, location samples are moved between tasks."""

import pytest

from pitwall import jobs
from pitwall.operators import dealt_out


def executed(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_more_files_more_parts(spark, scratch):
    spark.range(120).repartition(12).write.parquet(str(scratch / "many"))
    assert dealt_out(spark.read.parquet(str(scratch / "many")), "id").rdd.getNumPartitions() == 12
    assert dealt_out(spark.range(9), "id").rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_both_sides_of_close_encounters_share_one_shuffle(spark, data_root):
    assert "ReusedExchange" in executed(jobs.close_encounters(spark, str(data_root / "sf0.001")))


@pytest.mark.parametrize("name, shuffles", [
    ("sample_interval_quantiles", 4),
    ("lap_traces", 7),
    ("telemetry_coverage", 2),
    ("distance_travelled", 2),
])
def test_samples_are_not_joined_with_their_own_summary(spark, data_root, name, shuffles):
    plan = getattr(jobs, name)(spark, str(data_root / "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Join " not in plan and plan.count("Exchange hashpartitioning") <= shuffles


def test_health_report_deals_rows_out_before_counting(spark, data_root):
    plan = jobs.dataset_health(spark, str(data_root / "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") == 9
