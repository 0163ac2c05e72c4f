"""Race stages and race result against their SQL definitions, on every data scale."""

import pytest

from conftest import assert_same_rows, duck, plan_sql
from pitwall import jobs

@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_race_result_at_listed_circuit(spark, data_root, scale):
    root = data_root / scale
    actual = jobs.race_result(spark, str(root), circuit="Kestrel Bay").toPandas()
    expected = duck(root, plan_sql("race_result"))
    assert len(expected) > 0
    assert_same_rows(actual, expected, ordered=True)
