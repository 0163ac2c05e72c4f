"""Every query that has a SQL definition beside its code agrees with it in DuckDB."""

import pytest

from conftest import PLANS_DIR, assert_same_rows, duck, plan_sql
from pitwall import jobs

SQL_QUERIES = sorted(p.stem for p in PLANS_DIR.glob("*.sql"))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", SQL_QUERIES)
def test_matches_sql(spark, data_root, scale, name):
    root = data_root / scale
    actual = getattr(jobs, name)(spark, str(root)).toPandas()
    expected = duck(root, plan_sql(name))
    assert_same_rows(actual, expected)
