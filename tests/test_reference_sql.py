"""Each query with a reference SQL statement returns the same rows as DuckDB
running that statement over the same Parquet tables."""

import pytest

from ebbflow import run
from ebbflow.compare import diff
from ebbflow.plans.sql import available, reference_sql


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", available())
def test_query_matches_reference_sql(spark, data_root, dataset, name):
    d = f"{data_root}/{dataset}"
    only_spark, only_sql = diff(getattr(run, name)(spark, d), reference_sql(name), d)
    assert only_spark == [] and only_sql == []
