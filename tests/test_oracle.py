"""Every query with a DuckDB statement of its result, on the small and the odd tables."""

import os

import pytest

from arledger import jobs, sql
from tests.oracle import compare

DATASETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sql.names())
def test_query_matches_sql(spark, data_root, dataset, name):
    data_dir = os.path.join(data_root, dataset)
    problems = compare(getattr(jobs, name)(spark, data_dir), data_dir, sql.query_sql(name))
    assert not problems, problems
