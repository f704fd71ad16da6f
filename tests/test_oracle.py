"""Every job with an SQL statement of its result returns exactly what DuckDB computes from that SQL."""

import os

import pytest

from tastegraph import jobs
from tastegraph.oracle import ORACLE_SQL

from .helpers import assert_same_rows, duck

BATCH = sorted(name for name in ORACLE_SQL if hasattr(jobs, name))


def _folders(root):
    names = ["sf0.001"]
    if os.path.isdir(os.path.join(root, "odd")):
        names.append("odd")
    return [os.path.join(root, n) for n in names]


@pytest.mark.parametrize("name", BATCH)
def test_job_matches_its_sql(spark, data_root, name):
    for folder in _folders(data_root):
        con = duck(folder)
        actual = getattr(jobs, name)(spark, folder).toPandas()
        assert_same_rows(actual, con.sql(ORACLE_SQL[name]).df())
