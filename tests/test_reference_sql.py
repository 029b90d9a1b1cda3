"""Every job with a reference statement returns the statement's rows."""

import pytest

from filingspark.plans.sql import reference_names, reference_sql
from tests.compare import diff, duckdb_connection
from tests.conftest import data_root
from tests.registry import jobs

JOBS = jobs()
DATASETS = ["odd", "sf0.001"]


def test_every_statement_has_a_job():
    assert set(reference_names()) <= set(JOBS)


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", reference_names())
def test_matches_reference(spark, name, dataset):
    root = data_root(dataset)
    con = duckdb_connection(root)
    report = diff(JOBS[name](spark, root), con, reference_sql(name))
    assert report == "", report
