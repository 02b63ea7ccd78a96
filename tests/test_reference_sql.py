"""Each job against its DuckDB reference SQL on the test tables."""

import pytest

from ledgerflow.plans import after_load, batch_jobs, reference_sql, sink_jobs

from .conftest import data_dir
from .helpers import assert_same_rows, duck, duck_rows, spark_rows


def job(name):
    return next(getattr(module, name) for module in MODULES if hasattr(module, name))


MODULES = (batch_jobs, sink_jobs, after_load)
JOBS = [n for n in reference_sql.names() if any(hasattr(module, n) for module in MODULES)]
ORDERED = {"recent_anomalies", "dq_trend", "revenue_share_history", "category_summary", "revenue_share"}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, name, dataset):
    folder = data_dir(dataset)
    got = spark_rows(job(name)(spark, folder))
    want = duck_rows(duck(folder), reference_sql.load(name))
    assert_same_rows(got, want, ordered=name in ORDERED)


READ_ONLY = [n for n in JOBS if hasattr(batch_jobs, n)]


@pytest.mark.parametrize("name", READ_ONLY)
def test_small_groups_round_like_reference_sql(spark, name):
    """The smallest scale has the smallest groups, where rounding ties show."""
    folder = data_dir("sf0.001")
    got = spark_rows(job(name)(spark, folder))
    want = duck_rows(duck(folder), reference_sql.load(name))
    assert_same_rows(got, want, ordered=name in ORDERED)
