"""Every job with a reference SQL file returns what that SQL returns on DuckDB."""

from __future__ import annotations

import os

import pytest

from planmetrics.jobs import history, models, network, quality, registry, reference_sql, reference_sql_names, reports, roster, streams
from tests.conftest import assert_same_rows, duckdb_rows, tables_dir

JOB_MODULES = (history, reports, registry, quality, network, roster, streams, models)
# Least-squares fits are summed in a different order by the two engines.
LOOSE = {"elderly_share_trend": 1e-7}


def job(name):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("folder", [f for f in os.environ.get("REFERENCE_SQL_FOLDERS", "sf0.001,odd").split(",")])
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, name, folder):
    d = tables_dir(folder)
    actual = [tuple(r) for r in job(name)(spark, d).collect()]
    expected = duckdb_rows(reference_sql(name), d)
    assert_same_rows(actual, expected, LOOSE.get(name, 1e-9))


def test_every_reference_sql_has_a_job():
    for name in reference_sql_names():
        assert callable(job(name))
