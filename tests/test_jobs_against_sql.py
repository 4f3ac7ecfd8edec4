"""Every job that has reference SQL returns the same rows as DuckDB running that SQL.

Run on the regular small tables and on the odd copy, whose nulls, NaNs,
repeated rows and repeated keys are what the cleaning rules are about.
"""

from __future__ import annotations

import pytest

from tablescrub.plans import jobs
from tablescrub.plans.reference_sql import BY_JOB

from .compare import assert_rows_equal, duck_rows, spark_rows
from .conftest import duck_views

# Jobs whose row order is part of the result.
ORDERED = {"head", "sort_rows", "clean_reviews", "top_k", "duplicate_histogram"}


@pytest.fixture(scope="module", params=["tables", "odd"])
def folder(request, tables_dir, odd_dir):
    return tables_dir if request.param == "tables" else odd_dir


@pytest.fixture(scope="module")
def duck(folder):
    return duck_views(folder)


@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_job_matches_reference_sql(spark, folder, duck, name):
    result = getattr(jobs, name)(spark, folder)
    names, expected = duck_rows(duck, BY_JOB[name])
    assert result.columns == names
    assert_rows_equal(spark_rows(result), expected, ordered=name in ORDERED)
