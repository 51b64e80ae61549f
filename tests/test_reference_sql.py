"""The Spark jobs return what the DuckDB statements state, on the smallest tables."""

import os

import pytest

from gustlake.plans import jobs, reference_sql

from .compare import compare

NAMES = sorted(reference_sql.statements())


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_statement(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.001")
    missing, extra = compare(getattr(jobs, name)(spark, folder), folder, name)
    assert not missing and not extra, (list(missing.items())[:5], list(extra.items())[:5])
