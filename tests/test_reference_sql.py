"""Every query with reference SQL returns the same rows as DuckDB does.

Runs on the sf0.01 sample and on the small copy with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest

from pitboss import jobs
from pitboss.plans.sql import available, reference_sql
from tests.oracle import assert_matches_sql

HELPERS = {"report_clock"}
NAMES = [n for n in available() if n not in HELPERS and hasattr(jobs, n)]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("sample", ["sf001", "odd"])
def test_query_matches_reference_sql(spark, name, sample, request):
    folder = request.getfixturevalue(sample)
    job = getattr(jobs, name)
    assert_matches_sql(job(spark, folder), reference_sql(name), folder)
