"""The physical plans have the shape the report needs at scale.

No Python in the hot path, no Cartesian products or nested-loop joins,
filters and column pruning reaching the Parquet scans, each large feed
scanned once per report, and distinct counts without ``Expand``.
"""

from __future__ import annotations

import datetime as dt
import re

import pytest

from pitboss.plans.reports import daily_report, pooled_report, recent_report
from pitboss.sources.tables import load_sources


def plan_of(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def src(spark, sf0001):
    return load_sources(spark, sf0001)


@pytest.mark.parametrize("build", [daily_report, pooled_report,
                                   lambda s: recent_report(s, dt.date(2019, 9, 1))])
def test_no_python_no_cartesian_no_expand(src, build):
    plan = plan_of(build(src)).split("== Initial Plan ==")[0]
    for bad in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad
    assert not re.findall(r"\bExpand \[", plan)


def test_each_fact_feed_scanned_once_in_daily_report(src):
    plan = plan_of(daily_report(src))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    rating_scans = [s for s in scans if "walk_with" in s]
    ledger_scans = [s for s in scans if "closer_adj" in s]
    meter_scans = [s for s in scans if "est_cash_drop" in s]
    assert len(rating_scans) == 1 and len(ledger_scans) == 1 and len(meter_scans) == 1


def test_filters_and_pruning_reach_the_rating_scan(src):
    plan = plan_of(daily_report(src))
    rating = [line for line in plan.split("\n") if "FileScan parquet" in line and "walk_with" in line]
    assert rating and all("EqualTo(status,CLOSED)" in line for line in rating)
    assert all("loaded_at" not in line.split("PushedFilters")[0] and "rating_id" not in line
               for line in rating)


def test_recent_report_pushes_a_year_bound_to_every_fact_scan(src):
    plan = plan_of(recent_report(src, dt.date(2019, 9, 1), 3))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "year#" in line]
    assert scans and all("GreaterThanOrEqual(year,2019)" in line for line in scans)
    assert all("month#" in line.split("DataFilters:")[1].split("Format:")[0] for line in scans)


def test_pooled_report_reads_machine_meters_once(src):
    df = pooled_report(src)
    df.collect()
    plan = plan_of(df).split("== Initial Plan ==")[0]
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert len([s for s in scans if "est_cash_drop" in s]) == 1
    assert len([s for s in scans if "walk_with" in s]) == 1
