"""Forecasts of the report, judged on weeks that have passed."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

from pitboss import jobs
from pitboss.plans.forecast import expected_days
from pitboss.plans.reports import REPORT_COLUMNS, REPORT_SCHEMA

MEASURES = REPORT_COLUMNS[2:]


def report_of(spark, rows: list[tuple]):
    """A report of slot units alone, from (property, day, units)."""
    return spark.createDataFrame([(*r, *[None] * (len(MEASURES) - 1)) for r in rows], REPORT_SCHEMA)


def test_weekdays_closed_properties_and_missing_rows(spark):
    monday = dt.date(2019, 7, 1)
    day = lambda n: monday + dt.timedelta(days=n)
    rows = [("A", day(n), 90 if n % 7 == 5 else 20) for n in range(28)]
    rows += [("SHUT", day(n), 5) for n in range(14)] + [(None, day(27), 5), ("NEW", day(27), 8), ("A", day(28), 10_000)]
    got = {(r["property"], r["gamingday"]): r for r in expected_days(report_of(spark, rows), day(27)).where("measure = 'slotunits'").collect()}
    assert {k for k in got} == {(p, day(28 + n)) for p in ("A", "NEW") for n in range(7)}
    assert got["A", day(28 + 5)]["expected"] == (4 * 90 + 3 * 30) / 7
    assert got["A", day(28)]["expected"] == (4 * 20 + 3 * 30) / 7
    assert all(r["expected"] == 8 for k, r in got.items() if k[0] == "NEW")
    assert all(0 <= r["low"] <= r["expected"] <= r["high"] for r in got.values())


def test_better_than_repeating_last_week(spark, sf001, scratch_dir):
    path = os.path.join(scratch_dir, "report")
    jobs.floor_report_daily(spark, sf001).coalesce(1).write.parquet(path)
    report = spark.read.parquet(path)
    actual = {(r["property"], r["gamingday"]): r for r in report.collect()}
    last, week = max(day for _, day in actual if day), dt.timedelta(days=7)
    errors, inside = defaultdict(lambda: [0.0, 0.0]), []
    for back in range(1, 9):
        for r in expected_days(report, last - back * week).collect():
            now, before = (actual.get((r["property"], day)) for day in (r["gamingday"], r["gamingday"] - week))
            if now and before:
                value = float(now[r["measure"]] or 0)
                errors[r["measure"]][0] += abs(value - r["expected"])
                errors[r["measure"]][1] += abs(value - float(before[r["measure"]] or 0))
                inside.append(r["low"] <= value <= r["high"])
    ratios = [ours / repeated for ours, repeated in errors.values() if repeated]
    assert set(errors) == set(MEASURES)
    assert sum(ratios) / len(ratios) <= 0.85
    assert 0.7 <= sum(inside) / len(inside) <= 0.95


def test_later_rows_have_no_effect(spark, sf0001):
    as_of = dt.date(2019, 8, 31)
    df = jobs.floor_report_forecast(spark, sf0001, as_of=as_of, days=3)
    rows = df.collect()
    assert {r["gamingday"] for r in rows} == {as_of + dt.timedelta(days=n) for n in (1, 2, 3)}
    assert len({(r["property"], r["gamingday"], r["measure"]) for r in rows}) == len(rows) > 0
