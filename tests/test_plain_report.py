"""Sections and reports against the row-by-row calculation, on samples and random floors."""

from __future__ import annotations

import datetime as dt

import pytest

from pitboss import jobs
from pitboss.plans.reports import compose_sections
from pitboss.plans.sections import slot_floor_daily
from tests import plain_report as plain
from tests.oracle import assert_same_rows, rows_of
from tests.test_random_floors import floor, write_floor

SECTIONS = ["carded_slot", "carded_hybrid", "carded_table", "carded_total", "table_games", "poker", "hybrid_floor"]


@pytest.fixture(scope="module", params=["sf0001", "odd", 11, 23])
def folder(request, tmp_path_factory):
    if isinstance(request.param, str):
        return request.getfixturevalue(request.param)
    made = str(tmp_path_factory.mktemp(f"plain{request.param}"))
    write_floor(made, floor(request.param))
    return made


@pytest.mark.parametrize("pooled", [False, True])
@pytest.mark.parametrize("name", SECTIONS)
def test_section(spark, folder, name, pooled):
    df = getattr(jobs, f"{name}_{'pooled' if pooled else 'daily'}")(spark, folder)
    assert_same_rows(rows_of(df), plain.section_rows(folder, name, pooled), df.columns)


def test_slot_floor_in_order(spark, folder):
    expected = sorted(plain.section_rows(folder, "slot_floor"), key=lambda r: (r[1] is None, r[1] or dt.date.min, r[0] is None, r[0] or ""))
    df = jobs.slot_floor_sorted(spark, folder)
    assert_same_rows(rows_of(df), expected, df.columns, ordered=True)
    signups = {(p, dt.date(int(y), int(m), int(d))): n for p, y, m, d, n in rows_of(jobs.signups_by_text_parts(spark, folder)) if y}
    with_signups = jobs.spine_with_signups_by_parts(spark, folder)
    assert_same_rows(rows_of(with_signups), [r + (signups.get(r[:2]) if r[0] else None,) for r in expected], with_signups.columns)


def test_given_spine_takes_all_sections(spark, folder):
    src = jobs.sources(spark, folder)
    df = compose_sections(src, spine=slot_floor_daily(src), fill=True)
    assert_same_rows(rows_of(df), plain.report(folder), df.columns)


def test_attached_table_games_and_unreported_days(spark, folder):
    df = jobs.spine_with_table_games(spark, folder)
    assert_same_rows(rows_of(df), plain.report(folder, names=["table_games"], fill=False), df.columns)
    spine = {r[:2] for r in plain.report(folder)}
    names = [*SECTIONS, *plain.IN_SQL]
    expected = [(f"{n}_daily", *key) for n in names for key in plain.section(folder, n) if None not in key and key not in spine]
    assert_same_rows(rows_of(jobs.unreported_activity_days(spark, folder)), expected)
