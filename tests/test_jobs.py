"""Jobs with parameters, stored tables and approximations, checked by brute force."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pitboss import jobs
from pitboss.plans import refresh
from pitboss.sources.tables import SchemaMismatch, load_sources, read_feed
from pitboss.sources.schemas import RATING
from tests import plain_report as plain
from tests.oracle import assert_same_rows, rows_of, sql_rows

CUTOFF = dt.datetime(2019, 8, 15, tzinfo=dt.timezone.utc)


def test_feed_with_missing_or_mistyped_column_is_rejected(spark, sf0001, scratch_dir):
    table = pq.read_table(os.path.join(sf0001, "rating.parquet"))
    pq.write_table(table.drop(["walk_with"]), os.path.join(scratch_dir, "missing.parquet"))
    retyped = table.set_column(table.schema.get_field_index("seconds"), "seconds",
                               table.column("seconds").cast(pa.float64()))
    pq.write_table(retyped, os.path.join(scratch_dir, "retyped.parquet"))
    with pytest.raises(SchemaMismatch, match="walk_with"):
        read_feed(spark, os.path.join(scratch_dir, "missing.parquet"), RATING, "rating")
    with pytest.raises(SchemaMismatch, match="seconds"):
        read_feed(spark, os.path.join(scratch_dir, "retyped.parquet"), RATING, "rating")
    assert read_feed(spark, os.path.join(sf0001, "rating.parquet"), RATING).count() == table.num_rows


def _by_key(rows):
    return {(r[0], r[1]): r for r in rows}


def test_restatement_keeps_old_days_and_restates_recent_ones(spark, odd, sf0001, scratch_dir):
    jobs.floor_report_restatement(spark, sf0001, location=f"{scratch_dir}/stored")  # leaves months behind
    as_of = dt.date(2019, 8, 20)
    t1 = dt.datetime(2019, 8, 19, tzinfo=dt.timezone.utc)
    got = jobs.floor_report_restatement(spark, odd, location=f"{scratch_dir}/stored", t1=t1,
                                        as_of=as_of, days=3)
    before = _by_key(plain.report(odd, loaded_by=t1))
    after = _by_key(plain.report(odd))
    start = as_of - dt.timedelta(days=3)
    recent = {k: v for k, v in after.items() if k[1] is not None and k[1] >= start}
    expected = dict(before)
    expected.update(recent)
    assert len(recent) > 0 and any(before.get(k) != v for k, v in recent.items())
    assert_same_rows(rows_of(got), list(expected.values()), got.columns)


def test_restated_report_days_matches_brute_force(spark, odd):
    got = {(r.property, r.gamingday): r.change for r in jobs.restated_report_days(spark, odd, CUTOFF).collect()}
    before = _by_key(plain.report(odd, loaded_by=CUTOFF))
    after = _by_key(plain.report(odd))

    def differs(a, b):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if abs(x - y) > 1e-9 * max(abs(x), abs(y)):
                    return True
            elif x != y:
                return True
        return False

    want = {k: ("added" if k not in before else "changed") for k, v in after.items()
            if k not in before or differs(v, before[k])}
    assert want and got == want


def test_late_rows_with_explicit_cutoff(spark, odd):
    got = jobs.late_rows_by_day(spark, odd, CUTOFF)
    micros = int(CUTOFF.timestamp() * 1_000_000)
    sql = f"""
      WITH f AS (
        SELECT 'device_day' t, property p, make_date(year, month, day) d, loaded_at l FROM device_day
        UNION ALL SELECT 'rating', property, make_date(year, month, day), loaded_at FROM rating
        UNION ALL SELECT 'patron_day', property, make_date(year, month, day), loaded_at FROM patron_day
        UNION ALL SELECT 'signup', property, signup_date, loaded_at FROM signup
        UNION ALL SELECT 'table_shift', property, make_date(year, month, day), loaded_at FROM table_shift)
      SELECT t, p, d, count(*)::BIGINT, max(l) FROM f
      WHERE epoch_us(l) > {micros} AND d < DATE '{CUTOFF.date()}' GROUP BY 1, 2, 3"""
    expected = sql_rows(odd, sql)
    assert expected
    assert_same_rows(rows_of(got), expected, got.columns)


def test_backfill_resumes_after_a_stop_and_rebuilds_after_the_end(spark, sf0001, odd, scratch_dir, monkeypatch):
    location = f"{scratch_dir}/history"
    month, computed = refresh.report_for_month, []

    def fails_at_the_fourth(src, year, number):
        computed.append((year, number))
        if len(computed) == 4:
            raise OSError("made up for the test")
        return month(src, year, number)

    monkeypatch.setattr(refresh, "report_for_month", fails_at_the_fourth)
    with pytest.raises(OSError):
        jobs.floor_report_backfill(spark, sf0001, location=location)
    full = jobs.floor_report_backfill(spark, sf0001, location=location)
    assert len(computed) == len(set(computed)) + 1  # only the month that failed ran twice
    assert_same_rows(rows_of(full), plain.report(sf0001), full.columns)
    monkeypatch.undo()
    rebuilt = jobs.floor_report_backfill(spark, odd, location=location)
    assert_same_rows(rows_of(rebuilt), plain.report(odd), rebuilt.columns)


def test_refresh_table_twice_gives_same_table(spark, sf0001):
    as_of = dt.date(2019, 5, 1)
    first = rows_of(jobs.floor_report_refresh_table(spark, sf0001, table="recent_twice", as_of=as_of))
    second = jobs.floor_report_refresh_table(spark, sf0001, table="recent_twice", as_of=as_of)
    assert_same_rows(rows_of(second), first, second.columns)
    assert min(r[1] for r in first) >= as_of - dt.timedelta(days=3)


def test_approximate_patrons_within_five_percent(spark, sf001):
    src = load_sources(spark, sf001)
    from pitboss.plans.daily_measures import approx_rated_patrons_daily, rated_patrons_by_property_day
    exact = rated_patrons_by_property_day(src).withColumnRenamed("property", "p").withColumnRenamed(
        "gamingday", "d")
    same_key = F.col("property").eqNullSafe(F.col("p")) & F.col("gamingday").eqNullSafe(F.col("d"))
    joined = approx_rated_patrons_daily(src).join(exact, same_key, "full_outer")
    bad = joined.where(F.col("approx_patrons").isNull() | F.col("patrons").isNull()
                       | (F.abs(F.col("approx_patrons") - F.col("patrons")) > F.col("patrons") * 0.05)
                       | ((F.col("patrons") == 0) != (F.col("approx_patrons") == 0)))
    assert joined.count() > 0 and bad.count() == 0


def test_load_time_audits_do_not_depend_on_session_time_zone(spark, odd):
    from pitboss.plans.audits import late_rows_by_day, source_row_audit
    src = load_sources(spark, odd)
    utc = (rows_of(source_row_audit(src)), rows_of(late_rows_by_day(src, CUTOFF)))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        shifted = (rows_of(source_row_audit(src)), rows_of(late_rows_by_day(src, CUTOFF)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(shifted[0], utc[0])
    assert_same_rows(shifted[1], utc[1])
