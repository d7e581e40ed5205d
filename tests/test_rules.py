"""Rules of the floor report that are easy to tidy away by mistake.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from pitboss.plans import sections as S
from pitboss.plans.reports import (REPORT_COLUMNS, daily_report, pooled_report, recent_report,
                                   report_for_day, report_for_month)
from tests.builders import ledger, sources

D = dt.date(2019, 3, 10)
ZONES = [dict(zone_id=1, zone_name="MAIN"), dict(zone_id=2, zone_name="ZONE W"),
         dict(zone_id=3, zone_name="ZONE W "), dict(zone_id=4, zone_name="zone w"),
         dict(zone_id=5, zone_name="MAIN 2")]


def meter(dev, day=D, plays=1, ci=100, co=10, jp=0, ecd=5, asset=1, prop="A"):
    return dict(property=prop, date=day, device_id=dev, asset_num=asset, play_count=plays,
                coin_in=ci, coin_out=co, jackpot=jp, est_cash_drop=ecd)


def session(patron, dev=10, typ=1, game="1", status="CLOSED", sec=60, cash=10, buy=20, walk=5,
            day=D, prop="A"):
    return dict(rating_id=1, property=prop, date=day, patron_id=patron, device_id=dev,
                device_type=typ, game_id=game, status=status, seconds=sec, cash_buy_in=cash,
                total_buy_in=buy, walk_with=walk)


def test_repeated_device_multiplies_sums_but_not_patrons(spark):
    src = sources(spark, gaming_zone=ZONES,
                  device=[dict(device_id=10, zone_id=1), dict(device_id=10, zone_id=5)],
                  device_day=[meter(10)], rating=[session(1), session(1)])
    slot = S.slot_floor_daily(src).collect()[0]
    assert (slot.slotunits, slot.propslotci) == (2, Decimal("200.00"))
    carded = S.carded_slot_daily(src).collect()[0]
    assert (carded.cardedslottrips, carded.cardedslotsec, carded.cardedslotci) == (1, 240, Decimal("40.00"))


def test_moved_device_counts_in_each_zone_class(spark):
    src = sources(spark, gaming_zone=ZONES,
                  device=[dict(device_id=10, zone_id=1), dict(device_id=10, zone_id=2)],
                  device_day=[meter(10)], rating=[session(1)])
    assert S.slot_floor_daily(src).count() == 1
    assert S.hybrid_floor_daily(src).count() == 1
    assert S.carded_slot_daily(src).count() == 1
    assert S.carded_hybrid_daily(src).count() == 1


def test_zone_names_compare_exactly(spark):
    src = sources(spark, gaming_zone=ZONES,
                  device=[dict(device_id=i, zone_id=z) for i, z in ((30, 3), (40, 4), (20, 2))],
                  device_day=[meter(30), meter(40), meter(20)])
    assert S.slot_floor_daily(src).collect()[0].slotunits == 2
    assert S.hybrid_floor_daily(src).collect()[0].hybridunits == 1


def test_idle_machines_count_on_slots_not_on_hybrids(spark):
    src = sources(spark, gaming_zone=ZONES,
                  device=[dict(device_id=10, zone_id=1), dict(device_id=20, zone_id=2)],
                  device_day=[meter(10, plays=0), meter(20, plays=0), meter(10, plays=None),
                              meter(10, plays=-1)])
    assert S.slot_floor_daily(src).collect()[0].slotunits == 1
    assert S.hybrid_floor_daily(src).count() == 0


def test_status_and_game_codes_compare_exactly(spark):
    src = sources(spark, gaming_zone=ZONES,
                  patron=[dict(patron_id=1, last_name="Adams")],
                  rating=[session(1, status="closed"), session(1, status="CLOSED "),
                          session(1, typ=3, game="5023 ", dev=None), session(1, typ=3, game=None, dev=None)],
                  table_shift=[ledger("A", D, "5023 ", posted_drop=10), ledger("A", D, None, posted_drop=99),
                               ledger("A", D, "5023", posted_drop=7)])
    table = S.carded_table_daily(src).collect()
    assert [r.cardedtabletrips for r in table] == [1]
    assert S.carded_total_daily(src).collect()[0].cardedtotalsec == 120
    assert S.table_games_daily(src).collect()[0].proptabledrop == Decimal("10.00")
    assert S.poker_daily(src).collect()[0].proppokerwin == Decimal("7.00")


def test_name_test_is_case_sensitive_and_untrimmed(spark):
    names = ["Refusedo", "Unknown Guest", "REFUSED", " Unknown", "unknown", "Guest Unknown", None, "Known"]
    src = sources(spark, patron=[dict(patron_id=i, last_name=n) for i, n in enumerate(names)],
                  signup=[dict(property="A", signup_date=D, patron_id=i, last_name=n)
                          for i, n in enumerate(names)])
    from pitboss.plans.feed_views import named_patrons
    assert sorted(r.last_name for r in named_patrons(src).collect()) == sorted(
        ["REFUSED", " Unknown", "unknown", "Guest Unknown", "Known"])
    assert S.signups_daily(src).collect()[0].newsignups == 5


def test_house_patron_counts_at_tables_only(spark):
    src = sources(spark, gaming_zone=ZONES, device=[dict(device_id=10, zone_id=1)],
                  patron=[dict(patron_id=0, last_name="House")],
                  rating=[session(0), session(0, typ=3, dev=None, game="7")])
    assert S.carded_slot_daily(src).count() == 0
    assert S.carded_total_daily(src).count() == 0
    assert S.carded_table_daily(src).collect()[0].cardedtabletrips == 1


def test_free_play_unknown_site_and_missing_credit(spark):
    rows = [dict(property="A", date=D, patron_id=1, site_id="43", points_used=800, noncashable_used=None),
            dict(property="A", date=D, patron_id=1, site_id="43 ", points_used=800, noncashable_used=5),
            dict(property="A", date=D, patron_id=1, site_id="197", points_used=100, noncashable_used=1)]
    fp = S.free_play_daily(sources(spark, patron_day=rows)).collect()[0]
    assert fp.eprused == (800 / 800 + 100 / 300)
    assert abs(fp.allfspused - (100 / 300 + 1)) < 1e-12


def test_ledger_nets_sums_separately_and_skips_partial_other_drop(spark):
    src = sources(spark, table_shift=[ledger("A", D, "7", posted_drop=10, other_drop=3, other_drop_adj=1),
                                      ledger("A", D, "7", marker_adj=None, other_drop=9, other_drop_adj=None)])
    row = S.table_games_daily(src).collect()[0]
    assert row.proptabledrop == Decimal("10.00")
    assert row.tablempl == Decimal("4.00")
    src2 = sources(spark, table_shift=[ledger("A", D, "7", posted_drop=10, marker_adj=None)])
    assert S.table_games_daily(src2).collect()[0].proptabledrop is None


def test_null_property_stays_on_spine_with_zero_sections(spark):
    src = sources(spark, gaming_zone=ZONES, device=[dict(device_id=10, zone_id=1)],
                  patron=[dict(patron_id=1, last_name="Adams")],
                  device_day=[meter(10, prop=None), meter(10, prop="A")],
                  rating=[session(1, prop=None), session(1, prop="A")])
    rows = {r.property: r for r in daily_report(src).collect()}
    assert rows[None].cardedslottrips == 0 and rows["A"].cardedslottrips == 1
    pooled = {r.property: r for r in pooled_report(src, min_year=2019).collect()}
    assert pooled[None].cardedslottrips == 1 and pooled["A"].cardedslottrips == 1


def test_null_date_parts_form_their_own_group(spark):
    src = sources(spark, gaming_zone=ZONES, device=[dict(device_id=10, zone_id=1)],
                  device_day=[dict(meter(10), year=2019, month=None, day=3, date=None),
                              dict(meter(10), year=None, month=None, day=None, date=None), meter(10)])
    rows = daily_report(src).collect()
    assert [(r.gamingday, r.slotunits) for r in rows] == [(D, 1), (None, 2)]
    assert recent_report(src, D, 3).count() == 1


def test_recent_window_bounds(spark):
    days = [D - dt.timedelta(days=4), D - dt.timedelta(days=3), D, D + dt.timedelta(days=1)]
    src = sources(spark, gaming_zone=ZONES, device=[dict(device_id=10, zone_id=1)],
                  device_day=[meter(10, day=d) for d in days])
    assert [r.gamingday for r in recent_report(src, D, 3).collect()] == days[1:]
    assert [r.gamingday for r in report_for_day(src, D).collect()] == [D]
    assert [r.gamingday for r in report_for_month(src, 2019, 3).collect()] == days


def test_empty_inputs_give_empty_report_with_all_columns(spark):
    src = sources(spark)
    report = daily_report(src)
    assert report.columns == REPORT_COLUMNS and report.count() == 0
    assert dict(report.dtypes)["allfspused"] == "double"
    assert dict(report.dtypes)["propslotci"] == "decimal(38,2)"


def test_section_day_without_slot_row_is_absent(spark):
    src = sources(spark, gaming_zone=ZONES, device=[dict(device_id=10, zone_id=1)],
                  device_day=[meter(10)],
                  table_shift=[ledger("A", D + dt.timedelta(days=1), "7", posted_drop=5)])
    assert [r.gamingday for r in daily_report(src).collect()] == [D]


def test_text_date_parts_use_month_not_minutes(spark):
    from pitboss.plans.feed_views import signup_date_text_parts
    src = sources(spark, signup=[dict(property="A", signup_date=dt.date(2019, 6, 5), patron_id=1)])
    r = signup_date_text_parts(src).collect()[0]
    assert (r.year, r.month, r.day) == ("2019", "06", "05")


def test_single_property_daily_equals_pooled_without_year_floor(spark, sf0001):
    from pitboss.sources.tables import load_sources
    src = load_sources(spark, sf0001)
    one = src.with_facts(**{n: df.where(F.col("property") == "NVA") for n, df in src.facts().items()})
    daily = daily_report(one).collect()
    pooled = pooled_report(one, min_year=1900).collect()
    nonnull = [r for r in daily if r.gamingday is not None]
    assert nonnull == [r for r in pooled if r.gamingday is not None]


def test_result_does_not_depend_on_input_partitioning(spark, sf0001):
    from pitboss.sources.tables import load_sources
    src = load_sources(spark, sf0001)
    shuffled = src.with_facts(**{n: df.repartition(7) for n, df in src.facts().items()})
    assert daily_report(src).collect() == daily_report(shuffled).collect()
