"""A hand-worked floor: every report measure checked against values computed on paper.

The names, amounts and codes below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from pitboss.plans.reports import daily_report, pooled_report
from tests.builders import ledger, sources

D1 = dt.date(2021, 6, 18)
D2 = dt.date(2021, 6, 19)


def dd(p, day, dev, asset, plays, ci, co, jp, ecd):
    return dict(property=p, date=day, device_id=dev, asset_num=asset, play_count=plays, coin_in=ci,
                coin_out=co, jackpot=jp, est_cash_drop=ecd)


def rt(p, patron, dev, typ, game, status, sec, cash, buy, walk):
    return dict(rating_id=1, property=p, date=D1, patron_id=patron, device_id=dev, device_type=typ,
                game_id=game, status=status, seconds=sec, cash_buy_in=cash, total_buy_in=buy,
                walk_with=walk)


@pytest.fixture(scope="module")
def floor(spark):
    return sources(
        spark,
        gaming_zone=[dict(zone_id=1, zone_name="MAIN"), dict(zone_id=2, zone_name="ZONE W"),
                     dict(zone_id=3, zone_name="WT"), dict(zone_id=4, zone_name=None)],
        device=[dict(device_id=10, zone_id=1), dict(device_id=11, zone_id=1), dict(device_id=20, zone_id=2),
                dict(device_id=21, zone_id=3), dict(device_id=30, zone_id=4)],
        patron=[dict(patron_id=0, last_name="House"), dict(patron_id=1, last_name="Adams"),
                dict(patron_id=2, last_name="Baker"), dict(patron_id=3, last_name="Refused ID"),
                dict(patron_id=4, last_name=None)],
        device_day=[
            dd("A", D1, 10, 100, 5, 1000, 800, 50, 300),
            dd("A", D1, 11, 101, 0, 0, 0, 0, 0),
            dd("A", D1, 11, None, 2, 200, None, 0, 40),
            dd("A", D1, 10, 100, -1, 999, 0, 0, 999),
            dd("A", D1, 20, 200, 3, 500, 350, 10, 120),
            dd("A", D1, 21, 201, 0, 70, 0, 0, 70),
            dd("A", D1, 30, 300, 9, 999, 0, 0, 999),
            dd("B", D1, 10, 100, 1, 100, 60, None, 20),
            dd("A", D2, 20, 200, 4, 80, 30, 0, 10),
        ],
        rating=[
            rt("A", 1, 10, 1, "1", "CLOSED", 600, 100, 150, 90),
            rt("A", 1, 11, 2, "1", "CLOSED", 300, 50, 50, 70),
            rt("A", 3, 10, 1, "1", "CLOSED", 60, 10, 10, 0),
            rt("A", 0, 10, 1, "1", "CLOSED", 999, 999, 999, 0),
            rt("A", 2, 10, 1, "1", "OPEN", 999, 999, 999, 0),
            rt("A", 2, 20, 1, "1", "CLOSED", 120, 20, 30, 5),
            rt("A", 1, None, 3, "7", "CLOSED", 1800, 200, 300, 100),
            rt("A", 0, None, 3, "7", "CLOSED", 100, 40, 40, 0),
            rt("A", 2, None, 3, "5023", "CLOSED", 900, 80, 80, 60),
            rt("A", 4, None, 3, "7", "CLOSED", 999, 999, 999, 0),
            rt("B", 1, 10, 1, "1", "CLOSED", 30, 5, 5, 1),
        ],
        patron_day=[
            dict(property="A", date=D1, patron_id=1, site_id="43", points_used=1600, noncashable_used=10),
            dict(property="A", date=D1, patron_id=1, site_id="43", points_used=800, noncashable_used=None),
            dict(property="A", date=D1, patron_id=1, site_id="999", points_used=500, noncashable_used=7),
            dict(property="B", date=D1, patron_id=1, site_id="56", points_used=1000, noncashable_used=1),
        ],
        signup=[dict(property="A", signup_date=D1, patron_id=1, last_name="Adams"),
                dict(property="A", signup_date=D1, patron_id=1, last_name="Adams"),
                dict(property="A", signup_date=D1, patron_id=None, last_name="Clark"),
                dict(property="A", signup_date=D1, patron_id=6, last_name="Unknown Guest"),
                dict(property="A", signup_date=D1, patron_id=7, last_name="refused")],
        table_shift=[
            ledger("A", D1, "7", posted_drop=1000, audit_adj=10, marker=100, marker_adj=5, closer=5000,
                   closer_adj=20, opener=5200, opener_adj=30, credit=50, credit_adj=1, fill=400,
                   fill_adj=2, jackpot=25, jackpot_adj=3, other_drop=60, other_drop_adj=4),
            ledger("A", D1, "7", other_drop=9, other_drop_adj=None),
            ledger("A", D1, "5023", posted_drop=300, fill=100),
            ledger("A", D1, None, posted_drop=999),
            ledger("B", D1, "7", posted_drop=500, marker_adj=None),
        ],
    )


SLOT = {"A": (2, 1200, 350, 340), "B": (1, 100, None, 20)}
PER_PROPERTY = {
    "A": dict(cardedslottrips=2, cardedslotsec=960, cardedslotci=160, cardedslotgrosswin=50,
              allfspused=12, eprused=3, proptabledrop=1115, proptablegrosswin=526, tablempl=64,
              cardedtabletrips=2, cardedtablesec=1900, cardedtabledrop=240, cardedtablegrosswin=240,
              hybridunits=1, prophybridestcashdrop=120, prophybridwin=140, cardedhybridtrips=1,
              cardedhybridsec=120, cardedhybridcashdrop=20, cardedhybridwin=25, cardedtotaltrips=2,
              cardedtotalsec=3720, cardedtotalgrosswin=285, proppokerwin=200, newsignups=3),
    "B": dict(cardedslottrips=1, cardedslotsec=30, cardedslotci=5, cardedslotgrosswin=4,
              allfspused=3.5, eprused=2.5, proptabledrop=0, proptablegrosswin=0, tablempl=0,
              cardedtabletrips=0, cardedtablesec=0, cardedtabledrop=0, cardedtablegrosswin=0,
              hybridunits=0, prophybridestcashdrop=0, prophybridwin=0, cardedhybridtrips=0,
              cardedhybridsec=0, cardedhybridcashdrop=0, cardedhybridwin=0, cardedtotaltrips=1,
              cardedtotalsec=30, cardedtotalgrosswin=4, proppokerwin=0, newsignups=0),
}
POOLED = dict(cardedslottrips=2, cardedslotsec=990, cardedslotci=165, cardedslotgrosswin=54,
              allfspused=15.5, eprused=5.5, proptabledrop=1615, proptablegrosswin=1026, tablempl=64,
              cardedtabletrips=2, cardedtablesec=1900, cardedtabledrop=240, cardedtablegrosswin=240,
              hybridunits=1, prophybridestcashdrop=120, prophybridwin=140, cardedhybridtrips=1,
              cardedhybridsec=120, cardedhybridcashdrop=20, cardedhybridwin=25, cardedtotaltrips=2,
              cardedtotalsec=3750, cardedtotalgrosswin=289, proppokerwin=200, newsignups=3)


def _check(row, slot, measures):
    assert (row.slotunits, row.propslotci, row.propslotgrosswin, row.propslotestcashdrop) == tuple(
        None if v is None else (v if i == 0 else Decimal(v).quantize(Decimal("0.01")))
        for i, v in enumerate(slot))
    for name, want in measures.items():
        got = getattr(row, name)
        if isinstance(got, float):
            assert got == pytest.approx(want, rel=1e-12), name
        else:
            assert got == want, name


def test_daily_report_matches_hand_worked_values(floor):
    rows = daily_report(floor).collect()
    assert [(r.property, r.gamingday) for r in rows] == [("A", D1), ("B", D1)]
    for r in rows:
        _check(r, SLOT[r.property], PER_PROPERTY[r.property])


def test_pooled_report_repeats_all_property_sections(floor):
    rows = pooled_report(floor, min_year=2019).collect()
    assert [(r.property, r.gamingday) for r in rows] == [("A", D1), ("B", D1)]
    for r in rows:
        _check(r, SLOT[r.property], POOLED)


def test_year_floor_applies_to_machine_rows(floor):
    assert pooled_report(floor, min_year=2022).count() == 0
