"""The section reconciliation and the patrons behind the figures, worked out row by row."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pitboss import jobs
from tests import plain_report as plain
from tests.oracle import assert_same_rows, rows_of
from tests.test_random_floors import floor, write_floor

COLUMNS = ["device_type", "game", "status", "patron", "lookup", "zone", "name", "play_count"]


@pytest.fixture(scope="module", params=["odd", 11, 37])
def folder(request, tmp_path_factory):
    if isinstance(request.param, str):
        return request.getfixturevalue(request.param)
    made = str(tmp_path_factory.mktemp(f"reconciled{request.param}"))
    write_floor(made, floor(request.param))
    return made


def added(rows: list[dict], *columns: str):
    """The sum of all columns; missing if one has no value at all."""
    sums = [[r[c] for r in rows if r[c] is not None] for c in columns]
    return None if not all(sums) else sum(sum(s) for s in sums)


def less(a, *others):
    return None if a is None or None in others else a - sum(others)


def named(row: dict) -> bool:
    return row["last_name"] is not None and not row["last_name"].startswith(("Refused", "Unknown"))


def chains(tables: dict):
    """Each section's feed, its conditions in order (a test, or a join that gives a row's matches), and its measures."""
    zones, patrons = plain.zones_of_devices(tables), defaultdict(list)
    for patron in tables["patron"]:
        patrons[patron["patron_id"]].append(patron["last_name"])
    with_zone = lambda r: [{**r, "zone": z} for z in zones.get(r["device_id"], [])]
    with_name = lambda r: [{**r, "last_name": n} for n in (patrons.get(r["patron_id"], []) if r["patron_id"] is not None else [])]
    slot, hybrid = (lambda r: r["zone"] is not None and r["zone"] not in plain.HYBRID), (lambda r: r["zone"] in plain.HYBRID)
    closed, carded = (lambda r: r["status"] == "CLOSED"), (lambda r: r["patron_id"] not in (None, 0))
    other_game, poker = (lambda r: r["game_id"] not in (None, "5023")), (lambda r: r["game_id"] == "5023")
    kinds = lambda *types: lambda r: r["device_type"] in types
    units = lambda rows: sum(r["asset_num"] is not None for r in rows)
    meter_win = lambda rows: less(added(rows, "coin_in"), added(rows, "coin_out"), added(rows, "jackpot"))
    plays = lambda least: lambda r: r["play_count"] is not None and r["play_count"] >= least

    def play(trips, seconds, win, cash=None):
        out = {trips: lambda rows: len({r["patron_id"] for r in rows} - {None}), seconds: lambda rows: added(rows, "seconds"),
               win: lambda rows: less(added(rows, "total_buy_in"), added(rows, "walk_with"))}
        return out | ({cash: lambda rows: added(rows, "cash_buy_in")} if cash else {})

    drop = lambda rows: added(rows, "posted_drop", "audit_adj", "marker", "marker_adj")

    def table_win(rows):
        plus = added(rows, "posted_drop", "audit_adj", "marker", "marker_adj", "closer", "closer_adj", "credit", "credit_adj")
        return less(plus, added(rows, "opener", "opener_adj", "fill", "fill_adj", "jackpot", "jackpot_adj"))

    def other(rows):
        return sum(r["other_drop"] + r["other_drop_adj"] for r in rows if None not in (r["other_drop"], r["other_drop_adj"]))

    yield "slot_floor_daily", "device_day", {"lookup": with_zone, "zone": slot, "play_count": plays(0)}, {
        "slotunits": units, "propslotci": lambda rows: added(rows, "coin_in"), "propslotgrosswin": meter_win, "propslotestcashdrop": lambda rows: added(rows, "est_cash_drop")}
    yield "hybrid_floor_daily", "device_day", {"lookup": with_zone, "zone": hybrid, "play_count": plays(1)}, {
        "hybridunits": units, "prophybridestcashdrop": lambda rows: added(rows, "est_cash_drop"), "prophybridwin": meter_win}
    machine = {"device_type": kinds(1, 2), "status": closed, "patron": carded, "lookup": with_zone}
    yield "carded_slot_daily", "rating", {**machine, "zone": slot}, play("cardedslottrips", "cardedslotsec", "cardedslotgrosswin", "cardedslotci")
    yield "carded_hybrid_daily", "rating", {**machine, "zone": hybrid}, play("cardedhybridtrips", "cardedhybridsec", "cardedhybridwin", "cardedhybridcashdrop")
    yield "carded_table_daily", "rating", {"device_type": kinds(3), "game": other_game, "status": closed, "lookup": with_name, "name": named}, play(
        "cardedtabletrips", "cardedtablesec", "cardedtablegrosswin", "cardedtabledrop")
    yield "carded_total_daily", "rating", {"device_type": kinds(1, 2, 3), "status": closed, "patron": carded, "lookup": with_name, "name": named}, play(
        "cardedtotaltrips", "cardedtotalsec", "cardedtotalgrosswin")
    yield "table_games_daily", "table_shift", {"game": other_game}, {"proptabledrop": drop, "proptablegrosswin": table_win, "tablempl": other}
    yield "poker_daily", "table_shift", {"game": poker}, {"proppokerwin": table_win}
    yield "signups_daily", "signup", {"name": named}, {"newsignups": lambda rows: sum(r["patron_id"] is not None for r in rows)}


def expected(folder: str) -> list[tuple]:
    tables, out = plain.read(folder), []
    for section, feed, conditions, measures in chains(tables):
        groups = defaultdict(list)
        for row in tables[feed]:
            groups[row["property"], row["signup_date"] if feed == "signup" else plain.gaming_day(row)].append(row)
        for key, rows in groups.items():
            values = {m: [formula(rows) or 0] for m, formula in measures.items()}
            for name, condition in conditions.items():
                rows = [r for row in rows for r in condition(row)] if name == "lookup" else [r for r in rows if condition(r)]
                for m, formula in measures.items():
                    values[m].append(formula(rows) or 0)
            for m, v in values.items():
                gaps = {name: float(b - a) for name, a, b in zip(conditions, v, v[1:])}
                out.append((section, m, *key, float(v[0]), float(v[-1]), *[gaps.get(c) for c in COLUMNS]))
    return out


def test_reconciliation_equals_a_chain_of_filters(spark, folder):
    df = jobs.section_reconciliation(spark, folder)
    assert_same_rows(rows_of(df.where("section <> 'free_play_daily'")), expected(folder), df.columns)
    free_play = df.where("section = 'free_play_daily'").groupBy("property", "gamingday").pivot("measure", ["allfspused", "eprused"]).agg(F.first("section_value"))
    section = jobs.free_play_daily(spark, folder).fillna(0.0)
    assert_same_rows(rows_of(free_play), rows_of(section), section.columns)


def sessions_by_patron(folder: str) -> dict[tuple, list[dict]]:
    """The rating rows that each carded section keeps, by section, property, day and patron."""
    tables, out = plain.read(folder), defaultdict(list)
    for section, feed, conditions, _ in chains(tables):
        if feed == "rating":
            rows = tables[feed]
            for name, condition in conditions.items():
                rows = [r for row in rows for r in condition(row)] if name == "lookup" else [r for r in rows if condition(r)]
            for r in rows:
                out[section, r["property"], plain.gaming_day(r), r["patron_id"]].append(r)
    return out


def test_patrons_make_up_the_carded_figures(spark, folder):
    df = jobs.carded_play_by_patron(spark, folder)
    want = [(*key, len({r["rating_id"] for r in rows}), *[added(rows, c) for c in ("seconds", "cash_buy_in", "total_buy_in", "walk_with")])
            for key, rows in sessions_by_patron(folder).items()]
    assert_same_rows(rows_of(df), want, df.columns)


def test_reinvestment_adds_up_to_both_sections(spark, folder):
    got = rows_of(jobs.patron_reinvestment(spark, folder))
    play, days = defaultdict(list), defaultdict(set)
    for (section, prop, day, patron), rows in sessions_by_patron(folder).items():
        if section == "carded_total_daily":
            play[patron] += rows
            days[patron].add((prop, day))
    rates, free = {"43": 800, "56": 400, "58": 200, "197": 300}, defaultdict(float)
    for row in plain.read(folder)["patron_day"]:
        free[row["patron_id"]] += (row["points_used"] / rates[row["site_id"]] + float(row["noncashable_used"])
                                   if row["site_id"] in rates and None not in (row["points_used"], row["noncashable_used"]) else 0.0)
    want = []
    for patron in play.keys() | free.keys():
        rows = play.get(patron, [])
        win = less(added(rows, "total_buy_in"), added(rows, "walk_with")) or 0
        want.append((patron, len(days.get(patron, ())), added(rows, "seconds") or 0, win, free.get(patron, 0.0), free.get(patron, 0.0) / float(win) if win > 0 else None))
    assert_same_rows(got, want)


def test_cohorts_follow_each_member(spark, folder):
    enrolled, sessions = {}, {}
    for row in plain.read(folder)["signup"]:
        key = row["property"], row["patron_id"]
        if None not in (*key, row["signup_date"]) and named(row):
            enrolled[key] = min(enrolled.get(key, row["signup_date"]), row["signup_date"])
    for (section, prop, day, patron), rows in sessions_by_patron(folder).items():
        if section == "carded_total_daily" and day is not None:
            sessions |= {r["rating_id"]: (prop, patron, day, (r["total_buy_in"] or 0) - (r["walk_with"] or 0)) for r in rows}
    number = lambda day: day.year * 12 + day.month
    last, want = max(number(day) for _, _, day, _ in sessions.values()), []
    for prop, month in {(p, day.replace(day=1)) for (p, _), day in enrolled.items()}:
        cohort = {patron: day for (p, patron), day in enrolled.items() if p == prop and day.replace(day=1) == month}
        for after in range(last - number(month) + 1):
            play = [(patron, day, win) for p, patron, day, win in sessions.values()
                    if p == prop and patron in cohort and day >= cohort[patron] and number(day) == number(month) + after]
            active = len({patron for patron, _, _ in play})
            want.append((prop, month, after, len(cohort), active, len({v[:2] for v in play}), sum(v[2] for v in play), active / len(cohort)))
    df = jobs.signup_cohorts(spark, folder)
    assert_same_rows(rows_of(df), want, df.columns)
    assert [t for _, t in df.dtypes] == ["string", "date", "int", "bigint", "bigint", "bigint", "decimal(38,2)", "double"]
