"""The report worked out row by row in plain Python, from the definitions of its measures.

Slow and simple on purpose: every row of a feed is looked at on its own, and
measures are added up in dictionaries. Tests hold the Spark plans against it.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq

from pitboss.plans.reports import REPORT_SCHEMA, SECTION_COLUMNS
from pitboss.plans.sql import reference_sql
from pitboss.sources.schemas import SCHEMAS
from tests.oracle import FACTS, sql_rows

HYBRID = {"ZONE W", "WT"}
#: Sections stated in SQL of their own; the others are worked out here.
IN_SQL = {"free_play": ["allfspused", "eprused"], "signups": ["newsignups"]}


class Sum:
    """A sum that skips missing values and is missing itself without any value."""

    def __init__(self):
        self.value = None

    def add(self, value, times: int = 1) -> None:
        if value is not None:
            self.value = (self.value or 0) + value * times


def less(a, b):
    return None if a is None or b is None else a - b


def total(*values):
    return None if any(v is None for v in values) else sum(values)


def read(folder: str, loaded_by: dt.datetime | None = None) -> dict[str, list[dict]]:
    tables = {name: pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist() for name in SCHEMAS}
    if loaded_by is not None:
        for name in FACTS:
            tables[name] = [r for r in tables[name] if r["loaded_at"] and r["loaded_at"] <= loaded_by]
    return tables


def gaming_day(row: dict) -> dt.date | None:
    parts = (row["year"], row["month"], row["day"])
    return None if None in parts else dt.date(*parts)


def _key(row: dict, pooled: bool) -> tuple:
    return (gaming_day(row),) if pooled else (row["property"], gaming_day(row))


def _rated(tables: dict, pooled: bool, keeps) -> dict[tuple, tuple]:
    """Patrons, seconds, buy-in and win of the sessions, each counted as often as ``keeps`` says."""
    out = defaultdict(lambda: (set(), Sum(), Sum(), Sum(), Sum()))
    for row in tables["rating"]:
        times = keeps(row) if row["status"] == "CLOSED" else 0
        if times:
            patrons, seconds, cash, bought, left = out[_key(row, pooled)]
            if row["patron_id"] is not None:
                patrons.add(row["patron_id"])
            for s, column in ((seconds, "seconds"), (cash, "cash_buy_in"), (bought, "total_buy_in"), (left, "walk_with")):
                s.add(row[column], times)
    return {k: (len(p), s.value, c.value, less(b.value, w.value)) for k, (p, s, c, b, w) in out.items()}


def zones_of_devices(tables: dict) -> dict[int, list[str | None]]:
    """The name of each known zone that a device stands in, repeats included."""
    zones = defaultdict(list)
    for zone in tables["gaming_zone"]:
        for device in tables["device"]:
            if device["zone_id"] is not None and device["zone_id"] == zone["zone_id"]:
                zones[device["device_id"]].append(zone["zone_name"])
    return zones


def machines(tables: dict, name: str, pooled: bool = False) -> dict[tuple, tuple]:
    """Meters of the slot floor (idle machines too) or of hybrid machines that were played."""
    zones, hybrid, groups = zones_of_devices(tables), name == "hybrid_floor", defaultdict(list)
    for row in tables["device_day"]:
        plays = row["play_count"]
        if plays is not None and (plays > 0 if hybrid else plays >= 0) and row["device_id"] is not None:
            for zone in zones[row["device_id"]]:
                if zone is not None and (zone in HYBRID) == hybrid:
                    groups[_key(row, pooled)].append(row)
    out = {}
    for key, rows in groups.items():
        coins_in, coins_out, jackpots, drop = (sum(v) if v else None for v in (
            [r[c] for r in rows if r[c] is not None] for c in ("coin_in", "coin_out", "jackpot", "est_cash_drop")))
        units, win = sum(r["asset_num"] is not None for r in rows), less(less(coins_in, coins_out), jackpots)
        out[key] = (units, drop, win) if hybrid else (units, coins_in, win, drop)
    return out


def carded(tables: dict, name: str, pooled: bool = False) -> dict[tuple, tuple]:
    zones, named = zones_of_devices(tables), defaultdict(int)
    for patron in tables["patron"]:
        last = patron["last_name"]
        named[patron["patron_id"]] += last is not None and last[:7] not in ("Refused", "Unknown")
    on_machine = lambda r: r["device_type"] in (1, 2) and r["patron_id"] not in (None, 0) and r["device_id"] is not None
    known = lambda r: named[r["patron_id"]] if r["patron_id"] is not None else 0
    keeps = {
        "carded_slot": lambda r: on_machine(r) and sum(z is not None and z not in HYBRID for z in zones[r["device_id"]]),
        "carded_hybrid": lambda r: on_machine(r) and sum(z in HYBRID for z in zones[r["device_id"]]),
        "carded_table": lambda r: r["device_type"] == 3 and r["game_id"] not in (None, "5023") and known(r),
        "carded_total": lambda r: r["device_type"] in (1, 2, 3) and r["patron_id"] != 0 and known(r),
    }[name]
    rows = _rated(tables, pooled, keeps)
    return {k: (v[0], v[1], v[3]) for k, v in rows.items()} if name == "carded_total" else rows


def ledger(tables: dict, name: str, pooled: bool = False) -> dict[tuple, tuple]:
    groups = defaultdict(list)
    for row in tables["table_shift"]:
        game = row["game_id"]
        if game == "5023" if name == "poker" else game not in (None, "5023"):
            groups[_key(row, pooled)].append(row)
    out = {}
    for key, rows in groups.items():
        def added(*columns):
            sums = [[r[c] for r in rows if r[c] is not None] for c in columns]
            return total(*[sum(s) if s else None for s in sums])
        drop = added("posted_drop", "audit_adj", "marker", "marker_adj")
        plus = total(drop, added("closer", "closer_adj"), added("credit", "credit_adj"))
        minus = total(added("opener", "opener_adj"), added("fill", "fill_adj"), added("jackpot", "jackpot_adj"))
        other = [r["other_drop"] + r["other_drop_adj"] for r in rows if None not in (r["other_drop"], r["other_drop_adj"])]
        win = less(plus, minus)
        out[key] = (win,) if name == "poker" else (drop, win, sum(other) if other else None)
    return out


def section(folder: str, name: str, pooled: bool = False, loaded_by: dt.datetime | None = None) -> dict[tuple, tuple]:
    """A section as {key: measures}; the key is (property, day), or (day,) when pooled."""
    if name in IN_SQL:
        keys = 1 if pooled else 2
        rows = sql_rows(folder, reference_sql(f"{name}_{'pooled' if pooled else 'daily'}"), loaded_by)
        return {r[:keys]: r[keys:] for r in rows}
    tables = read(folder, loaded_by)
    worked_out = ledger if name in ("table_games", "poker") else machines if name in ("slot_floor", "hybrid_floor") else carded
    return worked_out(tables, name, pooled)


def section_rows(folder: str, name: str, pooled: bool = False) -> list[tuple]:
    return [k + v for k, v in section(folder, name, pooled).items()]


def report(folder: str, pooled: bool = False, loaded_by: dt.datetime | None = None, names: list[str] | None = None, fill: bool = True) -> list[tuple]:
    """The report's rows in order: by day and then property, missing values last."""
    columns = defaultdict(list)
    for column, kind, owner in SECTION_COLUMNS:
        columns[owner.removesuffix("_daily")].append((column, kind))
    zero = {"double": 0.0, "bigint": 0, "decimal(38,2)": Decimal("0.00")}
    chosen = names or list(columns)
    sections = {n: section(folder, n, pooled, loaded_by) for n in chosen}
    tables, out = read(folder, loaded_by), []
    if pooled:
        tables["device_day"] = [r for r in tables["device_day"] if r["year"] is not None and r["year"] >= 2019]
    for spine in [k + v for k, v in machines(tables, "slot_floor").items()]:
        key = spine[1:2] if pooled else spine[:2]
        measures = {}
        for n in chosen:
            found = sections[n].get(key) if None not in key else None
            for k, (column, kind) in enumerate(columns[n]):
                value = found[k] if found else None
                measures[column] = zero[kind] if value is None and fill else value
        out.append(spine + tuple(measures[c] for c, _, _ in SECTION_COLUMNS if c in measures))
    assert names or len(out) == 0 or len(out[0]) == len(REPORT_SCHEMA)
    return sorted(out, key=lambda r: (r[1] is None, r[1] or dt.date.min, r[0] is None, r[0] or ""))
