"""Results of machines by stay, worked out device by device."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pyarrow.parquet as pq

from pitboss import jobs
from pitboss.plans.placements import stays
from tests import plain_report as plain
from tests.oracle import assert_same_rows, rows_of


def plain_stays(log: list[dict]) -> list[tuple]:
    """(device, zone, first day, last day) by walking through each device's log."""
    days = defaultdict(dict)
    for entry in sorted(log, key=lambda e: e["placement_id"]):
        if entry["placed_on"] is not None:
            days[entry["device_id"]][entry["placed_on"]] = entry["zone_id"]
    out = []
    for device, zones in days.items():
        moves = []
        for day, zone in sorted(zones.items()):
            if not moves or moves[-1][1] != zone:
                moves.append((day, zone))
        out += [(device, zone, day, after[0] - dt.timedelta(days=1) if after else None) for (day, zone), after in zip(moves, moves[1:] + [None])]
    return out


def test_stays_end_where_the_next_zone_begins(spark):
    day = lambda n: dt.date(2019, 3, n)
    rows = [(1, 7, 1, day(1)), (2, 7, 1, day(4)), (4, 7, 2, day(6)), (3, 7, 9, day(6)), (5, 7, 1, day(8)), (5, 7, 1, day(8)), (6, 7, 5, None), (7, 8, 1, day(2))]
    log = spark.createDataFrame(rows, "placement_id long, device_id long, zone_id long, placed_on date")
    want = [(7, 1, day(1), day(5)), (7, 2, day(6), day(7)), (7, 1, day(8), None), (8, 1, day(2), None)]
    assert_same_rows(rows_of(stays(log)), want)
    assert_same_rows(plain_stays([r.asDict() for r in log.collect()]), want)


def test_results_equal_a_walk_through_every_device(spark, odd):
    log = pq.read_table(os.path.join(odd, "device_placement.parquet")).to_pylist()
    meters = {tuple(r.values()): r for r in plain.read(odd)["device_day"] if plain.gaming_day(r)}.values()
    floor, of_device = defaultdict(list), defaultdict(list)
    for row in meters:
        row["site"] = row["property"] and row["property"].upper()
        floor[row["site"], plain.gaming_day(row)].append(row)
        of_device[row["device_id"]].append(row)
    average = {k: float(sum(r["coin_in"] or 0 for r in rows)) / len({r["device_id"] for r in rows}) for k, rows in floor.items()}
    want, before = [], {}
    for device, zone, first, last in sorted(plain_stays(log), key=lambda s: (s[0], s[2])):
        rows = [r for r in of_device[device] if first <= plain.gaming_day(r) <= (last or dt.date.max)]
        taken, expected = sum(r["coin_in"] or 0 for r in rows), sum(average[r["site"], plain.gaming_day(r)] for r in rows)
        index = float(taken) / expected if expected else None
        want.append((device, zone, first, last, len({plain.gaming_day(r) for r in rows}), taken,
                     taken - sum((r["coin_out"] or 0) + (r["jackpot"] or 0) for r in rows), index, before.get(device)))
        before[device] = index
    df = jobs.machine_stay_results(spark, odd)
    assert_same_rows(rows_of(df), want, df.columns)
    assert any(r[4] for r in want)
