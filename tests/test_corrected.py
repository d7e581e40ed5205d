"""The report over mended feeds, held against feeds mended row by row."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from pitboss import jobs
from pitboss.plans.corrected import corrected_report
from pitboss.sources.tables import load_sources
from tests import plain_report as plain
from tests.oracle import FACTS, assert_same_rows, rows_of


def mended_by_hand(folder: str, to: str) -> Counter:
    """Write mended feeds to ``to``: a device that was moved becomes a device of its own in each zone. Counts the rows set aside."""
    log = [e for e in pq.read_table(os.path.join(folder, "device_placement.parquet")).to_pylist() if e["placed_on"]]
    placed: dict[int, list[tuple]] = {}
    for e in log:
        placed.setdefault(e["device_id"], []).append((e["placed_on"], e["placement_id"], e["zone_id"]))
    aside, devices = Counter(), {}
    for name, rows in plain.read(folder).items():
        schema = pq.read_schema(os.path.join(folder, f"{name}.parquet"))
        if name in FACTS:
            for row in rows:
                row["property"] = row["property"] and row["property"].upper()
            rows = list({tuple(r.values()): r for r in rows}.values())
            day = lambda r: r["signup_date"] if name == "signup" else plain.gaming_day(r)
            aside[name] = sum(r["property"] is None or day(r) is None for r in rows)
            rows = [r for r in rows if r["property"] is not None and day(r) is not None]
            if name in ("device_day", "rating"):
                for row in rows:
                    stood = max((p for p in placed.get(row["device_id"], []) if p[0] <= day(row)), default=None)
                    row["device_id"] = stood and row["device_id"] * 1_000_000 + stood[2]
                    if stood:
                        devices[row["device_id"]] = stood[2]
        if name != "device":
            pq.write_table(pa.Table.from_pylist(rows, schema), os.path.join(to, f"{name}.parquet"))
    schema = pq.read_schema(os.path.join(folder, "device.parquet"))
    pq.write_table(pa.Table.from_pylist([{"device_id": d, "zone_id": z} for d, z in devices.items()], schema), os.path.join(to, "device.parquet"))
    return aside


def test_report_equals_that_of_feeds_mended_by_hand(spark, odd, scratch_dir):
    aside = os.path.join(scratch_dir, "aside")
    os.mkdir(mended := os.path.join(scratch_dir, "mended"))
    counts = mended_by_hand(odd, mended)
    df = jobs.floor_report_corrected(spark, odd, aside)
    assert_same_rows(rows_of(df), [tuple(v.normalize() if hasattr(v, "normalize") else v for v in r) for r in plain.report(mended)], df.columns, ordered=True)
    written = spark.read.parquet(aside)
    assert {r["feed"]: r["count"] for r in written.groupBy("feed").count().collect()} == {n: c for n, c in counts.items() if c}
    for r in written.collect():
        row = json.loads(r["row"])
        assert ("property" not in row) == ("no property" in r["reason"])


def test_repeats_and_case_change_nothing(spark, sf0001, scratch_dir):
    src = load_sources(spark, sf0001).for_days(dt.date(2019, 3, 1), dt.date(2019, 3, 10))
    log = spark.read.parquet(os.path.join(sf0001, "device_placement.parquet"))
    again = src.with_facts(**{n: f.unionByName(f.withColumn("property", F.lower("property"))) for n, f in src.facts().items()})
    one, two = (rows_of(corrected_report(s, log, os.path.join(scratch_dir, str(k)))) for k, s in enumerate((src, again)))
    assert one
    assert_same_rows(two, one, ordered=True)
