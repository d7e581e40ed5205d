"""Random small floors checked against the reference SQL.

Each floor is generated from a fixed seed with repeated dimension ids,
missing dimension rows, NULLs everywhere, look-alike codes and copied fact
rows, written as Parquet with the declared schemas, and every query
with reference SQL is compared with DuckDB.  All values are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pitboss import jobs
from pitboss.plans.sql import reference_sql
from pitboss.sources.schemas import SCHEMAS
from tests.oracle import assert_matches_sql

DAYS = [dt.date(2018, 12, 30), dt.date(2018, 12, 31), dt.date(2019, 1, 1), dt.date(2019, 1, 2)]
PROPS = ["A", "B", "a", None]
ZONE_NAMES = ["MAIN", "ZONE W", "WT", "ZONE W ", "Wt", None, "PATIO"]
NAMES = ["Lee", "Refused", "Unknown Guest", "unknown", " Unknown", None, "Refusedo", "Ng"]
GAMES = ["1", "5023", "5023 ", None, "7"]
STATUS = ["CLOSED", "CLOSED", "CLOSED", "closed", "OPEN", "CLOSED "]
SITES = ["43", "56", "58", "197", "999", "43 ", None]


def _maybe(rng, value, p=0.15):
    return None if rng.random() < p else value


def _money(rng, lo=-50, hi=500):
    return Decimal(rng.randint(lo * 100, hi * 100)) / 100


def _parts(rng):
    d = rng.choice(DAYS)
    if rng.random() < 0.08:
        return dict(year=d.year, month=None, day=d.day)
    return dict(year=d.year, month=d.month, day=d.day)


def _loaded(rng):
    return dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=rng.randint(0, 200))


def floor(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    zones = [dict(zone_id=z, zone_name=rng.choice(ZONE_NAMES)) for z in range(1, 7)]
    devices = [dict(device_id=rng.randint(1, 9), zone_id=rng.randint(1, 8)) for _ in range(12)]
    patrons = [dict(patron_id=rng.randint(0, 11), last_name=rng.choice(NAMES)) for _ in range(14)]
    out = {"gaming_zone": zones, "device": devices, "patron": patrons,
           "device_day": [], "rating": [], "patron_day": [], "signup": [], "table_shift": []}
    for _ in range(70):
        out["device_day"].append(dict(
            property=rng.choice(PROPS), **_parts(rng), device_id=rng.randint(1, 10),
            asset_num=_maybe(rng, rng.randint(1, 99)), play_count=_maybe(rng, rng.randint(-1, 3)),
            coin_in=_maybe(rng, _money(rng)), coin_out=_maybe(rng, _money(rng)),
            jackpot=_maybe(rng, _money(rng, 0, 50)), est_cash_drop=_maybe(rng, _money(rng)),
            loaded_at=_loaded(rng)))
    for i in range(90):
        out["rating"].append(dict(
            rating_id=i, property=rng.choice(PROPS), **_parts(rng),
            patron_id=_maybe(rng, rng.randint(0, 12), 0.1), device_id=_maybe(rng, rng.randint(1, 10), 0.3),
            device_type=_maybe(rng, rng.randint(1, 4), 0.1), game_id=rng.choice(GAMES),
            status=rng.choice(STATUS), seconds=_maybe(rng, rng.randint(0, 900)),
            cash_buy_in=_maybe(rng, _money(rng)), total_buy_in=_maybe(rng, _money(rng)),
            walk_with=_maybe(rng, _money(rng)), loaded_at=_loaded(rng)))
    for _ in range(40):
        out["patron_day"].append(dict(
            property=rng.choice(PROPS), **_parts(rng), patron_id=rng.randint(0, 12),
            site_id=rng.choice(SITES), points_used=_maybe(rng, rng.randint(-100, 5000)),
            noncashable_used=_maybe(rng, _money(rng, 0, 100)), loaded_at=_loaded(rng)))
    for _ in range(20):
        out["signup"].append(dict(
            property=rng.choice(PROPS), signup_date=_maybe(rng, rng.choice(DAYS), 0.1),
            patron_id=_maybe(rng, rng.randint(0, 12)), last_name=rng.choice(NAMES), loaded_at=_loaded(rng)))
    ledger = [f.name for f in SCHEMAS["table_shift"].fields if f.dataType == SCHEMAS["table_shift"]["closer"].dataType]
    for _ in range(40):
        row = dict(property=rng.choice(PROPS), **_parts(rng), shift=rng.choice(["DAY", "SWING"]),
                   table_id=rng.randint(1, 5), game_id=rng.choice(GAMES), loaded_at=_loaded(rng))
        row.update({c: _maybe(rng, _money(rng), 0.05) for c in ledger})
        out["table_shift"].append(row)
    for name in ("device_day", "rating", "table_shift", "signup"):
        out[name] += [dict(r) for r in rng.sample(out[name], 5)]
    return out


def _arrow_type(dtype) -> pa.DataType:
    name = dtype.simpleString()
    if name.startswith("decimal"):
        return pa.decimal128(dtype.precision, dtype.scale)
    return {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "date": pa.date32(),
            "timestamp": pa.timestamp("us", tz="UTC")}[name]


def write_floor(folder: str, tables: dict[str, list[dict]]) -> None:
    for name, schema in SCHEMAS.items():
        arrow = pa.schema([(f.name, _arrow_type(f.dataType)) for f in schema.fields])
        rows = tables[name]
        cols = {f.name: [r.get(f.name) for r in rows] for f in schema.fields}
        pq.write_table(pa.table(cols, schema=arrow), os.path.join(folder, f"{name}.parquet"))


QUERIES = ["free_play_daily", "signups_daily", "orphan_fact_rows", "repeated_dimension_ids", "duplicate_rows_by_table"]


@pytest.fixture(scope="module", params=[11, 23, 37])
def random_floor(request, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp(f"floor{request.param}"))
    write_floor(folder, floor(request.param))
    return folder


@pytest.mark.parametrize("name", QUERIES)
def test_random_floor_matches_reference_sql(spark, random_floor, name):
    df = getattr(jobs, name)(spark, random_floor)
    assert_matches_sql(df, reference_sql(name), random_floor)
