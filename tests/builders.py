"""Small typed feeds built in tests.

Rows are given as dicts; missing columns are NULL, money is given as
numbers and converted to exact decimals, and the gaming day as a date is
split into its year, month and day parts.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from pitboss.sources.schemas import SCHEMAS
from pitboss.sources.tables import FloorSources

LOADED = dt.datetime(2021, 6, 19, 6, 0, 0)


def _value(field: T.StructField, v):
    if v is None:
        return None
    if isinstance(field.dataType, T.DecimalType):
        return Decimal(str(v)).quantize(Decimal("0.01"))
    return v


def frame(spark, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    out = []
    for r in rows:
        r = dict(r)
        d = r.pop("date", None)
        if d is not None and "year" in schema.fieldNames():
            r.setdefault("year", d.year)
            r.setdefault("month", d.month)
            r.setdefault("day", d.day)
        if "loaded_at" in schema.fieldNames():
            r.setdefault("loaded_at", LOADED)
        out.append(tuple(_value(f, r.get(f.name)) for f in schema.fields))
    return spark.createDataFrame(out, schema)


def sources(spark, **tables: list[dict]) -> FloorSources:
    return FloorSources(**{name: frame(spark, name, tables.get(name, [])) for name in SCHEMAS})


LEDGER = ["posted_drop", "audit_adj", "marker", "marker_adj", "closer", "closer_adj", "opener",
          "opener_adj", "credit", "credit_adj", "fill", "fill_adj", "jackpot", "jackpot_adj",
          "other_drop", "other_drop_adj"]


def ledger(property: str, date, game, **values) -> dict:
    """A table_shift row whose ledger columns not given are 0 (give None for NULL)."""
    row = {c: 0 for c in LEDGER}
    row.update(values)
    row.update(property=property, date=date, game_id=game, shift="DAY", table_id=1)
    return row
