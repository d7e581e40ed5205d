"""Declared schemas of the eight floor feeds.

Feeds are read with exactly these column names and types.  A feed whose
file schema differs (missing column, other type) is rejected instead of
being coerced, so a changed upstream view fails loudly rather than
silently producing different numbers.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

_F = T.StructField


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([_F(name, dtype, True) for name, dtype in fields])


GAMING_ZONE = _schema(("zone_id", T.LongType()), ("zone_name", T.StringType()))

DEVICE = _schema(
    ("device_id", T.LongType()),
    ("zone_id", T.LongType()),
    ("property", T.StringType()),
    ("asset_num", T.LongType()),
    ("device_kind", T.StringType()),
)

PATRON = _schema(
    ("patron_id", T.LongType()),
    ("last_name", T.StringType()),
    ("first_name", T.StringType()),
    ("home_property", T.StringType()),
    ("enrolled_on", T.DateType()),
)

DEVICE_DAY = _schema(
    ("property", T.StringType()),
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("day", T.IntegerType()),
    ("device_id", T.LongType()),
    ("asset_num", T.LongType()),
    ("play_count", T.LongType()),
    ("coin_in", MONEY),
    ("coin_out", MONEY),
    ("jackpot", MONEY),
    ("est_cash_drop", MONEY),
    ("loaded_at", T.TimestampType()),
)

RATING = _schema(
    ("rating_id", T.LongType()),
    ("property", T.StringType()),
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("day", T.IntegerType()),
    ("patron_id", T.LongType()),
    ("device_id", T.LongType()),
    ("device_type", T.IntegerType()),
    ("game_id", T.StringType()),
    ("status", T.StringType()),
    ("seconds", T.LongType()),
    ("cash_buy_in", MONEY),
    ("total_buy_in", MONEY),
    ("walk_with", MONEY),
    ("loaded_at", T.TimestampType()),
)

PATRON_DAY = _schema(
    ("property", T.StringType()),
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("day", T.IntegerType()),
    ("patron_id", T.LongType()),
    ("site_id", T.StringType()),
    ("points_used", T.LongType()),
    ("noncashable_used", MONEY),
    ("loaded_at", T.TimestampType()),
)

SIGNUP = _schema(
    ("property", T.StringType()),
    ("signup_date", T.DateType()),
    ("patron_id", T.LongType()),
    ("last_name", T.StringType()),
    ("loaded_at", T.TimestampType()),
)

_LEDGER = [
    "posted_drop", "audit_adj", "marker", "marker_adj", "closer", "closer_adj",
    "opener", "opener_adj", "credit", "credit_adj", "fill", "fill_adj",
    "jackpot", "jackpot_adj", "other_drop", "other_drop_adj",
]

TABLE_SHIFT = _schema(
    ("property", T.StringType()),
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("day", T.IntegerType()),
    ("shift", T.StringType()),
    ("table_id", T.LongType()),
    ("game_id", T.StringType()),
    *[(name, MONEY) for name in _LEDGER],
    ("loaded_at", T.TimestampType()),
)

#: The log of where devices were put. The report itself doesn't read it.
DEVICE_PLACEMENT = _schema(
    ("placement_id", T.LongType()),
    ("device_id", T.LongType()),
    ("zone_id", T.LongType()),
    ("placed_on", T.DateType()),
)

#: When rated sessions ended. The report itself doesn't read it.
RATING_CLOSE = _schema(
    ("rating_id", T.LongType()),
    ("closed_at", T.TimestampType()),
)

SCHEMAS: dict[str, T.StructType] = {
    "device_day": DEVICE_DAY,
    "device": DEVICE,
    "gaming_zone": GAMING_ZONE,
    "rating": RATING,
    "patron": PATRON,
    "patron_day": PATRON_DAY,
    "signup": SIGNUP,
    "table_shift": TABLE_SHIFT,
}

# Fact feeds carry a load timestamp; dimensions are read whole.
FACT_TABLES = ("device_day", "rating", "patron_day", "signup", "table_shift")
DIMENSION_TABLES = ("device", "gaming_zone", "patron")
