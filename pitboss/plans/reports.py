"""The floor report and its date-filtered variants.

``daily_report`` is the flagship: the slot floor spine, one row per
property and gaming day, left-joined to the nine sections on
``(property, gamingday)`` with the section measures zero-filled.
``pooled_report`` attaches sections computed across all properties by
gaming day alone.  The recent, one-day and one-month reports narrow every
fact feed to the wanted days *before* aggregating, which the Parquet reader
uses to skip data; because every measure is per day, the kept days'
numbers do not change.

Sections are aggregated before they are joined, so the nine joins combine
small per-day relations (bounded by properties x days) rather than
machine-level detail.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitboss.operators.aggregates import order_by_day, zero_fill
from pitboss.operators.joins import join_by_day, join_by_property_day
from pitboss.plans import sections as S
from pitboss.sources.tables import FloorSources, restrict_days

SPINE_COLUMNS = ["property", "gamingday", "slotunits", "propslotci", "propslotgrosswin",
                 "propslotestcashdrop"]

# Report columns after the spine, in report order, with their SQL types.
SECTION_COLUMNS: list[tuple[str, str, str]] = [
    ("cardedslottrips", "bigint", "carded_slot_daily"),
    ("cardedslotsec", "bigint", "carded_slot_daily"),
    ("cardedslotci", "decimal(38,2)", "carded_slot_daily"),
    ("cardedslotgrosswin", "decimal(38,2)", "carded_slot_daily"),
    ("allfspused", "double", "free_play_daily"),
    ("eprused", "double", "free_play_daily"),
    ("proptabledrop", "decimal(38,2)", "table_games_daily"),
    ("proptablegrosswin", "decimal(38,2)", "table_games_daily"),
    ("tablempl", "decimal(38,2)", "table_games_daily"),
    ("cardedtabletrips", "bigint", "carded_table_daily"),
    ("cardedtablesec", "bigint", "carded_table_daily"),
    ("cardedtabledrop", "decimal(38,2)", "carded_table_daily"),
    ("cardedtablegrosswin", "decimal(38,2)", "carded_table_daily"),
    ("hybridunits", "bigint", "hybrid_floor_daily"),
    ("prophybridestcashdrop", "decimal(38,2)", "hybrid_floor_daily"),
    ("prophybridwin", "decimal(38,2)", "hybrid_floor_daily"),
    ("cardedhybridtrips", "bigint", "carded_hybrid_daily"),
    ("cardedhybridsec", "bigint", "carded_hybrid_daily"),
    ("cardedhybridcashdrop", "decimal(38,2)", "carded_hybrid_daily"),
    ("cardedhybridwin", "decimal(38,2)", "carded_hybrid_daily"),
    ("cardedtotaltrips", "bigint", "carded_total_daily"),
    ("cardedtotalsec", "bigint", "carded_total_daily"),
    ("cardedtotalgrosswin", "decimal(38,2)", "carded_total_daily"),
    ("proppokerwin", "decimal(38,2)", "poker_daily"),
    ("newsignups", "bigint", "signups_daily"),
]

REPORT_COLUMNS = SPINE_COLUMNS + [c for c, _, _ in SECTION_COLUMNS]
REPORT_DDL = ", ".join(
    [f"{c} {t}" for c, t in (("property", "string"), ("gamingday", "date"), ("slotunits", "bigint"),
                             ("propslotci", "decimal(38,2)"), ("propslotgrosswin", "decimal(38,2)"),
                             ("propslotestcashdrop", "decimal(38,2)"))]
    + [f"{c} {t}" for c, t, _ in SECTION_COLUMNS])
REPORT_KEYS = ("property", "gamingday")

_TYPES = {"string": T.StringType(), "date": T.DateType(), "bigint": T.LongType(),
          "double": T.DoubleType(), "decimal(38,2)": T.DecimalType(38, 2)}
REPORT_SCHEMA = T.StructType([
    T.StructField(name, _TYPES[dtype], True)
    for name, dtype in (part.split(" ") for part in REPORT_DDL.split(", "))
])


def compose_sections(src: FloorSources, names: Sequence[str] | None = None,
                     pooled: bool = False, spine: DataFrame | None = None,
                     fill: bool = False) -> DataFrame:
    """The slot floor spine with the chosen sections attached (all nine by default).

    Sections join on ``(property, gamingday)``, or on ``gamingday`` alone when
    ``pooled``; NULL keys never match.  Sections that come from the same
    aggregation are attached with one join.  Attached measures are NULL
    where a section has no row, or zero with ``fill``; spine measures are
    never filled.
    """
    names = list(S.SECTION_NAMES if names is None else names)
    src = src.with_dimension_bounds()
    wanted_cols = [c for c, _, sec in SECTION_COLUMNS if sec in names]
    carried = spine is None and "hybrid_floor_daily" in names
    if spine is None:
        out = S.spine_with_pooled_hybrid(src) if pooled else S.spine_with_hybrid(src)
        if not carried:
            out = out.select(*SPINE_COLUMNS)
    else:
        out = spine
    chosen = [n for n in names if not (carried and n == "hybrid_floor_daily")]
    for frame, _ in S.section_groups(src, pooled, chosen):
        out = join_by_day(out, frame) if pooled else join_by_property_day(out, frame)
    out = out.select(*SPINE_COLUMNS, *wanted_cols)
    if fill:
        out = zero_fill(out, {c: t for c, t, sec in SECTION_COLUMNS if sec in names})
    return out


def daily_report(src: FloorSources) -> DataFrame:
    """One row per property and gaming day with all 29 measures, sorted by day then property."""
    return order_by_day(compose_sections(src, fill=True))


def pooled_report(src: FloorSources, min_year: int = 2019) -> DataFrame:
    """Per-property slot spine from ``min_year`` on, with all-property sections by day.

    The year floor applies to machine rows only (NULL year drops).  Section
    inputs are narrowed to days from the floor on as well: they join by
    day, so earlier days could never match.  The spine and the pooled
    hybrid floor come from one pass over the machine rows: every row of a
    day from the floor on has ``year >= min_year``, so each kept day's
    hybrid totals are complete.
    """
    section_src = src.for_days(dt.date(min_year, 1, 1), None).with_facts(
        device_day=src.device_day.where(F.col("year") >= F.lit(min_year)))
    return order_by_day(compose_sections(section_src, pooled=True, fill=True))


def month_to_date_report(src: FloorSources) -> DataFrame:
    """Every measure of the daily report added up from the first of the month through each gaming day.

    Days without a report row add nothing and get no row; rows without a day
    are left out.  A sum skips NULLs and is NULL if there is nothing else.
    """
    so_far = (Window.partitionBy("property", F.trunc("gamingday", "month")).orderBy("gamingday")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    daily = compose_sections(src, fill=True).where(F.col("gamingday").isNotNull())
    return order_by_day(daily.select(*REPORT_KEYS, *[
        F.sum(f.name).over(so_far).cast(f.dataType).alias(f.name) for f in REPORT_SCHEMA.fields if f.name not in REPORT_KEYS]))


def pooled_recent_report(src: FloorSources, as_of: dt.date, days: int = 3, min_year: int = 2019) -> DataFrame:
    """Rows of the pooled report from ``as_of - days`` on, inclusive and with no upper bound.

    All-property totals are per day, so reading only these days leaves them whole.
    """
    start = max(as_of - dt.timedelta(days=days), dt.date(min_year, 1, 1))
    return pooled_report(src.for_days(start, None), min_year)


def today_utc() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def recent_report(src: FloorSources, as_of: dt.date | None = None, days: int = 3) -> DataFrame:
    """Report rows from ``as_of - days`` on, inclusive and with no upper bound.

    ``as_of`` defaults to the current UTC date.  NULL days are left out.
    """
    as_of = as_of or today_utc()
    start = as_of - dt.timedelta(days=days)
    return daily_report(src.for_days(start, None))


def report_for_day(src: FloorSources, day: dt.date) -> DataFrame:
    """Report rows of one gaming day."""
    return daily_report(src.for_days(day, day))


def report_for_month(src: FloorSources, year: int, month: int) -> DataFrame:
    """Report rows of one calendar month, first to last day inclusive."""
    first = dt.date(year, month, 1)
    last = dt.date(year, month, calendar.monthrange(year, month)[1])
    return daily_report(src.for_days(first, last))


def report_for_days(src: FloorSources, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Report rows of gaming days in ``[start, end]`` (open ends allowed)."""
    return daily_report(src.for_days(start, end))


__all__ = [
    "compose_sections", "daily_report", "pooled_report", "recent_report", "report_for_day",
    "report_for_month", "report_for_days", "REPORT_COLUMNS", "REPORT_DDL", "REPORT_KEYS",
    "restrict_days",
]
