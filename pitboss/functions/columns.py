"""Column expressions shared by the sections.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and can be pushed towards the Parquet reader.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitboss.functions.rules import DEFAULT_RULES, FloorRules


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_from_parts(year: str | Column, month: str | Column, day: str | Column) -> Column:
    """One date from integer parts; NULL when any part is NULL.

    An impossible date (30 February) raises under ANSI mode rather than
    turning into NULL, because it means the feed is broken.
    """
    return F.make_date(_col(year), _col(month), _col(day))


def gaming_day(year: str = "year", month: str = "month", day: str = "day") -> Column:
    """The gaming day of a fact row from its year, month and day parts."""
    return date_from_parts(year, month, day)


def date_to_parts(col: str | Column) -> tuple[Column, Column, Column]:
    """Year, month and day of a date as four-, two- and two-digit text."""
    return date_text_parts(col)


def date_text_parts(col: str | Column) -> tuple[Column, Column, Column]:
    """Four-digit year, two-digit month and two-digit day of a date, as text.

    The month pattern is ``MM``; ``mm`` would mean minutes.
    """
    c = F.col(col) if isinstance(col, str) else col
    return (F.date_format(c, "yyyy"), F.date_format(c, "MM"), F.date_format(c, "dd"))


def utc_midnight(day: str | Column) -> Column:
    """The instant of midnight UTC that begins a date, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(_col(day)).cast("bigint") * F.lit(86400))


def lookback_start(as_of: str | Column, days: int) -> Column:
    """The date ``days`` calendar days before ``as_of``, as a date."""
    c = F.col(as_of) if isinstance(as_of, str) else as_of
    return F.date_sub(c, days)


def lookup_rate(col: str | Column, rates: Mapping[str, int]) -> Column:
    """The value listed for ``col`` in ``rates`` (exact text match), NULL otherwise."""
    c = _col(col)
    expr = None
    for code, rate in rates.items():
        expr = (F.when(c == F.lit(code), F.lit(rate)) if expr is None
                else expr.when(c == F.lit(code), F.lit(rate)))
    return (expr if expr is not None else F.lit(None)).cast("bigint")


def point_rate(site: str | Column = "site_id", rules: FloorRules = DEFAULT_RULES) -> Column:
    """Points per money unit of a loyalty site; NULL for sites without a rate."""
    return lookup_rate(site, rules.site_point_rates)


def convert_points(points: str | Column, rate: str | Column, extra: str | Column | None = None) -> Column:
    """Points divided by their rate as an unrounded double, plus an optional credit.

    NULL when any operand is NULL, as in SQL arithmetic.
    """
    value = _col(points).cast("double") / _col(rate).cast("double")
    return value if extra is None else value + _col(extra).cast("double")


def rate_multiplier(site: str | Column = "site_id", rules: FloorRules = DEFAULT_RULES) -> tuple[Column, int]:
    """Integer multiplier per site and the common denominator of all rates.

    ``points * multiplier / denominator`` equals ``points / rate`` exactly,
    so points can be summed as integers and divided once per group.
    """
    c = F.col(site) if isinstance(site, str) else site
    denominator = math.lcm(*rules.site_point_rates.values())
    expr = None
    for code, rate in rules.site_point_rates.items():
        k = F.lit(denominator // rate)
        expr = F.when(c == F.lit(code), k) if expr is None else expr.when(c == F.lit(code), k)
    return expr.cast("bigint"), denominator


def passes_name_test(col: str | Column = "last_name",
                     prefixes: Iterable[str] = DEFAULT_RULES.placeholder_prefixes) -> Column:
    """True for a real last name: not NULL and not starting with a placeholder word.

    Case-sensitive and untrimmed, like SQL ``NOT LIKE 'Refused%'``.
    """
    c = F.col(col) if isinstance(col, str) else col
    test = c.isNotNull()
    for p in prefixes:
        test = test & ~c.startswith(p)
    return test


def in_values(col: str | Column, values: Iterable) -> Column:
    """Membership in a literal list; NULL is not a member."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isin(list(values))


def not_in_values(col: str | Column, values: Iterable) -> Column:
    """Exclusion by a literal list; NULL is dropped too (three-valued logic)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~c.isin(list(values))


def typed_zero(dtype: str) -> Column:
    """A zero literal of the given SQL type, for zero-filling report measures."""
    return F.lit(0).cast(dtype)


def rates_as_rows(rules: FloorRules = DEFAULT_RULES) -> Mapping[str, int]:
    return dict(rules.site_point_rates)
