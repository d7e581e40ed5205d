"""Grouped aggregations and report finishing steps.

All map to Spark's partial/final hash aggregation, so each group is
combined on the map side before the shuffle and a hot key never reaches a
single task as raw rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_sum(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Sum each column per group; NULLs skipped, all-NULL gives NULL."""
    return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in cols])


def group_count(df: DataFrame, keys: Sequence[str], col: str, alias: str | None = None) -> DataFrame:
    """Count non-NULL values per group, repeats included."""
    return df.groupBy(*keys).agg(F.count(col).alias(alias or col))


def group_count_distinct(df: DataFrame, keys: Sequence[str], col: str,
                         alias: str | None = None) -> DataFrame:
    """Exact number of distinct non-NULL values per group."""
    return df.groupBy(*keys).agg(F.count_distinct(col).alias(alias or col))


def net_of_sums(plus: Sequence[str], minus: Sequence[str] = ()) -> Column:
    """``Σa + Σb − Σc ...`` with every sum taken separately (one all-NULL sum nulls it)."""
    expr = None
    for c in plus:
        expr = F.sum(c) if expr is None else expr + F.sum(c)
    for c in minus:
        expr = -F.sum(c) if expr is None else expr - F.sum(c)
    return expr


def sum_of_rows(cols: Sequence[str]) -> Column:
    """``Σ(a + b)``: a row with any NULL operand adds nothing."""
    expr = None
    for c in cols:
        expr = F.col(c) if expr is None else expr + F.col(c)
    return F.sum(expr)


def conditional_sum(cond: Column, value: Column) -> Column:
    """``Σ CASE WHEN cond THEN value END``: unmatched rows add nothing."""
    return F.sum(F.when(cond, value))


def group_by_expression(df: DataFrame, exprs: Mapping[str, Column], aggs: Sequence[Column]) -> DataFrame:
    """Group on computed keys."""
    return df.groupBy(*[e.alias(k) for k, e in exprs.items()]).agg(*aggs)


def aggregate_with_carry(detail: DataFrame, sections: Sequence[DataFrame], keys: Sequence[str],
                         aggs: Sequence[Column]) -> DataFrame:
    """Aggregate detail rows by ``keys`` and carry section values alongside.

    Each section holds at most one row per key, so its values depend only on
    the key.  Aggregating the detail first and then left-joining the
    sections gives the same rows as joining the sections to every detail
    row and grouping on the keys plus all carried values, while the joins
    only see one row per key.
    """
    out = detail.groupBy(*keys).agg(*aggs)
    for section in sections:
        out = out.join(section, list(keys), "left")
    return out


def zero_fill(df: DataFrame, cols: Mapping[str, str]) -> DataFrame:
    """Replace NULL with a zero of the column's type in the given columns."""
    return df.select(*[
        F.coalesce(F.col(c), F.lit(0).cast(cols[c])).alias(c) if c in cols else F.col(c)
        for c in df.columns
    ])


def order_by_day(df: DataFrame) -> DataFrame:
    """Report order: gaming day ascending, then property, NULLs last in both."""
    return df.orderBy(F.asc_nulls_last("gamingday"), F.asc_nulls_last("property"))
