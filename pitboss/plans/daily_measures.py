"""Single-feed measures per property and gaming day, over all rows of a feed.

These are the building blocks of the sections without their joins and
filters, useful to reconcile a section against its raw feed.  Groups are
formed for every (property, gamingday) present, NULL keys included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitboss.functions.columns import date_text_parts, gaming_day, in_values
from pitboss.operators.aggregates import net_of_sums, sum_of_rows
from pitboss.operators.joins import join_text_date_parts
from pitboss.plans import sections as S
from pitboss.sources.tables import FloorSources

KEYS = ("property", "gamingday")


def _by_day(df: DataFrame) -> DataFrame:
    return df.withColumn("gamingday", gaming_day())


def coin_in_by_property_day(src: FloorSources) -> DataFrame:
    return _by_day(src.device_day).groupBy(*KEYS).agg(
        F.sum("coin_in").cast(S.MONEY_OUT).alias("coin_in_total"))


def asset_count_by_property_day(src: FloorSources) -> DataFrame:
    return _by_day(src.device_day).groupBy(*KEYS).agg(
        F.count("asset_num").cast("bigint").alias("asset_rows"))


def rated_patrons_by_property_day(src: FloorSources) -> DataFrame:
    """Exact distinct patrons with any rated session (house patron included)."""
    return _by_day(src.rating).groupBy(*KEYS).agg(
        F.count_distinct("patron_id").cast("bigint").alias("patrons"))


def approx_rated_patrons_daily(src: FloorSources, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct patrons per property and day, for dashboards at scale.

    Uses HLL sketches (``hll_sketch_agg``) that merge in the partial
    aggregation, so each group costs one bounded sketch instead of a
    shuffle of its distinct patron ids.  Small groups stay in the sketch's
    coupon-list mode, which is exact in practice; large groups switch to
    HLL with a relative standard error of about 1.04 / sqrt(2**lg_config_k)
    (0.8% at the default), far inside a 5% tolerance.
    """
    sketch = F.hll_sketch_agg(F.col("patron_id"), lg_config_k)
    return (_by_day(src.rating).groupBy(*KEYS).agg(sketch.alias("_sketch"))
            .select(*KEYS, F.coalesce(F.hll_sketch_estimate("_sketch"), F.lit(0))
                    .cast("bigint").alias("approx_patrons")))


def meter_win_by_property_day(src: FloorSources) -> DataFrame:
    return _by_day(src.device_day).groupBy(*KEYS).agg(
        net_of_sums(["coin_in"], ["coin_out", "jackpot"]).cast(S.MONEY_OUT).alias("meter_win"))


def table_mpl_by_property_day(src: FloorSources) -> DataFrame:
    return _by_day(src.table_shift).groupBy(*KEYS).agg(
        sum_of_rows(["other_drop", "other_drop_adj"]).cast(S.MONEY_OUT).alias("tablempl"))


def known_site_points_by_property_day(src: FloorSources) -> DataFrame:
    known = in_values("site_id", src.rules.site_point_rates.keys())
    return _by_day(src.patron_day).groupBy(*KEYS).agg(
        F.sum(F.when(known, F.col("points_used"))).cast("bigint").alias("points"))


def signups_by_text_parts(src: FloorSources) -> DataFrame:
    """All signups (no name test) counted per property and year/month/day text."""
    y, m, d = date_text_parts("signup_date")
    return (src.signup
            .groupBy("property", y.alias("year"), m.alias("month"), d.alias("day"))
            .agg(F.count("patron_id").cast("bigint").alias("newsignups")))


def spine_with_signups_by_parts(src: FloorSources) -> DataFrame:
    """The spine with signup counts attached through their text date parts."""
    spine = S.slot_floor_daily(src)
    return join_text_date_parts(spine, signups_by_text_parts(src))
