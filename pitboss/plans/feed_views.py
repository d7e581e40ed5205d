"""Row-level views of the feeds: typed scans, filters, labels and derived dates.

Each returns one output row per qualifying input row, repeats kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitboss.functions.columns import (convert_points, date_text_parts, gaming_day, lookback_start,
                                      point_rate)
from pitboss.operators import filters as FL
from pitboss.operators.joins import attach_patron, attach_zone
from pitboss.sources.schemas import DEVICE_DAY, RATING
from pitboss.sources.tables import FloorSources


def rating_typed_scan(src: FloorSources) -> DataFrame:
    """Rated sessions with their declared types and the gaming day built from its parts."""
    return src.rating.withColumn("gamingday", gaming_day())


def closed_carded_machine_ratings(src: FloorSources) -> DataFrame:
    return FL.closed_carded_machine_ratings(src.rating, src.rules)


def non_hybrid_zones(src: FloorSources) -> DataFrame:
    return FL.non_hybrid_zones(src.gaming_zone, src.rules)


def named_patrons(src: FloorSources) -> DataFrame:
    return FL.named_patrons(src.patron, src.rules)


def played_device_days(src: FloorSources) -> DataFrame:
    return FL.played_device_days(src.device_day)


def device_day_with_zone(src: FloorSources) -> DataFrame:
    """Machine-day meters labelled with every zone of their device."""
    out = attach_zone(src.device_day, src.device, src.gaming_zone, src.device_rows)
    return out.select(*[f.name for f in DEVICE_DAY.fields], "zone_id", "zone_name")


def rating_with_last_name(src: FloorSources) -> DataFrame:
    """Rated sessions labelled with the patron's stored last name (inner join)."""
    out = attach_patron(src.rating, src.patron, src.patron_rows, src.rules)
    return out.select(*[f.name for f in RATING.fields], "last_name")


def device_day_gamingday(src: FloorSources) -> DataFrame:
    return src.device_day.select("property", "device_id", "year", "month", "day",
                                 gaming_day().alias("gamingday"))


def signup_date_text_parts(src: FloorSources) -> DataFrame:
    y, m, d = date_text_parts("signup_date")
    return src.signup.select("property", "patron_id", "signup_date",
                             y.alias("year"), m.alias("month"), d.alias("day"))


def signup_lookback_dates(src: FloorSources, days: int = 3) -> DataFrame:
    return src.signup.select("property", "patron_id", "signup_date",
                             lookback_start("signup_date", days).alias("lookback_start"))


def free_play_row_values(src: FloorSources) -> DataFrame:
    """Per promotional-play row: the site's rate, points as money, and that plus credit."""
    rate = point_rate("site_id", src.rules)
    return (src.patron_day
            .select("property", gaming_day().alias("gamingday"), "patron_id", "site_id",
                    "points_used", "noncashable_used", rate.alias("rate"))
            .withColumn("points_value", convert_points("points_used", "rate"))
            .withColumn("free_play", convert_points("points_used", "rate", "noncashable_used")))
