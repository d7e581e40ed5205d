"""The floor report over mended feeds.

Faults of the feeds distort the plain report: rows that were sent twice count
twice, property codes in another case make properties of their own, and a
device that was moved counts in every zone it is listed in, for its whole
history. Here the feeds are mended first, and then the same plans run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitboss.operators.joins import broadcast_if_bounded
from pitboss.plans.placements import stays
from pitboss.plans.reports import daily_report
from pitboss.sources.tables import FloorSources, day_column


def missing_key(name: str) -> Column:
    """Why a row of a fact feed fits no report row; NULL if it has a property and a day."""
    no_property, no_day = F.col("property").isNull(), day_column(name).isNull()
    return (F.when(no_property & no_day, "no property, no day").when(no_property, "no property").when(no_day, "no day"))


def one_case(fact: DataFrame) -> DataFrame:
    """The rows of a fact feed with property codes in upper case."""
    return fact.withColumn("property", F.upper("property"))


def rows_set_aside(src: FloorSources) -> DataFrame:
    """The distinct fact rows without a property or a day: their feed, the reason, and the row as JSON."""
    aside = [one_case(fact).withColumn("reason", missing_key(name)).where(F.col("reason").isNotNull()).distinct()
             .select(F.lit(name).alias("feed"), "reason", F.to_json(F.struct(*fact.columns)).alias("row"))
             for name, fact in src.facts().items()]
    return reduce(DataFrame.unionByName, aside)


def in_zone_of_day(fact: DataFrame, name: str, placed: DataFrame, placed_rows: int) -> DataFrame:
    """Fact rows whose ``device_id`` is replaced by the zone where the device stood on the row's day, or by NULL."""
    day = day_column(name)
    there = ((F.col("device_id") == F.col("placed_device")) & (day >= F.col("first_day"))
             & (F.col("last_day").isNull() | (day <= F.col("last_day"))))
    columns = [F.col("zone_id").alias(c) if c == "device_id" else F.col(c) for c in fact.columns]
    return fact.join(broadcast_if_bounded(placed, placed_rows), there, "left").select(*columns)


def mended(src: FloorSources, placements: DataFrame) -> FloorSources:
    """``src`` with each fact row once, under one spelling of its property, and in the zone of its day.

    Sections find zones through the device of a row. So the zone where the
    device stood that day takes the place of the device, and the zones
    themselves serve as the list of devices: each stands in itself. No row is
    then in two zones, and none changes its zone when the device moves on.
    """
    facts = {name: one_case(fact).where(missing_key(name).isNull()).distinct() for name, fact in src.facts().items()}
    placed = stays(placements).withColumnRenamed("device_id", "placed_device")
    placed_rows = placements.count()
    for name in ("device_day", "rating"):
        facts[name] = in_zone_of_day(facts[name], name, placed, placed_rows)
    zones = src.gaming_zone.select(F.col("zone_id").alias("device_id"), "zone_id")
    return src.with_facts(**facts).with_devices(zones)


def corrected_report(src: FloorSources, placements: DataFrame, aside: str) -> DataFrame:
    """The daily report over :func:`mended` feeds; writes the rows set aside to the new folder ``aside``."""
    rows_set_aside(src).write.partitionBy("feed").parquet(aside)
    return daily_report(mended(src, placements))
