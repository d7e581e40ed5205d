"""Joins of the floor report.

Dimension joins match the bare id; unmatched fact rows drop and a repeated
dimension id multiplies the fact row.  Where a section only needs to know
*how many* dimension rows qualify, the dimension is first reduced to one
row per id carrying that multiplicity (``device_zone_classes``,
``named_patron_counts``).  Multiplying sums and counts by it reproduces the
repeated join exactly while the join input stays one row per id and the
fact side is never fanned out.

Gaming zones are a fixed list of a few dozen rows, so they are always
broadcast.  Devices and patrons grow with the business: their one-row-per-id
tables are broadcast only after counting the dimension rows they come from
(:func:`broadcast_if_bounded`); beyond the limit the join is left to a
shuffled join, where adaptive execution splits skewed partitions.  Deciding
before the fact side runs matters at scale: a join converted to broadcast at
run time has already written the fact side's shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitboss.functions.columns import in_values, not_in_values, passes_name_test
from pitboss.functions.rules import DEFAULT_RULES, FloorRules


# Largest dimension, in rows, whose one-row-per-id table is broadcast: about
# 2 million ids of a few longs each stay well under 100 MB per executor.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_bounded(df: DataFrame, bound_rows: int, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it can hold at most ``max_rows`` rows.

    ``bound_rows`` is a proven upper bound on ``df``'s rows, such as the row
    count of the dimension it was aggregated from.
    """
    return F.broadcast(df) if bound_rows <= max_rows else df


def attach_zone(fact: DataFrame, device: DataFrame, zone: DataFrame, device_rows: int | None = None) -> DataFrame:
    """Fact rows labelled with ``zone_id`` and ``zone_name`` through their device.

    Two inner joins: fact to device on ``device_id``, device to zone on
    ``zone_id``.  A device listed in two zones yields two rows.  If
    ``device_rows``, a bound on the devices, is small enough, the facts are
    not shuffled.
    """
    dev_zone = (device.select("device_id", "zone_id")
                .join(F.broadcast(zone.select("zone_id", "zone_name")), "zone_id"))
    return fact.join(dev_zone if device_rows is None else broadcast_if_bounded(dev_zone, device_rows), "device_id")


# Shares into which the rows of a hot key are dealt when a join has to shuffle them.
HOT_KEY_SHARES = 200


def join_spread(fact: DataFrame, dim: DataFrame, key: str, hot: Sequence[int], shares: int = HOT_KEY_SHARES) -> DataFrame:
    """Inner join on ``key`` that deals the fact rows of ``hot`` keys over many tasks.

    A shuffled join sends all rows of a key to one task.  Here each row of a
    hot key draws one of ``shares`` numbers, and the few rows of the
    dimension with that key are repeated for every number.  All other rows
    keep number 0.  The result is that of the plain join.
    """
    share, is_hot = "_share", in_values(key, hot)
    dealt = fact.withColumn(share, F.when(is_hot, F.pmod(F.monotonically_increasing_id(), F.lit(shares))).otherwise(0).cast("int"))
    every = F.when(is_hot, F.sequence(F.lit(0), F.lit(shares - 1))).otherwise(F.array(F.lit(0)))
    return dealt.join(dim.withColumn(share, F.explode(every)), [key, share]).drop(share)


def attach_patron(fact: DataFrame, patron: DataFrame, patron_rows: int | None = None,
                  rules: FloorRules = DEFAULT_RULES) -> DataFrame:
    """Fact rows labelled with the patron's ``last_name`` (inner join on ``patron_id``).

    Names are broadcast if ``patron_rows``, a bound on the patrons, is small
    enough.  Otherwise the join is shuffled, with the house patron's many rows
    dealt over many tasks.
    """
    names = patron.select("patron_id", "last_name")
    if patron_rows is not None and patron_rows <= BROADCAST_ROW_LIMIT:
        return fact.join(F.broadcast(names), "patron_id")
    return join_spread(fact, names, "patron_id", [rules.house_patron])


def device_zone_links(device: DataFrame, zone: DataFrame, rules: FloorRules = DEFAULT_RULES) -> DataFrame:
    """One row per device id with a known zone: how many of its (device, zone) rows there are, and of which kind.

    ``zone_links`` counts all, ``slot_links`` zones with a non-NULL,
    non-hybrid name, and ``hybrid_links`` hybrid zones.
    """
    linked = (device.select("device_id", "zone_id")
              .join(F.broadcast(zone.select("zone_id", "zone_name")), "zone_id"))
    is_slot = not_in_values("zone_name", rules.hybrid_zones)
    is_hybrid = in_values("zone_name", rules.hybrid_zones)
    return (linked
            .groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("zone_links"), F.count(F.when(is_slot, 1)).alias("slot_links"),
                 F.count(F.when(is_hybrid, 1)).alias("hybrid_links")))


def device_zone_classes(device: DataFrame, zone: DataFrame,
                        rules: FloorRules = DEFAULT_RULES) -> DataFrame:
    """The devices of :func:`device_zone_links` that stand in a slot or hybrid zone, with both counts."""
    return (device_zone_links(device, zone, rules).select("device_id", "slot_links", "hybrid_links")
            .where((F.col("slot_links") > 0) | (F.col("hybrid_links") > 0)))


def patron_links(patron: DataFrame, rules: FloorRules = DEFAULT_RULES) -> DataFrame:
    """One row per patron id: its rows (``patron_links``) and those of them that pass the name test (``name_links``)."""
    named = passes_name_test("last_name", rules.placeholder_prefixes)
    return patron.groupBy("patron_id").agg(F.count(F.lit(1)).alias("patron_links"), F.count(F.when(named, 1)).alias("name_links"))


def named_patron_counts(patron: DataFrame, rules: FloorRules = DEFAULT_RULES) -> DataFrame:
    """One row per patron id with the number of its rows that pass the name test."""
    return (patron
            .where(passes_name_test("last_name", rules.placeholder_prefixes))
            .groupBy("patron_id")
            .agg(F.count(F.lit(1)).alias("name_links")))


def join_by_property_day(spine: DataFrame, section: DataFrame,
                         keys: Sequence[str] = ("property", "gamingday")) -> DataFrame:
    """Left outer join of a section onto the spine; NULL keys never match."""
    return spine.join(section, list(keys), "left")


def join_by_day(spine: DataFrame, section: DataFrame) -> DataFrame:
    """Left outer join on the gaming day alone: one section row repeats for every property."""
    return spine.join(section, ["gamingday"], "left")


def join_text_date_parts(spine: DataFrame, section: DataFrame,
                         year: str = "year", month: str = "month", day: str = "day") -> DataFrame:
    """Left join of a section keyed by property and text date parts onto the spine.

    The parts are read as numbers (``'06'`` matches 6) and turned into one
    date, so the join runs on ``(property, gamingday)`` like the others.
    """
    keyed = (section
             .withColumn("gamingday", F.make_date(F.col(year).cast("int"), F.col(month).cast("int"),
                                                  F.col(day).cast("int")))
             .drop(year, month, day))
    return join_by_property_day(spine, keyed)
