"""The patrons behind the report's figures: their play by section, what promotions cost against it, and whether new members return.

Sessions are summed per patron before they meet the patrons' names, so the house
patron's many sessions never reach one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitboss.functions.columns import gaming_day, in_values, not_in_values, passes_name_test
from pitboss.operators.joins import broadcast_if_bounded, device_zone_classes, named_patron_counts
from pitboss.plans import sections as S
from pitboss.sources.tables import FloorSources

_SUMS = ("seconds", "cash_buy_in", "total_buy_in", "walk_with")


def carded_play_by_patron(src: FloorSources) -> DataFrame:
    """Sessions, time and money of each patron per carded section, property and gaming day.

    Per section and day, the rows are the section's trips, and their sums its
    measures.  ``sessions`` counts distinct sessions; sums count repeated rows,
    and rows of devices with several zones, each time.
    """
    r, src = src.rules, src.with_dimension_bounds()
    zones = broadcast_if_bounded(device_zone_classes(src.device, src.gaming_zone, r), src.device_rows)
    names = broadcast_if_bounded(named_patron_counts(src.patron, r), src.patron_rows)
    carded = F.col("patron_id") != F.lit(r.house_patron)
    machine = in_values("device_type", r.slot_device_types) & carded
    table = in_values("device_type", r.table_device_types) & not_in_values("game_id", [r.poker_game])
    times = {
        "carded_slot_daily": F.when(machine, F.col("slot_links")),
        "carded_hybrid_daily": F.when(machine, F.col("hybrid_links")),
        "carded_table_daily": F.when(table, 1),
        "carded_total_daily": F.when(carded, 1),
    }
    entries = F.array(*[F.struct(F.lit(name).alias("section"), t.cast("int").alias("times")) for name, t in times.items()])
    keys = ["section", *S.section_keys(False), "patron_id"]
    play = (src.rating
            .where((F.col("status") == F.lit(r.closed_status)) & in_values("device_type", r.rated_device_types) & F.col("patron_id").isNotNull())
            .join(zones, "device_id", "left")
            .select("property", gaming_day().alias("gamingday"), "patron_id", "rating_id", *_SUMS, F.inline(F.filter(entries, lambda e: e["times"] > 0)))
            .groupBy(*keys).agg(F.count_distinct("rating_id").alias("sessions"), *[F.sum(F.col(c) * F.col("times")).alias(c) for c in _SUMS]))
    by_name = in_values("section", ["carded_table_daily", "carded_total_daily"])
    again = F.when(by_name, F.col("name_links")).otherwise(1).cast("int")
    return (play.join(names, "patron_id", "left").where(again > 0)
            .select(*keys, "sessions", (F.col("seconds") * again).cast(S.COUNT_OUT).alias("seconds"),
                    *[(F.col(c) * again).cast(S.MONEY_OUT).alias(c) for c in _SUMS[1:]]))


def patron_reinvestment(src: FloorSources) -> DataFrame:
    """Per patron: trips, time and win of all rated play, beside the free play redeemed.

    Rated play is that of the carded total section, so the house patron and
    placeholder names have none; free play counts for everybody.  A patron
    without rows on one side has zeros there.  ``free_play_share`` is free play
    by win, and NULL where there is no win.
    """
    r, src = src.rules, src.with_dimension_bounds()
    names = broadcast_if_bounded(named_patron_counts(src.patron, r), src.patron_rows)
    links = F.col("name_links").cast("int")
    play = (src.rating
            .where((F.col("status") == F.lit(r.closed_status)) & in_values("device_type", r.rated_device_types) & (F.col("patron_id") != F.lit(r.house_patron)))
            .groupBy("patron_id", "property", gaming_day().alias("gamingday")).agg(*[F.sum(c).alias(c) for c in _SUMS if c != "cash_buy_in"])
            .groupBy("patron_id").agg(F.count(F.lit(1)).alias("trips"), *[F.sum(c).alias(c) for c in _SUMS if c != "cash_buy_in"])
            .join(names, "patron_id")
            .select("patron_id", "trips", (F.col("seconds") * links).alias("seconds"),
                    ((F.col("total_buy_in") - F.col("walk_with")) * links).cast(S.MONEY_OUT).alias("gross_win")))
    promotions = S.free_play_measures(src, ["patron_id"]).select("patron_id", F.col("allfspused").alias("free_play"))
    types = {"trips": S.COUNT_OUT, "seconds": S.COUNT_OUT, "gross_win": S.MONEY_OUT, "free_play": S.RATIO_OUT}
    both = play.join(promotions, "patron_id", "full_outer").select("patron_id", *[F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in types.items()])
    return both.withColumn("free_play_share", F.when(F.col("gross_win") > 0, F.col("free_play") / F.col("gross_win").cast(S.RATIO_OUT)))


def _month_number(day: str) -> Column:
    return F.year(day) * 12 + F.month(day)


def signup_cohorts(src: FloorSources) -> DataFrame:
    """Whether new members come back: each month's enrolments of a property, followed month by month.

    A member's enrolment is the earliest at the property under a real name.  What
    they play there from that day on counts by the rules of the carded total
    section, each session once.  Every cohort has a row for each month up to the
    last one with such play by anybody, also if none of its members came.
    """
    r, src = src.rules, src.with_dimension_bounds()
    members = (src.signup
               .where(passes_name_test("last_name", r.placeholder_prefixes))
               .dropna(subset=["patron_id", "property", "signup_date"])
               .groupBy("property", "patron_id").agg(F.min("signup_date").alias("enrolled"))
               .withColumn("signup_month", F.trunc("enrolled", "month")))
    names = broadcast_if_bounded(named_patron_counts(src.patron, r).select("patron_id"), src.patron_rows)
    amounts = {"total_buy_in": 1, "walk_with": -1}
    days = (src.rating
            .where((F.col("status") == F.lit(r.closed_status)) & in_values("device_type", r.rated_device_types) & (F.col("patron_id") != F.lit(r.house_patron)))
            .withColumn("gamingday", gaming_day()).where(F.col("gamingday").isNotNull())
            .groupBy("property", "patron_id", "gamingday", "rating_id").agg(*[F.first(c).alias(c) for c in amounts])
            .groupBy("property", "patron_id", "gamingday").agg(sum(F.sum(F.coalesce(c, F.lit(0))) * sign for c, sign in amounts.items()).alias("win"))
            .join(names, "patron_id", "left_semi"))
    played = (members.join(days, ["property", "patron_id"]).where(F.col("gamingday") >= F.col("enrolled"))
              .groupBy("property", "signup_month", (_month_number("gamingday") - _month_number("signup_month")).alias("months_after"), "patron_id")
              .agg(F.count(F.lit(1)).alias("trips"), F.sum("win").alias("win"))
              .groupBy("property", "signup_month", "months_after")
              .agg(F.count(F.lit(1)).alias("active_members"), F.sum("trips").alias("trips"), F.sum("win").alias("gross_win")))
    last = days.agg(F.max("gamingday")).scalar()
    cohorts = (members.groupBy("property", "signup_month").agg(F.count(F.lit(1)).alias("members")).withColumn("last", last)
               .withColumn("months", _month_number("last") - _month_number("signup_month")).where("months >= 0")
               .select("property", "signup_month", F.explode(F.sequence(F.lit(0), "months")).alias("months_after"), "members"))
    types = {"active_members": S.COUNT_OUT, "trips": S.COUNT_OUT, "gross_win": S.MONEY_OUT}
    return (cohorts.join(played, ["property", "signup_month", "months_after"], "left")
            .select("property", "signup_month", "months_after", "members", *[F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in types.items()])
            .withColumn("return_rate", F.col("active_members") / F.col("members")))
