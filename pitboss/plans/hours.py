"""Rated play by the hours in which it took place.

The feed dates a session by the day on which it ended. With its end and its
length, play that began the evening before counts where it happened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitboss.functions.columns import in_values
from pitboss.functions.rules import DEFAULT_RULES, FloorRules
from pitboss.operators.joins import broadcast_if_bounded, named_patron_counts

SECOND = 1_000_000  # times are counted in microseconds
HOUR = 3600 * SECOND


def session_hours(rating: DataFrame, closes: DataFrame, patron: DataFrame, rules: FloorRules = DEFAULT_RULES) -> DataFrame:
    """A row for each session of carded, named patrons and each clock hour (UTC) in which it was under way.

    ``begun`` and ``ended`` are its bounds within ``hour``, ``share`` the part
    of its length that lies there. Copies of a session count once. Sessions
    without an end or a positive length are left out.
    """
    named = broadcast_if_bounded(named_patron_counts(patron, rules), patron.count())
    kept = (rating.where((F.col("status") == F.lit(rules.closed_status)) & in_values("device_type", rules.rated_device_types)
                         & (F.col("patron_id") != F.lit(rules.house_patron)) & (F.col("seconds") > 0))
            .join(named, "patron_id", "left_semi")
            .select("rating_id", "property", "patron_id", "seconds", (F.col("total_buy_in") - F.col("walk_with")).alias("win"))
            .dropDuplicates(["rating_id"]))
    ends = closes.where(F.col("closed_at").isNotNull()).dropDuplicates(["rating_id"])
    end = F.unix_micros("closed_at")
    sessions = (kept.join(ends, "rating_id")
                .select("property", "patron_id", "win", (end - F.col("seconds") * SECOND).alias("from"), end.alias("to")))
    number = lambda moment: F.floor(moment / F.lit(HOUR))
    hours = sessions.withColumn("hour", F.explode(F.sequence(number(F.col("from")), number(F.col("to") - 1))))
    inside = hours.select("*", F.greatest("from", F.col("hour") * HOUR).alias("begun"), F.least("to", (F.col("hour") + 1) * HOUR).alias("ended"))
    return inside.withColumn("share", (F.col("ended") - F.col("begun")) / (F.col("to") - F.col("from"))).drop("from", "to")


def most_at_once(hours: DataFrame) -> DataFrame:
    """The most sessions under way at one moment of each property's hour.

    Beginnings and ends are first counted per moment, so that what is sorted
    for an hour is its moments, however many sessions there are. A session
    that ends as another begins doesn't overlap it.
    """
    change = F.explode(F.array(F.struct(F.col("begun").alias("at"), F.lit(1).alias("by")), F.struct(F.col("ended").alias("at"), F.lit(-1).alias("by"))))
    moments = (hours.select("property", "hour", change.alias("change"))
               .groupBy("property", "hour", "change.at").agg(F.sum("change.by").alias("by")))
    under_way = F.sum("by").over(Window.partitionBy("property", "hour").orderBy("at"))
    return moments.withColumn("n", under_way).groupBy("property", "hour").agg(F.max("n").alias("peak_sessions"))


def rated_play_by_hour(rating: DataFrame, closes: DataFrame, patron: DataFrame, rules: FloorRules = DEFAULT_RULES) -> DataFrame:
    """Sessions, patrons, time, peak and win of every property and clock hour with rated play.

    Time and win are split over the hours of a session; one without buy-in or
    walk-out adds no win. A NULL property is a group like any other.
    """
    hours = session_hours(rating, closes, patron, rules)
    per_patron = (hours.groupBy("property", "hour", "patron_id")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("ended") - F.col("begun")).alias("time"),
                       F.sum(F.coalesce(F.col("win").cast("double"), F.lit(0.0)) * F.col("share")).alias("win")))
    totals = (per_patron.groupBy("property", "hour")
              .agg(F.sum("n").alias("sessions"), F.count(F.lit(1)).alias("patrons"), F.sum("time").alias("time"), F.sum("win").alias("gross_win")))
    peaks = most_at_once(hours).select(F.col("property").alias("of"), F.col("hour").alias("in"), "peak_sessions")
    return (totals.join(peaks, F.col("property").eqNullSafe(F.col("of")) & (F.col("hour") == F.col("in")))
            .select("property", F.timestamp_micros(F.col("hour") * HOUR).alias("hour_start"), "sessions", "patrons",
                    (F.col("time") / SECOND).alias("played_seconds"), "peak_sessions", "gross_win"))
