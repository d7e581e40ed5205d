"""What machines took where they stood, by the log of their placements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitboss.functions.columns import gaming_day
from pitboss.plans import sections as S


def stays(placements: DataFrame) -> DataFrame:
    """A row for each time that a device stood in a zone: device_id, zone_id, first_day and last_day (NULL if it still stands there).

    Of several entries for one device and day the last one holds, and entries
    that repeat a device's zone don't begin a new stay.
    """
    by_day = Window.partitionBy("device_id").orderBy("first_day")
    entries = (placements.where(F.col("placed_on").isNotNull())
               .groupBy("device_id", F.col("placed_on").alias("first_day")).agg(F.max(F.struct("placement_id", "zone_id")).alias("last"))
               .select("device_id", "last.zone_id", "first_day"))
    moves = entries.withColumn("before", F.lag("zone_id").over(by_day)).where(~F.col("zone_id").eqNullSafe(F.col("before")) | F.col("before").isNull())
    return moves.select("device_id", "zone_id", "first_day", F.date_sub(F.lead("first_day").over(by_day), 1).alias("last_day"))


def machine_stay_results(placements: DataFrame, device_day: DataFrame) -> DataFrame:
    """Coin-in and win of every stay, against the property's average machine and the device's stay before.

    ``coin_in_index`` is the stay's coin-in by what average machines of its
    property took on the same days.  Exact copies of meter rows count once,
    property codes compare without case, and a stay without meter rows has zeros.
    """
    def total(column: str) -> Column:
        return F.sum(F.coalesce(column, F.lit(0)))

    daily = (device_day.distinct().withColumn("gamingday", gaming_day()).where(F.col("gamingday").isNotNull())
             .groupBy("device_id", F.upper("property").alias("site"), "gamingday")
             .agg(F.count(F.lit(1)).alias("n"), total("coin_in").alias("coin_in"), (total("coin_in") - total("coin_out") - total("jackpot")).alias("win")))
    average = (daily.groupBy(F.col("site").alias("of"), F.col("gamingday").alias("on"))
               .agg((F.sum("coin_in").cast("double") / F.count(F.lit(1))).alias("average")))
    metered = (daily.join(average, F.col("site").eqNullSafe(F.col("of")) & (F.col("gamingday") == F.col("on")))
               .select(F.col("device_id").alias("metered"), "gamingday", "coin_in", "win", (F.col("n") * F.col("average")).alias("expected")))
    stay = ["device_id", "zone_id", "first_day", "last_day"]
    during = ((F.col("device_id") == F.col("metered")) & (F.col("gamingday") >= F.col("first_day"))
              & (F.col("last_day").isNull() | (F.col("gamingday") <= F.col("last_day"))))
    results = (stays(placements).join(metered, during, "left").groupBy(*stay)
               .agg(F.count_distinct("gamingday").alias("metered_days"), total("coin_in").cast(S.MONEY_OUT).alias("coin_in"),
                    total("win").cast(S.MONEY_OUT).alias("win"), F.sum("expected").alias("expected")))
    index = F.when(F.col("expected") != 0, F.col("coin_in").cast("double") / F.col("expected"))
    return (results.withColumn("coin_in_index", index).drop("expected")
            .withColumn("previous_index", F.lag("coin_in_index").over(Window.partitionBy("device_id").orderBy("first_day"))))
