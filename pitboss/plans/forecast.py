"""What the floor report should show in the coming days.

A floor lives by the week, so a day is expected to look like the same weekdays
of the last months, drawn a little towards the property's average day as few
weekdays are seen. How far past days lay from what would have been expected of
them tells how far the coming ones may stray.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitboss.plans import sections as S
from pitboss.plans.reports import REPORT_COLUMNS, REPORT_KEYS, compose_sections, today_utc
from pitboss.sources.tables import FloorSources

#: Weeks of the report that a forecast looks back on.
WEEKS = 16
#: The average day counts as much as so many days of the weekday.
AVERAGE_DAYS = 3
#: Shares of past days that lay below the low and the high bound: four days in five lie between.
LOW, HIGH = 0.1, 0.9


def latest_report_day(src: FloorSources) -> dt.date | None:
    """The last day with a report row. It rarely lies more than a week before the last meters, so those days are read first."""
    last = src.latest_day
    if last is None:
        return None
    recent = S.slot_floor_daily(src.for_days(last - dt.timedelta(days=7), None)).agg(F.max("gamingday")).first()[0]
    return recent or S.slot_floor_daily(src).agg(F.max("gamingday")).first()[0]


def expected_days(report: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """Forecast each measure of ``report`` for the ``days`` after ``as_of``, with a low and a high bound.

    Properties without a row in the week up to ``as_of`` are taken as closed
    and left out. NULL measures count as 0, missing rows as nothing. A measure
    that was never negative gets no negative bound.
    """
    measures = [c for c in REPORT_COLUMNS if c not in REPORT_KEYS]
    seen = report.where(F.col("property").isNotNull() & F.col("gamingday").between(as_of - dt.timedelta(days=7 * WEEKS - 1), as_of))
    values = (seen.select(*REPORT_KEYS, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in measures])
              .unpivot(list(REPORT_KEYS), measures, "measure", "value").withColumn("weekday", F.weekday("gamingday")))
    every, alike = Window.partitionBy("property", "measure"), Window.partitionBy("property", "measure", "weekday")
    average = F.avg("value").over(every)
    usual = (F.sum("value").over(alike) + AVERAGE_DAYS * average) / (F.count("value").over(alike) + AVERAGE_DAYS)
    strayed = F.col("value") - F.col("usual")
    patterns = (values.select("*", average.alias("average"), usual.alias("usual")).groupBy("property", "measure")
                .agg(F.max("gamingday").alias("last"), F.first("average").alias("average"), F.min("value").alias("least"),
                     F.map_from_entries(F.collect_set(F.struct("weekday", "usual"))).alias("by_weekday"),
                     F.percentile(strayed, F.lit(LOW)).alias("below"), F.percentile(strayed, F.lit(HIGH)).alias("above"))
                .where(F.col("last") > as_of - dt.timedelta(days=7)))
    coming = F.explode(F.array(*[F.lit(as_of + dt.timedelta(days=n + 1)) for n in range(days)]))
    expected = F.coalesce(F.try_element_at("by_weekday", F.weekday("gamingday")), "average")
    low = F.col("expected") + F.least("below", F.lit(0.0))
    return (patterns.withColumn("gamingday", coming).withColumn("expected", expected)
            .select(*REPORT_KEYS, "measure", "expected", F.when(F.col("least") >= 0, F.greatest(low, F.lit(0.0))).otherwise(low).alias("low"),
                    (F.col("expected") + F.greatest("above", F.lit(0.0))).alias("high")))


def floor_report_forecast(src: FloorSources, as_of: dt.date | None = None, days: int = 7) -> DataFrame:
    """:func:`expected_days` of the daily report; ``as_of`` is by default its last day. Only the weeks looked back on are read."""
    as_of = as_of or latest_report_day(src) or today_utc()
    report = compose_sections(src.for_days(as_of - dt.timedelta(days=7 * WEEKS - 1), as_of), fill=True)
    return expected_days(report, as_of, days)
