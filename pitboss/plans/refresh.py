"""Report refresh jobs: replace a table, restate recent days, backfill history.

* :func:`refresh_recent_table` replaces a catalog table with the recent-days
  report and reads it back; running it twice gives the same table.
* :func:`restate_recent_days` upserts the recomputed recent days into a
  stored report, so rows that arrived late restate the days they belong to
  while older stored days stay as published.
* :func:`backfill_report` rebuilds the stored report for the whole history.
  Finished months wait beside the table, so a run that stops goes on where it
  was, and the table is replaced at once when all months are there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitboss.plans.reports import REPORT_SCHEMA, compose_sections, recent_report, report_for_month
from pitboss.sources.stored import (path_is_missing, read_stored_report, replace_table, upsert_report,
                                    write_partitions)
from pitboss.sources.tables import FloorSources, day_column

#: One row for each month that a run has finished, and one with ``replaced`` when the run is complete.
_PROGRESS_SCHEMA = T.StructType([T.StructField("run", T.IntegerType(), False),
                                 T.StructField("year", T.IntegerType(), True),
                                 T.StructField("month", T.IntegerType(), True),
                                 T.StructField("replaced", T.BooleanType(), False)])


def refresh_recent_table(src: FloorSources, table: str, as_of: dt.date | None = None,
                         days: int = 3) -> DataFrame:
    """Replace ``table`` with the recent-days report and return it read back."""
    return replace_table(recent_report(src, as_of, days), table)


def store_report(src: FloorSources, location: str) -> None:
    """Write the whole daily report to ``location``, replacing all that is stored there."""
    write_partitions(compose_sections(src, fill=True), location, whole=True)


def restate_recent_days(src: FloorSources, location: str, as_of: dt.date | None = None,
                        days: int = 3, loaded_by: dt.datetime | None = None) -> DataFrame:
    """Recompute recent days from rows loaded by ``loaded_by`` and upsert them."""
    upsert_report(recent_report(src.loaded_by(loaded_by), as_of, days), location)
    return read_stored_report(src.device_day.sparkSession, location)


def _unknown_day_report(src: FloorSources) -> DataFrame:
    """Report rows whose gaming day is unknown (NULL date parts): spine with empty sections."""
    only_null = src.with_facts(**{n: df.where(day_column(n).isNull()) for n, df in src.facts().items()})
    return compose_sections(only_null, fill=True)


def _months(src: FloorSources) -> list[tuple[int | None, int | None]]:
    parts = (src.device_day.select("year", "month", "day")
             .select(F.when(day_column("device_day").isNotNull(), F.col("year")).alias("y"),
                     F.when(day_column("device_day").isNotNull(), F.col("month")).alias("m"))
             .distinct().collect())
    return sorted(((r["y"], r["m"]) for r in parts),
                  key=lambda t: (t[0] is None, t[0] or 0, t[1] or 0))


def _unfinished_run(spark, progress: str) -> tuple[int, set[tuple[int | None, int | None]]]:
    """The number of the run to go on with, and the months it has finished."""
    try:
        rows = spark.read.schema(_PROGRESS_SCHEMA).parquet(progress).collect()
    except AnalysisException as error:
        if not path_is_missing(error):
            raise
        return 1, set()
    last = max((r["run"] for r in rows), default=0)
    if last == 0 or any(r["replaced"] for r in rows if r["run"] == last):
        return last + 1, set()
    return last, {(r["year"], r["month"]) for r in rows if r["run"] == last}


def backfill_report(src: FloorSources, location: str) -> DataFrame:
    """Rebuild the stored report for the whole history and return it read back.

    Each month is computed and written by itself under ``<location>-backfill``.
    Calling again after a stop computes the months that are left; calling again
    after a complete run rebuilds every month, so the table always ends up as the
    report of the current rows, without months that no longer have any.
    """
    spark = src.device_day.sparkSession
    work = f"{location.rstrip('/')}-backfill"
    run, done = _unfinished_run(spark, f"{work}/progress")

    def record(year: int | None, month: int | None, replaced: bool = False) -> None:
        spark.createDataFrame([(run, year, month, replaced)], _PROGRESS_SCHEMA).write.mode("append").parquet(f"{work}/progress")

    months = _months(src)
    for year, month in months:
        if (year, month) not in done:
            rows = _unknown_day_report(src) if year is None else report_for_month(src, year, month)
            rows.write.mode("overwrite").parquet(f"{work}/run-{run}/{year}-{month}")
            record(year, month)
    folders = [f"{work}/run-{run}/{year}-{month}" for year, month in months]
    report = (spark.read.schema(REPORT_SCHEMA).parquet(*folders) if folders
              else spark.createDataFrame([], REPORT_SCHEMA))
    write_partitions(report, location, whole=True)
    record(None, None, replaced=True)
    return read_stored_report(spark, location)
