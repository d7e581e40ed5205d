"""Data-quality audits of the floor feeds and of report restatements.

These explain why a report number looks the way it does: exact copies,
orphaned ids, repeated dimension ids, rows loaded late, and section
activity that the report cannot show because its day has no slot row.
Each audit pre-aggregates per table before any join, so a hot id or a
heavily copied row is combined on the map side.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitboss.functions.columns import utc_midnight
from pitboss.operators.joins import broadcast_if_bounded
from pitboss.plans import sections as S
from pitboss.plans.reports import REPORT_COLUMNS, REPORT_KEYS, compose_sections
from pitboss.sources.schemas import FACT_TABLES, SCHEMAS
from pitboss.sources.tables import FloorSources, day_column


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_rows_by_table(src: FloorSources) -> DataFrame:
    """Rows and distinct rows (NULLs equal, text exact) of each of the eight inputs."""
    out = []
    for name in SCHEMAS:
        df = getattr(src, name)
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        out.append(copies.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
                              F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
                   .select(F.lit(name).alias("table_name"), "row_count", "distinct_rows"))
    return _union(out)


def _orphans(fact: DataFrame, col: str, target: DataFrame, target_col: str,
             table: str, target_rows: int) -> DataFrame:
    per_id = (fact.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("id"))
              .agg(F.count(F.lit(1)).alias("n")))
    known = (target.where(F.col(target_col).isNotNull()).select(F.col(target_col).alias("id")).distinct()
             .withColumn("known", F.lit(True)))
    joined = per_id.join(broadcast_if_bounded(known, target_rows), "id", "left")
    return joined.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("checked_rows"),
        F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("n"))), F.lit(0)).cast("bigint")
        .alias("orphan_rows"),
    ).select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
             "checked_rows", "orphan_rows")


def orphan_fact_rows(src: FloorSources) -> DataFrame:
    """Rows whose id finds no dimension row, for the six id references of the report.

    Fact rows are first counted per id, so a hot id is one row before the
    join with the dimension's known ids.
    """
    devices, patrons = src.device_rows, src.patron_rows
    return _union([
        _orphans(src.device_day, "device_id", src.device, "device_id", "device_day", devices),
        _orphans(src.rating, "device_id", src.device, "device_id", "rating", devices),
        _orphans(src.rating, "patron_id", src.patron, "patron_id", "rating", patrons),
        _orphans(src.patron_day, "patron_id", src.patron, "patron_id", "patron_day", patrons),
        _orphans(src.signup, "patron_id", src.patron, "patron_id", "signup", patrons),
        _orphans(src.device, "zone_id", src.gaming_zone, "zone_id", "device", 0),
    ])


def repeated_dimension_ids(src: FloorSources) -> DataFrame:
    """Dimension ids held by two or more rows, with the device's distinct zones."""
    dev = (src.device.where(F.col("device_id").isNotNull()).groupBy(F.col("device_id").alias("id"))
           .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("zone_id").alias("zones"))
           .withColumn("table_name", F.lit("device")))

    def plain(df: DataFrame, col: str, name: str) -> DataFrame:
        return (df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("id"))
                .agg(F.count(F.lit(1)).alias("copies"))
                .withColumn("zones", F.lit(None).cast("bigint"))
                .withColumn("table_name", F.lit(name)))

    out = _union([dev, plain(src.patron, "patron_id", "patron"),
                  plain(src.gaming_zone, "zone_id", "gaming_zone")])
    return out.where(F.col("copies") >= 2).select(
        "table_name", "id", F.col("copies").cast("bigint"), F.col("zones").cast("bigint"))


def _fact_days(src: FloorSources) -> DataFrame:
    return _union([
        getattr(src, n).select(F.lit(n).alias("table_name"), "property",
                               day_column(n).alias("gamingday"), "loaded_at")
        for n in FACT_TABLES
    ])


def late_rows_by_day(src: FloorSources, cutoff: dt.datetime) -> DataFrame:
    """Rows loaded after ``cutoff`` for gaming days before the cutoff's UTC date.

    These are the days a refresh at ``cutoff`` would have to restate.
    """
    if cutoff.tzinfo is None:
        cutoff = cutoff.replace(tzinfo=dt.timezone.utc)
    cut = F.lit(cutoff).cast("timestamp")
    cut_day = F.lit(cutoff.astimezone(dt.timezone.utc).date())
    late = _fact_days(src).where((F.col("loaded_at") > cut) & (F.col("gamingday") < cut_day))
    return late.groupBy("table_name", "property", "gamingday").agg(
        F.count(F.lit(1)).cast("bigint").alias("late_rows"),
        F.max("loaded_at").alias("last_loaded_at"))


def source_row_audit(src: FloorSources, grace_days: int = 2) -> DataFrame:
    """Row counts per fact feed, rows with no day or property, and rows loaded late.

    A row is late when it was loaded at or after midnight UTC that begins its
    gaming day plus ``grace_days`` (feeds normally load the next morning).
    """
    out = []
    for n in FACT_TABLES:
        day = day_column(n)
        late: Column = day.isNotNull() & (
            F.col("loaded_at") >= utc_midnight(F.date_add(day, grace_days)))
        out.append(getattr(src, n).agg(
            F.count(F.lit(1)).cast("bigint").alias("row_count"),
            F.count(F.when(day.isNull(), 1)).cast("bigint").alias("null_day_rows"),
            F.count(F.when(F.col("property").isNull(), 1)).cast("bigint").alias("null_property_rows"),
            F.count(F.when(late, 1)).cast("bigint").alias("late_rows"),
        ).select(F.lit(n).alias("table_name"), "row_count", "null_day_rows", "null_property_rows",
                 "late_rows"))
    return _union(out)


def _present_sections(frame: DataFrame, flags: dict[str, Column]) -> DataFrame:
    """One ``(section, property, gamingday)`` row per key and section with a kept row.

    All flags of one aggregation are unpivoted in a single pass, so the
    aggregation is computed once however many sections it carries.
    """
    keys = list(REPORT_KEYS)
    wide = frame.select(*keys, *[c.cast("boolean").alias(name) for name, c in flags.items()])
    long = wide.unpivot(keys, list(flags), "section", "present")
    return long.where(F.col("present")).select("section", *keys)


def unreported_activity_days(src: FloorSources) -> DataFrame:
    """Section rows whose property and day have no slot floor row, so the report drops them.

    Each feed's aggregation yields presence flags for its sections (and the
    spine) in one pass; a window over the key then tells which keys lack a
    slot floor row.
    """
    keys = list(REPORT_KEYS)
    machine = S.machine_floor_measures(src, keys)
    rated = S.rated_play_measures(src, keys)
    ledger = S.ledger_measures(src, keys)
    spine = "slot_floor_daily"
    found = _union([
        _present_sections(machine, {spine: F.col("slot_rows") > 0,
                                    "hybrid_floor_daily": F.col("hyb_rows") > 0}),
        _present_sections(rated, {"carded_slot_daily": F.col("slot_present") > 0,
                                  "carded_table_daily": F.col("tbl_present") > 0,
                                  "carded_hybrid_daily": F.col("hyb_present") > 0,
                                  "carded_total_daily": F.col("tot_present") > 0}),
        _present_sections(ledger, {"table_games_daily": F.col("tbl_rows") > 0,
                                   "poker_daily": F.col("pk_rows") > 0}),
        _present_sections(S.free_play_daily(src), {"free_play_daily": F.lit(True)}),
        _present_sections(S.signups_daily(src), {"signups_daily": F.lit(True)}),
    ])
    found = found.where(F.col("property").isNotNull() & F.col("gamingday").isNotNull())
    on_spine = F.max((F.col("section") == F.lit(spine)).cast("int")).over(Window.partitionBy(*keys))
    return (found.withColumn("_on_spine", on_spine)
            .where((F.col("_on_spine") == 0) & (F.col("section") != F.lit(spine)))
            .select("section", *keys))


def _same(a: Column, b: Column, dtype: str) -> Column:
    if dtype == "double":
        close = F.abs(a - b) <= F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b))
        return (a.isNull() & b.isNull()) | (a.isNotNull() & b.isNotNull() & (close | (a == b)))
    return a.eqNullSafe(b)


def compare_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Keys of ``after`` that are new (``added``) or whose measures differ (``changed``)."""
    types = dict(after.dtypes)
    b = before.select(*[F.col(c).alias(f"b_{c}") for c in REPORT_COLUMNS]).withColumn("b_seen", F.lit(True))
    cond = F.col("property").eqNullSafe(F.col("b_property")) & F.col("gamingday").eqNullSafe(F.col("b_gamingday"))
    joined = after.join(b, cond, "left")
    same = reduce(lambda x, y: x & y, [_same(F.col(c), F.col(f"b_{c}"), types[c])
                                       for c in REPORT_COLUMNS if c not in REPORT_KEYS])
    change = F.when(F.col("b_seen").isNull(), F.lit("added")).when(~same, F.lit("changed"))
    return (joined.select("property", "gamingday", change.alias("change"))
            .where(F.col("change").isNotNull()))


def restated_report_days(src: FloorSources, cutoff: dt.datetime) -> DataFrame:
    """Report rows added or changed once rows loaded after ``cutoff`` are included.

    Only gaming days with such rows can change, so both reports cover these
    days alone.  Their list is all that reaches the Spark driver.
    """
    if cutoff.tzinfo is None:
        cutoff = cutoff.replace(tzinfo=dt.timezone.utc)
    later = F.coalesce(F.col("loaded_at") > F.lit(cutoff), F.lit(True))
    days = [r["gamingday"] for r in _fact_days(src).where(later).select("gamingday").distinct().collect()]
    src = src.for_day_set([d for d in days if d is not None], include_unknown=None in days)
    before = compose_sections(src.loaded_by(cutoff), fill=True)
    after = compose_sections(src, fill=True)
    return compare_reports(before, after)
