"""Inputs of several files, inputs found by name, and reads that skip what they don't need."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F

from pitboss import jobs
from pitboss.operators.joins import attach_patron, join_spread
from pitboss.plans.audits import restated_report_days
from pitboss.sources.schemas import RATING
from pitboss.sources.stored import replace_table
from pitboss.sources.tables import MissingRelation, SchemaMismatch, catalog_sources, load_sources, read_feed
from pitboss.streaming.restating import maintain_carded_slot
from tests import plain_report as plain
from tests.oracle import assert_same_rows, rows_of
from tests.test_plans import plan_of


def in_two_files(folder: str, into: str, change) -> str:
    """The rating feed as a folder of two files, the second one changed."""
    table, feed = pq.read_table(os.path.join(folder, "rating.parquet")), f"{into}/rating, 50% é"
    os.makedirs(feed)
    pq.write_table(table.slice(0, 900), f"{feed}/a.parquet")
    pq.write_table(change(table.slice(900)), f"{feed}/b.parquet")
    return feed


def as_doubles(table: pa.Table) -> pa.Table:
    return table.set_column(table.schema.get_field_index("seconds"), "seconds", table["seconds"].cast(pa.float64()))


@pytest.mark.parametrize("change, column", [(lambda t: t.drop(["walk_with"]), "walk_with"), (as_doubles, "seconds")])
def test_one_deviating_file_rejects_a_feed(spark, sf0001, scratch_dir, change, column):
    location = in_two_files(sf0001, scratch_dir, change)
    with pytest.raises(SchemaMismatch, match=f"rating.*b.parquet.*{column}"):
        read_feed(spark, location, RATING, "rating")
    src = load_sources(spark, sf0001)
    query = maintain_carded_slot(spark, location, src.device, src.gaming_zone, src.patron, f"{scratch_dir}/landing",
                                 f"{scratch_dir}/result", f"{scratch_dir}/checkpoint")
    with pytest.raises(StreamingQueryException, match=column):
        query.awaitTermination()
    assert not os.path.exists(f"{scratch_dir}/landing/rating")


def test_files_may_hold_further_columns_and_folders_some(spark, sf0001, scratch_dir):
    location = in_two_files(sf0001, scratch_dir, lambda t: t.append_column("more", t["seconds"]))
    assert read_feed(spark, location, RATING).count() == pq.read_metadata(os.path.join(sf0001, "rating.parquet")).num_rows
    zones = spark.createDataFrame([(1, 7), (2, 8)], "zone_id long, year int")
    zones.write.partitionBy("year").parquet(f"{scratch_dir}/by_year")
    assert {r.year for r in read_feed(spark, f"{scratch_dir}/by_year", zones.schema).collect()} == {7, 8}


def test_report_from_a_catalog_schema(spark, sf0001, odd):
    names = {"rating": "Sessions", "device_day": "meters"}
    for folder in (odd, sf0001):  # a second run replaces what the first one published
        df = jobs.floor_report_from_catalog(spark, folder, "warehouse_floor", names)
        assert_same_rows(rows_of(df), plain.report(folder), df.columns, ordered=True)
    spark.table("warehouse_floor.sessions").withColumnRenamed("seconds", "SECONDS").withColumn("more", F.lit(1)).write.saveAsTable("warehouse_floor.other")
    by_table = jobs.floor_report_from_catalog(spark, None, "WAREHOUSE_FLOOR", {**names, "rating": "OTHER"})
    assert_same_rows(rows_of(by_table), plain.report(sf0001), by_table.columns)
    with pytest.raises(MissingRelation, match="rating.*nowhere"):
        catalog_sources(spark, "warehouse_floor", {**names, "rating": "nowhere"})
    spark.sql("CREATE VIEW warehouse_floor.cut AS SELECT * EXCEPT (status) FROM warehouse_floor.sessions")
    with pytest.raises(SchemaMismatch, match="rating.*status"):
        catalog_sources(spark, "warehouse_floor", {**names, "rating": "cut"})
    with pytest.raises(AnalysisException):  # a table is never replaced by a view
        jobs.floor_report_from_catalog(spark, sf0001, "warehouse_floor", {"rating": "other"})


def test_hot_keys_are_dealt_over_many_tasks(spark):
    fact = spark.range(4000).select((F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 50)).alias("patron_id"), F.col("id").alias("n"))
    patrons = spark.createDataFrame([(0, "House"), (0, "House again"), (1, "A"), (3, None), (77, "Z")], "patron_id long, last_name string")
    plain_join = fact.join(patrons, "patron_id")
    for spread in (attach_patron(fact, patrons), attach_patron(fact, patrons, patron_rows=5), join_spread(fact, patrons, "patron_id", [0, 1], 7)):
        assert_same_rows(rows_of(spread.select("patron_id", "n", "last_name")), rows_of(plain_join))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        tasks = attach_patron(fact, patrons).where("patron_id = 0").select(F.spark_partition_id()).distinct().count()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert tasks == 8


def test_latest_day_skips_years_without_a_whole_date(spark, sf0001):
    src = load_sources(spark, sf0001)
    latest = max(d for d in map(plain.gaming_day, plain.read(sf0001)["device_day"]) if d)
    assert src.latest_day == latest
    rows = src.device_day.limit(3).withColumn("year", F.lit(2030)).withColumn("month", F.lit(None).cast("int"))
    assert src.with_facts(device_day=src.device_day.union(rows)).latest_day == latest
    assert src.with_facts(device_day=src.device_day.limit(0)).latest_day is None


def test_restated_days_read_only_days_with_late_rows(spark, sf0001):
    src = load_sources(spark, sf0001)
    changed = restated_report_days(src, dt.datetime(2019, 9, 28, tzinfo=dt.timezone.utc))
    scans = [line for line in plan_of(changed).split("\n") if "FileScan parquet" in line and "year#" in line]
    assert scans and all("In(year" in line or "EqualTo(year" in line or "Or(" in line for line in scans)


def test_a_failed_replacement_keeps_the_old_table(spark):
    replace_table(spark.range(3), "kept_table")
    with pytest.raises(Exception, match="made up for the test"):
        replace_table(spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("made up for the test"))).otherwise(F.col("id")).alias("id")), "kept_table")
    assert spark.table("kept_table").count() == 3


def test_month_to_date_adds_up_the_days(spark, odd):
    columns = [f.name for f in jobs.floor_report_month_to_date(spark, odd).schema.fields]
    daily = [r for r in plain.report(odd) if r[1] is not None]
    want = []
    for row in daily:
        month = [r for r in daily if r[0] == row[0] and (r[1].year, r[1].month) == (row[1].year, row[1].month) and r[1] <= row[1]]
        sums = [[r[k] for r in month if r[k] is not None] for k in range(2, len(row))]
        want.append(row[:2] + tuple(sum(s) if s else None for s in sums))
    assert_same_rows(rows_of(jobs.floor_report_month_to_date(spark, odd)), want, columns, ordered=True)
