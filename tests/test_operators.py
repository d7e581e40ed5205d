"""The building blocks on their own: filters, joins, aggregations and scalar functions.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from pitboss.functions import columns as C
from pitboss.operators import aggregates as A
from pitboss.operators import filters as FL
from pitboss.operators import joins as J
from pitboss.sources.schemas import DEVICE_DAY
from pitboss.sources.stored import materialize_report
from pitboss.sources.tables import scan_source
from tests.builders import frame


def test_filters_follow_three_valued_logic(spark):
    df = spark.createDataFrame([(1, "a", 5), (2, None, None), (3, "Refused x", 0), (4, "b", -1)],
                               "id int, s string, n int")
    assert [r.id for r in FL.filter_in(df, "s", ["a", "b"]).collect()] == [1, 4]
    assert [r.id for r in FL.filter_not_in(df, "s", ["a"]).collect()] == [3, 4]
    assert [r.id for r in FL.exclude_prefixes(df, "s", ["Refused"]).collect()] == [1, 4]
    assert [r.id for r in FL.exclude_pattern(df, "s", "a").collect()] == [3, 4]
    assert [r.id for r in FL.filter_threshold(df, "n", 0, inclusive=True).collect()] == [1, 3]
    assert [r.id for r in FL.filter_threshold(df, "n", 0).collect()] == [1]
    assert FL.project_columns(df, {"x": "id", "y": F.col("n") + 1}).columns == ["x", "y"]


def test_closed_carded_filter(spark):
    df = spark.createDataFrame([("CLOSED", 1), ("CLOSED", 0), ("OPEN", 2), ("CLOSED", None)],
                               "status string, patron_id bigint")
    assert FL.filter_closed_carded(df).collect()[0].patron_id == 1


def test_joins_by_key_never_match_null(spark):
    spine = spark.createDataFrame([("A", dt.date(2019, 1, 1), 1), (None, dt.date(2019, 1, 1), 2)],
                                  "property string, gamingday date, v int")
    sec = spark.createDataFrame([("A", dt.date(2019, 1, 1), 10), (None, dt.date(2019, 1, 1), 20)],
                                "property string, gamingday date, w int")
    got = sorted(J.join_by_property_day(spine, sec).select("v", "w").collect(), key=lambda r: r.v)
    assert [(r.v, r.w) for r in got] == [(1, 10), (2, None)]
    pooled = spark.createDataFrame([(dt.date(2019, 1, 1), 7)], "gamingday date, w int")
    assert [r.w for r in J.join_by_day(spine, pooled).collect()] == [7, 7]
    parts = spark.createDataFrame([("A", "2019", "01", "01", 3)],
                                  "property string, year string, month string, day string, n bigint")
    got = {r.v: r.n for r in J.join_text_date_parts(spine, parts).collect()}
    assert got == {1: 3, 2: None}


def test_zone_and_patron_labels(spark):
    dd = frame(spark, "device_day", [dict(property="A", date=dt.date(2019, 1, 1), device_id=1)])
    device = frame(spark, "device", [dict(device_id=1, zone_id=5), dict(device_id=1, zone_id=6)])
    zone = frame(spark, "gaming_zone", [dict(zone_id=5, zone_name="MAIN"), dict(zone_id=6, zone_name="WT")])
    assert sorted(r.zone_name for r in J.attach_zone(dd, device, zone).collect()) == ["MAIN", "WT"]
    classes = J.device_zone_classes(device, zone).collect()[0]
    assert (classes.slot_links, classes.hybrid_links) == (1, 1)
    patron = frame(spark, "patron", [dict(patron_id=1, last_name="Unknown"), dict(patron_id=1, last_name="Lee"),
                                     dict(patron_id=2, last_name="Lee"), dict(patron_id=2, last_name="Li")])
    counts = {r.patron_id: r.name_links for r in J.named_patron_counts(patron).collect()}
    assert counts == {1: 1, 2: 2}
    assert J.broadcast_if_bounded(patron, 10, 5) is patron


def test_aggregations(spark):
    df = spark.createDataFrame([("k", 1, None, 3), ("k", 1, None, None), ("j", 2, 5, 1)],
                               "k string, a int, b int, c int")
    rows = {r.k: r for r in A.group_sum(df, ["k"], ["a", "b"]).collect()}
    assert (rows["k"].a, rows["k"].b) == (2, None)
    assert {r.k: r.c for r in A.group_count(df, ["k"], "c").collect()} == {"k": 1, "j": 1}
    assert {r.k: r.a for r in A.group_count_distinct(df, ["k"], "a").collect()} == {"k": 1, "j": 1}
    net = {r.k: r.n for r in df.groupBy("k").agg(A.net_of_sums(["a"], ["c"]).alias("n")).collect()}
    assert net == {"k": -1, "j": 1}
    net_null = {r.k: r.n for r in df.groupBy("k").agg(A.net_of_sums(["a"], ["b"]).alias("n")).collect()}
    assert net_null == {"k": None, "j": -3}
    rows_sum = {r.k: r.s for r in df.groupBy("k").agg(A.sum_of_rows(["a", "c"]).alias("s")).collect()}
    assert rows_sum == {"k": 4, "j": 3}
    cond = {r.k: r.s for r in df.groupBy("k").agg(A.conditional_sum(F.col("a") > 1, F.col("c")).alias("s")).collect()}
    assert cond == {"k": None, "j": 1}
    by_expr = A.group_by_expression(df, {"upper": F.upper("k")}, [F.count(F.lit(1)).alias("n")])
    assert {r.upper: r.n for r in by_expr.collect()} == {"K": 2, "J": 1}


def test_aggregate_with_carry_equals_join_then_group(spark):
    detail = spark.createDataFrame([("A", 1), ("A", 2), ("B", 3)], "property string, v int")
    section = spark.createDataFrame([("A", 10)], "property string, s int")
    got = {r.property: (r.total, r.s) for r in
           A.aggregate_with_carry(detail, [section], ["property"], [F.sum("v").alias("total")]).collect()}
    brute = {r.property: (r.total, r.s) for r in
             detail.join(section, "property", "left").groupBy("property", "s")
             .agg(F.sum("v").alias("total")).collect()}
    assert got == brute == {"A": (3, 10), "B": (3, None)}


def test_finishing_steps(spark):
    df = spark.createDataFrame([(None, None, None), ("A", dt.date(2019, 1, 2), 1), ("B", dt.date(2019, 1, 1), None)],
                               "property string, gamingday date, n bigint")
    filled = A.zero_fill(df, {"n": "bigint"})
    assert sorted(r.n for r in filled.collect()) == [0, 0, 1]
    assert [(r.property, r.gamingday) for r in A.order_by_day(df).collect()] == [
        ("B", dt.date(2019, 1, 1)), ("A", dt.date(2019, 1, 2)), (None, None)]


def test_scalar_functions(spark):
    df = spark.createDataFrame([(2019, 6, 5, "43", 1600, Decimal("1.50")), (None, 6, 5, "x", 10, None)],
                               "y int, m int, d int, site string, pts bigint, extra decimal(18,2)")
    r = df.select(C.date_from_parts("y", "m", "d").alias("day"),
                  *[c.alias(n) for c, n in zip(C.date_to_parts(C.date_from_parts("y", "m", "d")), "abc")],
                  C.lookup_rate("site", {"43": 800}).alias("rate"),
                  C.convert_points("pts", C.lookup_rate("site", {"43": 800}), "extra").alias("fp"),
                  C.lookback_start(C.date_from_parts("y", "m", "d"), 3).alias("lb")).collect()
    assert (r[0].day, r[0].a, r[0].b, r[0].c, r[0].rate, r[0].fp, r[0].lb) == (
        dt.date(2019, 6, 5), "2019", "06", "05", 800, 3.5, dt.date(2019, 6, 2))
    assert (r[1].day, r[1].a, r[1].rate, r[1].fp, r[1].lb) == (None, None, None, None, None)
    mult, denom = C.rate_multiplier("site")
    assert denom == 2400


def test_scan_and_materialize(spark, sf0001, scratch_dir):
    import os
    dd = scan_source(spark, os.path.join(sf0001, "device_day.parquet"), DEVICE_DAY)
    assert dd.columns == DEVICE_DAY.fieldNames()
    report = spark.createDataFrame([], "x int")
    assert report.count() == 0
    from pitboss.plans.reports import daily_report
    from tests.builders import sources
    rows = daily_report(sources(spark))
    back = materialize_report(rows, f"{scratch_dir}/stored")
    assert back.columns == rows.columns and back.count() == 0
    named = materialize_report(rows, "materialized_report")
    assert named.columns == rows.columns
