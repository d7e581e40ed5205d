"""Rated play by the hour, worked out session by session."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from pitboss import jobs
from pitboss.plans.hours import rated_play_by_hour
from tests import plain_report as plain
from tests.builders import frame
from tests.oracle import assert_same_rows, rows_of

HOUR = dt.timedelta(hours=1)


def utc(*parts: int) -> dt.datetime:
    return dt.datetime(*parts, tzinfo=dt.timezone.utc)


def plain_hours(sessions: list[tuple]) -> list[tuple]:
    """Rows of the report from (property, patron, win, begin, end) of each session."""
    inside = defaultdict(list)
    for place, patron, win, begin, end in sessions:
        hour = begin.replace(minute=0, second=0, microsecond=0)
        while hour < end:
            a, b = max(begin, hour), min(end, hour + HOUR)
            inside[place, hour].append((a, b, patron, float(win or 0) * ((b - a) / (end - begin))))
            hour += HOUR
    return [(place, hour, len(rows), len({r[2] for r in rows}), sum((b - a).total_seconds() for a, b, *_ in rows),
             max(sum(a <= moment < b for a, b, *_ in rows) for moment, *_ in rows), sum(r[3] for r in rows))
            for (place, hour), rows in inside.items()]


def test_a_session_past_midnight_counts_where_it_was_played(spark):
    play = {"status": "CLOSED", "device_type": 1, "property": "A", "date": dt.date(2019, 3, 2)}
    rating = frame(spark, "rating", [
        {**play, "rating_id": 1, "patron_id": 5, "seconds": 7200, "total_buy_in": 100, "walk_with": 20},  # 22:30 to 00:30
        {**play, "rating_id": 1, "patron_id": 5, "seconds": 7200, "total_buy_in": 100, "walk_with": 20},
        {**play, "rating_id": 2, "patron_id": 5, "seconds": 1800, "total_buy_in": 10},  # 00:30 to 01:00, no walk-out
        {**play, "rating_id": 3, "patron_id": 6, "seconds": 60, "total_buy_in": 9, "walk_with": 0},  # a placeholder name
        {**play, "rating_id": 4, "patron_id": 0, "seconds": 60},
        {**play, "rating_id": 5, "patron_id": 5, "seconds": 0},
        {**play, "rating_id": 6, "patron_id": 5, "seconds": 60},  # never closed
    ])
    closes = spark.createDataFrame([(1, utc(2019, 3, 2, 0, 30)), (1, utc(2019, 3, 2, 0, 30)), (2, utc(2019, 3, 2, 1)), (3, utc(2019, 3, 2, 1)),
                                    (4, utc(2019, 3, 2, 1)), (5, utc(2019, 3, 2, 1)), (6, None)], "rating_id long, closed_at timestamp")
    patron = frame(spark, "patron", [{"patron_id": 5, "last_name": "Reed"}, {"patron_id": 6, "last_name": "Refused"}, {"patron_id": 0, "last_name": "House"}])
    df = rated_play_by_hour(rating, closes, patron).withColumn("hour_start", F.date_format("hour_start", "yyyy-MM-dd HH"))
    assert_same_rows(rows_of(df), [("A", "2019-03-01 22", 1, 1, 1800.0, 1, 20.0), ("A", "2019-03-01 23", 1, 1, 3600.0, 1, 40.0),
                                   ("A", "2019-03-02 00", 2, 1, 3600.0, 1, 20.0)])


def test_hours_equal_a_walk_through_every_session(spark, odd):
    tables = plain.read(odd)
    named = {p["patron_id"] for p in tables["patron"] if p["last_name"] is not None and not p["last_name"].startswith(("Refused", "Unknown"))}
    closed = {r["rating_id"]: r["closed_at"] for r in pq.read_table(os.path.join(odd, "rating_close.parquet")).to_pylist()}
    sessions = {}
    for r in tables["rating"]:
        end = closed.get(r["rating_id"])
        if (r["status"] == "CLOSED" and r["device_type"] in (1, 2, 3) and r["patron_id"] in named - {0} and end and (r["seconds"] or 0) > 0):
            win = None if None in (r["total_buy_in"], r["walk_with"]) else r["total_buy_in"] - r["walk_with"]
            sessions[r["rating_id"]] = (r["property"], r["patron_id"], win, end - dt.timedelta(seconds=r["seconds"]), end)
    want = plain_hours(list(sessions.values()))
    df = jobs.rated_play_by_hour(spark, odd)
    got = [(r[0], r[1].astimezone(dt.timezone.utc), *r[2:]) for r in df.collect()]
    assert len(want) > 100
    assert_same_rows(sorted(got, key=repr), sorted(want, key=repr))
