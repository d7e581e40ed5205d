"""The streaming report converges to the batch report across a restart.

Feed rows are made up for the test and arrive in three drops: the first
processed before a stop, then a drop holding a late row for an earlier day
and a section whose slot row only comes in the last drop.
"""

from __future__ import annotations

import datetime as dt

from pitboss.plans import sections as S
from pitboss.plans.reports import REPORT_KEYS, daily_report
from pitboss.streaming import restating as R
from tests.builders import frame, ledger, sources
from tests.oracle import assert_same_rows, rows_of

D1 = dt.date(2019, 5, 1)
D2 = dt.date(2019, 5, 2)


def _meter(dev, day, ci, prop="A"):
    return dict(property=prop, date=day, device_id=dev, asset_num=dev, play_count=1, coin_in=ci,
                coin_out=1, jackpot=0, est_cash_drop=2)


def _session(patron, day, sec):
    return dict(rating_id=patron, property="A", date=day, patron_id=patron, device_id=10, device_type=1,
                game_id="1", status="CLOSED", seconds=sec, cash_buy_in=5, total_buy_in=9, walk_with=1)


DROPS = [
    {"device_day": [_meter(10, D1, 100)], "rating": [_session(1, D1, 60), _session(2, D1, 30)]},
    {"rating": [_session(3, D1, 15), _session(1, D2, 5)],
     "table_shift": [ledger("A", D2, "7", posted_drop=40)]},
    {"device_day": [_meter(10, D2, 50), _meter(10, D1, 7)], "rating": [_session(1, D1, 60)],
     "patron_day": [dict(property="A", date=D2, patron_id=1, site_id="43", points_used=800,
                         noncashable_used=2)],
     "signup": [dict(property="A", signup_date=D2, patron_id=5, last_name="Adams")]},
]
DIMS = dict(gaming_zone=[dict(zone_id=1, zone_name="MAIN")], device=[dict(device_id=10, zone_id=1)],
            patron=[dict(patron_id=i, last_name="Adams") for i in range(6)])
FEEDS = ["device_day", "rating", "patron_day", "signup", "table_shift"]


def test_stream_matches_batch_report_after_restart(spark, scratch_dir):
    folders = {n: f"{scratch_dir}/feeds/{n}" for n in FEEDS}
    for n in FEEDS:
        frame(spark, n, []).write.parquet(folders[n])
    dims = {n: frame(spark, n, rows) for n, rows in DIMS.items()}
    paths = dict(landing=f"{scratch_dir}/landing", result=f"{scratch_dir}/result",
                 checkpoint=f"{scratch_dir}/checkpoint")
    everything = {n: [] for n in FEEDS}
    for i, drop in enumerate(DROPS):
        for n, rows in drop.items():
            frame(spark, n, rows).write.mode("append").parquet(folders[n])
            everything[n] += rows
        q = R.maintain_floor_report(spark, folders, dims["device"], dims["gaming_zone"], dims["patron"],
                                    max_files_per_trigger=1, **paths)
        q.awaitTermination()
        q.stop()
        got = R.read_floor_report(spark, paths["result"])
        want = daily_report(sources(spark, **everything, **DIMS))
        assert_same_rows(rows_of(got), rows_of(want), got.columns)
    final = {r.gamingday: r for r in R.read_floor_report(spark, paths["result"]).collect()}
    assert final[D1].cardedslottrips == 3 and final[D1].cardedslotsec == 165
    assert final[D2].proptabledrop == 40 and final[D2].newsignups == 1


def test_carded_slot_stream_counts_each_row_once(spark, scratch_dir):
    folder = f"{scratch_dir}/rating"
    dims = {n: frame(spark, n, rows) for n, rows in DIMS.items()}
    paths = dict(landing=f"{scratch_dir}/landing", result=f"{scratch_dir}/result",
                 checkpoint=f"{scratch_dir}/checkpoint")
    rows = [_session(1, D1, 60), _session(1, D1, 60), _session(2, D1, 10), _session(2, D2, 10)]
    for part in (rows[:2], rows[2:]):
        frame(spark, "rating", part).write.mode("append").parquet(folder)
        for _ in range(2):
            q = R.maintain_carded_slot(spark, folder, dims["device"], dims["gaming_zone"], dims["patron"],
                                       **paths)
            q.awaitTermination()
            q.stop()
    got = {r.gamingday: (r.cardedslottrips, r.cardedslotsec)
           for r in R.read_carded_slot(spark, paths["result"]).collect()}
    assert got == {D1: (2, 130), D2: (1, 10)}


def test_a_batch_lands_in_few_files(spark, scratch_dir):
    days = [D1 + dt.timedelta(days=k) for k in range(31)]
    frame(spark, "rating", [_session(1, day, 10) for day in days]).repartition(4).write.parquet(f"{scratch_dir}/rating")
    dims = {n: frame(spark, n, rows) for n, rows in DIMS.items()}
    paths = dict(landing=f"{scratch_dir}/landing", result=f"{scratch_dir}/result", checkpoint=f"{scratch_dir}/checkpoint")
    q = R.maintain_carded_slot(spark, f"{scratch_dir}/rating", dims["device"], dims["gaming_zone"], dims["patron"], **paths)
    q.awaitTermination()
    assert len(spark.read.parquet(f"{scratch_dir}/landing/rating").inputFiles()) == 1
    assert sorted(r.gamingday for r in R.read_carded_slot(spark, paths["result"]).collect()) == days
    one = R.read_landed(spark, paths["landing"], "rating", days=days[3:5])
    assert one.count() == 2


def test_carded_slot_stream_sums_up_each_session_once(spark, scratch_dir, monkeypatch):
    """A batch goes through its own sessions only, save the first one after rows that landed without parts."""
    read, parts = [], S.carded_slot_parts
    monkeypatch.setattr(S, "carded_slot_parts", lambda src: (read.append(src.rating.count()), parts(src))[1])
    folder = f"{scratch_dir}/rating"
    dims = {n: frame(spark, n, rows) for n, rows in DIMS.items()}
    paths = dict(landing=f"{scratch_dir}/landing", result=f"{scratch_dir}/result", checkpoint=f"{scratch_dir}/checkpoint")
    no_day = dict(_session(4, D1, 8), day=None)
    drops = [[_session(1, D1, 60), _session(2, D1, 10), no_day], [_session(1, D1, 5), _session(3, D1, None)],
             [_session(2, D1, 1), _session(2, D2, 7), _session(0, D2, 7), no_day], [_session(5, D1, 2)]]
    for i, drop in enumerate(drops):
        frame(spark, "rating", drop).coalesce(1).write.mode("append").parquet(folder)
        if i == 0:
            q = R.start_restating_stream(spark, {"rating": folder}, dims, compute=S.carded_slot_daily, keys=REPORT_KEYS,
                                         schema=R.CARDED_SLOT_SCHEMA, **paths)
        else:
            q = R.maintain_carded_slot(spark, folder, dims["device"], dims["gaming_zone"], dims["patron"], **paths)
        q.awaitTermination()
        got = R.read_carded_slot(spark, paths["result"])
        want = S.carded_slot_daily(sources(spark, rating=sum(drops[:i + 1], []), **DIMS))
        assert_same_rows(rows_of(got), rows_of(want), got.columns)
    assert read == [5, 4, 1]
