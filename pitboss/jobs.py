"""Runnable jobs: each reads the eight feeds from a folder and returns a DataFrame.

Every job takes ``(spark, folder)`` plus optional keyword parameters.  Date
parameters default to the *report clock*, the latest gaming day the
machine feed has delivered, so a job run on a snapshot reports as of that
snapshot; pass explicit dates for scheduled runs.  Jobs that store tables
write under ``location`` or, when none is given, into a new folder inside
the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from pitboss.plans import (audits, corrected, daily_measures, feed_views, forecast, hours, patrons, placements,
                           reconciliation, refresh, reports)
from pitboss.plans import sections as S
from pitboss.session import ensure_checkpoint_dir
from pitboss.sources.schemas import DEVICE_DAY, DEVICE_PLACEMENT, PATRON, RATING, RATING_CLOSE
from pitboss.sources.tables import FloorSources, catalog_sources, feed_location, load_sources, publish_feeds, read_feed


def sources(spark: SparkSession, folder: str) -> FloorSources:
    return load_sources(spark, folder)


def report_clock(src: FloorSources) -> dt.date:
    """The latest gaming day present in the machine feed (today if the feed is empty)."""
    return src.latest_day or reports.today_utc()


def days_before_clock(src: FloorSources, days: int) -> dt.datetime:
    """Midnight UTC that begins the day ``days`` before the report clock."""
    day = report_clock(src) - dt.timedelta(days=days)
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def scratch_location(spark: SparkSession, job: str) -> str:
    """A new folder for a job's stored table inside the checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/pitboss-{job}-{uuid.uuid4().hex}"


# --- row-level views ---------------------------------------------------------

def rating_typed_scan(spark, folder):
    return feed_views.rating_typed_scan(sources(spark, folder))


def closed_carded_machine_ratings(spark, folder):
    return feed_views.closed_carded_machine_ratings(sources(spark, folder))


def non_hybrid_zones(spark, folder):
    return feed_views.non_hybrid_zones(sources(spark, folder))


def named_patrons(spark, folder):
    return feed_views.named_patrons(sources(spark, folder))


def played_device_days(spark, folder):
    return feed_views.played_device_days(sources(spark, folder))


def device_day_with_zone(spark, folder):
    return feed_views.device_day_with_zone(sources(spark, folder))


def rating_with_last_name(spark, folder):
    return feed_views.rating_with_last_name(sources(spark, folder))


def device_day_gamingday(spark, folder):
    return feed_views.device_day_gamingday(sources(spark, folder))


def signup_date_text_parts(spark, folder):
    return feed_views.signup_date_text_parts(sources(spark, folder))


def signup_lookback_dates(spark, folder):
    return feed_views.signup_lookback_dates(sources(spark, folder))


def free_play_row_values(spark, folder):
    return feed_views.free_play_row_values(sources(spark, folder))


# --- single-feed measures ----------------------------------------------------

def coin_in_by_property_day(spark, folder):
    return daily_measures.coin_in_by_property_day(sources(spark, folder))


def asset_count_by_property_day(spark, folder):
    return daily_measures.asset_count_by_property_day(sources(spark, folder))


def rated_patrons_by_property_day(spark, folder):
    return daily_measures.rated_patrons_by_property_day(sources(spark, folder))


def approx_rated_patrons_daily(spark, folder):
    return daily_measures.approx_rated_patrons_daily(sources(spark, folder))


def meter_win_by_property_day(spark, folder):
    return daily_measures.meter_win_by_property_day(sources(spark, folder))


def table_mpl_by_property_day(spark, folder):
    return daily_measures.table_mpl_by_property_day(sources(spark, folder))


def known_site_points_by_property_day(spark, folder):
    return daily_measures.known_site_points_by_property_day(sources(spark, folder))


def signups_by_text_parts(spark, folder):
    return daily_measures.signups_by_text_parts(sources(spark, folder))


# --- sections ----------------------------------------------------------------

def slot_floor_daily(spark, folder):
    return S.slot_floor_daily(sources(spark, folder))


def slot_floor_sorted(spark, folder):
    from pitboss.operators.aggregates import order_by_day
    return order_by_day(S.slot_floor_daily(sources(spark, folder)))


def carded_slot_daily(spark, folder):
    return S.carded_slot_daily(sources(spark, folder))


def carded_slot_pooled(spark, folder):
    return S.carded_slot_daily(sources(spark, folder), pooled=True)


def carded_hybrid_daily(spark, folder):
    return S.carded_hybrid_daily(sources(spark, folder))


def carded_hybrid_pooled(spark, folder):
    return S.carded_hybrid_daily(sources(spark, folder), pooled=True)


def carded_table_daily(spark, folder):
    return S.carded_table_daily(sources(spark, folder))


def carded_table_pooled(spark, folder):
    return S.carded_table_daily(sources(spark, folder), pooled=True)


def carded_total_daily(spark, folder):
    return S.carded_total_daily(sources(spark, folder))


def carded_total_pooled(spark, folder):
    return S.carded_total_daily(sources(spark, folder), pooled=True)


def free_play_daily(spark, folder):
    return S.free_play_daily(sources(spark, folder))


def free_play_pooled(spark, folder):
    return S.free_play_daily(sources(spark, folder), pooled=True)


def signups_daily(spark, folder):
    return S.signups_daily(sources(spark, folder))


def signups_pooled(spark, folder):
    return S.signups_daily(sources(spark, folder), pooled=True)


def table_games_daily(spark, folder):
    return S.table_games_daily(sources(spark, folder))


def table_games_pooled(spark, folder):
    return S.table_games_daily(sources(spark, folder), pooled=True)


def poker_daily(spark, folder):
    return S.poker_daily(sources(spark, folder))


def poker_pooled(spark, folder):
    return S.poker_daily(sources(spark, folder), pooled=True)


def hybrid_floor_daily(spark, folder):
    return S.hybrid_floor_daily(sources(spark, folder))


def hybrid_floor_pooled(spark, folder):
    return S.hybrid_floor_daily(sources(spark, folder), pooled=True)


# --- spine compositions ------------------------------------------------------

def spine_with_table_games(spark, folder):
    return reports.compose_sections(sources(spark, folder), ["table_games_daily"])


def spine_with_table_games_filled(spark, folder):
    return reports.compose_sections(sources(spark, folder), ["table_games_daily"], fill=True)


def spine_with_ledger_sections(spark, folder):
    return reports.compose_sections(sources(spark, folder), ["table_games_daily", "poker_daily"])


def spine_with_pooled_table_games(spark, folder):
    src = sources(spark, folder)
    return reports.compose_sections(src, ["table_games_daily"], pooled=True,
                                    spine=S.slot_floor_daily(src))


def spine_with_signups_by_parts(spark, folder):
    return daily_measures.spine_with_signups_by_parts(sources(spark, folder))


# --- reports -----------------------------------------------------------------

def floor_report_daily(spark, folder):
    return reports.daily_report(sources(spark, folder))


def floor_report_pooled(spark, folder, min_year: int = 2019):
    return reports.pooled_report(sources(spark, folder), min_year)


def floor_report_recent(spark, folder, as_of: dt.date | None = None, days: int = 3):
    src = sources(spark, folder)
    return reports.recent_report(src, as_of or report_clock(src), days)


def floor_report_one_day(spark, folder, day: dt.date | None = None):
    src = sources(spark, folder)
    return reports.report_for_day(src, day or report_clock(src))


def floor_report_one_month(spark, folder, year: int | None = None, month: int | None = None):
    src = sources(spark, folder)
    if year is None or month is None:
        clock = report_clock(src)
        year, month = clock.year, clock.month
    return reports.report_for_month(src, year, month)


def floor_report_month_to_date(spark, folder):
    return reports.month_to_date_report(sources(spark, folder))


def floor_report_pooled_recent(spark, folder, as_of: dt.date | None = None, days: int = 3, min_year: int = 2019):
    src = sources(spark, folder)
    return reports.pooled_recent_report(src, as_of or report_clock(src), days, min_year)


def floor_report_from_catalog(spark, folder: str | None = None, schema: str = "floor",
                              names: Mapping[str, str] | None = None):
    """The daily report over eight relations of a catalog schema.

    ``names`` gives the relations not named like their input.  With a ``folder``,
    its feeds are first published in the schema under these names.
    """
    if folder is not None:
        publish_feeds(spark, folder, schema, names)
    return reports.daily_report(catalog_sources(spark, schema, names))


def floor_report_corrected(spark, folder, location: str | None = None):
    """The daily report over mended feeds; ``location`` is a new folder for the rows that fit no property or day."""
    log = read_feed(spark, feed_location(folder, "device_placement"), DEVICE_PLACEMENT, "device_placement")
    return corrected.corrected_report(sources(spark, folder), log, location or scratch_location(spark, "set-aside"))


def floor_report_forecast(spark, folder, as_of: dt.date | None = None, days: int = 7):
    return forecast.floor_report_forecast(sources(spark, folder), as_of, days)


def floor_report_refresh_table(spark, folder, table: str = "floor_report_recent",
                               as_of: dt.date | None = None, days: int = 3):
    src = sources(spark, folder)
    return refresh.refresh_recent_table(src, table, as_of or report_clock(src), days)


def floor_report_restatement(spark, folder, location: str | None = None,
                             t1: dt.datetime | None = None, t2: dt.datetime | None = None,
                             as_of: dt.date | None = None, days: int = 3):
    """Publish the report as loaded by ``t1``, then restate recent days with rows loaded by ``t2``.

    Defaults: ``t1`` is midnight a week before the report clock, ``t2`` takes
    every loaded row, ``as_of`` is the report clock.
    """
    src = sources(spark, folder)
    location = location or scratch_location(spark, "restatement")
    t1 = t1 or days_before_clock(src, 7)
    refresh.store_report(src.loaded_by(t1), location)
    return refresh.restate_recent_days(src, location, as_of or report_clock(src), days, loaded_by=t2)


def floor_report_backfill(spark, folder, location: str | None = None):
    src = sources(spark, folder)
    location = location or scratch_location(spark, "backfill")
    return refresh.backfill_report(src, location)


# --- machines ----------------------------------------------------------------

def machine_stay_results(spark, folder):
    log, meters = (read_feed(spark, feed_location(folder, name), schema, name)
                   for name, schema in (("device_placement", DEVICE_PLACEMENT), ("device_day", DEVICE_DAY)))
    return placements.machine_stay_results(log, meters)


# --- patrons -----------------------------------------------------------------

def rated_play_by_hour(spark, folder):
    feeds = (read_feed(spark, feed_location(folder, name), schema, name)
             for name, schema in (("rating", RATING), ("rating_close", RATING_CLOSE), ("patron", PATRON)))
    return hours.rated_play_by_hour(*feeds)


def patron_reinvestment(spark, folder):
    return patrons.patron_reinvestment(sources(spark, folder))


def carded_play_by_patron(spark, folder):
    return patrons.carded_play_by_patron(sources(spark, folder))


def signup_cohorts(spark, folder):
    return patrons.signup_cohorts(sources(spark, folder))


# --- audits ------------------------------------------------------------------

def section_reconciliation(spark, folder):
    return reconciliation.section_reconciliation(sources(spark, folder))


def duplicate_rows_by_table(spark, folder):
    return audits.duplicate_rows_by_table(sources(spark, folder))


def orphan_fact_rows(spark, folder):
    return audits.orphan_fact_rows(sources(spark, folder))


def repeated_dimension_ids(spark, folder):
    return audits.repeated_dimension_ids(sources(spark, folder))


def source_row_audit(spark, folder):
    return audits.source_row_audit(sources(spark, folder))


def unreported_activity_days(spark, folder):
    return audits.unreported_activity_days(sources(spark, folder))


def late_rows_by_day(spark, folder, cutoff: dt.datetime | None = None):
    src = sources(spark, folder)
    return audits.late_rows_by_day(src, cutoff or days_before_clock(src, 7))


def restated_report_days(spark, folder, cutoff: dt.datetime | None = None):
    src = sources(spark, folder)
    return audits.restated_report_days(src, cutoff or days_before_clock(src, 7))
