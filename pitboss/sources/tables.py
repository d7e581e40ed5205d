"""Reading the floor feeds with declared schemas.

``read_feed`` reads one Parquet location, checks the schema of each of its
files against the declared one and returns exactly the declared columns.
``load_sources`` bundles the eight feeds as a :class:`FloorSources`, and
``catalog_sources`` does so for tables and views found by name.  The bundle
also knows how to narrow fact rows to a range of gaming days or to the rows
loaded by a cutoff, in a form the Parquet reader can use to skip data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import cached_property
from os import path as _path
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitboss.functions.columns import gaming_day
from pitboss.functions.rules import DEFAULT_RULES, FloorRules
from pitboss.sources.schemas import FACT_TABLES, SCHEMAS


class SchemaMismatch(ValueError):
    """A feed lacks a declared column or holds it with another type."""


class MissingRelation(LookupError):
    """The catalog has no table or view of the name given for an input."""


def check_schema(actual: T.StructType, declared: T.StructType, name: str = "feed") -> None:
    """Raise :class:`SchemaMismatch` unless every declared column exists with its type."""
    have = {f.name.lower(): f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        got = have.get(f.name.lower())
        if got is None:
            problems.append(f"missing column {f.name} ({f.dataType.simpleString()})")
        elif got != f.dataType:
            problems.append(f"column {f.name} is {got.simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def conform(df: DataFrame, declared: T.StructType, name: str = "feed") -> DataFrame:
    """Check ``df`` against ``declared`` and keep the declared columns in order."""
    check_schema(df.schema, declared, name)
    return df.select(*[F.col(f.name).alias(f.name) for f in declared.fields])


# Footers of a feed's files that are read at the same time.
FOOTERS_AT_ONCE = 32


def check_files(spark: SparkSession, files: Iterable[str], declared: T.StructType, name: str = "feed",
                base: str | None = None) -> None:
    """Raise :class:`SchemaMismatch` if any of the Parquet ``files`` lacks a declared column or retypes it.

    Spark takes the schema of a folder from one of its files and reads
    columns that others lack as NULL.  So each file's footer is read, by a
    Spark task of its own.  Columns that come from folder names under ``base``
    count as the file's.  ``files`` are given as Spark lists them, which is as
    URLs with escaped characters.
    """
    reader = spark.read.option("basePath", base) if base else spark.read

    def check(file: str) -> None:
        check_schema(reader.parquet(unquote(file)).schema, declared, f"{name}, file {file}")

    with ThreadPoolExecutor(max_workers=FOOTERS_AT_ONCE) as pool:
        list(pool.map(check, files))


def read_feed(spark: SparkSession, location: str, schema: T.StructType, name: str = "feed") -> DataFrame:
    """Read a Parquet feed, rejecting it if the schema of any file differs from ``schema``.

    File schemas come from the Parquet footers; nothing is coerced.
    """
    df = spark.read.parquet(location)
    feed = conform(df, schema, name)
    files = df.inputFiles()
    if len(files) > 1:
        check_files(spark, files, schema, name, location)
    return feed


def scan_source(spark: SparkSession, location: str, schema: T.StructType, name: str | None = None) -> DataFrame:
    """Read a relation of the catalog by its name, or Parquet files at a path, checked against ``schema``."""
    if "/" not in location and ":" not in location:
        if not spark.catalog.tableExists(location):
            raise MissingRelation(f"{name or location}: no table or view {location}")
        return conform(spark.table(location), schema, name or location)
    return read_feed(spark, location, schema, name or location)


def feed_location(folder: str, name: str) -> str:
    """Location of a feed inside a folder of Parquet tables."""
    single = _path.join(folder, f"{name}.parquet")
    return single if _path.exists(single) or "://" in folder else _path.join(folder, name)


def day_column(name: str) -> Column:
    """The gaming day expression of a fact feed (signups use their enrolment date)."""
    return F.col("signup_date") if name == "signup" else gaming_day()


def _parts_bound(day: dt.date, beyond, reaches) -> Column:
    """Whether the date parts lie beyond ``day`` or reach it, as tests on single columns that scans can use."""
    year, month = F.col("year"), F.col("month")
    return (beyond(year, day.year) | ((year == day.year) & beyond(month, day.month))
            | ((year == day.year) & (month == day.month) & reaches(F.col("day"), day.day)))


def restrict_days(df: DataFrame, name: str, start: dt.date | None = None,
                  end: dt.date | None = None) -> DataFrame:
    """Keep fact rows whose gaming day lies in ``[start, end]``.

    Besides the exact test on the built date, coarse tests on the integer
    parts are added so that Parquet row groups (or year/month partitions)
    outside the range are skipped at the scan.  Rows with a NULL day drop.
    """
    if start is None and end is None:
        return df
    day = day_column(name)
    cond = day.isNotNull()
    if start is not None:
        cond = cond & (day >= F.lit(start))
    if end is not None:
        cond = cond & (day <= F.lit(end))
    if name == "signup":
        return df.where(cond)
    coarse = F.lit(True)
    if start is not None:
        coarse = coarse & (F.col("year") >= start.year) & _parts_bound(start, Column.__gt__, Column.__ge__)
    if end is not None:
        coarse = coarse & (F.col("year") <= end.year) & _parts_bound(end, Column.__lt__, Column.__le__)
    if start is not None and end is not None and start.year == end.year:
        coarse = coarse & (F.col("year") == start.year) & F.col("month").between(start.month, end.month)
    return df.where(coarse & cond)


@dataclass(frozen=True)
class FloorSources:
    """The eight inputs of the floor report, plus the rules that filter them."""

    device_day: DataFrame
    device: DataFrame
    gaming_zone: DataFrame
    rating: DataFrame
    patron: DataFrame
    patron_day: DataFrame
    signup: DataFrame
    table_shift: DataFrame
    rules: FloorRules = DEFAULT_RULES

    @cached_property
    def device_rows(self) -> int:
        """Rows of the device dimension: a bound on the device-to-zone table's size."""
        return self.device.count()

    @cached_property
    def patron_rows(self) -> int:
        """Rows of the patron dimension: a bound on the named-patron table's size."""
        return self.patron.count()

    @cached_property
    def latest_day(self) -> dt.date | None:
        """The latest gaming day of the machine meters, or None without any.

        The last year comes from its column alone; months and days are then read
        for that year only.
        """
        earlier = F.lit(True)
        while True:
            year = self.device_day.where(earlier).agg(F.max("year")).first()[0]
            if year is None:
                return None
            day = self.device_day.where(F.col("year") == year).agg(F.max(gaming_day())).first()[0]
            if day is not None:
                return day
            earlier = F.col("year") < year

    def with_dimension_bounds(self) -> "FloorSources":
        """Count the device and patron dimensions concurrently, once, for broadcast decisions."""
        missing = [n for n in ("device_rows", "patron_rows") if n not in self.__dict__]
        if missing:
            frames = {"device_rows": self.device, "patron_rows": self.patron}
            with ThreadPoolExecutor(max_workers=len(missing)) as pool:
                counts = dict(zip(missing, pool.map(lambda n: frames[n].count(), missing)))
            self.__dict__.update(counts)
        return self

    def facts(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in FACT_TABLES}

    def with_facts(self, **facts: DataFrame) -> "FloorSources":
        """The same dimensions, with what is known of their sizes, and other fact rows."""
        other = replace(self, **facts)
        other.__dict__.update({n: self.__dict__[n] for n in ("device_rows", "patron_rows") if n in self.__dict__})
        return other

    def with_devices(self, device: DataFrame) -> "FloorSources":
        """The same facts with another device dimension, which is counted anew."""
        other = replace(self, device=device)
        other.__dict__.update({n: self.__dict__[n] for n in ("patron_rows",) if n in self.__dict__})
        return other

    def for_days(self, start: dt.date | None = None, end: dt.date | None = None) -> "FloorSources":
        """Fact rows of gaming days in ``[start, end]``; dimensions stay whole.

        Every section is computed per gaming day, so narrowing the inputs
        this way leaves the numbers of the kept days unchanged.
        """
        return self.with_facts(**{n: restrict_days(df, n, start, end)
                                  for n, df in self.facts().items()})

    def for_day_set(self, days, include_unknown: bool = False) -> "FloorSources":
        """Fact rows of the listed gaming days (and, optionally, rows with no day)."""
        days = sorted(set(days))
        out = {}
        for n, df in self.facts().items():
            day = day_column(n)
            cond = day.isin(days) if days else F.lit(False)
            if days and n != "signup":  # tests on single columns let the scan skip other days
                for part in ("year", "month", "day"):
                    cond = cond & F.col(part).isin(sorted({getattr(d, part) for d in days}))
            if include_unknown:
                cond = cond | day.isNull()
            out[n] = df.where(cond)
        return self.with_facts(**out)

    def loaded_by(self, cutoff: dt.datetime | None) -> "FloorSources":
        """Fact rows loaded at or before ``cutoff``; dimensions stay whole."""
        if cutoff is None:
            return self
        if cutoff.tzinfo is None:
            cutoff = cutoff.replace(tzinfo=dt.timezone.utc)
        return self.with_facts(**{n: df.where(F.col("loaded_at") <= F.lit(cutoff))
                                  for n, df in self.facts().items()})


def load_sources(spark: SparkSession, folder: str, rules: FloorRules = DEFAULT_RULES,
                 locations: dict[str, str] | None = None) -> FloorSources:
    """Read all eight feeds from ``folder`` (or explicit ``locations``) with schema checks.

    The eight listings and footer reads are independent, so they run
    concurrently from the Spark driver.
    """
    locations = dict(locations or {})

    def read(name: str) -> DataFrame:
        where = locations.get(name) or feed_location(folder, name)
        return read_feed(spark, where, SCHEMAS[name], name)

    with ThreadPoolExecutor(max_workers=len(SCHEMAS)) as pool:
        frames = dict(zip(SCHEMAS, pool.map(read, SCHEMAS)))
    return FloorSources(rules=rules, **frames)


def relation_names(schema: str, names: Mapping[str, str] | None = None) -> dict[str, str]:
    """The full, quoted name of each input in a catalog schema; ``names`` gives those that differ from the input's own."""
    unknown = set(names or {}) - set(SCHEMAS)
    if unknown:
        raise ValueError(f"no such inputs: {', '.join(sorted(unknown))}")
    quoted = ".".join(f"`{part}`" for part in schema.split("."))
    return {name: f"{quoted}.`{(names or {}).get(name, name)}`" for name in SCHEMAS}


def catalog_sources(spark: SparkSession, schema: str, names: Mapping[str, str] | None = None,
                    rules: FloorRules = DEFAULT_RULES) -> FloorSources:
    """The eight inputs read by name from a catalog schema.

    Tables and views serve alike, and the case of names doesn't matter.  A
    missing relation raises :class:`MissingRelation`, a missing or retyped
    column :class:`SchemaMismatch`; further columns have no effect.
    """
    relations = relation_names(schema, names)
    return FloorSources(rules=rules, **{n: scan_source(spark, r, SCHEMAS[n], n) for n, r in relations.items()})


def publish_feeds(spark: SparkSession, folder: str, schema: str, names: Mapping[str, str] | None = None) -> None:
    """Publish the Parquet feeds of ``folder`` as views in a catalog schema, which is created if need be.

    A view shows every row of its feed and copies none.  Views of an earlier
    run are replaced; a table that already has one of the names is left alone
    and stops the run.
    """
    load_sources(spark, folder)  # a feed with other columns is not published
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {'.'.join(f'`{part}`' for part in schema.split('.'))}")
    for name, relation in relation_names(schema, names).items():
        location = feed_location(folder, name).replace("`", "``")
        spark.sql(f"CREATE OR REPLACE VIEW {relation} AS SELECT * FROM parquet.`{location}`")
