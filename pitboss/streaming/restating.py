"""Report tables kept current from streaming fact feeds.

Each micro-batch of new fact rows is handled in two idempotent steps:

1. **Land.**  The files of the batch are checked against the declared schemas.
   Their rows are written to a landing table per feed,
   partitioned by month and batch id and sorted by gaming day.  A replayed batch (after a stop
   or a failed attempt) has the same rows, recorded in the stream's offset
   log, and replaces its own partitions, so nothing is landed twice.
2. **Restate.**  The gaming days touched by the batch are recomputed from
   everything landed for those days, with the same DataFrame plans as the
   batch report, and upserted into the result table by key.  Carded slot
   play is recomputed from parts that each batch has summed up once.

Recomputing whole days keeps distinct patron counts exact without holding
per-patron state in memory, lets a row that arrives weeks late change its own day,
and makes a section that arrives before its day's slot row appear as soon
as the slot row lands.  Progress lives in the stream's checkpoint.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pitboss.plans import sections as S
from pitboss.plans.reports import REPORT_KEYS, REPORT_SCHEMA, compose_sections
from pitboss.sources.schemas import FACT_TABLES, SCHEMAS
from pitboss.sources.stored import path_is_missing, read_stored, upsert_by_keys
from pitboss.sources.tables import FloorSources, check_files, day_column

FEED_COLUMN = "_feed"
FILE_COLUMN = "_file"

CARDED_SLOT_SCHEMA = T.StructType([
    T.StructField("property", T.StringType(), True),
    T.StructField("gamingday", T.DateType(), True),
    T.StructField("cardedslottrips", T.LongType(), True),
    T.StructField("cardedslotsec", T.LongType(), True),
    T.StructField("cardedslotci", T.DecimalType(38, 2), True),
    T.StructField("cardedslotgrosswin", T.DecimalType(38, 2), True),
])

CARDED_SLOT_PARTS_SCHEMA = T.StructType([
    T.StructField("property", T.StringType(), True),
    T.StructField("gamingday", T.DateType(), True),
    T.StructField("patron_share", T.IntegerType(), True),
    T.StructField("patrons", T.ArrayType(T.LongType()), True),
    T.StructField("slot_sec", T.LongType(), True),
    T.StructField("slot_cash", T.DecimalType(38, 2), True),
    T.StructField("slot_buy", T.DecimalType(38, 2), True),
    T.StructField("slot_walk", T.DecimalType(38, 2), True),
])


def read_feed_stream(spark: SparkSession, name: str, location: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A fact feed read as a stream of Parquet files with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(location).select("*", F.lit(name).alias(FEED_COLUMN), F.col("_metadata.file_path").alias(FILE_COLUMN))


def _landing(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


LANDED_MONTH = "landed_month"
#: Shuffled bytes that become one landed file. A month's rows of a large batch are so written, and read again, by several tasks.
LANDED_FILE_SIZE = "16m"


def _read_partitioned(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """Rows of every batch stored at ``location``, with their month and batch id."""
    full = T.StructType(list(schema.fields) + [T.StructField(LANDED_MONTH, T.DateType(), True),
                                               T.StructField("batch_id", T.LongType(), True)])
    try:
        return spark.read.schema(full).parquet(location)
    except AnalysisException as error:
        if not path_is_missing(error):
            raise
        return spark.createDataFrame([], full)


def _write_partitioned(rows: DataFrame, location: str, batch_id: int, day: Column) -> None:
    """Store a batch's rows in few files by month, sorted by ``day``, in place of those of an earlier attempt."""
    rows = rows.withColumn(LANDED_MONTH, F.trunc(day, "month")).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    rows = rows.hint("rebalance", LANDED_MONTH).sortWithinPartitions(LANDED_MONTH, "batch_id", day)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(LANDED_MONTH, "batch_id").parquet(location))


def _on_days(df: DataFrame, day: Column, days: Sequence[dt.date], unknown_day: bool) -> DataFrame:
    """Stored rows of the given days (and, optionally, without a day); other months are not read."""
    months = sorted({d.replace(day=1) for d in days})
    keep = F.col(LANDED_MONTH).isin(months) & day.isin(list(days)) if days else F.lit(False)
    return df.where(keep | F.col(LANDED_MONTH).isNull() if unknown_day else keep)


def read_landed(spark: SparkSession, root: str, name: str, batch_id: int | None = None,
                days: Sequence[dt.date] | None = None, unknown_day: bool = False) -> DataFrame:
    """Rows landed for one feed, with the declared columns.

    ``batch_id`` keeps one batch's rows; ``days`` (and ``unknown_day`` for
    rows without a day) keep those gaming days only; other months are not read.
    """
    schema = SCHEMAS[name]
    df = _read_partitioned(spark, _landing(root, name), schema)
    if batch_id is not None:
        df = df.where(F.col("batch_id") == F.lit(batch_id))
    if days is not None:
        df = _on_days(df, day_column(name), days, unknown_day)
    return df.select(*schema.fieldNames())


def _days_of(df: DataFrame, day: Column) -> tuple[list[dt.date], bool]:
    """The distinct days of ``df``, and whether it has rows without one."""
    days = [r["gamingday"] for r in df.select(day.alias("gamingday")).distinct().collect()]
    known = [d for d in days if d is not None]
    return known, len(known) < len(days)


class DayRestater:
    """``foreachBatch`` handler: land the batch, then restate the days it touches."""

    def __init__(self, feeds: Sequence[str], dimensions: Mapping[str, DataFrame], landing: str,
                 result: str, compute: Callable[[FloorSources], DataFrame],
                 keys: Sequence[str], schema: T.StructType, rules=None):
        self.feeds = list(feeds)
        self.dimensions = dict(dimensions)
        self.landing = landing
        self.result = result
        self.compute = compute
        self.keys = list(keys)
        self.schema = schema
        self.rules = rules

    def _land(self, batch: DataFrame, batch_id: int) -> None:
        """Write the batch in few files, whatever its number of tasks."""
        spark = batch.sparkSession
        files = batch.select(FEED_COLUMN, FILE_COLUMN).distinct().collect()  # as many as one trigger takes
        for name in self.feeds:
            check_files(spark, [f[FILE_COLUMN] for f in files if f[FEED_COLUMN] == name], SCHEMAS[name], name)
        for name in self.feeds:
            rows = batch.where(F.col(FEED_COLUMN) == F.lit(name)).select(*SCHEMAS[name].fieldNames())
            _write_partitioned(rows, _landing(self.landing, name), batch_id, day_column(name))

    def sources(self, spark: SparkSession, days: Sequence[dt.date] | None = None,
                unknown_day: bool = False, batch_id: int | None = None) -> FloorSources:
        """Landed facts (only those of the given days or batch, when given) with the static dimensions."""
        facts = {}
        for name in FACT_TABLES:
            facts[name] = (read_landed(spark, self.landing, name, batch_id, days, unknown_day)
                           if name in self.feeds else spark.createDataFrame([], SCHEMAS[name]))
        kwargs = dict(facts, **self.dimensions)
        if self.rules is not None:
            kwargs["rules"] = self.rules
        return FloorSources(**kwargs)

    def _restated(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The result's rows of the days that the landed batch touches."""
        touched = reduce(DataFrame.unionByName, [
            read_landed(spark, self.landing, name, batch_id).select(day_column(name).alias("gamingday")) for name in self.feeds])
        days, unknown = _days_of(touched, F.col("gamingday"))
        return self.compute(self.sources(spark, days, unknown).for_day_set(days, include_unknown=unknown))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Streams switch this off to keep their state in place. This one has none, and its tables need not be cut into many small files.
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", LANDED_FILE_SIZE)
        several = len(self.feeds) > 1  # each feed's landing goes through all rows; for a single one, keeping them costs more than it saves
        if several:
            batch = batch.persist()
        try:
            self._land(batch, batch_id)
        finally:
            if several:
                batch.unpersist()
        upsert_by_keys(self._restated(spark, batch_id), self.result, self.keys, self.schema)


class CardedSlotRestater(DayRestater):
    """Restates carded slot play from summed-up parts, so that no batch goes through earlier sessions again.

    The sessions of a batch are summed up once, with the ids of their patrons,
    and stored beside the landed rows.  A day's row then comes from the parts
    that all batches hold of it.
    """

    PARTS = "carded_slot_parts"

    def _restated(self, spark: SparkSession, batch_id: int) -> DataFrame:
        location, day = _landing(self.landing, self.PARTS), F.col("gamingday")
        earlier = _read_partitioned(spark, location, CARDED_SLOT_PARTS_SCHEMA).where(F.col("batch_id") != F.lit(batch_id))
        # Without parts of other batches, everything landed is summed up, in case rows landed before parts were kept.
        src = self.sources(spark, batch_id=None if earlier.isEmpty() else batch_id)
        _write_partitioned(S.carded_slot_parts(src), location, batch_id, day)
        parts = _read_partitioned(spark, location, CARDED_SLOT_PARTS_SCHEMA)
        days, unknown = _days_of(parts.where(F.col("batch_id") == F.lit(batch_id)), day)
        return self.compute(_on_days(parts, day, days, unknown))


def start_restating_stream(spark: SparkSession, feed_locations: Mapping[str, str],
                           dimensions: Mapping[str, DataFrame], landing: str, result: str,
                           checkpoint: str, compute: Callable[[FloorSources], DataFrame],
                           keys: Sequence[str], schema: T.StructType,
                           max_files_per_trigger: int | None = None,
                           available_now: bool = True,
                           processing_time: str | None = None, rules=None,
                           restater: type[DayRestater] = DayRestater) -> StreamingQuery:
    """Start a stream that keeps ``result`` equal to ``compute`` over all landed rows."""
    streams = [read_feed_stream(spark, n, loc, max_files_per_trigger) for n, loc in feed_locations.items()]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)
    handler = restater(list(feed_locations), dimensions, landing, result, compute, keys, schema, rules)
    writer = merged.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def maintain_floor_report(spark: SparkSession, feed_locations: Mapping[str, str], device: DataFrame,
                          gaming_zone: DataFrame, patron: DataFrame, landing: str, result: str,
                          checkpoint: str, **options) -> StreamingQuery:
    """Keep the daily floor report at ``result`` current from the five fact feeds."""
    return start_restating_stream(
        spark, feed_locations, {"device": device, "gaming_zone": gaming_zone, "patron": patron},
        landing, result, checkpoint, lambda src: compose_sections(src, fill=True),
        REPORT_KEYS, REPORT_SCHEMA, **options)


def maintain_carded_slot(spark: SparkSession, rating_location: str, device: DataFrame,
                         gaming_zone: DataFrame, patron: DataFrame, landing: str, result: str,
                         checkpoint: str, **options) -> StreamingQuery:
    """Keep carded slot play per property and day at ``result`` current from the session feed."""
    return start_restating_stream(
        spark, {"rating": rating_location},
        {"device": device, "gaming_zone": gaming_zone, "patron": patron},
        landing, result, checkpoint, S.carded_slot_from_parts, REPORT_KEYS, CARDED_SLOT_SCHEMA,
        restater=CardedSlotRestater, **options)


def read_floor_report(spark: SparkSession, result: str) -> DataFrame:
    return read_stored(spark, result, REPORT_SCHEMA)


def read_carded_slot(spark: SparkSession, result: str) -> DataFrame:
    return read_stored(spark, result, CARDED_SLOT_SCHEMA)
