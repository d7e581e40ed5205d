"""Stored report tables: replace, partitioned write, key upsert and read back.

A stored table lives in Parquet partitioned by ``report_year`` and
``report_month`` of its gaming day (NULL days in the NULL partition), so a
refresh rewrites only the months it touches.  Partitions are replaced with
dynamic partition overwrite; rows that are both read from and written back
to a table are first checkpointed to the session's checkpoint folder, which
cuts their lineage to the files being replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitboss.plans.reports import REPORT_KEYS, REPORT_SCHEMA
from pitboss.session import ensure_checkpoint_dir

PARTITION_COLUMNS = ("report_year", "report_month")
_PARTITION_FIELDS = [T.StructField("report_year", T.IntegerType(), True),
                     T.StructField("report_month", T.IntegerType(), True)]


def stored_schema(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + _PARTITION_FIELDS)


def with_partitions(df: DataFrame, schema: T.StructType = REPORT_SCHEMA) -> DataFrame:
    return (df.select(*schema.fieldNames())
            .withColumn("report_year", F.year("gamingday"))
            .withColumn("report_month", F.month("gamingday")))


def replace_table(df: DataFrame, table: str) -> DataFrame:
    """Create or replace catalog table ``table`` with ``df`` and read it back.

    The rows are computed and kept in the checkpoint folder first, so a
    computation that fails leaves the old table as it was.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    df.write.mode("overwrite").format("parquet").saveAsTable(table)
    return df.sparkSession.table(table)


def materialize_report(df: DataFrame, target: str) -> DataFrame:
    """Store a report and read it back.

    A bare name creates or replaces that catalog table; a path replaces the
    whole table stored there.
    """
    if "/" not in target and ":" not in target:
        return replace_table(df, target)
    write_partitions(df, target, whole=True)
    return read_stored(df.sparkSession, target)


def write_partitions(df: DataFrame, location: str, schema: T.StructType = REPORT_SCHEMA,
                     whole: bool = False) -> None:
    """Write rows, replacing only the year/month partitions they fall in, or the ``whole`` table.

    Replacing a whole table removes the old rows before new ones are written, so
    the new ones are computed and kept in the checkpoint folder before.
    """
    if whole:
        ensure_checkpoint_dir(df.sparkSession)
        df = df.checkpoint()
    (with_partitions(df, schema).write.mode("overwrite")
     .option("partitionOverwriteMode", "static" if whole else "dynamic")
     .partitionBy(*PARTITION_COLUMNS).parquet(location))


def read_stored(spark: SparkSession, location: str, schema: T.StructType = REPORT_SCHEMA,
                keep_partitions: bool = False) -> DataFrame:
    """A stored table with its declared column types."""
    df = spark.read.schema(stored_schema(schema)).parquet(location)
    return df if keep_partitions else df.select(*schema.fieldNames())


def read_stored_report(spark: SparkSession, location: str, keep_partitions: bool = False) -> DataFrame:
    return read_stored(spark, location, REPORT_SCHEMA, keep_partitions)


def path_is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing lies at its path yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def stored_exists(spark: SparkSession, location: str, schema: T.StructType = REPORT_SCHEMA) -> bool:
    try:
        spark.read.schema(stored_schema(schema)).parquet(location).limit(1).collect()
        return True
    except AnalysisException as error:
        if not path_is_missing(error):
            raise
        return False


def upsert_by_keys(rows: DataFrame, location: str, keys: Sequence[str] = REPORT_KEYS,
                   schema: T.StructType = REPORT_SCHEMA) -> None:
    """Merge ``rows`` into the stored table at ``location`` by ``keys``.

    Keys compare NULL-safely.  Matching stored rows are replaced, new keys
    inserted, every other stored row is left as it was.  Only the months
    that ``rows`` fall in are read and rewritten; the list of those months
    is the only thing brought to the Spark driver.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    fresh = with_partitions(rows, schema).checkpoint(eager=True)
    months = [(r["report_year"], r["report_month"])
              for r in fresh.select(*PARTITION_COLUMNS).distinct().collect()]
    if not months:
        return
    merged = fresh
    if stored_exists(spark, location, schema):
        stored = read_stored(spark, location, schema, keep_partitions=True)
        in_months = None
        for y, m in months:
            c = F.col("report_year").eqNullSafe(F.lit(y)) & F.col("report_month").eqNullSafe(F.lit(m))
            in_months = c if in_months is None else in_months | c
        new_keys = fresh.select(*[F.col(k).alias(f"new_{k}") for k in keys])
        match = None
        for k in keys:
            c = F.col(k).eqNullSafe(F.col(f"new_{k}"))
            match = c if match is None else match & c
        kept = stored.where(in_months).join(new_keys, match, "left_anti")
        merged = kept.unionByName(fresh).checkpoint(eager=True)
    write_partitions(merged.select(*schema.fieldNames()), location, schema)


def upsert_report(rows: DataFrame, location: str) -> None:
    """Merge report rows into a stored report by ``(property, gamingday)``."""
    upsert_by_keys(rows, location, REPORT_KEYS, REPORT_SCHEMA)
