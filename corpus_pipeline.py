"""From raw documents to a training mix: quality, near copies, leaked benchmarks, secrets, mixing.

Each stage takes ``(spark, docs, folder)``, works on all that the one before it
kept, and returns a DataFrame. All but the last return the columns of documents.
``run`` writes each stage's result as Parquet to the shared checkpoint folder and
reads it again for the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pitboss.llm.leaked_passages import drop_leaks
from pitboss.llm.mixing import mixture
from pitboss.llm.near_copies import drop_near_copies
from pitboss.llm.resampling import keep_resampled
from pitboss.llm.secret_scan import redact_secrets
from pitboss.llm.tables import read_table, shared_folder


def good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that don't look like the labelled good ones."""
    return keep_resampled(docs, read_table(spark, folder, "labels"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, by their shingles of five words."""
    return drop_near_copies(docs, size=5)


def unseen_by_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_leaks(docs, read_table(spark, folder, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets inside the texts; every document stays."""
    return redact_secrets(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw the sources in their target shares into shuffled shards."""
    return mixture(docs)


STAGES = [
    ("quality", good_text),
    ("near copies", one_of_each_group),
    ("decontamination", unseen_by_benchmarks),
    ("secrets", without_secrets),
    ("mixing", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of the documents table."""
    work = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, folder, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{k}")
        docs = spark.read.parquet(f"{work}/{k}")
    return docs
