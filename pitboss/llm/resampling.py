"""Quality filter by importance resampling.

Two generative models of hashed n-grams are compared: one of target text (the
documents labelled good and not toxic), one of all raw text. A document's log
importance weight adds up, over its distinct n-grams, how much likelier target
text is to hold them. The k heaviest documents are then drawn without
replacement by Gumbel top-k, where k is the number of documents whose weight
target text would plausibly have.

N-grams are words, punctuation runs, the first 4 and 6 bytes of words, and
runs of ``RUNS`` equal words. An n-gram only counts against a document: its
ratio is used if target text holds it far less often than the raw text, by more
than chance explains. Ordinary text of any length then weighs about nothing,
rare words of honest documents do no harm, and a few toxic words in a long
document still tell.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboss.llm.tables import read_table, stored, without
from pitboss.llm.words import BY_KIND, Words, mix, text_batches

BITS = 18
#: So many equal words in a row count as one n-gram, whatever the word. These n-grams have the last places.
RUNS = (5, 10)
PLACES = (1 << BITS) + len(RUNS)
#: Labelled documents that the target model is fitted on, at most.
LABELLED_ROWS = 200_000
#: Standard deviations by which target text must hold an n-gram less often, and the largest log ratio that counts.
DEVIATIONS, LARGEST_RATIO = 3.5, -1.6
#: Documents of at least this log weight set how many are drawn.
PLAUSIBLE = -6.0


def n_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text as places, and where each text's begin (one more for the end)."""
    words = Words(texts, lower=True, classes=BY_KIND)
    hashes = words.hashes()
    kinds = [hashes]
    for n, size in enumerate((4, 6), 1):
        beginnings = copy.copy(words)
        beginnings.ends = np.minimum(words.ends, words.starts + size)
        kinds.append(mix(beginnings.hashes() + np.uint64(n)))
    places = (np.stack(kinds) >> np.uint64(64 - BITS)).astype(np.int64)
    same = np.concatenate(([0], np.cumsum(hashes[1:] != hashes[:-1]))) if len(hashes) else hashes
    out, ends = [], [0]
    for a, b in zip(words.first[:-1], words.first[1:]):
        found = np.unique(places[:, a:b])
        runs = [(1 << BITS) + n for n, run in enumerate(RUNS) if b - a >= run and (same[a + run - 1 : b] == same[a : b - run + 1]).any()]
        out.append(np.append(found, runs).astype(np.int64) if runs else found)
        ends.append(ends[-1] + len(out[-1]))
    return np.concatenate(out) if out else np.zeros(0, np.int64), np.array(ends)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros(PLACES, np.int64), np.zeros(PLACES, np.int64)
    for batch in text_batches(batches):
        places, ends = n_grams(batch.column("text"))
        good = np.repeat(batch.column("target").to_numpy(zero_copy_only=False).astype(bool), np.diff(ends))
        raw += np.bincount(places, minlength=PLACES)
        target += np.bincount(places[good], minlength=PLACES)
    place = np.flatnonzero(raw)
    yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(raw[place]), pa.array(target[place])], names=["place", "raw", "target"])


def log_ratios(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """The log ratio of the target and the raw model for each place; 0 where chance may explain it.

    The raw model counts every document, the target model up to ``LABELLED_ROWS`` labelled good ones.
    """
    good = (labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null")
            .select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(True).alias("target")).distinct()
            .orderBy(F.xxhash64("doc_id")).limit(LABELLED_ROWS))
    marked = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(good), "doc_id", "left")
    counted = (marked.select("text", F.coalesce("target", F.lit(False)).alias("target"))
               .mapInArrow(_counts, "place long, raw long, target long")
               .groupBy("place").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow())
    raw, target = np.zeros(PLACES), np.zeros(PLACES)
    place = counted.column("place").to_numpy()
    raw[place], target[place] = counted.column("raw").to_numpy(), counted.column("target").to_numpy()
    frequent = np.argsort(-raw)[:2000]
    frequent = frequent[raw[frequent] > 0]
    if not len(frequent) or not target.sum():
        return np.zeros(PLACES, np.float32)
    expected = raw * np.median(target[frequent] / raw[frequent])
    ratio = np.log((target + 1) / (expected + 1))
    beyond_chance = expected - target > DEVIATIONS * np.sqrt(expected + 1)
    return np.where(beyond_chance & (ratio < LARGEST_RATIO), ratio, 0).astype(np.float32)


def log_weights(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """doc_id and the log importance weight of each document; 0 for one without text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            places, ends = n_grams(batch.column("text"))
            sums = np.concatenate(([0.0], np.cumsum(ratios[places], dtype=np.float64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.round(sums[ends[1:]] - sums[ends[:-1]], 6) + 0.0)], names=["doc_id", "log_weight"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, log_weight double")


def kth_largest(rows: DataFrame, column: str, k: int) -> float:
    """The k-th largest value, found by counting ever finer bins; no task or driver ever holds the rows."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        width = (high - low) / 1000
        bins = (rows.where(F.col(column).between(low, high))
                .groupBy(F.least(F.floor((F.col(column) - low) / width), F.lit(999)).alias("bin"))
                .agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect())
        for b in sorted(bins, key=lambda b: -b["bin"]):
            if b["n"] >= k:
                low, high = b["low"], b["high"]
                break
            k -= b["n"]
    return low


def resampled(docs: DataFrame, labels: DataFrame, seed: int = 1) -> DataFrame:
    """Draw the documents that look like target text; a row per row of ``docs`` (columns doc_id and text).

    Returns doc_id, log_weight and kept. The noise of the draw follows from
    ``seed`` and the id, so runs agree and repeated rows share their fate. Ties at
    the last place all stay. Without usable labels every document weighs 0 and stays.
    """
    weighed = log_weights(docs, log_ratios(docs, labels))
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) * math.pow(2, -53)
    drawn = stored(weighed.withColumn("key", F.col("log_weight") - F.log(-F.log(uniform))))
    k = drawn.where(F.col("log_weight") >= PLAUSIBLE).count()
    least = kth_largest(drawn, "key", k) if k else math.inf
    return drawn.select("doc_id", "log_weight", (F.col("key") >= least).alias("kept"))


def keep_resampled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the draw leaves out."""
    return without(docs, stored(resampled(docs, labels).where("not kept").select("doc_id")))


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``resampled`` over the documents table, with the labels table as its guide."""
    return resampled(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
