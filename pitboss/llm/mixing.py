"""Mix sources to target shares by a multivariate-hypergeometric splitting tree.

The unit of the mix is a block: the documents of one source whose hashed ids
fall together. A source's target becomes an exact quota of blocks, whole passes
over all its blocks first, then a permuted part of them. A binary tree splits the
quotas among the output shards: at each node one multivariate-hypergeometric draw
decides how many blocks of each source go left, as if all blocks were dealt from
one shuffled deck. Each shard then takes the next blocks of each source's
permutation, so no block of a pass is drawn twice, and shuffles its own rows.

Only the word counts of blocks reach the driver: sources times ``BLOCKS`` rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboss.llm.tables import read_table, stored
from pitboss.llm.words import Words, text_batches

#: Blocks of a source. Its share is met to within one block at most, usually far closer.
BLOCKS = 1024
SHARDS = 64
#: Weights of the sources in the order of their names, repeated as needed; a NULL source is last.
WEIGHTS = (1, 2, 3)
#: A source, and so each document, is read at most so many times.
MOST_PASSES = 3


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("source"), pa.array(Words(batch.column("text")).counts.astype(np.int64))],
                                         names=["doc_id", "source", "size"])


def _block():
    return F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS)).cast("int")


def sized(docs: DataFrame) -> DataFrame:
    """doc_id, source, block and the number of words (0 for NULL) of each document."""
    return (docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text")
            .mapInArrow(_sizes, "doc_id long, source string, size long").withColumn("block", _block()))


def targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS) -> dict[str | None, float]:
    """Words to take of each source: all words shared by weight, none above ``MOST_PASSES`` times its size."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    total, capped = sum(sizes.values()), {}
    while True:
        open_ = [s for s in names if s not in capped]
        unit = (total - sum(capped.values())) / max(1, sum(weight[s] for s in open_))
        above = {s: float(MOST_PASSES * sizes[s]) for s in open_ if unit * weight[s] > MOST_PASSES * sizes[s]}
        if not above:
            return {**capped, **{s: unit * weight[s] for s in open_}}
        capped |= above


def split(quotas: np.ndarray, shards: int, draw: np.random.Generator) -> np.ndarray:
    """Deal exact quotas to shards of equal size, as if from one shuffled deck: a row for each shard."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    part = draw.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate([split(part, left, draw), split(quotas - part, shards - left, draw)])


def plan(blocks: list[tuple[str | None, int, int]], shards: int = SHARDS, seed: int = 1) -> tuple[dict[str | None, float], list[tuple[str | None, int, list[int]]]]:
    """From (source, block, words) rows: each source's target, and for each drawn block the shards that get it."""
    words = defaultdict(dict)
    for source, block, size in blocks:
        words[source][block] = size
    target = targets({s: sum(w.values()) for s, w in words.items()})
    names = sorted(words, key=lambda s: (s is None, s or ""))
    decks = []
    for k, source in enumerate(names):
        draw = np.random.default_rng([seed, k])
        own, size, deck = words[source], sum(words[source].values()), []
        passes = int(target[source] / size + 1e-9) if size else 0
        for _ in range(passes):
            deck += draw.permutation(sorted(own)).tolist()
        rest = target[source] - passes * size
        for block in draw.permutation(sorted(own)).tolist() if passes < MOST_PASSES else []:
            if 0 < own[block] <= rest + 0.5:
                deck.append(block)
                rest -= own[block]
        spare = [b for b in sorted(own) if 0 < own[b] < 2 * rest and b not in deck[passes * len(own):]] if passes < MOST_PASSES else []
        if spare:  # one more block, if going beyond the target with it comes nearer
            deck.append(min(spare, key=lambda b: abs(own[b] - rest)))
        decks.append(deck)
    shares = split(np.array([len(d) for d in decks], np.int64), shards, np.random.default_rng([seed, len(names)])) if decks else np.zeros((shards, 0), int)
    begin = np.concatenate([np.zeros((1, len(decks)), np.int64), np.cumsum(shares, axis=0)])
    drawn = defaultdict(list)
    for k, source in enumerate(names):
        for shard in range(shards):
            for block in decks[k][begin[shard, k] : begin[shard + 1, k]]:
                drawn[source, block].append(shard)
    return target, [(s, b, where) for (s, b), where in drawn.items()]


def _planned(sizes: DataFrame, shards: int, seed: int) -> tuple[DataFrame, DataFrame]:
    rows = sizes.groupBy("source", "block").agg(F.sum("size").alias("size")).collect()
    target, drawn = plan([tuple(r) for r in rows], shards, seed)
    source_size = defaultdict(int)
    for r in rows:
        source_size[r["source"]] += r["size"]
    spark = sizes.sparkSession
    return (spark.createDataFrame([(s, source_size[s], t) for s, t in target.items()], "source string, source_size long, target double"),
            spark.createDataFrame(drawn, "source string, block int, shards array<int>"))


def mixture(docs: DataFrame, shards: int = SHARDS, seed: int = 1) -> DataFrame:
    """The mix itself: each drawn document once for each time it is read, with its ``shard``.

    ``docs`` has doc_id, text, source and any other columns; a column named shard is
    replaced. Each shard is one partition, in random order. Documents without
    words, and those the mix leaves out, have no row.
    """
    docs = docs.drop("shard")
    _, drawn = _planned(sized(docs), shards, seed)
    drawn = F.broadcast(drawn.withColumnsRenamed({"source": "of", "block": "part"}))
    rows = (docs.where("text rlike '[^\\\\x20\\\\x09-\\\\x0D]'")  # in one column, so that no name can clash
            .select(F.struct(*docs.columns).alias("row"), F.col("source").cast("string").alias("source"), F.col("doc_id").cast("long").alias("doc_id"))
            .withColumn("block", _block()))
    return (rows.join(drawn, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("part")))
            .select("row", "doc_id", F.posexplode("shards").alias("pass", "shard"))
            .withColumn("order", F.xxhash64("doc_id", "pass", F.lit(seed)))
            .repartitionById(shards, F.col("shard")).sortWithinPartitions("order").select("row.*", "shard"))


def words_taken(docs: DataFrame, shards: int = SHARDS, seed: int = 1) -> DataFrame:
    """What ``mixture`` takes of each document; a row per row of ``docs``.

    Returns doc_id, size, source_size, target (both of its source), taken (words,
    repeats counted), source and shards (one for each time the document is read).
    Rows without an id share one block of their source.
    """
    sizes = stored(sized(docs))
    by_source, drawn = _planned(sizes, shards, seed)
    by_source = by_source.withColumnRenamed("source", "_source")
    drawn = drawn.select(F.col("source").alias("_from"), F.col("block").alias("_block"), "shards")
    taken = F.col("size") * F.coalesce(F.size("shards"), F.lit(0))
    return (sizes.join(F.broadcast(by_source), F.col("source").eqNullSafe(F.col("_source")))
            .join(F.broadcast(drawn), F.col("source").eqNullSafe(F.col("_from")) & (F.col("block") == F.col("_block")), "left")
            .select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"), "source", "shards"))


def mix_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``words_taken`` of the documents table."""
    return words_taken(read_table(spark, folder, "documents"))
