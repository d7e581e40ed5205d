"""Find benchmark items inside documents by greedy string tiling.

An item leaks if tiles cover enough of its words. A tile is a run of at least
``SEED`` words that item and document share, wherever it stands in either, so an
item whose passages were reordered is found too.

1. The rolling hashes of all runs of ``SEED`` words of the items set bits in a
   map of fixed size. A pass over the documents keeps only the runs that hit it.
2. A join on the hash finds which document shares a seed with which item. Tiles that
   cover enough of an item hold several of its seeds, so as many less one may be left
   out of the join without losing a leak: those that most documents hold. A common
   phrase then pairs documents only with items that consist of it for the most part.
3. Each such pair is tiled: the longest match without a marked word is marked,
   again and again.

Words are letters and digits in lower case; punctuation and white space only
separate them. A text of fewer than ``SEED`` words has one seed, all its words, so a
short item leaks only into a document that has just these words.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitboss.llm.tables import read_table, stored, without
from pitboss.llm.words import LETTERS, Words, text_batches, window_hashes

SEED = 5
#: Share of an item's words that tiles must cover. Unrelated texts stay below 0.3.
COVERED = 0.6
#: Bits of the map (16 MB), whatever the size of the benchmark.
MAP_BITS = 27


def _seeds(key: str, bitmap: np.ndarray | None):
    """Rows of ``key``, words, positions and hashes of the seeds; with a bitmap only rows and seeds that hit it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            words = Words(batch.column("text"), lower=True, classes=LETTERS)
            hashes = words.hashes()
            seeds = np.append(window_hashes(hashes, SEED), np.zeros(min(SEED - 1, len(hashes)), np.uint64))
            short = (words.counts > 0) & (words.counts < SEED)
            for n in np.unique(words.counts[short]):
                begin = words.first[:-1][words.counts == n]
                seeds[begin] = window_hashes(hashes, n)[begin]
            hit = np.ones(len(seeds), bool)
            if bitmap is not None:
                place = (seeds >> np.uint64(64 - MAP_BITS)).astype(np.int64)
                hit = (bitmap[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1) > 0
            at = np.flatnonzero(hit)
            row = np.searchsorted(words.first, at, "right") - 1
            # a window must not run into the next text
            inside = (at + SEED <= words.first[row + 1]) | (short[row] & (at == words.first[row]))
            at, row = at[inside], row[inside]
            ends = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x)) for x in ((at - words.first[row]).astype(np.int32), seeds[at].view(np.int64))]
            out = pa.RecordBatch.from_arrays([batch.column(key), pa.array(words.counts.astype(np.int32)), *lists], names=[key, "words", "places", "seeds"])
            yield out if bitmap is None else out.filter(pa.array(np.diff(ends) > 0))
    return run


def seeds_of(texts: DataFrame, key: str, bitmap: np.ndarray | None = None) -> DataFrame:
    return (texts.select(F.col(key).cast("long"), "text").where(f"{key} is not null")
            .mapInArrow(_seeds(key, bitmap), f"{key} long, words int, places array<int>, seeds array<long>"))


def seed_map(items: DataFrame) -> np.ndarray:
    """A bit for each seed's hash, as 64-bit words. At most 2 million of them reach the driver."""
    place = F.shiftrightunsigned("seed", 64 - MAP_BITS)
    found = (items.select(F.explode("seeds").alias("seed"))
             .groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(shiftrightunsigned(seed, %d) & 63 as int))" % (64 - MAP_BITS))).alias("bits"))).toArrow()
    bitmap = np.zeros(1 << (MAP_BITS - 6), np.uint64)
    bitmap[found.column("at").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return bitmap


def tiles(doc: list[tuple[int, int]], item: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Greedy tiling of two texts given by the (place, hash) of their seeds: (length, place in doc, place in item).

    The longest match comes first; among equals the one that begins earliest.
    """
    places = defaultdict(list)
    for j, seed in item:
        places[seed].append(j)
    matches = {(i, j) for i, seed in doc for j in places.get(seed, ())}
    heap = []
    for i, j in matches:
        if (i - 1, j - 1) not in matches:
            n = 1
            while (i + n, j + n) in matches:
                n += 1
            heap.append((-(n + SEED - 1), i, j))
    heapq.heapify(heap)
    in_doc, in_item, out = set(), set(), []
    while heap:
        n, i, j = heapq.heappop(heap)
        free = [k for k in range(-n) if i + k not in in_doc and j + k not in in_item]
        if len(free) == -n:
            out.append((-n, i, j))
            in_doc.update(range(i, i - n))
            in_item.update(range(j, j - n))
            continue
        begin = 0  # what is left of the match between marked words may still be long enough
        for k in range(1, len(free) + 1):
            if k == len(free) or free[k] != free[k - 1] + 1:
                if k - begin >= SEED:
                    heapq.heappush(heap, (begin - k, i + free[begin], j + free[begin]))
                begin = k
    return out


def pairing_seeds(items: DataFrame, found: DataFrame) -> DataFrame:
    """item_id and the seeds by which documents meet the item: all but those that most documents hold.

    Tiles of at least ``SEED`` words that cover ``COVERED`` of an item hold a fixed number of
    its seeds at least. One less than that is left out, so every such document still meets it.
    """
    held = found.select(F.explode(F.array_distinct("seeds")).alias("seed")).groupBy("seed").agg(F.count("*").alias("documents"))
    spare = F.ceil(F.col("words") * (COVERED / SEED) - 1e-6) - 1
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("documents"), "seed", "place"))
    return (items.distinct().select("item_id", spare.alias("spare"), F.posexplode("seeds").alias("place", "seed")).join(held, "seed")
            .withColumn("rank", rank).where("rank > spare").select("item_id", "seed").distinct())


def _tiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pylist()
        found = [tiles(list(zip(r["places"], r["seeds"])), list(zip(r["item_places"], r["item_seeds"]))) for r in rows]
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("item_id"), batch.column("item_words"),
            pa.array([min(r["item_words"], sum(t[0] for t in f)) for r, f in zip(rows, found)], pa.int32()), pa.array([len(f) for f in found], pa.int32()),
        ], names=["doc_id", "item_id", "item_words", "covered_words", "tiles"])


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which document holds which benchmark item: a row for each such pair.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Returns doc_id,
    item_id, item_words, covered_words, tiles and coverage. Rows without an id or
    words have no result. Repeated rows give one result; where an id stands for
    several texts, it is the one with the highest coverage.
    """
    items = stored(seeds_of(benchmark, "item_id"))
    found = stored(seeds_of(docs, "doc_id", seed_map(items)))
    pairs = (found.select("doc_id", F.explode(F.array_distinct("seeds")).alias("seed")).join(pairing_seeds(items, found), "seed")
             .select("doc_id", "item_id").distinct())
    item_side = items.select("item_id", F.col("words").alias("item_words"), F.col("places").alias("item_places"), F.col("seeds").alias("item_seeds"))
    schema = "doc_id long, item_id long, item_words int, covered_words int, tiles int"
    return (pairs.join(found, "doc_id").join(item_side, "item_id")
            .select("doc_id", "item_id", "places", "seeds", "item_places", "item_seeds", "item_words")
            .mapInArrow(_tiled, schema)
            .withColumn("coverage", F.col("covered_words") / F.col("item_words"))
            .where(F.col("coverage") >= COVERED)
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("coverage", "item_words", "covered_words", "tiles")).alias("best"))
            .select("doc_id", "item_id", "best.item_words", "best.covered_words", "best.tiles", "best.coverage"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    return without(docs, stored(leaks(docs, benchmark).select("doc_id").distinct()))


def leaks_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``leaks`` of the benchmark table into the documents table."""
    return leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
