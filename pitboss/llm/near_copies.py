"""Groups of near-duplicate documents by MinHash.

A document is the set of its 4-word shingles, after lower-casing A to Z. Two
documents are linked if their sets overlap by 80% or more of their union, and
a group is all documents that links connect.

1. Documents with equal sets are merged first, so a text copied a million
   times costs as much as one.
2. 160 universal hash functions give each set its minima. 32 bands of 5 minima
   put similar sets into common buckets: a pair at 80% misses all of them about
   three times in a million.
3. A bucket's documents are first compared with two centres of it: the documents
   that share the most and the fewest buckets with others. The first is usually the
   text that the others were copied from. Agreeing minima select the pairs worth
   checking, and full sets confirm them.
4. Alternating large-star and small-star rounds connect the links.
5. A bucket that still holds several groups may hide links past its centres. Two sets
   with enough in common also share one of their rarest shingles, so the documents of
   such buckets are dealt into new ones by these. There, all pairs that lie in different
   groups are compared, unless the places of the shared shingle rule out enough overlap.

Pairs within a group need no comparison, so the work stays near the number of documents
even where very many are alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitboss.llm.tables import by_size, read_table, stored, without
from pitboss.llm.words import Words, mix, text_batches, window_hashes

SHINGLE = 4
SIMILAR_PERCENT = 80
BANDS, ROWS = 32, 5
HASHES = BANDS * ROWS
#: Documents of a bucket that one part of it holds where all its pairs are compared.
PART = 1_000
#: Of pairs at the limit, one in 100 million agrees in fewer minima than this share.
LEAST_AGREEING = 0.62

_RANDOM = np.random.default_rng(20_190_927)
_FACTORS = _RANDOM.integers(0, 1 << 32, (HASHES, 1), dtype=np.uint32) | np.uint32(1)
_OFFSETS = _RANDOM.integers(0, 1 << 32, (HASHES, 1), dtype=np.uint32)
_BAND_FACTORS = _RANDOM.integers(0, 1 << 63, (1, HASHES), dtype=np.uint64) | np.uint64(1)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct shingles of one document, sorted. One with fewer words is a single shingle."""
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words


def minima(shingle_set: np.ndarray) -> np.ndarray:
    """The least value that each hash function gives to any member of the set."""
    high = (shingle_set >> np.uint64(32)).astype(np.uint32)[None, :]
    least = np.full(HASHES, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, high.shape[1], 256):
        values = _FACTORS * high[:, at : at + 256]
        values += _OFFSETS
        np.minimum(least, values.min(axis=1), out=least)
    return least


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            words = Words(batch.column("text"), lower=True)
            hashes = words.hashes()
            sets = [shingles(hashes[a:b], size) for a, b in zip(words.first[:-1], words.first[1:])]
            full = np.array([len(s) > 0 for s in sets], bool)
            least = np.array([minima(s) for s in sets if len(s)], np.uint32).reshape(-1, HASHES)
            parts = (mix(least.astype(np.uint64)) * _BAND_FACTORS).reshape(-1, BANDS, ROWS)
            bands = iter(mix(parts.sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
            low = iter(least.astype(np.uint8))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array([next(low).tobytes() if x else None for x in full], pa.binary()),
                pa.array([next(bands) if x else None for x in full], pa.list_(pa.int64())),
            ], names=["doc_id", "n_shingles", "set_id", "minima", "bands"])
    return run


def signatures(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """For each document: the size and identity of its shingle set, its minima and band keys (NULL if empty)."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _signatures(size), "doc_id long, n_shingles long, set_id binary, minima binary, bands array<long>")


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, HASHES) for c in ("minima_a", "minima_b"))
            batch = batch.filter(pa.array((a == b).mean(axis=1) >= LEAST_AGREEING))
        yield batch.select(["a", "b"])


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, most_bytes=1 << 20):
            words = Words(batch.column("text"), lower=True)
            hashes = words.hashes()
            sets = [shingles(hashes[a:b], size).view(np.int64) for a, b in zip(words.first[:-1], words.first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "shingles"])
    return run


def shared_buckets(members: DataFrame) -> DataFrame:
    """Of bucket members (bucket, doc_id), those that are not alone, with their bucket's number of ``members``."""
    counts = members.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    return members.join(by_size(stored(counts)), "bucket")


def pairs_with_centres(members: DataFrame) -> DataFrame:
    """Each member of a bucket with both its centres, as distinct pairs (a, b), a < b.

    ``members`` has bucket, doc_id and reach, the number of others that a document meets in buckets.
    """
    member = F.struct("reach", (-F.col("doc_id")).alias("order"), "doc_id")
    centres = (members.groupBy("bucket").agg(F.max(member).alias("most"), F.min(member).alias("least"))
               .select("bucket", F.explode(F.array("most", "least")).alias("centre")))
    return (members.join(centres, "bucket").where("doc_id != centre.doc_id")
            .select(F.least("doc_id", "centre.doc_id").alias("a"), F.greatest("doc_id", "centre.doc_id").alias("b")).distinct())


def agreeing(pairs: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    """Of pairs (a, b), those near in size whose minima agree often enough."""
    for side in ("a", "b"):
        known = distinct_sets.select(F.col("doc_id").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("minima").alias(f"minima_{side}"))
        pairs = pairs.join(known, side)
    near_in_size = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * SIMILAR_PERCENT
    return pairs.where(near_in_size).select("a", "b", "minima_a", "minima_b").mapInArrow(_agreeing, "a long, b long")


def unsettled(members: DataFrame, groups: DataFrame, compared: int = 0) -> DataFrame:
    """Of bucket members, those in buckets of more than ``compared`` documents and several groups; with component_id."""
    grouped = members.join(groups, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    several = (grouped.groupBy("bucket").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high"), F.count("*").alias("n"))
               .where((F.col("low") < F.col("high")) & (F.col("n") > compared)).select("bucket"))
    return grouped.join(several, "bucket", "left_semi")


def by_rare_shingles(sets: DataFrame) -> DataFrame:
    """The sets (doc_id, shingles) in buckets of their rarest shingles, as (bucket, doc_id, n, members, rank).

    Of n shingles, those are as many as can be missing in a set that overlaps enough, and one more.
    ``members`` sets have this shingle, and ``rank`` is its place among those of the set, the rarest first.
    """
    each = sets.select("doc_id", F.size("shingles").alias("n"), F.explode("shingles").alias("bucket"))
    counts = each.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    rarest = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.coalesce("members", F.lit(1)), "bucket"))
    return (each.join(by_size(stored(counts)), "bucket", "left").withColumn("rank", rarest)
            .where((F.col("rank") <= F.col("n") - F.ceil(F.col("n") * SIMILAR_PERCENT / 100) + 1) & F.col("members").isNotNull())
            .select("bucket", "doc_id", "n", "members", "rank"))


def pairs_between_groups(members: DataFrame) -> DataFrame:
    """All pairs (a, b), a < b, in buckets of ``by_rare_shingles`` that can overlap enough and lie in different groups.

    The first shingle that two sets share leaves only those after it to share. Large buckets
    are compared in parts, each with all members, so that many tasks work on them.
    """
    parts = F.ceil(F.col("members") / PART).cast("int")
    side = lambda name, part: members.select("bucket", part.alias("part"), *[F.col(c).alias(f"{c}_{name}") for c in ("doc_id", "component_id", "n", "rank")])
    shared = 1 + F.least(F.col("n_a") - F.col("rank_a"), F.col("n_b") - F.col("rank_b"))
    enough = (100 + SIMILAR_PERCENT) * shared >= SIMILAR_PERCENT * (F.col("n_a") + F.col("n_b"))
    return (side("a", F.explode(F.sequence(F.lit(0), parts - 1))).join(side("b", F.pmod(F.hash("doc_id"), parts)), ["bucket", "part"])
            .where((F.col("doc_id_a") < F.col("doc_id_b")) & (F.col("component_id_a") != F.col("component_id_b")) & enough)
            .select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct())


def sets_of(ids: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """The full shingle sets of the documents in ``ids``, stored: (doc_id, shingles)."""
    return stored(docs.select(F.col("doc_id").cast("long"), "text").join(by_size(ids), "doc_id", "left_semi")
                  .mapInArrow(_sets(size), "doc_id long, shingles array<long>").dropDuplicates(["doc_id"]))


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets, as (doc_id, shingles), overlap by the limit or more."""
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("shingles_a")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("shingles_b")), "b")
            .where(100 * common >= SIMILAR_PERCENT * (F.size("shingles_a") + F.size("shingles_b") - common))
            .select("a", "b"))


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """One star step over edges (a, b), a > b: each node's neighbours are tied to the least of them."""
    both = edges.union(edges.select("b", "a")) if large else edges
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    tied = both.join(least, "a")
    moved = tied.where("b > a" if large else "b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not large:
        moved = moved.union(least)
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """For each linked document, the least id that its links reach: (doc_id, component_id)."""
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("component_id"))
        before = state
        edges = stored(_stars(_stars(edges, large=True), large=False))


def groups_of_sets(distinct_sets: DataFrame, docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """For each linked document of ``distinct_sets``: its group, as (doc_id, component_id)."""
    members = stored(shared_buckets(distinct_sets.select("doc_id", F.explode("bands").alias("bucket"))))
    reach = members.groupBy("doc_id").agg(F.sum(F.col("members") - 1).alias("reach"))
    near = stored(agreeing(pairs_with_centres(members.join(reach, "doc_id")), distinct_sets))
    links = confirmed(near, sets_of(stored(near.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()), docs, size))
    groups = components(links)
    crowded = stored(unsettled(members, groups, compared=2).select("doc_id").distinct())
    if crowded.isEmpty():
        return groups
    sets = sets_of(crowded, docs, size)
    rest = stored(unsettled(by_rare_shingles(sets), groups))
    more = confirmed(stored(agreeing(pairs_between_groups(rest), distinct_sets)), sets)
    return components(more.union(groups.select("doc_id", "component_id")))


def near_copies(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """Group near-duplicate documents; a row per row of ``docs`` (columns doc_id and text).

    Returns doc_id, n_shingles, component_id and kept, which is true for the one
    document of each group that has its least id. A document without words is
    linked with nothing. A row without an id takes the group of an equal text,
    and without one it is kept with a NULL component. Repeated rows get equal results.
    """
    signed = stored(signatures(docs, size))
    sets = stored(signed.where("doc_id is not null and set_id is not null").groupBy("set_id")
                  .agg(F.min(F.struct("doc_id", "n_shingles", "minima", "bands")).alias("first")).select("set_id", "first.*"))
    groups = groups_of_sets(sets, docs, size)
    named = sets.select("set_id", "doc_id").join(groups, "doc_id", "left").select("set_id", F.coalesce("component_id", "doc_id").alias("component_id"))
    return (signed.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())))


def drop_near_copies(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """``docs`` with one document of each group of near copies, and one row of each document."""
    found = stored(near_copies(docs, size))
    left = without(docs, found.where("not kept").select("doc_id"))
    repeated = stored(found.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return left
    again = left.join(by_size(repeated), "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    return without(left, repeated).union(again)


def near_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``near_copies`` over the documents table."""
    return near_copies(read_table(spark, folder, "documents"))
