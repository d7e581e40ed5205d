"""A Merkle manifest of a table: one root digest for all rows, and a short proof for each.

Every row is a leaf, the SHA-256 digest of its columns. Rows of one tree (one
language, say) stand in a fixed order, and every two neighbours become the digest of
both, until one is left; a last node without a neighbour becomes the digest of itself.
The trees' roots, in the order of their names, are joined in the same way.

1. Range partitioning sorts the leaves; counts per partition give each its place.
2. 4,096 neighbouring leaves form a block, which one task joins to a single node.
   These nodes are the leaves of the next layer, so a trillion rows need four layers.
3. A block is stored in van Emde Boas layout: its tree is cut at half its height, and
   the upper part and each of the lower parts lie together, cut in the same way again.
   ``addresses`` finds a node by arithmetic alone.
4. From the top layer down, each node takes its siblings from its block, followed by
   those of the block itself.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitboss.llm.tables import by_size, read_table, stored

#: Levels of a full block, which holds 4,096 leaves.
HEIGHT = 13
DIGEST = "S64"


def size(height: int) -> int:
    """Nodes of a full binary tree of ``height`` levels."""
    return (1 << height) - 1


def addresses(height: int, depth: int, nodes: np.ndarray) -> np.ndarray:
    """Where the nodes numbered ``nodes`` at ``depth`` (the root's is 0) lie in a block of ``height`` levels."""
    at = np.zeros(len(nodes), np.int64)
    while height > 1:
        top = height // 2
        if depth < top:
            height = top
            continue
        height, depth = height - top, depth - top
        at += size(top) + (nodes >> depth) * size(height)
        nodes = nodes & ((1 << depth) - 1)
    return at


def fill(block: np.ndarray, at: int, height: int, leaves: list[bytes]) -> bytes:
    """Write the tree over ``leaves`` into ``block`` from ``at`` on, lower parts first, and return its root."""
    if height == 1:
        block[at] = leaves[0]
        return leaves[0]
    top = height // 2
    bottom = height - top
    width = 1 << (bottom - 1)
    roots = [fill(block, at + size(top) + k * size(bottom), bottom, leaves[k * width : (k + 1) * width])
             for k in range(-(-len(leaves) // width))]
    pairs = [hashlib.sha256(b"".join(roots[k : k + 2])).hexdigest().encode() for k in range(0, len(roots), 2)]
    return fill(block, at, top, pairs)


def _levels(total: int, most: int) -> int:
    """Levels of the blocks in a layer of ``total`` nodes."""
    return min(most, (total - 1).bit_length() + 1)


def _joining(most: int):
    """Joins the nodes of a block (at, total, digest) to one, and keeps all of its tree."""
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("at")
        total = rows["total"][0].as_py()
        height = _levels(total, most)
        nodes = np.zeros(size(height), DIGEST)
        root = fill(nodes, 0, height, rows["digest"].cast(pa.binary()).to_pylist())
        return pa.table({"tree": rows["tree"][:1], "block": rows["block"][:1], "total": [total], "leaves": [rows.num_rows],
                         "nodes": [nodes.tobytes()], "digest": [root.decode()]})
    return run


def _climbing(most: int):
    """Gives each node of a block the siblings on its way up through the block and above it."""
    def run(rows: pa.Table, blocks: pa.Table) -> pa.Table:
        block = {name: blocks[name][0].as_py() for name in ("block", "total", "leaves", "nodes", "siblings", "path")}
        height = _levels(block["total"], most)
        nodes = np.frombuffer(block["nodes"], DIGEST)
        place = rows["at"].to_numpy() - (block["block"] << (most - 1))
        siblings = np.zeros((len(place), height - 1 + len(block["siblings"])), DIGEST)
        siblings[:, height - 1 :] = block["siblings"]
        for up in range(height - 1):
            beside = (place >> up) ^ 1
            there = beside <= (block["leaves"] - 1) >> up
            siblings[there, up] = nodes[addresses(height, height - 1 - up, beside[there])]
        ends = np.arange(len(place) + 1, dtype=np.int32) * siblings.shape[1]
        texts = pa.array(siblings.ravel().tolist(), pa.binary()).cast(pa.string())
        return pa.table({"tree": rows["tree"], "at": rows["at"], "digest": rows["digest"], "record": rows["record"],
                         "siblings": pa.ListArray.from_arrays(pa.array(ends), texts),
                         "path": place + (block["path"] << (height - 1))})
    return run


def placed(leaves: DataFrame, *order: str) -> DataFrame:
    """``leaves`` (tree, digest, record and ``order``) with their place ``at`` in their tree and its ``total``."""
    keys = ["tree", *order, "digest", "copy"]  # equal rows may lie in several partitions
    rows = stored(leaves.withColumn("copy", F.monotonically_increasing_id())
                  .repartitionByRange(*keys).sortWithinPartitions(*keys)
                  .select("tree", "digest", "record", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")))
    tree = Window.partitionBy("tree")
    runs = (rows.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("row").alias("first"))
            .select("tree", "part", F.sum("n").over(tree).alias("total"),
                    (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift")))
    return (rows.join(by_size(stored(runs)), ["tree", "part"])
            .select("tree", "digest", "record", "total", (F.col("row") + F.col("shift")).alias("at")))


@dataclass(frozen=True)
class Forest:
    """Trees in layers of blocks, lowest first: for each layer its nodes, and the blocks that join them."""

    layers: list[tuple[DataFrame, DataFrame]]
    height: int

    @property
    def roots(self) -> DataFrame:
        """The root of each tree: (tree, digest)."""
        return self.layers[-1][1].select("tree", "digest")

    def proofs(self, above: DataFrame) -> DataFrame:
        """Each leaf's record and digest with its ``siblings`` and ``path``.

        ``above`` (tree, siblings, path) holds the way on from each tree's root.
        Siblings are digests from the leaf's level upwards, or an empty text for a
        node that has none. Bit k of the path is 1 where the k-th stands first.
        """
        above = above.withColumn("block", F.lit(0).cast("long"))
        for nodes, blocks in reversed(self.layers):
            known = blocks.join(by_size(stored(above.select("tree", "block", "siblings", "path"))), ["tree", "block"])
            kind = nodes.schema["record"].dataType.simpleString()
            above = (nodes.groupBy("tree", "block").cogroup(known.groupBy("tree", "block"))
                     .applyInArrow(_climbing(self.height), f"tree string, at long, digest string, record {kind}, siblings array<string>, path long")
                     .withColumn("block", F.col("at")))
        return above.select("tree", "digest", "record", "siblings", "path")


def forest(leaves: DataFrame, height: int = HEIGHT) -> Forest:
    """The trees over ``leaves`` (tree, at, total, digest, record), stored in layers of blocks of ``height`` levels."""
    layers, width = [], 1 << (height - 1)
    while True:
        nodes = leaves.withColumn("block", F.floor(F.col("at") / width))
        blocks = stored(nodes.select("tree", "block", "at", "total", "digest").groupBy("tree", "block")
                        .applyInArrow(_joining(height), "tree string, block long, total long, leaves long, nodes binary, digest string"))
        layers.append((nodes, blocks))
        if blocks.where(F.col("total") > width).isEmpty():
            return Forest(layers, height)
        leaves = blocks.select("tree", F.col("block").alias("at"), F.ceil(F.col("total") / width).alias("total"), "digest", F.lit(0).alias("record"))


def row_digest(*columns: str | Column) -> Column:
    """The digest of a row: of each value its length in bytes, a colon and its text, or ``-`` for NULL."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def root_from(leaf: str | Column, siblings: str = "siblings", path: str = "path") -> Column:
    """The root that follows from a leaf and its proof."""
    def up(state: Column, sibling: Column) -> Column:
        both = F.when(state["path"] % 2 == 1, F.concat(sibling, state["digest"])).otherwise(F.concat(state["digest"], sibling))
        return F.struct(F.sha2(both, 256).alias("digest"), F.shiftright(state["path"], 1).alias("path"))

    start = F.struct((F.col(leaf) if isinstance(leaf, str) else leaf).alias("digest"), F.col(path).alias("path"))
    return F.aggregate(siblings, start, up)["digest"]


def manifest(rows: DataFrame, tree: str, order: str, digest: Column, record: Column, height: int = HEIGHT) -> DataFrame:
    """The Merkle tree of ``rows`` and a proof for each: record, leaf, subroot, root, siblings and path.

    Rows with the same value of column ``tree`` form a tree, in ascending ``order`` (NULL
    first, ties by digest). ``digest`` is a row's leaf and ``record`` a struct that is
    handed through, so no other column of ``rows`` matters. Repeated rows are leaves of
    their own. Long texts count only towards their digest. An empty table gives no rows.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))  # NULL comes before every text
    trees = forest(placed(rows.select(name.alias("tree"), F.col(order).alias("place"), digest.alias("digest"), record.alias("record")), "place"), height)
    joined = forest(placed(trees.roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest", F.struct("tree").alias("record")), "name"), height)
    root = joined.roots.first()
    top = joined.proofs(joined.roots.select("tree", F.array().cast("array<string>").alias("siblings"), F.lit(0).cast("long").alias("path")))
    top = stored(top.select("record.tree", F.col("digest").alias("subroot"), "siblings", "path"))
    return (trees.proofs(top).join(by_size(top.select("tree", "subroot")), "tree")
            .select("record", F.col("digest").alias("leaf"), "subroot", F.lit(root and root["digest"]).cast("string").alias("root"), "siblings", "path"))


def manifest_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in a tree for each language, proven, and checked again with some rows tampered with.

    Where 7 divides the CRC-32 of its id, a document is checked as if ``n_chars`` were
    one more. ``verified`` tells whether the root still follows from what was checked.
    """
    tampered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    proven = manifest(read_table(spark, folder, "documents"), "lang", "doc_id", row_digest(*columns),
                      F.struct("doc_id", row_digest(*[tampered if c == "n_chars" else c for c in columns]).alias("checked")))
    return (proven.select("record.doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("siblings", ""), 256).alias("proof_sha256"),
                          root_from("record.checked").alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
