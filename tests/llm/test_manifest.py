"""Merkle manifests against trees built level by level in plain Python."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitboss.llm import manifest

DOCUMENTS = "doc_id long, source string, lang string, n_chars long, text string, tree string, record string, digest string"


def joined(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row: tuple) -> str:
    return joined(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each leaf the siblings on its way up (an empty text where there is none)."""
    level, places, proofs = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for leaf, at in enumerate(places):
            proofs[leaf].append(level[at ^ 1] if at ^ 1 < len(level) else "")
            places[leaf] = at // 2
        level = [joined(*level[k : k + 2]) for k in range(0, len(level), 2)]
    return level[0], proofs


def documents(n: int) -> list[tuple]:
    texts, langs = [None, "", "é 漢字 😀", "a:b-1"], [None, "en", "é", "", "en", "en", "fr"]
    rows = [(k * 37 % 1009 - 200, None if k % 11 == 0 else f"s{k % 3}", langs[k % 7], None if k % 5 == 0 else k, texts[k % 4]) for k in range(n)]
    return rows + [(5000, None, "lone", 7, "long " * 200_000)]


@pytest.mark.parametrize("n, height", [(300, 13), (300, 3), (90, 2), (0, 13)])
def test_manifest_equals_plain_trees(spark, n, height):
    rows = documents(n)
    docs = spark.createDataFrame([r + ("x", "y", "z") for r in rows], DOCUMENTS).repartition(5)
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    proven = manifest.manifest(docs, "lang", "doc_id", manifest.row_digest(*columns), F.struct("doc_id"), height)
    got = {r[0].doc_id: tuple(r)[1:] for r in proven.withColumn("folded", manifest.root_from("leaf")).drop("path").collect()}

    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    members = [sorted((r for r in rows if r[2] == lang), key=lambda r: r[0]) for lang in langs]
    trees = [plain_tree([plain_leaf(r) for r in m]) for m in members]
    root, above = plain_tree([subroot for subroot, _ in trees])
    expected = {row[0]: (plain_leaf(row), subroot, root, [s for s in own + up if s], root)
                for m, (subroot, proofs), up in zip(members, trees, above) for row, own in zip(m, proofs)}
    assert {k: v[:3] + ([s for s in v[3] if s], v[4]) for k, v in got.items()} == expected


def test_tampered_rows_are_noticed(spark, tmp_path):
    spark.createDataFrame([r + ("x", "y", "z") for r in documents(200)], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    checked = manifest.manifest_of_documents(spark, str(tmp_path)).join(spark.read.parquet(f"{tmp_path}/documents.parquet"), "doc_id")
    wrong = {r.doc_id for r in checked.where("not verified").collect()}
    assert wrong == {r.doc_id for r in checked.where("n_chars is not null and crc32(cast(cast(doc_id as string) as binary)) % 7 = 0").collect()}
    assert 10 < len(wrong) < 60 and checked.count() == 201


def test_repeated_rows_and_missing_values_have_proofs(spark):
    rows = spark.createDataFrame([(None, None), (None, None), (1, "a"), (1, "a"), (1, "b")], "id long, tree string")
    for table in (rows, rows.limit(0)):
        proven = manifest.manifest(table, "tree", "id", manifest.row_digest("id", "tree"), F.struct("id", "tree"), 2)
        assert proven.count() == table.count()
        assert proven.where(manifest.root_from("leaf") != F.col("root")).isEmpty()


@pytest.mark.parametrize("height", [1, 2, 3, 6, 13])
def test_addresses_lay_out_every_node_once(height):
    places = [manifest.addresses(height, depth, np.arange(1 << depth)) for depth in range(height)]
    assert sorted(np.concatenate(places)) == list(range(manifest.size(height)))
    if height == 6:  # the upper three levels come first, then each lower part in one piece
        assert max(np.concatenate(places[:3])) == 6 and list(places[3][:2]) == [7, 14]
