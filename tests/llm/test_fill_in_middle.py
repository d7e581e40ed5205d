"""Rearranged texts against cuts made unit by unit with a plain pattern."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from pitboss.llm import fill_in_middle

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.DOTALL)
DOCUMENTS = "doc_id long, text string, n string, form string, output string, cut string"


def expected(doc_id: int, text: str | None) -> tuple:
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    draws = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    units = UNIT.findall(text)
    first, second = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = "".join(units[:first]), "".join(units[first:second]), "".join(units[second:])
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(units), "plain", None, None, text, text
    if draws[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}", text
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}", text


def test_texts_are_cut_as_by_plain_patterns(spark):
    draw = random.Random(3)
    signs = [*"abcXYZ  \n\r\t.,<>PSM0é漢😀́\x00", "word", "a longer run of words ", "<P", "S>"]
    texts = [None, "", "a", "é", "<P>", "x<M>", "abc" * 3000, "word " * 200_000, "漢" * 700] + ["".join(draw.choices(signs, k=draw.randint(1, 900))) for _ in range(500)]
    docs = spark.createDataFrame([(k, t, "clash", "clash", "clash", "clash") for k, t in enumerate(texts)], DOCUMENTS)
    found = fill_in_middle.fill_in_middle(docs).withColumn("back", fill_in_middle.restored())
    got = {r.doc_id: tuple(r)[1:] for r in found.collect()}
    assert got == {k: expected(k, t) for k, t in enumerate(texts)}
    assert {v[1] for v in got.values()} == {"plain", "psm", "spm"}


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "some words"), (None, "some words"), (2, "x y"), (2, "x y")], "doc_id long, text string")
    rows = [tuple(r) for r in fill_in_middle.fill_in_middle(docs).collect()]
    assert len(rows) == 4 and len(set(rows)) == 2
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_fenwick_trees_equal_running_sums():
    draw = np.random.default_rng(1)
    for n in (1, 2, 7, 8, 9, 100):
        counts = draw.integers(0, 4, n)
        tree, sums = fill_in_middle.Fenwick(counts), np.concatenate(([0], np.cumsum(counts)))
        assert list(tree.before(np.arange(n + 1))) == list(sums)
        assert list(tree.find(np.arange(sums[-1] + 1))) == [int(np.searchsorted(sums[1:], k, "right")) for k in range(sums[-1] + 1)]
