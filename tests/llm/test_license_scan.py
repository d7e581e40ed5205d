"""License scans against a search that looks at every place and every block."""

from __future__ import annotations

import random
import re

from pitboss.llm import license_scan

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCUMENTS = "doc_id long, text string, words string, known string, label string, n_words string"


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text: str | None, phrases: dict, notices: dict, contained: float) -> tuple:
    said = words(text)
    places = {(k, label) for label, phrase in phrases.items() for k in range(len(said)) if said[k : k + len(words(phrase))] == words(phrase)}
    stride = max(len(words(t)) for t in [*phrases.values(), *notices.values()])
    shares = {label: max([len(set(said[k : k + 2 * stride]) & set(words(notice))) / len(set(words(notice))) for k in range(0, len(said), stride)], default=0)
              for label, notice in notices.items()}
    found = {label: share for label, share in shares.items() if share >= contained}
    base, starts = {label for _, label in places}, [k for k, _ in places]
    return (len(said), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
            ",".join(sorted(base | set(found))), max([1.0] * bool(base) + list(found.values()), default=0.0))


def test_scans_equal_a_search_of_every_place(spark):
    draw = random.Random(2)
    phrases = {"x": "aa bb", "y": "bb cc bb", "z": "rare"}
    notices = {"long": "aa bb cc dd ee ff gg hh ii jj", "short": "dd ee", "same": "aa aa kk"}
    texts = [None, "", "...", "AA, bb", "aa-bb CC bb cc bb", "aabb", "éaa bb", "rare " * 50_000]
    texts += [" ".join(draw.choices(["aa", "bb", "cc", "dd", "ee", "ff", "gg", "hh", "ii", "jj", "kk", "other", "words", "Ünd", "7"], k=draw.randint(1, 120))) for _ in range(300)]
    docs = spark.createDataFrame([(k, t, "clash", "clash", "clash", "clash") for k, t in enumerate(texts)], DOCUMENTS)
    got = {r.doc_id: tuple(r)[1:] for r in license_scan.licenses(docs, phrases, notices, 0.8).collect()}
    assert got == {k: expected(t, phrases, notices, 0.8) for k, t in enumerate(texts)}


def test_known_notices_are_named(spark):
    filler = "plain words that say nothing about the rights of anybody, and more of the same. " * 9
    texts = [filler + line + filler for line in (
        "Licensed under the Apache License, Version 2.0.", "Licensed under CC BY-NC 4.0.", "All rights reserved.", "Released under the MIT License.",
        "This work is licensed under the GNU General Public License, version 3.", "")]
    rows = license_scan.licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == ["apache-2.0", "cc-by,cc-by-nc-4.0", "reserved", "mit", "gpl,gpl-3.0", ""]
    assert [r.score for r in rows] == [1.0, 1.0, 1.0, 1.0, 1.0, 0.0]


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "all rights reserved"), (None, "all rights reserved"), (None, None), (2, "cc by cc by"), (2, "cc by cc by"), (2, "nothing")], "doc_id long, text string")
    assert sorted((r.n_words, r.n_base) for r in license_scan.licenses(docs).collect()) == [(0, 0), (1, 0), (3, 1), (3, 1), (4, 2), (4, 2)]
    assert license_scan.licenses(docs.limit(0)).count() == 0
    assert {r.labels for r in license_scan.licenses(docs, {}, {}).collect()} == {""}
