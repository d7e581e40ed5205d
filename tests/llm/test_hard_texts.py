"""Pages and texts that are valid but awkward. All personal data is made up for the test."""

from __future__ import annotations

import os
import random
import re
import time

from pyspark.sql import functions as F

from pitboss.llm import leaked_passages, main_text, mixing, personal_data, secret_scan, token_counts

STORY = ["A first part, long enough, to tell a story.", "A second part, which ends it, after all."]


def test_apostrophes_in_tags_hide_no_text():
    for attributes in ("title=Bob's", "title = 'a > b' class=x", 'data-x="1" alt=5" ', "it's", "a='b' c=\"d>\""):
        assert main_text.main_text(f"<body><div><p {attributes}>{STORY[0]}</p><p>{STORY[1]}</p></div>") == "\n\n".join(STORY)
    began = time.perf_counter()
    assert main_text.main_text("<body><p>Text.</p><a " + 'x="1" ' * 20_000).startswith("Text.")
    assert time.perf_counter() - began < 5


def test_letters_that_grow_in_lower_case_move_nothing():
    page = f"<body><div><p>{'İ' * 50}, {STORY[0]}</p><BUTTON>Buy</BUTTON><p>{STORY[1]}</p></div>"
    assert main_text.main_text(page) == f"{'İ' * 50}, {STORY[0]}\n\n{STORY[1]}"


def test_large_tables_without_end_tags_are_read_in_linear_time():
    rows = [f"Row {k} says something, at length." for k in range(20_000)]
    began = time.perf_counter()
    got = main_text.main_text("<body><table><tbody>" + "".join(f"<tr><td>{r}<td><p>{k}" for k, r in enumerate(rows)) + "</table>")
    assert got.split("\n\n") == [words for k, r in enumerate(rows) for words in (r, str(k))]
    assert time.perf_counter() - began < 20


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans by the plain patterns, each searched over the whole text."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = {
        0: re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text),
        1: (m for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))),
        2: (m for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 14 <= len(digits(m)) <= 19 and personal_data.passes_luhn(digits(m))),
        3: (m for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m)) <= 15)}
    return sorted((m.start(), kind, m.end()) for kind, matches in found.items() for m in matches)


def test_strict_spans_equal_plain_patterns_on_random_texts():
    draw = random.Random(7)
    for signs in ("ab1.@_-% ", "0123456789.. -", "+1234567890 ().-", "a@b.c+1_é"):
        for _ in range(3000):
            text = "".join(draw.choices(signs, k=draw.randint(1, 60)))
            assert personal_data.strict_spans(text) == plain_spans(text), text
            strict = personal_data.strict_spans(text)
            assert all(b <= start or end <= a for a, b in personal_data.proposed_spans(text, strict) for start, _, end in strict)


def test_neighbouring_numbers_are_proposed_apart():
    for one, two, between in (("212-555-1234", "212-555-9999", " "), ("(212) 555-1234", "(646) 555-9999", " "), ("212.555.1234", "646.555.9999", "/"), ("212 555 1234", "646 555 9999", " - ")):
        text = f"Call {one}{between}{two} today"
        found = {text[a:b] for a, b in personal_data.proposed_spans(text, [])}
        assert {one.lstrip("("), two.lstrip("(")} <= found, (text, found)


def test_the_surest_of_overlapping_spans_stays():
    draw = random.Random(3)
    for _ in range(500):
        spans = [(draw.randint(0, 3) / 4, a := draw.randint(0, 40), 3, a + draw.randint(1, 12)) for _ in range(draw.randint(0, 12))]
        want = []
        for s in sorted(spans, key=lambda s: (-s[0], s[1], -s[3])):
            if all(s[3] <= a or b <= s[1] for a, _, b in want):
                want.append(s[1:])
        assert personal_data.surest(spans) == sorted(want)


def test_drawn_rows_are_those_of_a_full_sort(spark):
    rows = spark.range(30_000).selectExpr("substring(sha2(cast(id AS string), 256), 1, 14) AS place", "0 AS kind", "array(cast(id AS int)) AS features")
    for n in (10, 1_000, 50_000):
        assert personal_data.drawn(rows, n) == rows.orderBy("place").limit(n).collect()


def test_long_runs_take_linear_time():
    began = time.perf_counter()
    for text in ("7" * 1_000_000, "a" * 1_000_000 + "@b", "1.2." * 200_000, "a@" * 300_000, "+1 (743) 555-3824, 555 123 4567; " * 20_000, "12 34-56/" * 100_000):
        strict = personal_data.strict_spans(text)
        personal_data.proposed_spans(text, strict)
    assert time.perf_counter() - began < 30


def test_mixture_takes_any_column_names_and_fills_every_shard(spark):
    names = ["shards", "_source", "_block", "row", "of", "part", "order", "pass", "block", "shard"]
    docs = spark.range(4000).selectExpr("id AS doc_id", "'some words of text' AS text", "concat('s', id % 3) AS source", *[f"id AS {n}" for n in names])
    mixed = mixing.mixture(docs, shards=16)
    assert mixed.columns == [c for c in docs.columns if c != "shard"] + ["shard"]
    assert mixed.where("block <> doc_id OR part <> doc_id").isEmpty()
    places = mixed.select("shard", F.spark_partition_id().alias("at")).groupBy("at").agg(F.count_distinct("shard").alias("n")).collect()
    assert len(places) == 16 and {r.n for r in places} == {1}


def test_leaks_equal_a_comparison_of_every_pair(spark):
    draw = random.Random(4)
    some = lambda n: [f"w{draw.randint(0, 3000)}" for _ in range(n)]
    opening = some(9)
    items = {k: opening + some(draw.randint(0, 40)) for k in range(30)} | {30: some(3), 31: some(1)}
    docs = [some(40) + opening + some(40) for _ in range(30)]
    for k in range(0, 30, 2):  # whole, in parts, and parts of too few words
        words = items[k]
        cut = len(words) // 2
        docs[k] += [words, words[cut:] + some(3) + words[:cut], words[: len(words) // 3]][k // 2 % 3]
    docs += [items[30], items[30] + some(1), items[31], []]

    def covered(doc, item):
        size = min(5, len(item))
        seeds = lambda words: [(k, " ".join(words[k : k + size])) for k in range(len(words) - size + 1)]
        if size < 5:
            return len(item) if doc == item else 0
        return sum(t[0] for t in leaked_passages.tiles(seeds(doc), seeds(item)))

    expected = {(d, i): covered(doc, item) for d, doc in enumerate(docs) for i, item in items.items() if covered(doc, item) >= 0.6 * len(item)}
    frame = lambda rows, key: spark.createDataFrame([(k, " ".join(words)) for k, words in rows], f"{key} long, text string")
    got = leaked_passages.leaks(frame(enumerate(docs), "doc_id"), frame(items.items(), "item_id")).collect()
    assert {(r.doc_id, r.item_id): r.covered_words for r in got} == expected and (30, 30) in expected


def test_phrases_common_in_documents_pair_nothing(spark):
    opening = "which of the following is true".split()
    items = [(k, " ".join(opening + [f"i{k}x{n}" for n in range(24)])) for k in range(5)]
    docs = [(k, " ".join(opening + [f"d{k}x{n}" for n in range(50)])) for k in range(200)] + [(200, items[3][1])]
    seeds = leaked_passages.seeds_of(spark.createDataFrame(items, "item_id long, text string"), "item_id")
    found = leaked_passages.seeds_of(spark.createDataFrame(docs, "doc_id long, text string"), "doc_id", leaked_passages.seed_map(seeds))
    pairs = found.select("doc_id", F.explode("seeds").alias("seed")).join(leaked_passages.pairing_seeds(seeds, found), "seed")
    assert {(r.doc_id, r.item_id) for r in pairs.collect()} == {(200, 3)}


def test_places_of_many_tokens_are_right_and_take_linear_time(spark):
    text = "".join(f"é{'x' * (n % 7)} /archive/page/number-{n:06d}\n" for n in range(20_000))
    docs = spark.createDataFrame([(1, text), (2, "no token"), (3, "-" * 20)], "doc_id long, text string")
    began = time.time()
    got = secret_scan.with_matches(docs, {"tokens": secret_scan.TOKEN}).orderBy("row.doc_id").select("tokens").collect()
    assert time.time() - began < 20
    assert [(m.start, m.end, m.match) for m in got[0].tokens] == [(*m.span(), m[0]) for m in re.finditer(secret_scan.TOKEN, text)]
    assert [len(r.tokens) for r in got] == [20_000, 0, 1]


def test_text_around_special_tokens_is_counted_by_pre_tokens():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY), encoding="utf-8") as f:
        vocabulary = f.read()
    draw, tokenizer = random.Random(9), Tokenizer.from_str(vocabulary)
    pieces = ["<|endoftext|>", "<|endoftext", "|>", " ", "  ", "\n", "word", " don't", "漢", "12"]
    texts = ["".join(draw.choices(pieces, k=12)) for _ in range(1000)] + ["<|endoftext|>"]
    assert token_counts.count_tokens(texts, vocabulary) == [len(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]
