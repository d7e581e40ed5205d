"""Quality rules learned as a decision list over document statistics.

Sequential covering learns the list from labelled documents: a rule grows as a
conjunction of thresholds that separates bad documents from good ones, is pruned
on other documents, and what it covers is set aside before the next rule grows.
The list becomes one Spark conditional expression, whose first matching rule
rejects; anyone can read it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboss.llm.tables import read_table, stored
from pitboss.llm.words import Words, text_batches, window_hashes

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
#: Labelled documents that the rules are learned from, at most.
LABELLED_ROWS = 20_000
#: Statistics that rules may test. Each is a share or a mean, so that texts of any length compare.
STATISTICS = {
    "mean_word": "word_chars / n_words",
    "symbol_share": "n_symbols / word_chars",
    "capital_share": "n_capitals / word_chars",
    "stop_share": "n_stops / n_words",
    "repeat_share": "n_repeat_words / n_words",
    "dup_line_share": "n_dup_lines / n_lines",
}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_stops", "n_lines")


def repeated_words(words: np.ndarray) -> int:
    """Words inside ``WINDOW``-word windows that the text holds twice or more."""
    windows = window_hashes(words, WINDOW)
    ordered = np.sort(windows)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(again):
        return 0
    at = np.flatnonzero(np.isin(windows, again))
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + WINDOW, -1)
    return int((np.cumsum(edges) > 0).sum())


def lines_with_words(text: str | None) -> tuple[int, int]:
    """How many lines have a word, and how many of them equal an earlier line."""
    lines = [line for line in (text or "").split("\n") if line.strip("\t\n\x0b\x0c\r ")]
    return len(lines), len(lines) - len(set(lines))


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        words = Words(batch.column("text"))
        hashes, data = words.hashes(), words.data
        count = lambda hit: np.diff(np.concatenate(([0], np.cumsum(hit)))[words.offsets])
        lines = np.array([lines_with_words(t) for t in batch.column("text").to_pylist()], np.int64).reshape(-1, 2)
        shown = (data & 0xC0) != 0x80  # the first byte of each character
        columns = {
            "n_words": words.counts,
            "word_chars": count(shown & ~np.isin(data, np.frombuffer(b"\t\n\x0b\x0c\r ", np.uint8))),
            "n_symbols": count(np.isin(data, np.frombuffer(SYMBOLS, np.uint8))),
            "n_dup_lines": lines[:, 1],
            "n_repeat_words": np.array([repeated_words(hashes[a:b]) for a, b in zip(words.first[:-1], words.first[1:])], np.int64),
            "n_capitals": count((data >= 65) & (data <= 90)),
            "n_stops": count(np.isin(data, np.frombuffer(b".!?", np.uint8))),
            "n_lines": lines[:, 0],
        }
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(columns[c].astype(np.int64)) for c in COUNTS]], names=["doc_id", *COUNTS])


def statistics(docs: DataFrame) -> DataFrame:
    """Counts and ``STATISTICS`` of each whole text; a row per row of ``docs``. NULL has no words, and its shares are 0."""
    counted = docs.select("doc_id", "text").mapInArrow(
        _statistics, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in COUNTS))
    share = lambda e: F.coalesce(F.try_divide(*map(F.col, e.split(" / "))), F.lit(0.0))
    return counted.withColumns({name: share(e) for name, e in STATISTICS.items()})


@dataclass(frozen=True)
class Test:
    statistic: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        values = table[self.statistic]
        return values > self.threshold if self.above else values <= self.threshold

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.6g}"


def _best_test(table: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray) -> tuple[float, Test | None]:
    """The test with the highest information gain for bad documents among ``rows``."""
    positives, total = bad[rows].sum(), rows.sum()
    base = np.log2(positives / total)
    best, chosen = 0.0, None
    for name, values in table.items():
        order = np.argsort(values[rows], kind="stable")
        ordered, hits = values[rows][order], np.cumsum(bad[rows][order])
        cut = np.flatnonzero(ordered[1:] > ordered[:-1])
        if not len(cut):
            continue
        for above in (False, True):
            p = positives - hits[cut] if above else hits[cut]
            n = total - (cut + 1) if above else cut + 1
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where(p > 0, p * (np.log2(p / n) - base), 0)
            k = int(gain.argmax())
            if gain[k] > best + 1e-9:
                best, chosen = gain[k], Test(name, above, float((ordered[cut[k]] + ordered[cut[k] + 1]) / 2))
    return best, chosen


def learn(table: dict[str, np.ndarray], bad: np.ndarray, most_rules: int = 12, most_tests: int = 4, least_precision: float = 0.9) -> list[list[Test]]:
    """Rules for bad documents, in order; each is a conjunction of tests.

    Two thirds of the documents grow rules and the rest prune them. Learning ends
    with the first rule that is wrong too often on the documents it was pruned on.
    """
    prunes = np.arange(len(bad)) % 3 == 2
    open_ = np.ones(len(bad), bool)
    covers = lambda rule: np.logical_and.reduce([t.holds(table) for t in rule]) if rule else np.ones(len(bad), bool)
    rules: list[list[Test]] = []
    while len(rules) < most_rules:
        rule: list[Test] = []
        while len(rule) < most_tests:
            rows = covers(rule) & open_ & ~prunes
            if not bad[rows].any() or bad[rows].all():
                break
            _, test = _best_test(table, bad, rows)
            if test is None:
                break
            rule.append(test)

        def worth(some: list[Test]) -> float:
            rows = covers(some) & open_ & prunes
            return (2 * bad[rows].sum() - rows.sum()) / max(1, rows.sum())

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule.pop()
        rows = covers(rule) & open_
        checked = rows & prunes
        if not rule or not checked.any() or bad[checked].mean() < least_precision or bad[rows].mean() < least_precision:
            break
        rules.append(rule)
        open_ &= ~rows
    return rules


def as_column(rules: list[list[Test]]) -> Column:
    """The number of the first rule that rejects a document, from 1; 0 if none does."""
    out = None
    for k, rule in enumerate(rules, 1):
        condition = rule[0].column()
        for test in rule[1:]:
            condition = condition & test.column()
        out = F.when(condition, k) if out is None else out.when(condition, k)
    return F.lit(0) if out is None else out.otherwise(0)


def learned_rules(described: DataFrame, labels: DataFrame) -> list[list[Test]]:
    """Rules from up to ``LABELLED_ROWS`` labelled documents, drawn by the hash of their id."""
    known = labels.where("quality is not null").groupBy("doc_id").agg((F.min("quality") == 0).alias("bad"))
    rows = (described.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), *STATISTICS).limit(LABELLED_ROWS)
            .select("bad", *STATISTICS).toArrow())
    return learn({s: rows.column(s).to_numpy() for s in STATISTICS}, rows.column("bad").to_numpy()) if rows.num_rows else []


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict of each document; a row per row of ``docs`` (columns doc_id and text).

    ``base_failed`` marks texts of under 10 words or with over 20% of their words in
    repeated windows. ``rule`` is the learned rule that rejects the document, or 0,
    and ``kept`` means that neither did. Without labels there are no learned rules.
    """
    described = stored(statistics(docs))
    rule = as_column(learned_rules(described, labels))
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (described.withColumns({"base_failed": base_failed, "rule": rule.cast("int")})
            .select("doc_id", *COUNTS[:5], "base_failed", (~F.col("base_failed") & (F.col("rule") == 0)).alias("kept"), "rule", *STATISTICS))


def quality_rules_on_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``judged`` over the documents table, with rules learned from the labels table."""
    return judged(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
