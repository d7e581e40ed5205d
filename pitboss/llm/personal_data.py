"""Find personal data: e-mail and IP addresses, payment cards and phone numbers.

Strict formats are always found. Looser generators propose further spans, which
may overlap: runs of digits with any separators, the numbers that such a run may
consist of, and words around an "@" or an "(at)". A proposal is added if it passes
the check of a kind (check digit, parts up to 255, number of digits, a whole address)
and looks enough like that kind. Of overlapping ones the surest is added.

For each kind, boosted trees learn what such data looks like and stands next to:
groups of digits, signs between them and words before them. They learn from the
strict finds, also rewritten in looser formats, and from spans that are surely
something else: finds of another kind and proposals that fail the check. All other
proposals are unknown and teach nothing. What the checks measure is hidden from the
trees, as it would tell these examples apart by itself.

Every span of all documents counts. A hash parts them in two halves, and each has
trees of its own. The trees of the other half rate a span to set each kind's
threshold: the lowest at which ``PRECISION`` of all spans above it are of the kind.
A proposal is rated by the mean of both. Spark counts spans with equal features and
adds up what the trees grow by, so only sums of a fixed size reach its driver.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pitboss.llm.boosted_trees import BINS, Trees, boost, loss_sums
from pitboss.llm.tables import read_table, stored
from pitboss.llm.words import text_batches

KINDS = ("email", "ip", "card", "phone")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: It begins where its digits begin: from within them, it could match no more.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: What the generators propose: seven digits or more with signs between them, and loosely written addresses.
DIGITS = re.compile(r"[0-9]+")
NUMBER = re.compile(r"[0-9](?:[\x20()./-]{0,3}[0-9]){6,}")
ADDRESS = re.compile(r"(?<![\w.+-])[\w.+-]++\x20?(?:@|[(\[]at[)\]])\x20?[\w-]+(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[\w-]+)*", re.I)
#: Words before a span that tell its kind.
CONTEXT = [re.compile(w, re.I) for w in (r"mail|contact", r"\bip\b|host|server|address", r"card|visa|pay|iban", r"tel|phone|call|fax|mobil")]

_AT, _DOT = re.compile(r"\x20?(?:@|[(\[]at[)\]])\x20?", re.I), re.compile(r"\x20?(?:\.|[(\[]dot[)\]])\x20?", re.I)
#: Dates, with or without a time, are no phone numbers.
_DATE = re.compile(r"(?:(?:19|20)[0-9]{2}([./-])[01]?[0-9]\1[0-3]?[0-9]|[0-3]?[0-9]([./-])[0-3]?[0-9]\2(?:19|20)[0-9]{2})(?![0-9])")

PRECISION = 0.95
#: Thresholds are multiples of 1 / STEPS.
STEPS = 10_000
HALVES = 2
#: Distinct examples that a task reads when the trees grow, which takes many short jobs.
ROWS_OF_A_TASK = 20_000

_EMAIL_RUN = re.compile(r"[A-Za-z0-9._%+@-]*")
_EMAIL_SIGNS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+@-")


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def emails(text: str, begin: int, end: int) -> Iterator[re.Match]:
    """The addresses in a run of their signs. Where none begins, none can before the next "@" has passed."""
    while begin < end:
        found = EMAIL.match(text, begin, end)
        if found:
            yield found
        at = found.end() - 1 if found else text.find("@", begin, end)
        if at < 0:
            return
        begin = at + 1


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every span in a strict format, sorted."""
    out = []
    at = text.find("@")
    while at >= 0:  # an address never leaves the run of its signs around an "@"
        begin = at
        while begin and text[begin - 1] in _EMAIL_SIGNS:
            begin -= 1
        end = _EMAIL_RUN.match(text, at).end()
        out += [(m.start(), 0, m.end()) for m in emails(text, begin, end)]
        at = text.find("@", end)
    for m in IP.finditer(text):
        if all(len(part) < 20 and int(part) <= 255 for part in m[0].split(".")):
            out.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            out.append((m.start(), 2, m.end()))
    if "+" in text:
        out += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(out)


def neighbours(text: str, begin: int, end: int) -> Iterator[tuple[int, int]]:
    """(start, end) of the numbers that stand side by side in a run of digits and signs.

    What parts two numbers doesn't occur within them. So the run is cut at each of
    its separators in turn, at all places where that one stands.
    """
    groups = [m.span() for m in DIGITS.finditer(text, begin, end)]
    upto = [0, *accumulate(b - a for a, b in groups)]
    cuts: dict[str, list[int]] = {}
    for k in range(1, len(groups)):
        cuts.setdefault(text[groups[k - 1][1] : groups[k][0]], []).append(k)
    for at in cuts.values():
        for first, after in zip([0, *at], [*at, len(groups)]):
            if 7 <= upto[after] - upto[first] <= 19:
                yield groups[first][0], groups[after - 1][1]


def proposed_spans(text: str, strict: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """(start, end) of the generators' spans that overlap no strict one."""
    runs = [m.span() for m in NUMBER.finditer(text)]
    found = sorted({*runs, *(part for run in runs for part in neighbours(text, *run))})
    if "@" in text or "(at)" in text or "[at]" in text:
        found += [m.span() for m in ADDRESS.finditer(text)]
    starts, ends = [], []  # of what strict spans cover, in pieces that don't overlap
    for start, _, end in strict:
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    before = [bisect_left(starts, b) for _, b in found]
    return [(a, b) for (a, b), k in zip(found, before) if not k or ends[k - 1] <= a]


def surest(spans: list[tuple[float, int, int, int]]) -> list[tuple[int, int, int]]:
    """Of spans (how sure, start, kind, end), those that overlap no surer one; of equally sure ones the first, longest stays."""
    chosen: list[tuple[int, int, int]] = []
    for _, a, kind, b in sorted(spans, key=lambda s: (-s[0], s[1], -s[3])):
        k = bisect_left(chosen, (b,))
        if not k or chosen[k - 1][2] <= a:
            insort(chosen, (a, kind, b))
    return chosen


def passes(kind: int, span: str) -> bool:
    """Whether a loosely written span can be of this kind at all."""
    if kind == 0:
        return EMAIL.fullmatch(_DOT.sub(".", _AT.sub("@", span))) is not None
    if any(c.isalpha() or c == "@" for c in span):
        return False
    groups = re.findall(r"[0-9]+", span)
    digits = "".join(groups)
    if kind == 1:
        return len(groups) == 4 and all(len(g) <= 3 and int(g) <= 255 for g in groups)
    if kind == 2:
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    return 10 <= len(digits) <= 15 and not _DATE.match(span)


def rewritten(kind: int, span: str) -> list[str]:
    """A strict find in looser formats."""
    if kind == 0:
        name, _, host = span.partition("@")
        return [f"{name} (at) {host}", f"{name}[at]{host.replace('.', '[dot]')}", f"{name} @ {host}"]
    groups = re.findall(r"[0-9]+", span)
    if kind == 1:
        return [" . ".join(groups), ". ".join(groups)]
    if kind == 2:
        digits = "".join(groups)
        return [sign.join(digits[k : k + 4] for k in range(0, len(digits), 4)) for sign in (".", "/", " - ")]
    if len(groups) > 1 and sum(map(len, groups[1:])) >= 10:
        groups = groups[1:]  # without the country
    return [sign.join(groups) for sign in ("-", ".", " ")] + ([f"{groups[0]}) {'-'.join(groups[1:])}"] if len(groups) > 1 else [])


def features(text: str, start: int, end: int) -> list[int]:
    """Format and context of a span, without a leading plus and what ``passes`` measures."""
    span = text[start:end].lstrip("+")
    groups = [min(len(g), 5) for g in re.findall(r"[0-9]+", span)] or [0]
    before = text[max(0, start - 24) : start]
    return [len(groups), max(groups), min(groups), groups[0], groups[-1],
            *[span.count(c) for c in ".- (@/"], sum(c.isalpha() for c in span), int(span.rpartition(".")[2].isalpha()),
            int(before[-1:].isalnum()), int(text[end : end + 1].isalnum()), *[int(bool(c.search(before))) for c in CONTEXT]]


def examples(text: str) -> Iterator[tuple[str, int, int, list[int]]]:
    """Spans to learn from: a key to part them by, the kind or -1, the kinds that it may or may not be (as bits), and features."""
    strict = strict_spans(text)
    for a, kind, b in strict:
        before, after = text[max(0, a - 24) : a], text[b : b + 1]
        for n, span in enumerate([text[a:b], *rewritten(kind, text[a:b])]):
            yield f"{a}:{n}:{span}", kind, 0, features(before + span + after, len(before), len(before) + len(span))
    for a, b in proposed_spans(text, strict):
        yield f"{a}:{text[a:b]}", -1, sum(passes(k, text[a:b]) << k for k in range(len(KINDS))), features(text, a, b)


def half_of(key: str) -> int:
    return hashlib.blake2b(key.encode(errors="replace"), digest_size=1).digest()[0] % HALVES


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Half, kind, kinds that it may or may not be, and features (a byte each) of every span to learn from, with their number."""
    for batch in text_batches(batches):
        found = Counter((half_of(key), kind, unknown, bytes(min(f, BINS - 1) for f in seen))
                        for text in batch.column("text").to_pylist() for key, kind, unknown, seen in examples(text or ""))
        columns = [*zip(*found)] or [()] * 4
        types = {"half": pa.int32(), "kind": pa.int32(), "unknown": pa.int32(), "features": pa.binary()}
        yield pa.RecordBatch.from_arrays([*[pa.array(c, t) for c, t in zip(columns, types.values())], pa.array(found.values(), pa.int64())], names=[*types, "n"])


def drawn(rows: DataFrame, n: int) -> list[Row]:
    """The ``n`` rows with the least ``place``, a random hexadecimal number.

    Each binary zero in front leaves half of the rows. So counts by zeros tell how
    few rows need to be sorted, and tasks send about twice ``n`` in all at most.
    """
    zeros = 32 - F.length(F.conv(F.substring("place", 1, 8), 16, 2))
    least, more = 0, 0
    for r in sorted(rows.groupBy(zeros.alias("zeros")).count().collect(), reverse=True):
        more += r["count"]
        if more >= n:
            least = r["zeros"]
            break
    return rows.where(zeros >= least).orderBy("place", "kind", "features").limit(n).collect()


def _learnt(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Half, kind, features, labels and counts of the spans that teach a kind."""
    for batch in batches:
        half, kind, unknown, n = (batch.column(c).to_numpy() for c in ("half", "kind", "unknown", "n"))
        table = np.frombuffer(b"".join(batch.column("features").to_pylist()), np.uint8).reshape(len(n), -1).astype(np.int64)
        for h in range(HALVES):
            for k in range(len(KINDS)):
                known = (half == h) & ((unknown >> k) & 1 == 0)
                if known.any():
                    yield h, k, table[known], (kind[known] == k).astype(float), n[known]


def _totals(spans: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int) -> np.ndarray:
    """The sum of what ``run`` makes of each part of ``spans``: ``size`` pairs of whole numbers."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = run(batches).reshape(size, 2)
        cells = np.flatnonzero(sums.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(cells), *[pa.array(c) for c in sums[cells].T]], names=["cell", "one", "two"])

    found = spans.mapInArrow(pairs, "cell long, one long, two long").groupBy("cell").agg(F.sum("one").alias("one"), F.sum("two").alias("two")).toArrow()
    out = np.zeros((size, 2), np.int64)
    out[found["cell"].to_numpy()] = np.stack([found["one"].to_numpy(), found["two"].to_numpy()], axis=1)
    return out


def fitted(docs: DataFrame) -> list[tuple[list[Trees], float]]:
    """The trees of both halves and the threshold of each kind. Without strict finds of a kind its threshold is never reached."""
    spans = stored(docs.select("text").mapInArrow(_examples, "half int, kind int, unknown int, features binary, n long")
                   .groupBy("half", "kind", "unknown", "features").agg(F.sum("n").alias("n")))
    spans = spans.coalesce(1 + spans.count() // ROWS_OF_A_TASK)
    kinds, width = len(KINDS), len(features("", 0, 0))

    def sums(grown: Sequence[Trees], level: int) -> np.ndarray:
        shape = (HALVES * kinds, 2**level, width, BINS, 2)

        def run(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            out = np.zeros(shape, np.int64)
            for half, kind, *rows in _learnt(batches):
                out[half * kinds + kind] += loss_sums(grown[half * kinds + kind], level, *rows)
            return out

        return _totals(spans, run, int(np.prod(shape[:-1]))).reshape(shape)

    trees = boost(sums, HALVES * kinds)

    def rated(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        """Spans of each kind by their chance, and how many are right."""
        out = np.zeros((kinds, STEPS + 1, 2), np.int64)
        for half, kind, table, label, n in _learnt(batches):
            step = (trees[(1 - half) * kinds + kind].chance(table) * STEPS).astype(np.int64)
            np.add.at(out[kind], step, np.stack([n, n * label.astype(np.int64)], axis=1))
        return out

    out = []
    for kind, by_step in enumerate(_totals(spans, rated, kinds * (STEPS + 1)).reshape(kinds, STEPS + 1, 2)):
        above, right = np.cumsum(by_step[::-1], axis=0)[::-1].T
        precise = np.flatnonzero((by_step[:, 0] > 0) & (right >= PRECISION * above))
        out.append((trees[kind::kinds], max(0.5, float(precise[0]) / STEPS) if len(precise) and right[0] else 2.0))
    return out


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text; a row per row of ``docs`` (columns doc_id and text).

    Returns doc_id, the number of strict finds of each kind, the SHA-256 of their
    list, the list of all spans (kind:start:end, comma-joined, by start and then
    kind; code points, end exclusive) and n_added. A NULL text counts as empty.
    """
    models = fitted(docs)
    listed = lambda spans: ",".join(f"{KINDS[kind]}:{a}:{b}" for a, kind, b in spans)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            strict = [strict_spans(t) for t in texts]
            proposed = [(row, a, b) for row, t in enumerate(texts) for a, b in proposed_spans(t, strict[row])]
            sure: list[list[tuple[float, int, int, int]]] = [[] for _ in texts]
            if proposed:
                table = np.array([features(texts[row], a, b) for row, a, b in proposed], np.int64)
                can_be = np.array([[passes(kind, texts[row][a:b]) for row, a, b in proposed] for kind in range(len(KINDS))])
                lead = np.where(can_be, np.stack([np.mean([t.chance(table) for t in trees], axis=0) - threshold for trees, threshold in models]), -1)
                for (row, a, b), kind, by in zip(proposed, lead.argmax(axis=0), lead.max(axis=0)):
                    if by >= 0:
                        sure[row].append((float(by), a, int(kind), b))
            added = [surest(spans) for spans in sure]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), *[pa.array([sum(s[1] == k for s in found) for found in strict], pa.int64()) for k in range(len(KINDS))],
                pa.array([hashlib.sha256(listed(s).encode()).hexdigest() for s in strict], pa.string()),
                pa.array([listed(sorted(s + more)) for s, more in zip(strict, added)], pa.string()),
                pa.array([len(more) for more in added], pa.int64()),
            ], names=["doc_id", *[f"n_{k}" for k in KINDS], "base_sha256", "spans", "n_added"])

    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {counts}, base_sha256 string, spans string, n_added long")


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``personal_data`` of the documents table."""
    return personal_data(read_table(spark, folder, "documents"))
