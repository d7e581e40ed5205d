"""Find secrets in texts with Spark SQL functions only.

Three fixed formats are always found: assignments to names like ``password``,
access keys and long hex strings. A battery of randomness tests adds other
tokens that are too evenly random to be words or names:

1. The encoding is inferred: the smallest of the ``ENCODINGS`` that has all
   characters of the token.
2. Under it, a chi-squared test compares the characters with an even alphabet, a
   runs test counts switches between its halves, and a serial-correlation test
   compares neighbours. Their sum is small for random characters and grows with
   the length of anything written by people.
3. The sum gives the chance that ordinary text of that length looks as random.
4. In names, paths and words, vowels and consonants take turns, and small letters,
   capitals and digits rarely do. If the first tests find nothing against
   randomness, the likelihood of these pairs gives a chance too: text is at most
   exp(-x) likely to be exp(x) times likelier as random characters than as text.
   The smaller chance counts.

Short tokens never get a small chance. The Benjamini-Hochberg rule over the tokens
of the whole table, for each encoding and range of lengths on its own, then bounds
the share of false findings.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboss.llm.tables import read_table

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"

_DIGITS, _UPPER, _LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Pattern that the whole token must match, its alphabet in order, and the equal parts into which tests divide it.
ENCODINGS = [
    (r"^[0-9]+$", _DIGITS, 5),
    (r"^[0-9a-f]+$", _DIGITS + "abcdef", 8),
    (r"^[0-9A-F]+$", _DIGITS + "ABCDEF", 8),
    (r"^(?=.*[2-7])[A-Z2-7]+$", _UPPER + "234567", 8),
    (r"^(?=.*[0-9])[0-9a-z]+$", _DIGITS + _LOWER, 6),
    (r"^(?=.*[0-9])[0-9A-Z]+$", _DIGITS + _UPPER, 6),
    (r"", _UPPER + _LOWER + _DIGITS + "+/", 8),
]
#: What each character of ordinary text adds to the sum of the tests.
TEXT_DEPARTURE = 0.8
#: Signs of the largest alphabet and their classes: capitals, small letters, digits and the rest.
_SIGNS = ENCODINGS[-1][1]
_CLASSES = [0] * 26 + [1] * 26 + [2] * 10 + [3] * 2
#: How often a capital, a small letter, a digit or another sign follows each of these in names and paths
#: (34,625 tokens of 20 characters or more in the sources of Python's standard library).
KIND_AFTER = {
    "capital": (0.61, 0.31, 0.003, 0.08),
    "small": (0.03, 0.86, 0.004, 0.11),
    "digit": (0.03, 0.12, 0.73, 0.12),
    "other": (0.12, 0.84, 0.02, 0.02),
}
#: How often the letter that follows a vowel, a consonant or no letter is a vowel, in the same tokens.
VOWEL_AFTER = {"vowel": 0.11, "consonant": 0.58, "no letter": 0.20}
#: Share of any sign in ordinary tokens beyond what was measured.
UNMEASURED = 0.05
#: Standard deviations from what random characters give up to which the first tests find nothing against them.
PASSED = 5
#: Lengths at which a new group of tokens begins.
LENGTHS = (32, 48, 80)
#: Share of the added findings that may be ordinary text.
FALSE_DISCOVERIES = 0.05
REPLACEMENT = "[SECRET]"
KINDS = ("assign", "access", "hex", "random")


#: Matches whose places are summed up together. Adding to a list copies it, so a long list grows by such blocks.
BLOCK = 64
_MATCHES = "array<struct<start:int,end:int,match:string>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _located(gaps: Column, found: Column) -> Column:
    """Matches with their places (code points, end exclusive), from the texts between them and their own."""
    nothing = lambda kind: F.struct(F.lit(0).alias("end"), F.expr(f"cast(array() as {kind})").alias("all"))
    moved = lambda m, by: F.struct((m["start"] + by).alias("start"), (m["end"] + by).alias("end"), m["match"].alias("match"))

    def add(done: Column, step: Column) -> Column:
        begin = done["end"] + F.length(step["gap"])
        end = begin + F.length(step["match"])
        return F.struct(end.alias("end"), F.concat(done["all"], F.array(F.struct(begin.alias("start"), end.alias("end"), step["match"].alias("match")))).alias("all"))

    def add_block(done: Column, block: Column) -> Column:
        return F.struct((done["end"] + block["end"]).alias("end"), F.concat(done["all"], F.array(F.transform(block["all"], lambda m: moved(m, done["end"])))).alias("all"))

    steps = F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("match"))
    blocks = _once(steps, lambda s: F.transform(F.sequence(F.lit(0), F.floor((F.size(s) - 1) / BLOCK).cast("int")),
                                                lambda k: F.aggregate(F.slice(s, k * BLOCK + 1, F.lit(BLOCK)), nothing(_MATCHES), add)))
    return F.flatten(F.aggregate(blocks, nothing(f"array<{_MATCHES}>"), add_block)["all"])


def with_matches(docs: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Each row as the struct ``row``, its ``text`` (NULL: empty), and a column of matches for each pattern.

    Matches are leftmost first and don't overlap.
    """
    rows = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("*", *[F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(f"{name}_found") for name, p in patterns.items()])
    gaps = lambda name, p: F.when(F.size(f"{name}_found") > 0, F.split("text", p, -1))
    rows = rows.select("*", *[gaps(name, p).alias(f"{name}_gaps") for name, p in patterns.items()])
    none = F.expr(f"cast(array() as {_MATCHES})")
    located = [F.when(F.size(f"{n}_found") > 0, _located(F.col(f"{n}_gaps"), F.col(f"{n}_found"))).otherwise(none).alias(n) for n in patterns]
    return rows.select("*", *located).drop(*[f"{n}_{x}" for n in patterns for x in ("found", "gaps")])


def _tests(values: Column, size: int, parts: int) -> Column:
    """Chi-squared statistic plus squared runs and serial-correlation deviates, less what random characters give."""
    n = F.size(values).cast("double")
    part = lambda k: F.size(F.filter(values, lambda v: F.floor(v * parts / size) == k))
    uneven = sum(F.pow(part(k) - n / parts, F.lit(2)) for k in range(parts)) * parts / n
    neighbours = lambda f: F.zip_with(F.slice(values, 1, F.size(values) - 1), F.slice(values, 2, F.size(values) - 1), f)
    high = lambda v: v >= size / 2
    above = F.size(F.filter(values, high)).cast("double")
    expected = 2 * above * (n - above) / n + 1
    switches = F.size(F.filter(neighbours(lambda a, b: high(a) != high(b)), lambda x: x)) + 1
    runs = F.when(expected > 2, F.pow(switches - expected, F.lit(2)) * (n - 1) / ((expected - 1) * (expected - 2))).otherwise(n)
    mean, variance = (size - 1) / 2, (size * size - 1) / 12
    products = F.aggregate(neighbours(lambda a, b: (a - mean) * (b - mean)), F.lit(0.0), lambda x, y: x + y)
    return uneven + runs + F.pow(products / variance, F.lit(2)) / (n - 1) - (parts + 1)


def _places(token: Column, alphabet: str) -> Column:
    return F.transform(F.split(token, ""), lambda c: F.instr(F.lit(alphabet), c) - 1)


def _pair_costs() -> Column:
    """Minus the log chance, in hundredths, of each of ``_SIGNS`` after each other in ordinary tokens."""
    vowels = [sign in "AEIOUaeiou" for sign in _SIGNS]
    costs = []
    for before, after in itertools.product(range(64), repeat=2):
        kind = _CLASSES[after]
        share = VOWEL_AFTER["no letter" if _CLASSES[before] > 1 else "vowel" if vowels[before] else "consonant"]
        in_kind = (0.1, 0.5)[kind - 2] if kind > 1 else share / 5 if vowels[after] else (1 - share) / 21
        chance = [*KIND_AFTER.values()][_CLASSES[before]][kind] * in_kind
        costs.append(round(-100 * math.log((1 - UNMEASURED) * chance + UNMEASURED / 64)))
    return F.split(F.lit(",".join(map(str, costs))), ",").cast("array<int>")


def judged(token: Column) -> Column:
    """The chance that ordinary text of this length looks as random as ``token``, and the token's group, as a struct."""
    plain = F.translate(F.regexp_replace(token, "=+$", ""), "-_=", "+/+")
    chosen = None
    for k, (pattern, alphabet, parts) in reversed([*enumerate(ENCODINGS)]):
        tests = F.when(F.length(plain) >= 8, _tests(_places(plain, alphabet), len(alphabet), parts))
        # numbers are random digits in ordinary text too, so their pairs tell nothing
        size = F.lit(0.0 if alphabet == _DIGITS else math.log(len(alphabet)))
        one = F.struct(tests.alias("tests"), F.lit(parts + 1).alias("freedom"), size.alias("size"), F.lit(k).alias("encoding"))
        chosen = one if chosen is None else F.when(plain.rlike(pattern), one).otherwise(chosen)
    n = F.length(plain)
    costs, places = _pair_costs(), _places(plain, _SIGNS)
    pairs = F.zip_with(F.slice(places, 1, F.size(places) - 1), F.slice(places, 2, F.size(places) - 1), lambda a, b: F.get(costs, a * 64 + b))
    likelier = lambda c: F.aggregate(pairs, F.lit(0), lambda x, y: x + y) / 100 - (n - 1) * c["size"]

    def by_tests(c: Column) -> Column:
        departure = n * TEXT_DEPARTURE
        return F.greatest(F.least((c["tests"] - departure) / F.sqrt(2 * c["freedom"] + 4 * departure), F.lit(8.0)), F.lit(-8.0))

    passed = lambda c: (c["size"] > 0) & (c["tests"] <= PASSED * F.sqrt(2 * c["freedom"]))
    group = lambda c: c["encoding"] * (len(LENGTHS) + 1) + sum((n >= least).cast("int") for least in LENGTHS)
    # each lambda evaluates its argument once
    steps = F.transform(F.array(chosen), lambda c: F.struct(by_tests(c).alias("z"), F.when(passed(c), F.exp(-F.least(likelier(c), F.lit(60.0)))).alias("pairs"), group(c).alias("group")))
    normal = lambda z: 1 / (1 + F.exp(-(1.5976 * z + 0.07056 * z * z * z)))
    return F.get(F.transform(steps, lambda s: F.struct(F.coalesce(F.least(normal(s["z"]), s["pairs"]), F.lit(1.0)).alias("chance"), s["group"].alias("group"))), F.lit(0))


def text_chance(token: Column) -> Column:
    """The chance that ordinary text of this length passes the battery as well as ``token`` does."""
    return judged(token)["chance"]


def token_chances(docs: DataFrame) -> DataFrame:
    """The chance of each long token of the texts to be ordinary text, and its group: a row for each token."""
    return (with_matches(docs.select("text"), {"tokens": TOKEN}).where(F.size("tokens") > 0)
            .select(F.explode("tokens").alias("m")).select(judged(F.col("m.match")).alias("j")).select("j.chance", "j.group"))


def largest_discoveries(chances: DataFrame, share: float = FALSE_DISCOVERIES) -> list[float]:
    """For each group, the largest chance that the Benjamini-Hochberg rule still accepts; 0 if it accepts none.

    Chances are counted in a few hundred fixed steps, so only those counts reach the driver.
    """
    step = F.greatest(F.floor(F.log("chance") * 8), F.lit(-500))
    bins: list[list[tuple[int, int]]] = [[] for _ in range(len(ENCODINGS) * (len(LENGTHS) + 1))]
    for r in chances.groupBy("group", step.alias("step")).agg(F.count("*").alias("n")).collect():
        bins[r["group"]].append((r["step"], r["n"]))
    out = []
    for counted in bins:
        total, below, largest = sum(n for _, n in counted), 0, 0.0
        for k, n in sorted(counted):
            below += n
            upper = math.exp((k + 1) / 8)
            if upper * total <= share * below:
                largest = upper
        out.append(largest)
    return out


def with_secrets(docs: DataFrame, largest_chances: list[float]) -> DataFrame:
    """Each row as the struct ``row``, its ``text``, and its spans ``base`` and ``secrets`` (those and the random tokens).

    A span is (start, kind, end): places are code points, the end is exclusive, and
    ``kind`` numbers ``KINDS``. Spans are sorted by start, then kind.
    """
    rows = with_matches(docs, {"assign": ASSIGNMENT, "access": ACCESS_KEY, "hex": HEX, "tokens": TOKEN})
    span = lambda kind: lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end"))
    base = F.array_sort(F.concat(
        F.transform(F.filter("assign", lambda m: F.length(F.regexp_extract(m["match"], ASSIGNMENT, 1)) >= 6), span(0)),
        F.transform(F.filter("access", lambda m: F.length(m["match"]) >= 20), span(1)),
        F.transform("hex", span(2))))
    limits = F.array(*map(F.lit, largest_chances))
    random = F.transform(F.filter("tokens", lambda m: F.exists(F.array(judged(m["match"])), lambda j: j["chance"] <= F.get(limits, j["group"]))), span(3))
    return rows.select("row", "text", base.alias("base"), random.alias("random")).select(
        "row", "text", "base", F.array_sort(F.concat("base", "random")).alias("secrets"))


def _listed(spans: str) -> Column:
    kind = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kind, s["kind"] + 1), s["start"], s["end"])), ",")


def secrets(docs: DataFrame) -> DataFrame:
    """The secrets of each document; a row per row of ``docs`` (columns doc_id and text).

    Returns doc_id, the number of spans of each fixed format, the SHA-256 of
    their list, the list of all spans (kind:start:end, comma-joined) and n_random.
    """
    found = with_secrets(docs.select("doc_id", "text"), largest_discoveries(token_chances(docs)))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")
    return found.select("row.doc_id", count(0), count(1), count(2), F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("secrets").alias("spans"), count(3))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``REPLACEMENT`` in place of every secret; a column n_chars, if there is one, follows the new text."""
    found = with_secrets(docs, largest_discoveries(token_chances(docs)))
    nothing = F.struct(F.lit(0).alias("end"), F.lit("").alias("text"))
    whole = F.col("text")

    def cut(done: Column, s: Column) -> Column:
        before = F.concat(done["text"], F.substring(whole, done["end"] + 1, s["start"] - done["end"]), F.lit(REPLACEMENT))
        return F.struct(F.greatest(done["end"], s["end"]).alias("end"), F.when(s["start"] >= done["end"], before).otherwise(done["text"]).alias("text"))

    clean = F.aggregate("secrets", nothing, cut, lambda done: F.concat(done["text"], F.substring(whole, done["end"] + 1, F.length(whole))))
    new = F.when(F.size("secrets") > 0, clean).otherwise(F.col("row.text"))
    rows = found.select("row", new.alias("new"))
    n_chars = F.when(F.col("new").eqNullSafe(F.col("row.text")), F.col("row.n_chars")).otherwise(F.length("new")) if "n_chars" in docs.columns else None
    values = {"text": F.col("new"), "n_chars": n_chars}
    return rows.select(*[values.get(c, F.col("row")[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``secrets`` of the documents table."""
    return secrets(read_table(spark, folder, "documents"))
