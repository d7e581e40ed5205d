"""Texts rearranged so that a model learns to fill in their middle.

A text is cut at two random places between its units (a run of letters A to Z, or any
other single character) into prefix, middle and suffix. The middle moves to the end,
behind the other two, with a marker before each part.

Python only finds the cuts. It takes the texts of a batch as one row of bytes in blocks
of 256. A Fenwick tree over the blocks holds their units and another their characters, so
a unit's block is found in as many steps as the number of blocks has binary digits. Only
that block is looked at byte by byte. Spark then cuts and joins the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitboss.llm.tables import read_table
from pitboss.llm.words import text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK = 256

_LETTER = np.zeros(256, bool)
_LETTER[np.r_[65:91, 97:123]] = True


class Fenwick:
    """Sums over the first so many blocks, for a fixed count of each block."""

    def __init__(self, counts: np.ndarray):
        self.sums = np.concatenate(([0], counts)).astype(np.int64)
        step = 1
        while 2 * step < len(self.sums):
            into = self.sums[2 * step :: 2 * step]
            into += self.sums[step :: 2 * step][: len(into)]
            step *= 2

    def before(self, blocks: np.ndarray) -> np.ndarray:
        """The sum of the blocks before each of ``blocks``."""
        total, at = np.zeros(len(blocks), np.int64), blocks.copy()
        while at.any():
            total += self.sums[at]
            at &= at - 1
        return total

    def find(self, ranks: np.ndarray) -> np.ndarray:
        """The block that holds the item numbered by each rank, or the number of blocks if there is none."""
        at, left = np.zeros(len(ranks), np.int64), ranks.copy()
        step = 1 << (len(self.sums).bit_length() - 1)
        while step:
            further = np.minimum(at + step, len(self.sums) - 1)
            moves = (at + step < len(self.sums)) & (self.sums[further] <= left)
            left -= np.where(moves, self.sums[further], 0)
            at = np.where(moves, further, at)
            step //= 2
        return at


class Units:
    """The units of a batch of texts."""

    def __init__(self, texts: pa.Array):
        data, self.offsets = text_bytes(texts)
        first = (data & 0xC0) != 0x80  # bytes that begin a character
        letter = _LETTER[data]
        begins = first.copy()
        begins[1:] &= ~(letter[1:] & letter[:-1])
        begins[self.offsets[self.offsets < len(data)]] = True
        blank = np.zeros(BLOCK - len(data) % BLOCK, bool)
        self.begins = np.concatenate((begins, blank)).reshape(-1, BLOCK)
        self.first = np.concatenate((first, blank)).reshape(-1, BLOCK)
        self.units = Fenwick(self.begins.sum(axis=1))
        self.characters = Fenwick(self.first.sum(axis=1))

    def _before(self, tree: Fenwick, marks: np.ndarray, places: np.ndarray) -> np.ndarray:
        block, rest = places // BLOCK, places % BLOCK
        return tree.before(block) + (marks[block] & (np.arange(BLOCK) < rest[:, None])).sum(axis=1)

    def units_before(self, places: np.ndarray) -> np.ndarray:
        return self._before(self.units, self.begins, places)

    def characters_before(self, places: np.ndarray) -> np.ndarray:
        return self._before(self.characters, self.first, places)

    def places(self, ranks: np.ndarray) -> np.ndarray:
        """The byte where each unit begins; the end of all texts for the rank after the last."""
        block = np.minimum(self.units.find(ranks), len(self.begins) - 1)
        left = ranks - self.units.before(block)
        inside = (np.cumsum(self.begins[block], axis=1) <= left[:, None]).sum(axis=1)
        return np.minimum(block * BLOCK + inside, self.offsets[-1])


def _cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """For each text: its units, and the characters before the earlier cut and between both."""
    found, rows = [], 4096
    for at in range(0, len(texts), rows):
        units = Units(texts.slice(at, rows))
        before = units.units_before(units.offsets)
        n = np.diff(before)
        draws = [d.slice(at, rows).to_numpy(zero_copy_only=False) % (n + 1) for d in (first, second)]
        ends = [units.characters_before(units.places(before[:-1] + cut)) for cut in (np.minimum(*draws), np.maximum(*draws))]
        begin = units.characters_before(units.offsets[:-1])
        found.append((n, ends[0] - begin, ends[1] - ends[0]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["n", "prefix_chars", "middle_chars"])


cuts = F.arrow_udf(_cuts, T.StructType([T.StructField(name, T.LongType()) for name in ("n", "prefix_chars", "middle_chars")]))


def fill_in_middle(docs: DataFrame, share: int = 90, suffix_first: int = 20, seed: int = 1) -> DataFrame:
    """Rearrange ``share`` % of the texts of ``docs`` (columns doc_id and text); a row per row.

    Returns doc_id, n (units), form, prefix_chars, middle_chars and output. Form ``psm``
    puts the prefix first, ``spm`` (``suffix_first`` % of the rearranged) the suffix, and
    ``plain`` leaves the text as it is; it has no cuts. Texts that are NULL, empty or hold a
    marker stay plain, NULL ones as empty texts. All draws follow from ``seed`` and the id,
    so repeated rows get equal results, and rows without an id share their draws. Texts of
    any length are cut anywhere. Other columns have no effect, and an empty table gives no rows.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(drawn, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    text = F.coalesce("text", F.lit(""))
    plain = (text == "") | (draw[2] % 100 >= share)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        plain = plain | text.contains(marker)
    rows = docs.select("doc_id", text.alias("text"), cuts(text, draw[0], draw[1]).alias("cut"),
                       F.when(plain, "plain").when(draw[3] % 100 < suffix_first, "spm").otherwise("psm").alias("form"))
    begin, length = F.col("cut.prefix_chars").cast("int"), F.col("cut.middle_chars").cast("int")
    prefix, middle = F.substring("text", 1, begin), F.substring("text", begin + 1, length)
    suffix = F.substring("text", begin + length + 1, F.length("text"))
    moved = F.col("form") != "plain"
    return rows.select(
        "doc_id", "cut.n", "form", F.when(moved, F.col("cut.prefix_chars")).alias("prefix_chars"), F.when(moved, F.col("cut.middle_chars")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.col("text")).alias("output"))


def restored(output: str | Column = "output", form: str | Column = "form") -> Column:
    """The text that was rearranged into ``output``."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    front, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)

    def parts(first: str, second: str) -> tuple[Column, Column]:
        return F.substring_index(F.substring_index(front, second, 1), first, -1), F.substring_index(front, second, -1)

    prefix, suffix = parts(PREFIX, SUFFIX)
    suffix_before, prefix_behind = parts(SUFFIX, PREFIX)
    return (F.when(form == "psm", F.concat(prefix, middle, suffix))
            .when(form == "spm", F.concat(prefix_behind, middle, suffix_before)).otherwise(output))


def fill_in_middle_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``fill_in_middle`` over the documents table, with digests of each output and of the text restored from it."""
    return (fill_in_middle(read_table(spark, folder, "documents"))
            .select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                    F.sha2(restored(), 256).alias("restored_sha256")))
