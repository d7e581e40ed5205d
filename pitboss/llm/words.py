"""Words of whole Arrow text columns as 64-bit hashes, without a Python object per word.

A word is by default a run of bytes other than ASCII white space (space, tab to
carriage return). Multi-byte characters never split. Equal words always hash alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at once, which bounds the working memory whatever the batch.
BLOCK = 1 << 17
#: Longer words are hashed from a digest, so that one word never needs a block of its own.
LONG_WORD = 1 << 16

#: Bytes by class: a word is a run of one class, and class 0 lies between words.
BY_SPACE = np.ones(256, np.uint8)
BY_SPACE[[9, 10, 11, 12, 13, 32]] = 0
#: Letters and digits, and every byte of a character beyond ASCII, are class 1; punctuation is class 2.
BY_KIND = BY_SPACE * 2
BY_KIND[np.r_[48:58, 65:91, 97:123, 128:256]] = 1
#: The same, with punctuation between words.
LETTERS = (BY_KIND == 1).astype(np.uint8)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins (one more for the end). NULL is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread a difference in any bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers() -> tuple[np.ndarray, np.ndarray]:
    if 0 not in _POWERS:
        inverse = pow(_BASE, -1, 1 << 64)
        n = BLOCK + LONG_WORD + 1
        both = []
        for base in (_BASE, inverse):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        _POWERS[0] = (both[0], both[1])
    return _POWERS[0]


class Words:
    """All words of a text column.

    ``starts`` and ``ends`` are byte positions in ``data``; ``first[i]`` is the
    index of text i's first word, and ``first[i + 1]`` is one past its last.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, classes: np.ndarray = BY_SPACE):
        self.data, self.offsets = text_bytes(texts)
        if lower:
            self.data = _LOWER[self.data]
        kind = np.concatenate(([0], classes[self.data], [0])).astype(np.uint8)
        change = kind[1:] != kind[:-1]
        change[self.offsets] = True
        self.starts = np.flatnonzero(change[:-1] & (kind[1:-1] > 0))
        self.ends = np.flatnonzero(change[1:] & (kind[1:-1] > 0)) + 1
        self.first = np.searchsorted(self.starts, self.offsets)

    @property
    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash for each word, in text order."""
        out = np.empty(len(self.starts), np.uint64)
        powers, inverses = _powers()
        i = 0
        while i < len(out):
            at = self.starts[i]
            j = max(i + 1, int(np.searchsorted(self.ends, at + BLOCK, "right")))
            if self.ends[i] - at > LONG_WORD:
                digest = hashlib.blake2b(self.data[at : self.ends[i]].tobytes(), digest_size=8).digest()
                out[i] = np.frombuffer(digest, np.uint64)[0]
                i += 1
                continue
            long = np.flatnonzero(self.ends[i:j] - self.starts[i:j] > LONG_WORD)
            j = i + int(long[0]) if len(long) else j
            block = self.data[at : self.ends[j - 1]].astype(np.uint64) + np.uint64(1)
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(block * powers[: len(block)], dtype=np.uint64)))
            begin = self.starts[i:j] - at
            out[i:j] = mix((sums[self.ends[i:j] - at] - sums[begin]) * inverses[begin])
            i = j
        return out


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` words, beginning at every word but the last ``size - 1``."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(0x9FB21C651E98DF25) + hashes[k : k + n]
    return mix(out)


def text_batches(batches: Iterator[pa.RecordBatch], most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces whose ``text`` column holds about ``most_bytes``, or one longer text."""
    for batch in batches:
        texts = batch.column("text")
        ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(ends, done + most_bytes, "right")))
            yield batch.slice(at, upto - at)
            at = upto

