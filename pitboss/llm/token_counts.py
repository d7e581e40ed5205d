"""Token counts of documents without making a token id.

A byte-level BPE tokenizer first splits a text into pre-tokens and then each
pre-token into pieces, whatever stands around it. So the pieces of a pre-token
are counted once, when a task first meets it, and joined to each document's
pre-token frequencies; the sum is the document's count. Nothing is shuffled.

Special tokens of the vocabulary inside a text count as one token each and part the
text around them. Parts with characters beyond the Latin script are split by the
tokenizer's own rules, others by an equal and faster pattern.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboss.llm.tables import read_table
from pitboss.llm.words import text_batches

VOCABULARY = "byte_bpe_50k.json"
LIMIT = 512
_LETTERS, _NUMBERS = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾"
#: How byte-level BPE splits texts: words, contractions, numbers, other signs and white space, with a space before.
PRE_TOKEN = re.compile(rf" ?[{_LETTERS}]+|'(?:[stmd]|re|ve|ll)| ?[{_NUMBERS}]+| ?[^\s{_LETTERS}{_NUMBERS}]+|\s+(?!\S)|\s+")
#: Characters beyond those that PRE_TOKEN knows.
UNUSUAL = re.compile(r"[^\t\n\r\x20-\x7e\xa0-ɏ]")
#: Pre-tokens that a Python process remembers before it starts anew.
REMEMBERED = 1_500_000

#: The printable character that stands for each byte in the vocabulary: itself, or the next free one from 256 on.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_SIGNS = {b: chr(b) for b in _PRINTED} | {b: chr(256 + n) for n, b in enumerate(b for b in range(256) if b not in _PRINTED)}

_LOADED: dict = {}


def _tokenizer(vocabulary: str):
    """The tokenizer of this Python process and the pieces of the pre-tokens it has met."""
    if vocabulary not in _LOADED:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(vocabulary)
        added = tokenizer.get_added_tokens_decoder().values()
        if any(t.lstrip or t.rstrip or t.single_word for t in added):
            raise ValueError("special tokens that take in or need white space around them are not supported")
        special = sorted((re.escape(t.content) for t in added), key=len, reverse=True)
        _LOADED.clear()
        _LOADED[vocabulary] = tokenizer, re.compile("|".join(special) or r"(?!)"), {}
    return _LOADED[vocabulary]


def count_tokens(texts: list[str | None], vocabulary: str) -> list[int]:
    """The number of tokens of each text; NULL has none. ``vocabulary`` is the JSON of the tokenizer."""
    tokenizer, special, pieces = _tokenizer(vocabulary)
    model, splitter = tokenizer.model, tokenizer.pre_tokenizer
    out = []
    for text in texts:
        parts = special.split(text or "")
        frequencies = Counter()
        for part in parts:
            frequencies.update([part[a:b] for _, (a, b) in splitter.pre_tokenize_str(part)] if UNUSUAL.search(part) else PRE_TOKEN.findall(part))
        if new := [t for t in frequencies if t not in pieces]:
            if len(pieces) > REMEMBERED:
                pieces.clear()
                new = list(frequencies)
            pieces.update((t, len(model.tokenize(t.encode().decode("latin-1").translate(BYTE_SIGNS)))) for t in new)
        out.append(len(parts) - 1 + sum(n * pieces[t] for t, n in frequencies.items()))
    return out


def token_counts(docs: DataFrame, folder: str | None = None, limit: int = LIMIT) -> DataFrame:
    """Count the tokens of every whole text; a row per row of ``docs`` (columns doc_id and text).

    ``folder`` holds the vocabulary and defaults to TOKENIZER_DIR; only the driver reads
    it. Returns doc_id, n_bytes, n_tokens and over_limit. A NULL text counts as empty.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            texts = batch.column("text")
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pc.binary_length(texts.fill_null("")).cast(pa.int64()),
                pa.array(count_tokens(texts.to_pylist(), vocabulary.value), pa.int64()),
            ], names=["doc_id", "n_bytes", "n_tokens"])

    return (docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def token_counts_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``token_counts`` of the documents table."""
    return token_counts(read_table(spark, folder, "documents"))
