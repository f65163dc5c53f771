"""Surface statistics of texts: shares of character classes, word lengths and repetition."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from sortie.llm.words import Words, split_words

# Bytes of each class whose share of a text is measured.
CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".,;:?'\"()-",
    "marks": b"!#$%&*+/<=>@[\\]^_`{|}~",
    "breaks": b"\n",
}

STATS = ("log_words", "word_length", "distinct_words", *CLASSES)


def byte_counts(words: Words, members: bytes) -> np.ndarray:
    """How many bytes of each document are in ``members``."""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    total = np.concatenate([[0], np.cumsum(table[words.data])])
    return total[words.bounds[1:]] - total[words.bounds[:-1]]


def distinct_counts(words: Words) -> np.ndarray:
    """How many different words each document has."""
    owner = words.owner()
    order = np.lexsort((words.hashes, owner))
    owner, hashes = owner[order], words.hashes[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return np.bincount(owner[new], minlength=len(words.rows))


def _stats(column: pa.Array) -> pa.Array:
    parts = [np.zeros((len(STATS), 0))]
    for words in split_words(column):
        n, size = np.maximum(words.counts, 1), np.maximum(np.diff(words.bounds), 1)
        letters = np.concatenate([[0], np.cumsum(words.end - words.start)])
        length = (letters[words.first[1:]] - letters[words.first[:-1]]) / n
        shares = [byte_counts(words, members) / size for members in CLASSES.values()]
        parts.append(np.array([np.log1p(words.counts), length, distinct_counts(words) / n, *shares]))
    return pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(parts, axis=1)], names=list(STATS))


def text_stats(text: str = "text") -> Column:
    """A struct of statistics of a text, all 0 for null and empty texts.

    ``log_words``: logarithm of one more than the number of words; ``word_length``: mean
    bytes of a word; ``distinct_words``: different words as a share of all; then the shares
    of bytes that are capitals, digits, stops, other marks and line breaks.
    """
    return F.arrow_udf(_stats, "struct<" + ", ".join(f"{x}: double" for x in STATS) + ">")(F.col(text))
