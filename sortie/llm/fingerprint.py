"""Document fingerprints: threshold-scaled sketches of word shingles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOWEST = -(2**63)


def sketch(text: Column, words: int = 5, fraction: float = 0.125) -> Column:
    """Sorted hashes of a text's shingles that fall below a fixed share of the hash range.

    A shingle is ``words`` consecutive white-space separated words; a shorter text is one
    shingle.  The threshold is the same for every text, so the sketch grows with the text,
    the sketch of a union is the union of the sketches, and containment can be estimated
    between texts of very unequal length.  The smallest hash is always kept, so that short
    texts have a sketch too.  Null is treated as an empty text, whose only shingle is empty.
    """
    tokens = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    last = lambda t: F.greatest(F.size(t) - words, F.lit(0))
    # A one-element array binds the word list once for all shingles.
    hashes = F.flatten(F.transform(F.array(tokens), lambda t: F.transform(F.sequence(F.lit(0), last(t)), lambda i: F.xxhash64(F.slice(t, i + 1, words)))))
    limit = _LOWEST + int(fraction * 2**64)
    low = lambda h: F.array_union(F.filter(h, lambda x: x < limit), F.array(F.array_min(h)))
    return F.array_sort(F.element_at(F.transform(F.array(hashes), low), 1))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the smaller text's shingles that the other has too, from 0 to 1."""
    return F.size(F.array_intersect(a, b)) / F.least(F.size(a), F.size(b))


def fingerprint(sketched: Column) -> Column:
    """A sketch as text: its hashes in hexadecimal, 16 digits each."""
    return F.array_join(F.transform(sketched, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")
