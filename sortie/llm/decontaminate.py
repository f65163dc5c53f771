"""Benchmark decontamination: find test passages inside training documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortie.llm.words import ALPHANUMERIC, Words, split_words

# Most benchmark text that is broadcast.  Test sets are small and do not grow with the corpus.
MAX_BENCHMARK_BYTES = 256 << 20


def _word_text(words: Words, start: int, end: int) -> bytes:
    return b" ".join(words.data[words.start[i] : words.end[i]].tobytes() for i in range(start, end))


class BenchmarkWindows:
    """Every window of the benchmark, by length and hash, with its words and its items."""

    def __init__(self, items: list[tuple[object, str | None]], window: int) -> None:
        self.items: dict[bytes, set[str]] = {}
        hashes: dict[int, list[np.ndarray]] = {}
        column = pa.array([text for _, text in items], type=pa.string())
        for words in split_words(column, ALPHANUMERIC, lower=True):
            for row, first, last in zip(words.rows, words.first[:-1], words.first[1:]):
                size = min(window, int(last - first))
                starts = np.arange(first, last - size + 1) if size else np.zeros(0, dtype=np.int64)
                hashes.setdefault(size, []).append(words.spans(starts, starts + size))
                for start in starts:
                    found = self.items.setdefault(_word_text(words, start, start + size), set())
                    if items[row][0] is not None:
                        found.add(str(items[row][0]))
        self.hashes = {size: np.unique(np.concatenate(h)) for size, h in hashes.items() if size}

    def scan(self, words: Words) -> tuple[np.ndarray, list[set[str]]]:
        """Which words lie in a benchmark window, and each document's items."""
        change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        items: list[set[str]] = [set() for _ in words.rows]
        for size, known in self.hashes.items():
            starts = words.run_starts(size)
            hashes = words.run_hashes(size)[starts]
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            for start in starts[known[at] == hashes]:
                found = self.items.get(_word_text(words, start, start + size))
                if found is not None:
                    items[int(np.searchsorted(words.first, start, side="right")) - 1] |= found
                    change[start] += 1
                    change[start + size] -= 1
        return np.cumsum(change[:-1]) > 0, items


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 13,
    min_share: float = 0.05,
    result: str = "benchmark_hits",
) -> DataFrame:
    """``docs`` with a struct of what each document shares with the benchmark.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in lower case.
    A window is ``window`` consecutive words of a benchmark item; a shorter item is one
    window.  The hashes of all windows are broadcast as a set, each document is scanned
    against it, and every hit is compared word by word.

    ``result`` holds ``n_words``, ``n_hit`` (words inside an occurring window), ``items``
    (ids of the items with an occurring window, sorted as strings), ``contaminated`` (at
    least ``min_share`` of the words are hit, and at least one) and ``clean_text`` (the
    words outside all hits joined by spaces where there is a hit, else null).

    A null or empty text has no words and is clean.  An empty benchmark hits nothing, an
    item without an id counts in ``n_hit`` only, and repeated rows are treated alike.  A
    column already named ``result`` is replaced.
    """
    size = benchmark.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; split it into parts of {MAX_BENCHMARK_BYTES} at most")
    rows = [tuple(r) for r in benchmark.select(item_id, item_text).collect()]
    shared = docs.sparkSession.sparkContext.broadcast(BenchmarkWindows(rows, window))

    @F.arrow_udf("struct<n_words: bigint, n_hit: bigint, items: array<string>, clean_text: string>")
    def scan(column: pa.Array) -> pa.Array:
        counts, hits, items, kept = [], [], [], []
        for words in split_words(column, ALPHANUMERIC, lower=True):
            hit, found = shared.value.scan(words)
            total = np.concatenate([[0], np.cumsum(hit)])
            counts.append(words.counts)
            hits.append(total[words.first[1:]] - total[words.first[:-1]])
            items += [sorted(x) for x in found]
            for n, first, last in zip(hits[-1], words.first[:-1], words.first[1:]):
                spans = (words.data[words.start[i] : words.end[i]].tobytes() for i in range(first, last) if not hit[i]) if n else ()
                kept.append(b" ".join(spans).decode() if n else None)
        return pa.StructArray.from_arrays(
            [
                pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *counts])),
                pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *hits])),
                pa.array(items, type=pa.list_(pa.string())),
                pa.array(kept, type=pa.string()),
            ],
            names=["n_words", "n_hit", "items", "clean_text"],
        )

    n_hit, n_words = F.col(f"`{result}`.n_hit"), F.col(f"`{result}`.n_words")
    enough = (n_hit > 0) & (n_hit >= F.lit(min_share) * n_words)
    return docs.withColumn(result, scan(F.col(text))).withColumn(result, F.col(f"`{result}`").withField("contaminated", enough))
