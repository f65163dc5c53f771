"""Passages that repeat back to back: runs of a few words said again and again."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from sortie.llm.words import Words, split_words

# A run is at least this many words long, and at least this many times its period.
LEAST_WORDS = 6
LEAST_PERIODS = 4
# Words that are compared at once to tell where runs can be; a run has more words than this.
GRAM = 5


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix links and longest lengths of all states, and the state of each prefix."""
    steps: list[dict[int, int]] = [{}]
    link, longest, ends = [-1], [0], []
    last = 0
    for word in words:
        state, at = len(steps), last
        steps.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        while at >= 0 and word not in steps[at]:
            steps[at][word] = state
            at = link[at]
        if at >= 0:
            after = steps[at][word]
            if longest[after] > longest[at] + 1:
                copy = len(steps)
                steps.append(steps[after].copy())
                longest.append(longest[at] + 1)
                link.append(link[after])
                while at >= 0 and steps[at].get(word) == after:
                    steps[at][word] = copy
                    at = link[at]
                link[after] = after = copy
            link[state] = after
        ends.append(state)
        last = state
    return link, longest, ends


class LastOccurrences:
    """A tree of suffix links, cut into paths whose states last occurred at the same place.

    Each path is a splay tree ordered by depth, and the top node of a splay tree holds the
    place.  ``visit`` recolours the whole way from a state to the root; by the usual argument
    for link-cut trees it meets a number of paths that grows with the logarithm of the tree.
    """

    def __init__(self, link: list[int]) -> None:
        self.up = list(link)
        self.above, self.below, self.place = [-1] * len(link), [-1] * len(link), [-1] * len(link)

    def _rotate(self, x: int) -> None:
        up, near, far = self.up, self.above, self.below
        p = up[x]
        if near[p] != x:
            near, far = far, near
        g, moved = up[p], far[x]
        near[p] = moved
        if moved >= 0:
            up[moved] = p
        far[x] = p
        up[p], up[x] = x, g
        self.place[x] = self.place[p]
        if g >= 0:
            if self.above[g] == p:
                self.above[g] = x
            elif self.below[g] == p:
                self.below[g] = x

    def _lift(self, x: int) -> None:
        """Make ``x`` the top of its splay tree."""
        up, above, below = self.up, self.above, self.below
        while (p := up[x]) >= 0 and (above[p] == x or below[p] == x):
            g = up[p]
            if g >= 0 and (above[g] == p or below[g] == p):
                self._rotate(p if (above[g] == p) == (above[p] == x) else x)
            self._rotate(x)

    def visit(self, state: int, now: int) -> list[tuple[int, int]]:
        """The paths met on the way to the root, as (last place, deepest state); all become ``now``."""
        met, under, x = [], -1, state
        while x >= 0:
            self._lift(x)
            place, cut = self.place[x], self.below[x]
            if place >= 0:
                met.append((place, x))
            if cut >= 0:
                self.place[cut] = place
            self.below[x] = under
            under, x = x, self.up[x]
        self._lift(state)
        self.place[state] = now
        return met


def find_runs(words: list[int]) -> list[tuple[int, int, int]]:
    """All runs in a sequence of numbered words as (start, length, period), in that order.

    When the word at ``i`` is appended, each path of the suffix-link tree tells the longest
    suffix that last ended at some earlier place ``j``.  If it is longer than ``i - j``, the two
    occurrences overlap or touch, so the words from its first occurrence to ``i`` have the period ``i - j``.
    No shorter period is possible, or the suffix would have ended at a later place too.
    """
    link, longest, ends = suffix_automaton(words)
    tree = LastOccurrences(link)
    last: dict[tuple[int, int], int] = {}
    for i, state in enumerate(ends):
        for j, deepest in tree.visit(state, i):
            period, length = i - j, longest[deepest] + i - j
            if length >= LEAST_PERIODS * period:
                last[i - length + 1, period] = length
    return sorted((start, length, period) for (start, period), length in last.items() if length >= LEAST_WORDS)


def _stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and one past the last position of each stretch of set flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


def possible_runs(words: Words) -> list[tuple[int, int]]:
    """Ranges of words outside which no run can be, found by comparing ``GRAM`` words at once.

    In a run of period q and length n, n - q - 4 neighbouring grams occurred up to q words
    before.  A stretch of h such grams so bounds q by (h + 4) / 3, and grams that repeat from further away
    leave it, until nothing changes.
    """
    at = words.run_starts(GRAM)
    gram, owner = words.run_hashes(GRAM)[at], words.owner()[at]
    order = np.lexsort((gram, owner))
    same = (gram[order][1:] == gram[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    back = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    back[at[order[1:][same]]] = (at[order[1:]] - at[order[:-1]])[same]
    hot = back > 0
    # A stretch must not pass from one document to the next; their last words start no gram.
    while True:
        first, end = _stretches(hot)
        furthest = (end - first + GRAM - 1) // (LEAST_PERIODS - 1)
        far = hot.copy()
        far[hot] = back[hot] > np.repeat(furthest, end - first)
        if not far.any():
            break
        hot &= ~far
    found: list[tuple[int, int]] = []
    for a, b in zip((first - furthest).tolist(), (end + GRAM - 1).tolist()):
        a = max(a, int(words.first[np.searchsorted(words.first, b - 1, side="right") - 1]))
        if found and a < found[-1][1]:
            a = min(a, found.pop()[0])
        found.append((a, b))
    return found


def joined_words(words: Words, kept: np.ndarray) -> pa.Array:
    """The text of each document with only the words at ``kept``, joined by one space."""
    owner = words.owner()[kept]
    more = np.append(owner[1:] == owner[:-1], False)[: len(kept)]
    data, inside = words.data.copy(), np.zeros(len(words.data) + 1, dtype=np.int8)
    data[words.end[kept][more]] = 0x20
    inside[words.start[kept]] += 1
    inside[words.end[kept] + more] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    offsets = np.concatenate([[0], np.cumsum(inside)])[words.bounds].astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(words.rows), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])


def _document_runs(column: pa.Array) -> pa.Array:
    counts, owners, runs = [np.zeros(0, dtype=np.int64)], [], []
    collapsed = [pa.array([], pa.string())]
    for words in split_words(column):
        gone = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        found = []
        for a, b in possible_runs(words):
            row = int(np.searchsorted(words.first, a, side="right")) - 1
            numbers: dict[bytes, int] = {}
            held = [words.data[s:e].tobytes() for s, e in zip(words.start[a:b], words.end[a:b])]
            for start, length, period in find_runs([numbers.setdefault(w, len(numbers)) for w in held]):
                found.append((words.rows[row], a + start - int(words.first[row]), length, period))
                gone[a + start + period] += 1
                gone[a + start + length] -= 1
        for row, *run in sorted(found):
            owners.append(row)
            runs.append(run)
        collapsed.append(joined_words(words, np.flatnonzero(np.cumsum(gone[:-1]) == 0)))
        counts.append(words.counts)
    offsets = pa.array(np.searchsorted(owners, np.arange(len(column) + 1)), pa.int32())
    columns = [pa.array([r[k] for r in runs], pa.int64()) for k in range(3)]
    listed = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, names=["start", "length", "period"]))
    return pa.StructArray.from_arrays([pa.array(np.concatenate(counts), pa.int64()), listed, pa.concat_arrays(collapsed)], names=["n_words", "runs", "collapsed"])


def repeated_runs(text: str = "text") -> Column:
    """A struct of the runs of a text and what is left when each is said only once.

    A run is a longest stretch of white-space separated words that repeat with a smallest
    period of q words, at least six words and four periods long.  ``runs`` holds the
    ``start`` (from 0), ``length`` and ``period`` of all runs, ordered by start and period; they may overlap.
    ``collapsed`` joins by one space the words that no run contains after its first
    period, and ``n_words`` counts the words of the text.  Null and empty texts have no words.

    Texts are judged each on its own, in whole and at any length.  Hashes of five words rule out most of a
    text; the rest goes word by word through a suffix automaton.
    """
    kind = "struct<n_words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"
    # So marked, the search stays a step of its own and runs once, however often its fields are used.
    return F.arrow_udf(_document_runs, kind).asNondeterministic()(F.col(text))
