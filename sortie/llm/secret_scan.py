"""Secrets in texts: fixed patterns, and a small character network for what they miss."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds of secrets, each with its pattern, the group whose length counts, and the least length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
# What the network judges: long runs of key characters with a digit in them.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
LEARNED = "learned"

# Characters that the network reads before and after a candidate, and letters that one filter spans.
CONTEXT = 24
WIDTH = 5
FILTERS, HIDDEN = 24, 16
# Windows that are scored at once, and the longest candidate that is learned from.
SLICE = 1 << 16
LONGEST_LEARNED = 4096

# Columns of a character: its letter in either case, upper case, digit, each mark, white space, and anything else.
_MARKS = "\"'`=:;,.+/_-()[]{}<>@#$%&*|\\~!?"
_SIZE = 26 + 2 + len(_MARKS) + 2


def _character(code: int) -> np.ndarray:
    row, letter = np.zeros(_SIZE, dtype=np.float32), chr(code)
    if code == 0:
        return row
    if code < 128 and letter.isalpha():
        row[ord(letter.lower()) - 97] = 1
        row[26] = letter.isupper()
    elif letter in "0123456789":
        row[27] = 1
    elif letter in _MARKS:
        row[28 + _MARKS.index(letter)] = 1
    else:
        row[-2 if letter in " \t\r\n" else -1] = 1
    return row


_CHARACTERS = np.array([_character(c) for c in range(129)])


def known_secrets(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of what the patterns find, leftmost and without overlap for each kind."""
    found = []
    for place, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        found += [(m.start(), place, m.end(), kind) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def candidates(text: str) -> list[tuple[int, int]]:
    """Start and end of all strings that the network judges."""
    return [m.span() for m in CANDIDATE.finditer(text) if any(c in "0123456789" for c in m.group())]


def _with_context(text: str, start: int, end: int) -> tuple[str, str, str]:
    return text[max(0, start - CONTEXT) : start], text[start:end], text[end : end + CONTEXT]


def _letters(parts: list[tuple[str, str, str]]) -> tuple[np.ndarray, np.ndarray]:
    """Character codes of all texts before, in and after candidates, and where the windows of each begin.

    A gap before and after each text keeps windows of ``WIDTH`` characters within one text.
    """
    gap = "\0" * (WIDTH - 1)
    texts = [part for candidate in parts for part in candidate]
    joined = gap + "".join(t + gap for t in texts)
    codes = np.minimum(np.frombuffer(joined.encode("utf-32-le", "replace"), dtype=np.uint32), 128)
    return codes, np.cumsum([0, *(len(t) + WIDTH - 1 for t in texts)])


@dataclass
class SecretNetwork:
    """Convolution over characters, means before, in and after the candidate, and two dense layers.

    ``slope`` and ``offset`` turn its output into a probability; a candidate counts as a secret
    from ``threshold`` on.
    """

    weights: list[np.ndarray]
    slope: float = 1.0
    offset: float = 0.0
    threshold: float = 0.5

    def _pool(self, parts: list[tuple[str, str, str]]) -> np.ndarray:
        """Mean of each filter before, in and after each candidate, which are read whole at any length."""
        codes, first = _letters(parts)
        tables = _CHARACTERS @ self.weights[0].reshape(WIDTH, _SIZE, FILTERS)
        sums = np.zeros((len(first) - 1, FILTERS))
        for a in range(0, first[-1], SLICE):
            b = min(a + SLICE, first[-1])
            active = np.maximum(sum(tables[k][codes[a + k : b + k]] for k in range(WIDTH)) + self.weights[1], 0)
            low, high = np.searchsorted(first, a, side="right") - 1, np.searchsorted(first, b)
            sums[low:high] += np.add.reduceat(active, np.maximum(first[low:high] - a, 0))
        return (sums / np.diff(first)[:, None]).reshape(len(parts), -1)

    def outputs(self, parts: list[tuple[str, str, str]]) -> np.ndarray:
        _, _, dense, shift, last, end = self.weights
        pooled = [self._pool(parts[i : i + 512]) for i in range(0, len(parts), 512)]
        return np.maximum(np.concatenate([np.zeros((0, len(dense))), *pooled]) @ dense + shift, 0) @ last + end[0]

    def probabilities(self, parts: list[tuple[str, str, str]]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.outputs(parts) + self.offset, -30, 30)))

    def gradients(self, parts: list[tuple[str, str, str]], labels: np.ndarray, importance: np.ndarray) -> list[np.ndarray]:
        """Slopes of the mean logistic loss by each weight."""
        filters, bias, dense, shift, last, end = self.weights
        codes, first = _letters(parts)
        rows, size = _CHARACTERS[codes], np.diff(first)[:, None]
        windows = np.concatenate([rows[k : first[-1] + k] for k in range(WIDTH)], axis=1)
        active = np.maximum(windows @ filters + bias, 0)
        pooled = (np.add.reduceat(active, first[:-1]) / size).reshape(len(parts), -1)
        hidden = np.maximum(pooled @ dense + shift, 0)
        error = (1 / (1 + np.exp(-np.clip(hidden @ last + end[0], -30, 30))) - labels) * importance / len(parts)
        to_hidden = np.outer(error, last) * (hidden > 0)
        to_active = np.repeat((to_hidden @ dense.T).reshape(-1, FILTERS) / size, size[:, 0], axis=0) * (active > 0)
        return [windows.T @ to_active, to_active.sum(0), pooled.T @ to_hidden, to_hidden.sum(0), hidden.T @ error, np.array([error.sum()])]


def fit_network(parts: list[tuple[str, str, str]], labels: np.ndarray, recall: float = 0.95, rounds: int = 30, seed: int = 0) -> SecretNetwork:
    """A network trained on labelled candidates (text before, candidate, text after).

    A quarter of them is held back.  On it, the output is calibrated by a logistic fit, and the
    threshold is the highest, but at least one half, that still finds the share ``recall`` of the secrets.  Half of the
    time the surroundings are hidden in training, so that the candidate itself has to tell, and a
    quarter of the candidates are shown in capitals.  If either label is missing or has too few rows
    to hold some back, nothing counts as a secret.
    """
    random = np.random.default_rng(seed)
    shapes = [(WIDTH * _SIZE, FILTERS), (FILTERS,), (3 * FILTERS, HIDDEN), (HIDDEN,), (HIDDEN,), (1,)]
    weights = [random.normal(0, np.sqrt(2 / s[0]), s) if len(s) == 2 or i == 4 else np.zeros(s) for i, s in enumerate(shapes)]
    network = SecretNetwork(weights, threshold=np.inf)
    held = np.zeros(len(labels), dtype=bool)
    for label in (0, 1):
        rows = random.permutation(np.flatnonzero(labels == label))
        if len(rows) < 8:
            return network
        held[rows[: len(rows) // 4]] = True
    train = np.flatnonzero(~held)
    # Both labels weigh the same, however rare secrets are.
    importance = np.where(labels == 1, 0.5 / labels[train].mean(), 0.5 / (1 - labels[train].mean()))
    mean, square, step = [0.0] * len(weights), [0.0] * len(weights), 0
    for _ in range(rounds):
        for batch in np.array_split(random.permutation(train), -(-len(train) // 64)):
            shown = [parts[i] if random.random() < 0.5 else ("", parts[i][1], "") for i in batch]
            shown = [(a, x.upper() if random.random() < 0.25 else x, b) for a, x, b in shown]
            step += 1
            for i, slope in enumerate(network.gradients(shown, labels[batch], importance[batch])):
                mean[i] = 0.9 * mean[i] + 0.1 * slope
                square[i] = 0.99 * square[i] + 0.01 * slope**2
                weights[i] -= 0.01 * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-8)
    kept_back = np.flatnonzero(held)
    output = network.outputs([parts[i] for i in kept_back])
    known = labels[kept_back]
    # Newton steps of a logistic fit; labels are drawn in a little, so that a clean split has a finite slope.
    aim = np.where(known == 1, (known.sum() + 1) / (known.sum() + 2), 1 / (len(known) - known.sum() + 2))
    fit, inputs = np.array([1.0, 0.0]), np.stack([output, np.ones(len(output))], axis=1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ fit, -30, 30)))
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        fit = fit - np.clip(np.linalg.solve(curve, inputs.T @ (p - aim) + 1e-3 * (fit - [1, 0])), -1, 1)
    network.slope, network.offset = float(fit[0]), float(fit[1])
    secrets = np.sort(network.probabilities([parts[i] for i in kept_back if labels[i] == 1]))
    network.threshold = max(0.5, float(secrets[int((1 - recall) * len(secrets))]))
    return network


def labelled_candidates(docs: DataFrame, text: str = "text", max_texts: int = 20_000) -> DataFrame:
    """Candidates as ``before``, ``candidate``, ``after`` and ``secret``, labelled by the patterns.

    A candidate inside what a pattern finds is a secret.  They come from ``max_texts`` texts on
    average at most, drawn from the whole table by a hash of the text.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for whole in batch["text"].to_pylist():
                known = known_secrets(whole)
                rows += [(*_with_context(whole, a, b), any(s < b and a < e for s, e, _ in known)) for a, b in candidates(whole)]
            kinds = (pa.string(), pa.string(), pa.string(), pa.bool_())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 4, kinds)], names=["before", "candidate", "after", "secret"])

    docs = docs.select(F.col(text).alias("text")).where("text is not null")
    share = min(1.0, max_texts / max(docs.count(), 1))
    drawn = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    return drawn.mapInArrow(judge, "before string, candidate string, after string, secret boolean")


def fit_secrets(findings: DataFrame, max_rows: int = 6000, recall: float = 0.95) -> SecretNetwork:
    """A network trained on labelled findings (``before``, ``candidate``, ``after``, ``secret``).

    Each different candidate of up to ``LONGEST_LEARNED`` characters counts once.  At most ``max_rows``
    of each label are taken, those with the least hashes.
    """
    findings = findings.where("secret is not null").where(F.length("candidate") <= LONGEST_LEARNED).groupBy("candidate").agg(
        F.min(F.struct(F.coalesce("before", F.lit("")), F.coalesce("after", F.lit("")))).alias("around"), F.max("secret").alias("secret")
    ).checkpoint()
    rows = []
    for secret in (True, False):
        rows += findings.where(F.col("secret") == secret).orderBy(F.xxhash64("candidate"), "candidate").limit(max_rows).collect()
    parts = [(r["around"][0], r["candidate"], r["around"][1]) for r in rows]
    return fit_network(parts, np.array([float(r["secret"]) for r in rows]), recall)


def find_secrets(network: SecretNetwork, text: str = "text") -> Column:
    """All secrets of a text as an array of ``kind``, ``start``, ``end`` and ``score``.

    Positions count characters from 0, and ``end`` is exclusive.  What a pattern finds always
    stays, with its kind and a score of 1; such spans can overlap if their kinds differ.  Candidates
    that touch none of them are judged by ``network`` and have the kind ``learned``.  Spans
    are ordered by start, then by kind as listed.  Null and empty texts have none.
    """

    def find(column: pa.Array) -> pa.Array:
        spans, parts, places = [], [], []
        for row, whole in enumerate(column.to_pylist()):
            found = [(start, end, kind, 1.0) for start, end, kind in known_secrets(whole or "")]
            for a, b in candidates(whole or ""):
                if not any(s < b and a < e for s, e, _, _ in found):
                    parts.append(_with_context(whole, a, b))
                    places.append((row, a, b))
            spans.append(found)
        for (row, a, b), score in zip(places, network.probabilities(parts).tolist()):
            if score >= network.threshold:
                spans[row].append((a, b, LEARNED, score))
        order = [*PATTERNS, LEARNED]
        listed = [[{"kind": k, "start": s, "end": e, "score": p} for s, e, k, p in sorted(row, key=lambda x: (x[0], order.index(x[2])))] for row in spans]
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
        return pa.array(listed, pa.list_(kind))

    made = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"
    return F.arrow_udf(find, made).asNondeterministic()(F.col(text))
