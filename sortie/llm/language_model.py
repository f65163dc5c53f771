"""A hidden Markov language model: training over a whole corpus and exact text likelihoods."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortie.llm.words import Words, split_words

# Tokens of a piece; a text's recursion runs over all its pieces at once.
PIECE = 128

# The hash that stands for the end of a text.
END = 0


@dataclass(frozen=True)
class Vocabulary:
    """The commonest tokens by ascending hash, and totals over all training tokens.

    Symbols are positions in ``hashes``; one more symbol stands for all other words and the
    last for the end of a text.
    """

    hashes: np.ndarray
    counts: np.ndarray
    end_count: float
    tokens: float
    distinct: float

    @property
    def size(self) -> int:
        return len(self.hashes) + 2

    @property
    def base_total(self) -> float:
        """The denominator of the smoothed unigram share."""
        return self.tokens + 0.5 * (self.distinct + 1)

    @property
    def other_total(self) -> float:
        """The denominator of a word's share among the words outside ``hashes``."""
        known = len(self.hashes) + (self.end_count > 0)
        return self.tokens - self.counts.sum() - self.end_count + 0.5 * (self.distinct - known + 1)

    def symbols(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """All tokens of some documents as symbols, and where each document's begin."""
        found = np.full(len(words.hashes), len(self.hashes))
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, words.hashes), len(self.hashes) - 1)
            found = np.where(self.hashes[at] == words.hashes, at, found)
        return np.insert(found, words.first[1:], self.size - 1), words.first + np.arange(len(words.first))


@dataclass(frozen=True)
class MarkovModel:
    """Probabilities of the first state, of the next state, and of each symbol (row) in each state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [w.hashes for w in split_words(batch["text"], lower=True)]
        hashes, counts = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *parts]), return_counts=True)
        columns = [np.append(hashes.view(np.int64), END), np.append(counts, len(batch)).astype(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["token", "n"])


def count_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """``token`` (a hash) and ``n``, how often it occurs in all texts; each text has one end."""
    counted = docs.select(F.col(text).alias("text")).mapInArrow(_count_tokens, "token bigint, n bigint")
    return counted.groupBy("token").agg(F.sum("n").alias("n"))


def learn_vocabulary(counts: DataFrame, size: int = 65536) -> Vocabulary:
    """The ``size`` commonest words of a token count, and its totals."""
    tokens, distinct, end = counts.agg(F.sum("n"), F.count("*"), F.sum(F.when(F.col("token") == END, F.col("n")))).first()
    top = counts.where(F.col("token") != END).orderBy(F.desc("n"), "token").limit(size).toArrow()
    hashes, n = top["token"].to_numpy().astype(np.int64).view(np.uint64), top["n"].to_numpy().astype(float)
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], n[order], float(end or 0), float(tokens or 0), float(distinct or 0))


def _pieces(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and document of all pieces, the longest first."""
    lengths = np.diff(first)
    number = -(-lengths // PIECE)
    owner = np.repeat(np.arange(len(lengths)), number)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
    start = first[owner] + place * PIECE
    length = np.minimum(PIECE, first[owner + 1] - start)
    order = np.argsort(-length, kind="stable")
    return start[order], length[order], owner[order]


def _expected_counts(model: MarkovModel, symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected first states, moves and emissions of all pieces by the forward-backward recursion."""
    start, length, _ = _pieces(first)
    states, steps = len(model.start), int(length[0])
    active = np.searchsorted(-length, -np.arange(steps), side="left")
    forward = np.zeros((steps, len(start), states))
    emitted = [model.emit[symbols[start[: active[t]] + t]] for t in range(steps)]
    for t, m in enumerate(active):
        now = (forward[t - 1, :m] @ model.move if t else model.start) * emitted[t]
        forward[t, :m] = now / now.sum(axis=1, keepdims=True)
    moves, back = np.zeros((states, states)), np.ones((len(start), states))
    for t in range(steps - 1, -1, -1):
        m = active[t]
        posterior = forward[t, :m] * back[:m]
        forward[t, :m] = posterior / posterior.sum(axis=1, keepdims=True)
        if t:
            ahead = emitted[t] * back[:m]
            before = forward[t - 1, :m]
            ahead /= ((before @ model.move) * ahead).sum(axis=1, keepdims=True)
            moves += before.T @ ahead
            back[:m] = ahead @ model.move.T
    at = np.concatenate([start[:m] + t for t, m in enumerate(active)])
    weights = np.concatenate([forward[t, :m] for t, m in enumerate(active)])
    emissions = np.stack([np.bincount(symbols[at], w, len(model.emit)) for w in weights.T], axis=1)
    return forward[0].sum(axis=0), moves * model.move, emissions


def _first_guess(vocabulary: Vocabulary, symbols: np.ndarray, first: np.ndarray, states: int, common: np.ndarray) -> np.ndarray:
    """Emissions if each document had one state, chosen by the word it uses most among ``common``."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    rank = common[symbols]
    kept = rank >= 0
    table = np.zeros((len(first) - 1, common.max(initial=0) + 1))
    np.add.at(table, (owner[kept], rank[kept]), 1)
    state = table.argmax(axis=1) % states
    return np.stack([np.bincount(symbols[state[owner] == k], minlength=vocabulary.size) for k in range(states)], axis=1).astype(float)


def train(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", states: int = 6, rounds: int = 3) -> MarkovModel:
    """Fit the model to all ``docs`` by Baum-Welch.

    Texts are taken in pieces of ``PIECE`` tokens.  In each round every partition adds up the
    expected moves and emissions of its pieces, and their sums over the corpus give the next
    model.  The first round puts each document into one state by its commonest frequent word.
    """
    spark, size = docs.sparkSession, vocabulary.size
    common = np.full(size, -1)
    top = np.argsort(-vocabulary.counts)[: 8 * states]
    common[top] = np.arange(len(top))
    schema = "symbol int, " + ", ".join(f"s{k} double" for k in range(states))
    model = None
    for _ in range(rounds + 1):
        shared = spark.sparkContext.broadcast((vocabulary, model))

        def gather(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            vocabulary, model = shared.value
            # The last rows hold the moves from each state and the first states.
            total = np.zeros((size + states + 1, states))
            for batch in batches:
                for words in split_words(batch["text"], lower=True):
                    symbols, first = vocabulary.symbols(words)
                    if model is None:
                        total[:size] += _first_guess(vocabulary, symbols, first, states, common)
                    else:
                        begun, moves, emissions = _expected_counts(model, symbols, first)
                        total += np.concatenate([emissions, moves, begun[None]])
            filled = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(filled.astype(np.int32)), *map(pa.array, total[filled].T)], names=["symbol", *(f"s{k}" for k in range(states))])

        sums = docs.select(F.col(text).alias("text")).mapInArrow(gather, schema).groupBy("symbol").agg(*[F.sum(f"s{k}").alias(f"s{k}") for k in range(states)])
        table, total = sums.toArrow(), np.zeros((size + states + 1, states))
        total[table["symbol"].to_numpy()] = np.stack([table[f"s{k}"].to_numpy() for k in range(states)], axis=1)
        shared.unpersist()
        emissions, moves, begun = total[:size], total[size : size + states], total[-1]
        # A little of the corpus-wide distribution keeps every symbol possible in every state.
        overall = (emissions.sum(axis=1) + 0.5) / (emissions.sum() + 0.5 * size)
        emit = (emissions + 50 * overall[:, None]) / (emissions.sum(axis=0) + 50)
        # Before any move is counted, states are taken to last.
        moves = moves + 1 if model else np.eye(states) * 50 * states + 1
        model = MarkovModel((begun + 1) / (begun + 1).sum(), moves / moves.sum(axis=1, keepdims=True), emit)
    return model


def log10_likelihood(model: MarkovModel, symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """log10 probability of each document's symbols by the scaled forward recursion.

    The recursion runs over all pieces side by side from every state; a document's pieces are
    then joined in order, which gives the same value as one pass from its first token.
    """
    start, length, owner = _pieces(first)
    states = len(model.start)
    passed = np.broadcast_to(np.eye(states), (len(start), states, states)).copy()
    scale = np.zeros(len(start))
    opening = np.isin(start, first[:-1])
    for t in range(int(length[0]) if len(length) else 0):
        m = int(np.searchsorted(-length, -t, side="left"))
        emitted = model.emit[symbols[start[:m] + t]][:, None, :]
        moved = passed[:m] @ model.move
        if t == 0:
            # The first token of a text follows no other.
            moved[opening[:m]] = passed[:m][opening[:m]]
        now = moved * emitted
        size = now.max(axis=(1, 2))
        passed[:m] = now / size[:, None, None]
        scale[:m] += np.log10(size)
    result, state = np.zeros(len(first) - 1), np.tile(model.start, (len(first) - 1, 1))
    place = (start - first[owner]) // PIECE
    order = np.argsort(place, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(place[order])) + 1) if len(order) else []:
        reached = np.einsum("ni,nij->nj", state[owner[group]], passed[group])
        size = reached.sum(axis=1)
        state[owner[group]] = reached / size[:, None]
        result[owner[group]] += np.log10(size) + scale[group]
    return result


def score_texts(docs: DataFrame, model: MarkovModel, vocabulary: Vocabulary, counts: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row: ``key``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Tokens are white-space separated words with A-Z in lower case, then one end.  ``score`` is
    the model's log10 probability of the whole text; a word outside the vocabulary has the
    probability of that symbol times the word's smoothed share among such words.
    ``base_score`` sums the smoothed unigram shares, and ``n_known`` counts the tokens that
    occur in training.  Words outside the vocabulary get their counts by a join; none of them
    is frequent.  Null and empty texts consist of their end.  Rows that share key and text
    are scored alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))

    @F.arrow_udf("array<bigint>")
    def others(column: pa.Array) -> pa.Array:
        found = []
        for words in split_words(column, lower=True):
            symbols, first = shared.value[0].symbols(words)
            hashes = np.insert(words.hashes, words.first[1:], np.uint64(END)).view(np.int64)
            # The end stays in as a mark of the row.
            kept = symbols >= shared.value[0].size - 2
            place = np.concatenate([[0], np.cumsum(kept)])[first]
            found.append(pa.LargeListArray.from_arrays(pa.array(place), pa.array(hashes[kept])).cast(pa.list_(pa.int64())))
        return pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int64()))

    @F.arrow_udf("struct<n_tokens: bigint, n_common: bigint, common: double, forward: double>")
    def forward(column: pa.Array) -> pa.Array:
        vocabulary, model = shared.value
        counts = np.concatenate([vocabulary.counts, [0.0, vocabulary.end_count]])
        shares = np.log10((counts + 0.5) / vocabulary.base_total)
        shares[-2] = 0.0
        parts = [np.zeros((4, 0))]
        for words in split_words(column, lower=True):
            symbols, first = vocabulary.symbols(words)
            known, common = (np.add.reduceat(x[symbols], first[:-1]) for x in ((counts > 0).astype(float), shares))
            parts.append(np.array([np.diff(first), known, common, log10_likelihood(model, symbols, first)]))
        n, known, common, likelihood = np.concatenate(parts, axis=1)
        columns = [pa.array(n.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(common), pa.array(likelihood)]
        return pa.StructArray.from_arrays(columns, names=["n_tokens", "n_common", "common", "forward"])

    rows = docs.select(F.col(key).alias("key"), F.xxhash64(key, text).alias("digest"), F.col(text).alias("text"))
    tokens = rows.select("digest", F.explode(others("text")).alias("token"))
    found = tokens.join(counts, "token", "left")
    mark, n = F.col("token") == END, F.coalesce("n", F.lit(0))
    copies = F.count(F.when(mark, 1))
    rare = found.groupBy("digest").agg(
        (F.count(F.when(~mark, 1)) / copies).alias("n_other"),
        (F.count(F.when(~mark & (n > 0), 1)) / copies).cast("long").alias("n_other_known"),
        (F.coalesce(F.sum(F.when(~mark, F.log10(n + 0.5))), F.lit(0.0)) / copies).alias("other"),
    )
    scored = rows.select("key", "digest", forward("text").alias("s")).join(rare, "digest")
    apart = lambda total: F.col("other") - F.col("n_other") * float(np.log10(total))
    return scored.select(
        F.col("key").alias(key),
        "s.n_tokens",
        (F.col("s.n_common") + F.col("n_other_known")).alias("n_known"),
        F.lit(int(vocabulary.tokens)).cast("long").alias("train_tokens"),
        (F.col("s.common") + apart(vocabulary.base_total)).alias("base_score"),
        (F.col("s.forward") + apart(vocabulary.other_total)).alias("score"),
    )
