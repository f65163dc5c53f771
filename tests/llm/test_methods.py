"""The numeric cores of the corpus operators against brute force."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa

from sortie.llm.language_model import PIECE, MarkovModel, log10_likelihood
from sortie.llm.near_copies import alignment_similarity
from sortie.llm.packing import best_boundaries
from sortie.llm.warc import reachable
from sortie.llm.words import split_words


def test_words_of_odd_texts():
    texts = ["a  b\ta", None, "", "  ", "é b", "b" * 3_000_000]
    found = [(w.rows[i], w.hashes[a:b].tolist()) for w in split_words(pa.array(texts)) for i, (a, b) in enumerate(zip(w.first, w.first[1:]))]
    assert [len(h) for _, h in found] == [3, 0, 0, 0, 2, 1]
    assert found[0][1][0] == found[0][1][2] != found[0][1][1] == found[4][1][1]


def test_boundaries_have_the_least_padding():
    lengths, counts = np.array([1, 2, 5, 6, 9, 20]), np.array([5, 1, 7, 2, 4, 1])
    cost = lambda bounds: sum(n * min(b for b in bounds if b >= x) for x, n in zip(lengths, counts))
    least = min(cost((*c, 20)) for c in itertools.combinations(lengths[:-1].tolist(), 2))
    assert cost(best_boundaries(lengths, counts, 3)) == least


def test_only_the_chain_from_the_start_is_reachable():
    kept = reachable(np.array([0, 10, 15, 30, 40]), np.array([10, 30, 40, 50, 50]))
    assert kept.tolist() == [True, True, False, True, False]
    assert reachable(np.array([5]), np.array([9])).tolist() == [False]


def test_alignment_counts_shingles_in_order():
    a = np.arange(100, dtype=np.uint64)
    assert alignment_similarity(a, a, 0.8) == 1.0
    assert alignment_similarity(a, a[::-1].copy(), 0.8) < 0.1
    assert math.isclose(alignment_similarity(a, a[:90], 0.8), 0.9)


def test_likelihood_equals_the_plain_forward_recursion():
    random = np.random.default_rng(3)
    start, move, emit = random.dirichlet(np.ones(3)), random.dirichlet(np.ones(3), 3), random.dirichlet(np.ones(7), 3).T
    first = np.array([0, 1, 4, 4 + 2 * PIECE + 9])
    symbols = random.integers(0, 7, first[-1])
    for value, a, b in zip(log10_likelihood(MarkovModel(start, move, emit), symbols, first), first, first[1:]):
        state, total = start * emit[symbols[a]], 0.0
        for s in symbols[a + 1 : b]:
            total += math.log10(state.sum())
            state = (state / state.sum()) @ move * emit[s]
        assert math.isclose(value, total + math.log10(state.sum()), rel_tol=1e-9)
