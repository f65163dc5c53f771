"""The secret scan on texts with planted keys.  All keys and passwords are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from sortie.llm.secret_scan import FILTERS, SLICE, SecretNetwork, find_secrets, fit_network, fit_secrets, known_secrets, labelled_candidates

HEX, DIGITS = "0123456789abcdef", "0123456789"


def string_of(letters, size, seed):
    return "".join(random.Random(seed).choices(letters, k=size))


def test_patterns_take_leftmost_matches_and_drop_short_values():
    assert known_secrets('Token = "abcdef" x') == [(0, 15, "assign")]
    # The first match takes "token" as its value; it is too short, and nothing is searched inside it.
    assert known_secrets("password=token: abcdefgh") == []
    assert known_secrets("AKIA" + "A" * 15) == []
    assert known_secrets("AKIA" + "A" * 16) == [(0, 20, "access")]
    assert known_secrets(f"secret:{'a1' * 12}") == [(0, 31, "assign"), (7, 31, "hex")]
    # Only ASCII letters match in either case: neither the long s nor the Kelvin sign does.
    assert known_secrets("ſecret=abcdefgh toKen=abcdefgh") == []


def planted(spark):
    """Texts with assigned keys, and with long numbers that are none."""
    rows = []
    for i in range(400):
        key = f'token = "{string_of(HEX, 40, i)}"' if i % 2 else f"order {string_of(DIGITS, 18, i)}"
        rows.append((i, f"some words {i} {key} and more words"))
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_the_network_finds_unseen_keys_that_no_pattern_covers(spark):
    network = fit_secrets(labelled_candidates(planted(spark)))
    assert 0.5 <= network.threshold < 1
    # Upper-case letters and a label that the patterns don't know.
    texts = [f"bearer {string_of(HEX, 40, 1000 + i).upper()} x" for i in range(100)] + [f"order {string_of(DIGITS, 18, 1000 + i)} x" for i in range(100)]
    odd = [None, "", "☃" * 30, "g" * 50, "☃ token=abcdefgh", "x " * 100_000 + "token=abcdefgh"]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts + odd)], "doc_id long, text string, spans string")
    got = {r.doc_id: [tuple(s)[:3] for s in r.found] for r in table.select("doc_id", find_secrets(network).alias("found")).collect()}
    assert sum(got[i] == [("learned", 7, 47)] for i in range(100)) >= 90
    assert sum(got[i] == [] for i in range(100, 200)) >= 98
    assert [got[i] for i in range(200, 206)] == [[], [], [], [], [("assign", 2, 16)], [("assign", 200_000, 200_014)]]


def test_nothing_is_learned_without_findings(spark):
    empty = spark.createDataFrame([], "text string")
    assert fit_secrets(labelled_candidates(empty)).threshold == np.inf
    assert empty.select(find_secrets(fit_secrets(labelled_candidates(empty)))).count() == 0


def test_long_candidates_are_read_whole():
    parts = [("", string_of(HEX, 20, 1), ""), ("a ", string_of(HEX, 2 * SLICE + 77, 2), " b")]
    network = fit_network([("", string_of(HEX if i % 2 else DIGITS, 20, i), "") for i in range(80)], np.arange(80) % 2.0)
    pooled = network._pool(parts)
    assert np.allclose(pooled[0], network._pool(parts[:1])[0])
    doubled = SecretNetwork(network.weights)._pool([("a ", parts[1][1] * 2, " b")])[0]
    assert np.allclose(doubled[FILTERS : 2 * FILTERS], pooled[1][FILTERS : 2 * FILTERS], atol=1e-3)
