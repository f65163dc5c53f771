"""Proofs of a hash tree against trees that are hashed plainly.  All rows are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest

from sortie.llm.manifest import prove_rows, row_digest


def join_hash(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root, and for each leaf the siblings to the left and right on every level."""
    ways, nodes, below = [[] for _ in leaves], leaves, [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 3)
        for start in runs:
            run = nodes[start : start + 3]
            for i in range(len(run)):
                for leaf in below[start + i]:
                    ways[leaf].append((run[:i], run[i + 1 :]))
        below = [sum(below[i : i + 3], []) for i in runs]
        nodes = [join_hash(nodes[i : i + 3]) for i in runs]
    return nodes[0], ways


def expected(rows):
    trees = {}
    for source, key, leaf, found in rows:
        trees.setdefault(source, []).append((key is not None, key or 0, leaf, found))
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    made = [plain_tree([leaf for _, _, leaf, _ in sorted(trees[n])]) for n in names]
    root, upper = plain_tree([subroot for subroot, _ in made])
    for name, (subroot, ways), way in zip(names, made, upper):
        for (known, key, leaf, found), own in zip(sorted(trees[name]), ways):
            node = found
            for left, right in own + way:
                node = join_hash([*left, node, *right])
            yield key if known else None, leaf, subroot, root, tuple(s for left, right in own + way for s in left + right), node


@pytest.mark.parametrize("span", [1, 2, 7])
def test_proofs_equal_those_of_plain_trees(spark, span):
    sizes = {None: 1, "": 2, "a": 3, "B": 4, "é": 10, "large": 100}
    rows = [(source, i, join_hash([str(source), str(i)]), join_hash([str(source), str(i), "x" * (i % 2)])) for source, n in sizes.items() for i in range(n)]
    # Repeated rows, a repeated key and missing keys.
    rows += [rows[-1], rows[-1], ("large", 5, "0" * 64, "0" * 64), ("B", None, "1" * 64, "1" * 64), ("B", None, "2" * 64, "3" * 64)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "source string, doc_id long, leaf string, found string, tree string, position int")
    got = prove_rows(table.repartition(5), tree="source", key="doc_id", span=span).select("doc_id", "leaf", "subroot", "root", "proof", "folded")
    assert Counter((*r[:4], tuple(r[4]), r[5]) for r in got.collect()) == Counter(expected(rows))


@pytest.mark.parametrize("rows", [[], [("a", 1, "0" * 64, "0" * 64)]])
def test_none_or_one_row(spark, rows):
    got = prove_rows(spark.createDataFrame(rows, "source string, doc_id long, leaf string, found string"), tree="source", key="doc_id")
    assert [(r.subroot, r.root, r.proof, r.folded) for r in got.collect()] == [(leaf, leaf, [], leaf) for _, _, leaf, _ in rows]


def test_row_digest_has_lengths_and_marks_nulls(spark):
    row = spark.createDataFrame([(12, "é:", None)], "a int, b string, c string").select(row_digest("a", "b", "c")).first()
    assert row[0] == join_hash(["2:12", "3:é:", "-"])
