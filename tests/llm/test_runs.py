"""Runs of repeated words against a search over all periods.  All texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sortie.llm.runs import find_runs, repeated_runs


def naive_runs(words):
    """Every longest stretch with a period, kept if no smaller period fits it."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            stretch = words[i : j + q]
            smaller = any(stretch[p:] == stretch[:-p] for p in range(1, q))
            if j > i and len(stretch) >= max(6, 4 * q) and not smaller:
                found.append((i, len(stretch), q))
            i = j if j > i else i + 1
    return sorted(found)


def mixed_words(seed):
    """Words of which some stretches repeat back to back."""
    r = random.Random(seed)
    words = []
    for _ in range(r.randrange(1, 12)):
        part = [f"w{r.randrange(4)}" for _ in range(r.randrange(1, 6))]
        words += (part * 9)[: r.randrange(1, 30)]
    return words


def test_runs_equal_a_search_over_all_periods():
    for seed in range(400):
        words = mixed_words(seed)
        numbers = [int(w[1:]) for w in words]
        assert find_runs(numbers) == naive_runs(words)


def test_documents_with_odd_rows(spark):
    long = [f"x{i}" for i in range(700)] * 9
    texts = [None, "", " \t\n", "a a a a a", "a a a a a a", "é  é\té é\né é", " ".join(long), " ".join(long)]
    texts += [" ".join(mixed_words(seed)) for seed in range(400, 460)]
    rows = [(i // 2, t, "x", "y") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed string").repartition(3)
    got = docs.select("text", repeated_runs("text").alias("found")).collect()
    assert len(got) == len(texts)
    for text, found in got:
        words = (text or "").split()
        runs = [(0, 6300, 700)] if words == long else naive_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in found["runs"]] == runs
        assert found["n_words"] == len(words)
        assert found["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string")
    assert docs.select(repeated_runs("text").alias("r")).where(F.col("r.n_words") >= 0).count() == 0
