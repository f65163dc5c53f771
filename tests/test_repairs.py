"""Worked cases: equal values, large negatives, existing tables and repeated batches."""

from __future__ import annotations

import math

import pytest

from sortie.functions.values import pseudo_log
from sortie.operators.clipping import sigma_clip
from sortie.plans.build import write_table
from sortie.plans.feeds import Campaign
from sortie.streaming.incremental import SizeStream


def test_clipping_keeps_equal_values_and_runs_to_its_end(spark):
    rows = [("equal", 0.1)] * 3 + [("long", 0.0)] * 4 + [("long", 4.0**i) for i in range(14)]
    out = {r["g"]: r for r in sigma_clip(spark.createDataFrame(rows, "g string, x double"), ["g"]).collect()}
    assert out["equal"]["n_kept"] == 3 and out["equal"]["background"] == pytest.approx(0.1)
    kept, rounds = [x for g, x in rows if g == "long"], 0
    while True:
        m = sum(kept) / len(kept)
        s = math.sqrt(sum((x - m) ** 2 for x in kept) / (len(kept) - 1))
        left = [x for x in kept if abs(x - m) <= 3 * s]
        if len(left) == len(kept):
            break
        kept, rounds = left, rounds + 1
    assert (out["long"]["n_kept"], out["long"]["rounds"]) == (len(kept), rounds)


def test_pseudo_log_of_large_negative_values(spark):
    df = spark.createDataFrame([(-5e5,), (-1e9,), (0.0,), (3.0,)], "x double").select("x", pseudo_log("x", 1.0).alias("y"))
    for r in df.collect():
        assert r["y"] == pytest.approx(math.asinh(r["x"] / 2) / math.log(10), rel=1e-12)


def test_a_second_write_is_refused(spark, scratch):
    write_table(spark.range(3).toDF("a"), f"{scratch}/t")
    with pytest.raises(FileExistsError):
        write_table(spark.range(5).toDF("a"), f"{scratch}/t")
    assert spark.read.parquet(f"{scratch}/t").count() == 3


def test_size_stream_gives_the_same_table_when_a_batch_runs_again(spark, sf001, scratch):
    lines = Campaign(spark, sf001).tables.instrument_text
    sink = SizeStream(spark, scratch)
    sink(lines, 0)
    first = sink.result().count()
    sink(lines, 0)
    assert first > 0 and sink.result().count() == first
