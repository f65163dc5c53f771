"""The campaign build: stage tables in dependency order, atomic, restartable, with CSV exports."""

from __future__ import annotations

import os

import pytest

from sortie.plans import build, feeds, products


def _files(folder: str) -> dict[str, float]:
    out = {}
    for dirpath, _, names in os.walk(folder):
        for n in names:
            p = os.path.join(dirpath, n)
            out[p] = os.path.getmtime(p)
    return out


def test_failed_stage_stops_the_run_and_a_rerun_resumes(spark, sf001, scratch, monkeypatch):
    out = os.path.join(scratch, "campaign")

    def broken(*args, **kwargs):
        raise RuntimeError("particle files unreadable")

    monkeypatch.setattr(feeds, "tidy_particles", broken)
    with pytest.raises(RuntimeError, match="unreadable"):
        build.build_campaign(spark, sf001, out)
    assert os.path.isdir(os.path.join(out, "flight_windows"))
    assert not os.path.exists(os.path.join(out, "tidy_ams")), "a failed stage must leave no table"
    assert not os.path.exists(os.path.join(out, "merged_series"))
    before = _files(os.path.join(out, "flight_windows"))

    monkeypatch.undo()
    counts = {r["table"]: r["n_rows"] for r in build.build_campaign(spark, sf001, out).collect()}
    assert list(counts) == list(build.BUILD_ORDER)
    assert _files(os.path.join(out, "flight_windows")) == before, "finished stages are not rewritten"
    for name in build.BUILD_ORDER:
        assert counts[name] == getattr(products, name)(spark, sf001).count(), name
    for name in ("merged_series", "bottle_merge"):
        assert os.path.exists(os.path.join(out, "csv", name, "_SUCCESS"))

    again = {r["table"]: r["n_rows"] for r in build.build_campaign(spark, sf001, out).collect()}
    assert again == counts


def test_exported_merge_reads_back_with_na_for_nulls(spark, sf001, scratch):
    out = os.path.join(scratch, "campaign")
    build.build_campaign(spark, sf001, out)
    csv = spark.read.option("header", True).option("nullValue", "NA").csv(os.path.join(out, "csv", "merged_series"))
    table = spark.read.parquet(os.path.join(out, "merged_series"))
    assert csv.count() == table.count()
    assert set(csv.columns) == set(table.columns)
    lines = spark.read.text(os.path.join(out, "csv", "merged_series")).collect()
    assert any(",NA" in r[0] for r in lines[1:])
