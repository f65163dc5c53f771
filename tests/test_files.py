"""Raw files read from storage round-trip to the landed tables' shapes."""

from __future__ import annotations

import os

from sortie.plans import products
from sortie.plans.catalog import file_catalog
from sortie.plans.feeds import Campaign
from sortie.sources.files import list_files, read_text_lines
from sortie.sources.particles import particle_wide
from support import assert_same_rows, rows_of_spark


def _write_text_files(spark, sf001: str, root: str) -> list[tuple]:
    rows = spark.read.parquet(f"{sf001}/instrument_text.parquet").select("path", "line_no", "line").collect()
    files: dict[str, list] = {}
    for r in rows:
        files.setdefault(r["path"], []).append((r["line_no"], r["line"]))
    for path, lines in files.items():
        full = os.path.join(root, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", newline="") as f:
            f.write("\n".join(line for _, line in sorted(lines)) + "\n")
    return [(r["path"], r["line_no"], r["line"]) for r in rows]


def test_text_lines_round_trip_the_landed_table(spark, sf001, scratch):
    root = os.path.join(scratch, "landed")
    expected = _write_text_files(spark, sf001, root)
    got = read_text_lines(spark, root)
    assert got.columns == ["path", "line_no", "line"]
    assert_same_rows(rows_of_spark(got), expected, got.columns)
    wide = particle_wide(got, "AMS")
    assert wide.count() == particle_wide(spark.read.parquet(f"{sf001}/instrument_text.parquet"), "AMS").count()


def test_blank_lines_and_line_endings(spark, scratch):
    root = os.path.join(scratch, "text")
    os.makedirs(root)
    with open(os.path.join(root, "a.csv"), "w", newline="") as f:
        f.write("h1,h2\r\n1,2\r\n\r\n3,4")
    with open(os.path.join(root, "b.csv"), "w", newline="") as f:
        f.write("only\n")
    with open(os.path.join(root, "skip.txt"), "w") as f:
        f.write("not a csv\n")
    got = sorted(tuple(r) for r in read_text_lines(spark, root).collect())
    assert got == [("a.csv", 1, "h1,h2"), ("a.csv", 2, "1,2"), ("a.csv", 3, ""), ("a.csv", 4, "3,4"), ("b.csv", 1, "only")]


def test_file_listing_has_sizes_and_never_needs_contents(spark, scratch):
    root = os.path.join(scratch, "archive")
    os.makedirs(os.path.join(root, "q0001"))
    with open(os.path.join(root, "q0001", "core_20260406_r1_q0001.nc"), "wb") as f:
        f.write(b"x" * 123)
    listing = list_files(spark, root, relative=True)
    assert listing.columns == ["path", "size_bytes", "modified"]
    assert [(r["path"], r["size_bytes"]) for r in listing.collect()] == [("q0001/core_20260406_r1_q0001.nc", 123)]
    plan = listing._jdf.queryExecution().executedPlan().toString()
    assert "content" not in plan.split("ReadSchema")[-1].split("]")[0]


def test_catalog_from_listed_files_matches_the_catalog_from_the_listing_table(spark, sf001, scratch):
    root = os.path.join(scratch, "landed_archive")
    paths = [r["path"] for r in spark.read.parquet(f"{sf001}/file_listing.parquet").select("path").collect()]
    for p in paths:
        full = os.path.join(root, p)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "wb") as f:
            f.write(b"\0")
    listed = list_files(spark, root, relative=True)
    assert sorted(r["path"] for r in listed.collect()) == sorted(paths)
    got = file_catalog(listed, Campaign(spark, sf001).windows())
    expected = products.file_catalog(spark, sf001)
    assert_same_rows(rows_of_spark(got), rows_of_spark(expected.select(*got.columns)), got.columns)
