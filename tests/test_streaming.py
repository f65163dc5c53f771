"""Streaming products equal their batch versions once every file is consumed, across a restart.

Each test splits a landed table into several files whose rows are spread by a hash, so
rows reach the stream out of time order, repeated rows land in different files, and
older revisions can arrive after newer ones.  The stream consumes the first files,
stops, and is started again on the same state folder after the remaining files land.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from sortie.operators.revisions import latest_revision
from sortie.plans import feeds, products
from sortie.streaming import incremental
from support import assert_same_rows, rows_of_spark

N_FILES = 4


def _chunks(spark, table_file: str, n: int = N_FILES, key: tuple[str, ...] = ()):
    df = spark.read.parquet(table_file)
    cols = list(key) or [c for c in df.columns if not str(df.schema[c].dataType).startswith("Array")]
    tagged = df.withColumn("_chunk", F.pmod(F.xxhash64(*cols, F.monotonically_increasing_id() if not key else F.lit(0)), F.lit(n)))
    return [tagged.where(F.col("_chunk") == k).drop("_chunk") for k in range(n)]


def _land(parts, folder: str) -> None:
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(folder)


def _feed_dir(scratch: str, name: str) -> str:
    return os.path.join(scratch, "feeds", name)


def test_nitrate_stream_matches_batch_after_restart(spark, sf001, scratch):
    parts = _chunks(spark, f"{sf001}/nitrate_samples.parquet")
    core = spark.read.parquet(f"{sf001}/core_samples.parquet")
    src, state = _feed_dir(scratch, "nitrate_samples"), tempfile.mkdtemp(prefix="state-", dir=scratch)
    _land(parts[:2], src)
    first = incremental.stream_nitrates_10s(spark, src, core, state, files_per_trigger=1)
    seen = parts[0].unionByName(parts[1])
    expected_first = feeds.tidy_nitrates(latest_revision(seen), F.broadcast(feeds.flight_windows(core)))
    assert_same_rows(rows_of_spark(first), rows_of_spark(expected_first.select(*first.columns)), first.columns)
    _land(parts[2:], src)
    final = incremental.stream_nitrates_10s(spark, src, core, state, files_per_trigger=1)
    expected = products.tidy_nitrates(spark, sf001)
    assert_same_rows(rows_of_spark(final), rows_of_spark(expected.select(*final.columns)), final.columns)


def test_core_stream_and_window_state_match_batch_after_restart(spark, sf001, scratch):
    parts = _chunks(spark, f"{sf001}/core_samples.parquet", key=("flightNumber", "date", "revision"))
    src = _feed_dir(scratch, "core_samples")
    core_state = tempfile.mkdtemp(prefix="core-", dir=scratch)
    window_state = tempfile.mkdtemp(prefix="windows-", dir=scratch)
    _land(parts[:2], src)
    incremental.stream_core_10s(spark, src, core_state, files_per_trigger=1)
    incremental.stream_flight_windows(spark, src, window_state, files_per_trigger=1)
    _land(parts[2:], src)
    core = incremental.stream_core_10s(spark, src, core_state, files_per_trigger=1)
    windows = incremental.stream_flight_windows(spark, src, window_state, files_per_trigger=1)
    expected_core = products.core_10s(spark, sf001)
    assert_same_rows(rows_of_spark(core), rows_of_spark(expected_core.select(*core.columns)), core.columns)
    expected_windows = products.flight_windows(spark, sf001)
    assert_same_rows(rows_of_spark(windows), rows_of_spark(expected_windows.select(*windows.columns)), windows.columns)


def test_merged_stream_matches_batch_with_feeds_at_different_delays(spark, sf001, scratch):
    state = tempfile.mkdtemp(prefix="merged-", dir=scratch)
    paths = {}
    later = []
    for i, name in enumerate(incremental.FEED_TABLES):
        key = ("path", "line_no") if name == "instrument_text" else ()
        parts = _chunks(spark, f"{sf001}/{name}.parquet", n=3, key=key)
        paths[name] = _feed_dir(scratch, name)
        first = 1 + (i % 2)
        _land(parts[:first], paths[name])
        later.append((parts[first:], paths[name]))
    flight_list = spark.read.parquet(f"{sf001}/flight_list.parquet")
    incremental.stream_merged_series(spark, paths, flight_list, state, files_per_trigger=1)
    for parts, folder in later:
        _land(parts, folder)
    out = incremental.stream_merged_series(spark, paths, flight_list, state, files_per_trigger=1)
    expected = products.merged_series(spark, sf001).select(*out.columns)
    assert_same_rows(rows_of_spark(out), rows_of_spark(expected), out.columns)
    assert out.count() == out.select("flightNumber", "date").distinct().count()


def test_merged_stream_holds_no_batch_of_raw_rows_in_memory(spark, sf001, scratch, monkeypatch):
    held = []
    flight_list = spark.read.parquet(f"{sf001}/flight_list.parquet")
    cache = type(flight_list).cache
    monkeypatch.setattr(type(flight_list), "cache", lambda df: held.append(df.columns) or cache(df))
    paths = {name: f"{sf001}/{name}.parquet" for name in incremental.FEED_TABLES}
    out = incremental.stream_merged_series(spark, paths, flight_list, tempfile.mkdtemp(prefix="merged-", dir=scratch))
    assert out.count() == products.merged_series(spark, sf001).count()
    assert [c for c in held if c != incremental.MergedStream.COLUMNS] == []


def test_size_stream_regrids_each_whole_file_once(spark, sf001, scratch):
    text = spark.read.parquet(f"{sf001}/instrument_text.parquet").where(F.col("path").contains("SMPS_"))
    paths = sorted(r[0] for r in text.select("path").distinct().collect())
    assert len(paths) >= 2
    src, state = _feed_dir(scratch, "instrument_text"), tempfile.mkdtemp(prefix="sizes-", dir=scratch)
    first_file = text.where(F.col("path") == paths[0])
    half = F.col("line_no") <= 3
    _land([first_file.where(half)], src)
    early = incremental.stream_size_distributions(spark, src, state, files_per_trigger=1)
    assert early.count() == 0, "an incomplete file must yield no rows"
    _land([first_file.where(~half), text.where(F.col("path") != paths[0])], src)
    _land([first_file], src)
    out = incremental.stream_size_distributions(spark, src, state, files_per_trigger=1)
    expected = products.size_distributions(spark, sf001).select(*out.columns)
    assert_same_rows(rows_of_spark(out), rows_of_spark(expected), out.columns)


def test_nitrate_stream_rebuilds_a_flight_when_a_newer_revision_arrives_late(spark, sf001, scratch):
    top = spark.read.parquet(f"{sf001}/nitrate_samples.parquet")
    # Made up for the test: an older revision of every flight, with shifted values.
    older = top.withColumn("revision", F.col("revision") - 1).withColumn("value", F.col("value") * 1.1 + 1.0)
    halves = [top.where(F.pmod(F.xxhash64("date", "name"), F.lit(2)) == k) for k in range(2)]
    core = spark.read.parquet(f"{sf001}/core_samples.parquet")
    src, state = _feed_dir(scratch, "nitrate_samples"), tempfile.mkdtemp(prefix="state-", dir=scratch)
    _land([older, halves[0], older.limit(500), halves[1]], src)
    out = incremental.stream_nitrates_10s(spark, src, core, state, files_per_trigger=1)
    expected = products.tidy_nitrates(spark, sf001)
    assert_same_rows(rows_of_spark(out), rows_of_spark(expected.select(*out.columns)), out.columns)


def test_core_stream_updates_buckets_in_the_middle_of_a_flight(spark, sf001, scratch):
    core = spark.read.parquet(f"{sf001}/core_samples.parquet")
    windows = products.flight_windows(spark, sf001).select("flightNumber", "startDate")
    inner = (F.unix_seconds(F.col("date")) - F.unix_seconds(F.col("startDate"))).between(95, 125)
    middle = core.join(F.broadcast(windows), "flightNumber").where(inner).drop("startDate")
    rest = core.join(middle.select("flightNumber", "date", "revision").distinct(), ["flightNumber", "date", "revision"], "left_anti")
    assert middle.count() > 0
    src, state = _feed_dir(scratch, "core_samples"), tempfile.mkdtemp(prefix="core-", dir=scratch)
    _land([rest, middle], src)
    out = incremental.stream_core_10s(spark, src, state, files_per_trigger=1)
    expected = products.core_10s(spark, sf001)
    assert_same_rows(rows_of_spark(out), rows_of_spark(expected.select(*out.columns)), out.columns)
