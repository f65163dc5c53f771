"""Incremental campaign products on Structured Streaming.

Feeds land as files; each stream reads them with the declared schema and a
``foreachBatch`` sink does three idempotent steps per micro-batch:

1. land the batch's raw rows under ``landing/batch=<id>`` (overwrite, so a retried
   batch replaces its own rows and never doubles them);
2. rebuild the product for the flights the batch touched, from every landed row of
   those flights (late, repeated and older-revision rows are handled by the same
   batch logic, and airborne windows are recomputed from all rows seen so far);
3. replace those flights' partitions of the output table with dynamic partition
   overwrite, and record per flight the batch that rebuilt it and its row count in
   a small manifest (also partitioned by flight), so a flight whose rebuild is
   empty reads as empty.

Progress lives in the streaming checkpoint, so a restarted query resumes at the
first unfinished batch.  Work per batch is proportional to the flights it touches,
not to the whole table; the nitrate and core streams go further and recompute
only the 10 s buckets a batch touched, unless the batch brings a newer revision
or moves the airborne window.  Airborne windows alone are maintained with true per-flight
state (``applyInPandasWithState``).
"""

from __future__ import annotations

import os
import sys
from functools import reduce
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from sortie.functions.timefn import add_seconds, day_start, floor_time, micros
from sortie.operators import sizedist
from sortie.operators.joins import bounded_broadcast, materialize
from sortie.operators.revisions import latest_revision
from sortie.plans import feeds
from sortie.functions.names import base_name, claimed_flight, particle_file_type
from sortie.session import checkpoint_root, path_exists, pin_utc, scratch_path
from sortie.sources.tables import SCHEMAS

MAX_KEYS_PER_BATCH = 100_000


def file_glob(path: str) -> str:
    """A source path for a file stream: a directory as is, a single file as a one-file glob."""
    if os.path.isdir(path) or path.endswith("/") or not os.path.splitext(path)[1]:
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of landed table ``name`` at ``path`` in arrival order."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(file_glob(path))


def _keys(batch: DataFrame, col: str) -> list:
    """Distinct values of a key column in one micro-batch (a few flights or files)."""
    rows = batch.select(col).distinct().limit(MAX_KEYS_PER_BATCH + 1).collect()
    if len(rows) > MAX_KEYS_PER_BATCH:
        raise ValueError(f"a micro-batch touches more than {MAX_KEYS_PER_BATCH} keys; lower maxFilesPerTrigger")
    return [r[0] for r in rows if r[0] is not None]


class Landing:
    """Raw rows of one feed, one folder per micro-batch, partitioned by a key column."""

    def __init__(self, spark: SparkSession, path: str, name: str, key: str = "flightNumber"):
        self.spark, self.path, self.name, self.key = spark, path, name, key

    def write(self, batch: DataFrame, batch_id: int) -> None:
        writer = batch.write.mode("overwrite")
        if self.key:
            writer = writer.partitionBy(self.key)
        writer.parquet(f"{self.path}/batch={batch_id}")

    def read(self, keys: Sequence | None = None) -> DataFrame:
        schema = T.StructType(SCHEMAS[self.name].fields + [T.StructField("batch", T.LongType())])
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema).drop("batch")
        df = self.spark.read.schema(schema).option("basePath", self.path).parquet(self.path)
        if keys is not None:
            df = df.where(F.col(self.key).isin(list(keys)))
        return df.drop("batch")


class TextLanding(Landing):
    """Particle-text lines partitioned by the claimed flight of their file, so a rebuild reads its files only."""

    def write(self, batch: DataFrame, batch_id: int) -> None:
        claimed = claimed_flight(base_name(F.col("path")))
        batch.withColumn("claimed", claimed).write.mode("overwrite").partitionBy("claimed").parquet(
            f"{self.path}/batch={batch_id}"
        )

    def read(self, keys: Sequence | None = None) -> DataFrame:
        """Lines of files claimed by ``keys`` (and of files whose name claims no flight)."""
        extra = [T.StructField("batch", T.LongType()), T.StructField("claimed", T.StringType())]
        schema = T.StructType(SCHEMAS[self.name].fields + extra)
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema).drop("batch", "claimed")
        df = self.spark.read.schema(schema).option("basePath", self.path).parquet(self.path)
        if keys is not None:
            df = df.where(F.col("claimed").isin(list(keys)) | F.col("claimed").isNull())
        return df.drop("batch", "claimed")


class FlightTable:
    """Output table rebuilt per flight, with a manifest of the last rebuild of each flight."""

    def __init__(self, spark: SparkSession, path: str, columns: Sequence[str]):
        self.spark, self.path, self.columns = spark, path, list(columns)

    def replace(self, rows: DataFrame, flights: Sequence[str], batch_id: int) -> None:
        rows = rows.select(*self.columns).cache()
        try:
            counts = {r["flightNumber"]: r["n"] for r in rows.groupBy("flightNumber").agg(F.count(F.lit(1)).alias("n")).collect()}
            if counts:
                rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("flightNumber").parquet(
                    f"{self.path}/data"
                )
        finally:
            rows.unpersist()
        manifest = self.spark.createDataFrame(
            [(f, int(batch_id), int(counts.get(f, 0))) for f in flights],
            "flightNumber string, batch long, n_rows long",
        )
        manifest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("flightNumber").parquet(
            f"{self.path}/manifest"
        )

    def read(self, schema: T.StructType) -> DataFrame:
        data_path, manifest_path = f"{self.path}/data", f"{self.path}/manifest"
        if not path_exists(self.spark, manifest_path):
            return self.spark.createDataFrame([], schema)
        live = (
            self.spark.read.schema("batch long, n_rows long, flightNumber string")
            .parquet(manifest_path)
            .where(F.col("n_rows") > 0)
            .select("flightNumber")
        )
        if not path_exists(self.spark, data_path):
            return self.spark.createDataFrame([], schema)
        data = self.spark.read.schema(schema).parquet(data_path)
        return data.join(bounded_broadcast(live), "flightNumber", "left_semi").select(*[f.name for f in schema.fields])


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


# ----------------------------------------------------------------------------- nitrates


def _hour(col) -> Column:
    """Hours since the epoch of a timestamp: the landing partition that holds its buckets."""
    return F.floor(micros(col) / F.lit(3_600_000_000)).cast("long")


class HourLanding(Landing):
    """Landing partitioned by flight and hour, so the rows of a few buckets are read by pruning."""

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("hour", _hour(F.col("date"))).write.mode("overwrite").partitionBy("flightNumber", "hour").parquet(
            f"{self.path}/batch={batch_id}"
        )

    def read_with_batch(self, flights: Sequence, hours: Sequence | None = None) -> DataFrame:
        """Landed rows of ``flights`` (and ``hours``) with their ``batch`` and ``hour`` partition values."""
        extra = [T.StructField("batch", T.LongType()), T.StructField("hour", T.LongType())]
        schema = T.StructType(SCHEMAS[self.name].fields + extra)
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).option("basePath", self.path).parquet(self.path)
        df = df.where(F.col("flightNumber").isin(list(flights)))
        if hours is not None:
            df = df.where(F.col("hour").isin(list(hours)))
        return df

    def read(self, keys: Sequence | None = None) -> DataFrame:
        if keys is None:
            raise ValueError("read the landing per flight")
        return self.read_with_batch(keys).drop("batch", "hour")


def _swap_buckets(current: DataFrame, flights: list, touched: DataFrame, recomputed: DataFrame, columns: list) -> DataFrame:
    """Rows of ``flights`` with the ``touched`` (flight, date) buckets replaced by ``recomputed``."""
    kept = current.where(F.col("flightNumber").isin(flights)).join(touched, ["flightNumber", "date"], "left_anti")
    return kept.select(*columns).unionByName(recomputed.select(*columns))


def _publish(table: FlightTable, parts: list, flights: list, batch_id: int, columns: list) -> None:
    """Write the rebuilt rows of ``flights`` in one replace (materialized first, since they read the table)."""
    if not parts:
        return
    out = reduce(lambda a, b: a.unionByName(b), [p.select(*columns) for p in parts])
    table.replace(materialize(out), flights, batch_id)


class NitrateStream:
    """10 s NO and NO2 kept current while nitrate samples stream in.

    A batch that brings a flight's highest revision so far rebuilds that flight
    from all of its landed rows (older-revision buckets must go).  Any other batch
    only recomputes the 10 s buckets it touched at the flight's current revision:
    their rows are read from the hour partitions of the landing, aggregated, and
    swapped into the flight's rows of the output table.  Rows of an older revision
    touch nothing.  Work per batch thus follows the batch, not the flight's length.
    """

    COLUMNS = ["flightNumber", "date", "no_mr", "no_u", "no_lod", "no2_mr", "no2_u", "no2_lod"]

    def __init__(self, spark: SparkSession, state_dir: str, core: DataFrame):
        self.spark = spark
        self.landing = HourLanding(spark, f"{state_dir}/landing/nitrate_samples", "nitrate_samples")
        self.table = FlightTable(spark, f"{state_dir}/tidy_nitrates", self.COLUMNS)
        self.revisions = f"{state_dir}/revisions"
        self.core = core

    def _revisions(self, batch: DataFrame, batch_id: int, flights: list) -> DataFrame:
        """Per touched flight: the highest revision landed so far, and before this batch.

        Each batch records its own highest revision per flight in a small table,
        so the comparison never scans the landed rows.
        """
        mine = batch.groupBy("flightNumber").agg(F.max("revision").alias("revision"))
        mine.write.mode("overwrite").parquet(f"{self.revisions}/batch={batch_id}")
        seen = self.spark.read.schema("flightNumber string, revision long, batch long").parquet(self.revisions)
        return bounded_broadcast(
            seen.where(F.col("flightNumber").isin(flights))
            .groupBy("flightNumber")
            .agg(
                F.max("revision").alias("_new"),
                F.max(F.when(F.col("batch") != batch_id, F.col("revision"))).alias("_old"),
            )
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        flights = _keys(batch, "flightNumber")
        if not flights:
            return
        self.landing.write(batch, batch_id)
        revs = self._revisions(batch, batch_id, flights)
        newer = F.col("_old").isNull() | (F.col("_new") > F.col("_old"))
        full = _keys(revs.where(newer), "flightNumber")
        current = revs.where(~newer).select("flightNumber", F.col("_new").alias("revision"))
        touched = bounded_broadcast(
            batch.join(current, ["flightNumber", "revision"], "left_semi")
            .select("flightNumber", floor_time("date", 10).alias("date"))
            .distinct()
        )
        partial = _keys(touched, "flightNumber")
        windows = bounded_broadcast(feeds.flight_windows(self.core.where(F.col("flightNumber").isin(full + partial))))
        parts = []
        if full:
            landed = self.landing.read(full)
            parts.append(feeds.tidy_nitrates(latest_revision(landed), windows))
        if partial:
            hours = _keys(touched.select(_hour(F.col("date")).alias("h")), "h")
            rows = (
                self.landing.read_with_batch(partial, hours)
                .drop("batch", "hour")
                .withColumn("_b", floor_time("date", 10))
                .join(touched.withColumnRenamed("date", "_b"), ["flightNumber", "_b"], "left_semi")
                .drop("_b")
            )
            recomputed = feeds.tidy_nitrates(latest_revision(rows), windows)
            parts.append(_swap_buckets(self.result(), partial, touched, recomputed, self.COLUMNS))
        _publish(self.table, parts, full + partial, batch_id, self.COLUMNS)

    def result(self) -> DataFrame:
        schema = T.StructType(
            [T.StructField("flightNumber", T.StringType()), T.StructField("date", T.TimestampType())]
            + [T.StructField(c, T.DoubleType()) for c in self.COLUMNS[2:]]
        )
        return self.table.read(schema)


def stream_nitrates_10s(
    spark: SparkSession, nitrate_path: str, core: DataFrame, state_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Run the nitrate stream over every file available now; return the maintained table."""
    pin_utc(spark)
    sink = NitrateStream(spark, state_dir, core)
    stream = read_stream(spark, nitrate_path, "nitrate_samples", files_per_trigger)
    _run(stream.writeStream.foreachBatch(sink), f"{state_dir}/checkpoint")
    return sink.result()


# ----------------------------------------------------------------------------- core


class CoreStream:
    """10 s core table kept current while core samples stream in; windows follow all rows seen.

    Each batch records, per flight and revision, its first and last airborne time
    in a small table, from which the airborne window before and after the batch
    follows without reading landed rows.  A batch that brings a newer revision or
    moves the window rebuilds the flight from all of its landed rows.  Any other
    batch recomputes only the buckets its current-revision rows touch (a second's
    32 samples may reach into the next bucket), from the hour partitions of the
    landing, and swaps them into the flight's rows.
    """

    COLUMNS = ["flightNumber", "date", *feeds.FAST_CORE_VARIABLES, "O3_TECO", "RH_LIQ"]
    SPANS = "flightNumber string, revision long, first_airborne timestamp, last_airborne timestamp, batch long"

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.landing = HourLanding(spark, f"{state_dir}/landing/core_samples", "core_samples")
        self.table = FlightTable(spark, f"{state_dir}/core_10s", self.COLUMNS)
        self.spans = f"{state_dir}/airborne_spans"

    def _windows(self, batch: DataFrame, batch_id: int, flights: list) -> DataFrame:
        """Per flight: newest revision and airborne window, before this batch and with it."""
        airborne = F.when(F.col("airborne"), F.col("date"))
        mine = batch.groupBy("flightNumber", "revision").agg(
            F.min(airborne).alias("first_airborne"), F.max(airborne).alias("last_airborne")
        )
        mine.write.mode("overwrite").parquet(f"{self.spans}/batch={batch_id}")
        seen = self.spark.read.schema(self.SPANS).parquet(self.spans).where(F.col("flightNumber").isin(flights))
        earlier = F.col("batch") != batch_id
        tops = seen.groupBy("flightNumber").agg(
            F.max("revision").alias("_new"), F.max(F.when(earlier, F.col("revision"))).alias("_old")
        )
        at_new = F.col("revision") == F.col("_new")
        at_old = earlier & (F.col("revision") == F.col("_old"))
        return bounded_broadcast(
            seen.join(tops, "flightNumber")
            .groupBy("flightNumber", "_new", "_old")
            .agg(
                F.min(F.when(at_new, F.col("first_airborne"))).alias("startDate"),
                F.max(F.when(at_new, F.col("last_airborne"))).alias("endDate"),
                F.min(F.when(at_old, F.col("first_airborne"))).alias("_old_start"),
                F.max(F.when(at_old, F.col("last_airborne"))).alias("_old_end"),
            )
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        flights = _keys(batch, "flightNumber")
        if not flights:
            return
        self.landing.write(batch, batch_id)
        spans = self._windows(batch, batch_id, flights)
        windows = bounded_broadcast(
            spans.where(F.col("startDate").isNotNull()).select(
                "flightNumber", "startDate", "endDate", day_start("startDate").alias("dateOfFlight")
            )
        )
        changed = (
            F.col("_old").isNull()
            | (F.col("_new") > F.col("_old"))
            | ~F.col("startDate").eqNullSafe(F.col("_old_start"))
            | ~F.col("endDate").eqNullSafe(F.col("_old_end"))
        )
        full = _keys(spans.where(changed), "flightNumber")
        current = spans.where(~changed).select("flightNumber", F.col("_new").alias("revision"))
        rows_now = batch.join(current, ["flightNumber", "revision"], "left_semi")
        last_sample = add_seconds(F.col("date"), F.lit((feeds.FAST_RATE_HZ - 1) / feeds.FAST_RATE_HZ))
        touched = bounded_broadcast(
            rows_now.select("flightNumber", F.explode(F.array(floor_time("date", 10), floor_time(last_sample, 10))).alias("date"))
            .distinct()
        )
        partial = _keys(touched, "flightNumber")
        parts = []
        if full:
            parts.append(feeds.core_10s(latest_revision(self.landing.read(full)), windows))
        if partial:
            # rows of a touched bucket, and of the bucket before it, whose samples may spill over
            sources = touched.select(
                "flightNumber", F.explode(F.array(F.col("date"), add_seconds(F.col("date"), F.lit(-10.0)))).alias("_rb")
            ).distinct()
            hours = _keys(sources.select(_hour(F.col("_rb")).alias("h")), "h")
            rows = (
                self.landing.read_with_batch(partial, hours)
                .drop("batch", "hour")
                .withColumn("_rb", floor_time("date", 10))
                .join(F.broadcast(sources), ["flightNumber", "_rb"], "left_semi")
                .drop("_rb")
            )
            recomputed = feeds.core_10s(latest_revision(rows), windows).join(touched, ["flightNumber", "date"], "left_semi")
            parts.append(_swap_buckets(self.result(), partial, touched, recomputed, self.COLUMNS))
        _publish(self.table, parts, full + partial, batch_id, self.COLUMNS)

    def result(self) -> DataFrame:
        schema = T.StructType(
            [T.StructField("flightNumber", T.StringType()), T.StructField("date", T.TimestampType())]
            + [T.StructField(c, T.DoubleType()) for c in self.COLUMNS[2:]]
        )
        return self.table.read(schema)


def stream_core_10s(spark: SparkSession, core_path: str, state_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    pin_utc(spark)
    sink = CoreStream(spark, state_dir)
    stream = read_stream(spark, core_path, "core_samples", files_per_trigger)
    _run(stream.writeStream.foreachBatch(sink), f"{state_dir}/checkpoint")
    return sink.result()


# ----------------------------------------------------------------------------- windows with state

WINDOW_STATE = "revision long, start_us long, end_us long"
WINDOW_OUTPUT = "flightNumber string, revision long, start_us long, end_us long"


def _update_window(key, chunks, state):
    """Per flight: keep the newest revision's first and last airborne time.

    Rows of the current revision widen the window, a higher revision restarts it
    from that revision's rows alone, and older revisions are ignored.
    """
    rev, start, end = state.get if state.exists else (None, None, None)
    for pdf in chunks:
        if pdf.empty:
            continue
        top = int(pdf["revision"].max())
        if rev is not None and top < rev:
            continue
        if rev is None or top > rev:
            rev, start, end = top, None, None
        air = pdf[(pdf["revision"] == rev) & pdf["airborne"].fillna(False).astype(bool)]
        if not air.empty:
            lo, hi = int(air["_us"].min()), int(air["_us"].max())
            start = lo if start is None else min(start, lo)
            end = hi if end is None else max(end, hi)
    state.update((rev, start, end))
    yield pd.DataFrame({"flightNumber": [key[0]], "revision": [rev], "start_us": [start], "end_us": [end]})


class WindowSink:
    """Writes updated windows into a small table partitioned by flight."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("flightNumber").parquet(self.path)

    def result(self) -> DataFrame:
        schema = T.StructType(
            [
                T.StructField("flightNumber", T.StringType()),
                T.StructField("revision", T.LongType()),
                T.StructField("start_us", T.LongType()),
                T.StructField("end_us", T.LongType()),
            ]
        )
        if not path_exists(self.spark, self.path):
            rows = self.spark.createDataFrame([], schema)
        else:
            rows = self.spark.read.schema(schema).parquet(self.path)
        return rows.where(F.col("start_us").isNotNull()).select(
            "flightNumber",
            F.timestamp_micros("start_us").alias("startDate"),
            F.timestamp_micros("end_us").alias("endDate"),
            day_start(F.timestamp_micros("start_us")).alias("dateOfFlight"),
        )


def stream_flight_windows(spark: SparkSession, core_path: str, state_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Airborne windows maintained with per-flight streaming state."""
    pin_utc(spark)
    # The state function travels to the Python workers by value, so they need not
    # have this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    stream = read_stream(spark, core_path, "core_samples", files_per_trigger).select(
        "flightNumber", "revision", "airborne", micros("date").alias("_us")
    )
    updates = stream.groupBy("flightNumber").applyInPandasWithState(
        _update_window, WINDOW_OUTPUT, WINDOW_STATE, "update", GroupStateTimeout.NoTimeout
    )
    sink = WindowSink(spark, f"{state_dir}/windows")
    _run(updates.writeStream.outputMode("update").foreachBatch(sink), f"{state_dir}/checkpoint")
    return sink.result()


# ----------------------------------------------------------------------------- merged


FEED_TABLES = ("core_samples", "nitrate_samples", "fgga_samples", "instrument_text")


class MergedStream:
    """Merged 10 s table maintained while all four feeds stream in with their own delays.

    The feeds are read as one unioned stream (by column name), so every micro-batch
    sees a consistent set of landed rows and no two rebuilds of a flight race.
    """

    COLUMNS = ["flightNumber", "date", "ALT_GIN", "O3_TECO", "no_mr", "no2_mr", "co2_drymole", "ch4_drymole", "org", "mass_bc_ugm3"]

    def __init__(self, spark: SparkSession, state_dir: str, flight_list: DataFrame):
        self.spark = spark
        self.flight_list = flight_list
        self.landings = {
            name: (TextLanding if name == "instrument_text" else Landing)(spark, f"{state_dir}/landing/{name}", name)
            for name in FEED_TABLES
        }
        self.table = FlightTable(spark, f"{state_dir}/merged", self.COLUMNS)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # The batch is read once, and no task holds more of it than a split of a file.
        staged = scratch_path(self.spark, "merged-batch")
        batch.write.partitionBy("_feed").parquet(staged)
        touched: set[str] = set()
        for name in FEED_TABLES:
            if not path_exists(self.spark, f"{staged}/_feed={name}"):
                continue
            part = self.spark.read.schema(SCHEMAS[name]).parquet(f"{staged}/_feed={name}")
            self.landings[name].write(part, batch_id)
            if name == "instrument_text":
                touched.update(self._flights_of_text(part))
            else:
                touched.update(_keys(part, "flightNumber"))
        if not touched:
            return
        flights = self._same_aircraft(sorted(touched))
        self.table.replace(self._rebuild(flights), flights, batch_id)

    def _same_aircraft(self, flights: list[str]) -> list[str]:
        """Touched flights plus every flight of their aircraft: particle rows move between them."""
        aircraft = self.flight_list.where(F.col("flightNumber").isin(flights)).select("aircraft")
        same = _keys(self.flight_list.join(aircraft, "aircraft", "left_semi"), "flightNumber")
        return sorted(set(flights) | set(same))

    def _flights_of_text(self, text: DataFrame) -> list[str]:
        """Flights of the aircraft that flew the claimed flights of these particle files."""
        files = text.select("path").distinct()
        claimed = files.select(claimed_flight(base_name(F.col("path"))).alias("claimed"))
        aircraft = self.flight_list.join(claimed, self.flight_list["flightNumber"] == claimed["claimed"]).select("aircraft")
        return _keys(self.flight_list.join(aircraft, "aircraft", "left_semi"), "flightNumber")

    def _rebuild(self, flights: list[str]) -> DataFrame:
        core = self.landings["core_samples"].read(flights)
        windows = bounded_broadcast(feeds.flight_windows(core))
        dim = bounded_broadcast(feeds.flight_dimension(self.flight_list, windows))
        text = (
            self.landings["instrument_text"]
            .read(flights)
            .where(claimed_flight(base_name(F.col("path"))).isin(flights))
            .dropDuplicates(["path", "line_no"])
        )
        merged = feeds.merge_feeds(
            feeds.core_10s(latest_revision(core), windows),
            [
                feeds.tidy_nitrates(latest_revision(self.landings["nitrate_samples"].read(flights)), windows),
                feeds.fgga_10s(latest_revision(self.landings["fgga_samples"].read(flights))),
                feeds.tidy_particles(text, dim, "AMS"),
                feeds.tidy_particles(text, dim, "SP2"),
            ],
        )
        return merged.where(F.col("flightNumber").isin(flights))

    def result(self) -> DataFrame:
        schema = T.StructType(
            [T.StructField("flightNumber", T.StringType()), T.StructField("date", T.TimestampType())]
            + [T.StructField(c, T.DoubleType()) for c in self.COLUMNS[2:]]
        )
        return self.table.read(schema)


def stream_merged_series(
    spark: SparkSession, paths: dict[str, str], flight_list: DataFrame, state_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Run the four feed streams as one query until every available file is consumed."""
    pin_utc(spark)
    streams = [read_stream(spark, paths[name], name, files_per_trigger).withColumn("_feed", F.lit(name)) for name in FEED_TABLES]
    unioned = streams[0]
    for s in streams[1:]:
        unioned = unioned.unionByName(s, allowMissingColumns=True)
    sink = MergedStream(spark, state_dir, flight_list)
    _run(unioned.writeStream.foreachBatch(sink), f"{state_dir}/checkpoint")
    return sink.result()


# ----------------------------------------------------------------------------- size distributions


def complete_files(lines: DataFrame) -> DataFrame:
    """Paths whose three-block layout is whole: lines 1..max all present, two blank lines,
    and the same number of data lines in each block."""
    blanks = lines.where(F.col("line") == "").groupBy("path").agg(F.sort_array(F.collect_list("line_no")).alias("_b"))
    stats = lines.groupBy("path").agg(F.count(F.lit(1)).alias("_n"), F.max("line_no").alias("_max"))
    s = stats.join(blanks, "path")
    b1, b2 = F.element_at("_b", 1), F.element_at("_b", 2)
    block1 = b1 - 2
    block2 = b2 - b1 - 2
    block3 = F.col("_max") - b2 - 1
    whole = (F.col("_n") == F.col("_max")) & (F.size("_b") == 2) & (block1 == block2) & (block2 == block3)
    return s.where(whole).select("path")


class SizeStream:
    """Regrids each particle-size file once, as soon as all of its lines have landed."""

    COLUMNS = ["path", "scan", "seconds_since_midnight", "diameter_start", "diameter_end", "range", "n_out"]

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.landing = TextLanding(spark, f"{state_dir}/landing/instrument_text", "instrument_text")
        self.out = f"{state_dir}/size_distributions"
        self.finished = f"{state_dir}/finished_files"

    def _done(self, batch_id: int) -> DataFrame:
        """Files that other batches have regridded; a batch that runs again redoes its own."""
        if not path_exists(self.spark, self.finished):
            return self.spark.createDataFrame([], "path string")
        finished = self.spark.read.schema("path string, batch bigint").parquet(self.finished)
        return finished.where(F.col("batch") != batch_id).select("path")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        smps = batch.where(particle_file_type(base_name(F.col("path"))) == "SMPS")
        paths = _keys(smps, "path")
        if not paths:
            return
        self.landing.write(smps, batch_id)
        claims = _keys(smps.select(claimed_flight(base_name(F.col("path"))).alias("c")), "c")
        lines = self.landing.read(claims).where(F.col("path").isin(paths)).dropDuplicates(["path", "line_no"])
        ready = bounded_broadcast(complete_files(lines).join(self._done(batch_id), "path", "left_anti"))
        todo = lines.join(ready, "path", "left_semi")
        result = sizedist.size_distributions(sizedist.parse_size_scans(todo)).select(*self.COLUMNS)
        result.write.mode("overwrite").parquet(f"{self.out}/batch={batch_id}")
        ready.write.mode("overwrite").parquet(f"{self.finished}/batch={batch_id}")

    def result(self) -> DataFrame:
        if not path_exists(self.spark, self.out):
            return self.spark.createDataFrame(
                [], "path string, scan long, seconds_since_midnight double, diameter_start double, diameter_end double, range double, n_out double"
            )
        return self.spark.read.parquet(self.out).select(*self.COLUMNS)


def stream_size_distributions(spark: SparkSession, text_path: str, state_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    pin_utc(spark)
    sink = SizeStream(spark, state_dir)
    stream = read_stream(spark, text_path, "instrument_text", files_per_trigger)
    _run(stream.writeStream.foreachBatch(sink), f"{state_dir}/checkpoint")
    return sink.result()


def new_state_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one streaming job's checkpoint, landing and output tables."""
    checkpoint_root(spark)
    return scratch_path(spark, name)
