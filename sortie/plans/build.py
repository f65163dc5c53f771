"""Building the campaign tables in dependency order, and refreshing the merge in place.

``build_campaign`` writes every stage as a table under one output folder; each
downstream stage reads the written tables of its inputs, so a stage is computed
once and lineage stays short.  A stage is written to a staging folder and renamed
into place only when complete, so a stopped run never leaves a partial table, and
a rerun skips every stage whose table already exists.

``refresh_merged`` keeps a merged table current as new file revisions land: it
records the revisions (and a fingerprint of the particle rows) used for each
flight, writes new rows for the flights whose inputs changed, and switches to them
in one step.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortie.operators import sizedist
from sortie.operators.joins import bounded_broadcast, materialize
from sortie.operators.revisions import latest_revision, latest_revisions
from sortie.operators.spatial import build_polygons
from sortie.plans import bottles as bottle_plans
from sortie.plans import catalog as catalog_plans
from sortie.plans import feeds, reports
from sortie.plans.feeds import Campaign
from sortie.session import path_exists


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _publish(spark: SparkSession, staging: str, path: str) -> None:
    src, fs = _fs(spark, staging)
    dst, _ = _fs(spark, path)
    if fs.exists(dst):
        raise FileExistsError(f"{path} exists; the new table is in {staging}")
    if not fs.rename(src, dst):
        raise OSError(f"could not move {staging} to {path}")


def _staging_path(path: str) -> str:
    parent, name = path.rstrip("/").rsplit("/", 1)
    return f"{parent}/_staging/{name}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write a table atomically: into a new staging folder, then renamed into place.

    Nothing is overwritten: an existing table at ``path`` raises an error.
    """
    staging = _staging_path(path)
    writer = df.write.mode("error")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    _publish(df.sparkSession, staging, path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def export_csv(df: DataFrame, path: str) -> None:
    """CSV with a header line, nulls written as NA and no row-name column, published atomically."""
    staging = _staging_path(path)
    df.write.mode("error").option("header", True).option("nullValue", "NA").option(
        "timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    ).csv(staging)
    _publish(df.sparkSession, staging, path)


BUILD_ORDER = (
    "file_catalog",
    "flight_windows",
    "tidy_ams",
    "tidy_sp2",
    "tidy_nitrates",
    "core_10s",
    "fgga_10s",
    "merged_series",
    "tidy_lab_results",
    "bottle_merge",
    "merged_regions",
    "size_distributions",
)
PARTITIONED = {"merged_series": ("flightNumber",)}


def build_campaign(spark: SparkSession, root: str, out: str, export: bool = True) -> DataFrame:
    """Build and write every campaign table from the landed tables at ``root`` into ``out``.

    Returns one row per written table with its row count.  Stages whose table is
    already present are skipped, so a rerun after a stop resumes where it stopped;
    any failing stage raises and stops the run.
    """
    c = Campaign(spark, root)
    t = c.tables

    def table(name: str) -> DataFrame:
        return read_table(spark, f"{out}/{name}")

    def windows() -> DataFrame:
        return bounded_broadcast(table("flight_windows"))

    def flights() -> DataFrame:
        return bounded_broadcast(feeds.flight_dimension(t.flight_list, table("flight_windows")))

    stages: dict[str, Callable[[], DataFrame]] = {
        "file_catalog": lambda: catalog_plans.file_catalog(t.file_listing, c.windows()),
        "flight_windows": lambda: feeds.flight_windows(t.core_samples),
        "tidy_ams": lambda: feeds.tidy_particles(t.instrument_text, flights(), "AMS"),
        "tidy_sp2": lambda: feeds.tidy_particles(t.instrument_text, flights(), "SP2"),
        "tidy_nitrates": lambda: feeds.tidy_nitrates(c.nitrate_current(), windows()),
        "core_10s": lambda: feeds.core_10s(c.core_current(), windows()),
        "fgga_10s": lambda: feeds.fgga_10s(c.fgga_current()),
        "merged_series": lambda: feeds.merge_feeds(
            table("core_10s"),
            [table("tidy_nitrates"), table("fgga_10s"), table("tidy_ams"), table("tidy_sp2")],
        ).select(*feeds.MERGED_COLUMNS),
        "tidy_lab_results": lambda: bottle_plans.tidy_lab_results(t.bottle_results),
        "bottle_merge": lambda: bottle_plans.bottle_merge(table("tidy_lab_results"), table("merged_series"), flights()),
        "merged_regions": lambda: reports.merged_regions(
            table("merged_series").join(
                t.flight_list.where(F.col("kind") == "test").select("flightNumber"), "flightNumber", "left_anti"
            ),
            build_polygons(t.region_vertices),
        ),
        "size_distributions": lambda: sizedist.size_distributions(sizedist.parse_size_scans(t.instrument_text)),
    }
    counts = []
    for name in BUILD_ORDER:
        path = f"{out}/{name}"
        if not path_exists(spark, path):
            write_table(stages[name](), path, PARTITIONED.get(name, ()))
        counts.append((name, table(name).count()))
    if export:
        for name in ("merged_series", "bottle_merge"):
            csv_path = f"{out}/csv/{name}"
            if not path_exists(spark, csv_path):
                export_csv(table(name), csv_path)
    return spark.createDataFrame(counts, "table string, n_rows long")


# ----------------------------------------------------------------------------- refresh

# What a flight's merged rows depend on: revisions, and the particle rows that fall to it.
INPUTS = ("core", "nitrates", "fgga", "particles_n", "particles_hash")
RECORD_SCHEMA = "flightNumber string, " + ", ".join(f"{c} long" for c in INPUTS) + ", part string, version long"


def input_record(c: Campaign) -> DataFrame:
    """Per flight: newest revision of each feed and a fingerprint of its particle rows.

    Particle files are named after the first flight of a day, and their rows go to the flight
    that was airborne.  The fingerprint covers the rows as assigned, so it changes with the file
    and with any airborne window that decides where the rows go, and only for flights concerned.
    """
    t = c.tables
    revisions = None
    for feed, table in (("core", t.core_samples), ("nitrates", t.nitrate_samples), ("fgga", t.fgga_samples)):
        newest = latest_revisions(table).withColumnRenamed("revision", feed)
        revisions = newest if revisions is None else revisions.join(newest, "flightNumber", "full")
    hashes = None
    for kind, columns in (("AMS", feeds.AMS_SPECIES), ("SP2", feeds.SP2_COLUMNS)):
        rows = feeds.particle_dated(feeds.particle_wide(t.instrument_text, kind), c.flights())
        rows = rows.select("flightNumber", F.xxhash64(F.lit(kind), "date", *columns).alias("_h"))
        hashes = rows if hashes is None else hashes.union(rows)
    particles = hashes.groupBy("flightNumber").agg(F.count(F.lit(1)).alias("particles_n"), F.bit_xor("_h").alias("particles_hash"))
    return revisions.join(particles, "flightNumber", "full").select("flightNumber", *INPUTS)


def merged_for_flights(c: Campaign, flights: DataFrame) -> DataFrame:
    """merged_series restricted to ``flights``, a table of codes; feeds are reduced to them first."""
    t, chosen = c.tables, bounded_broadcast(flights.select("flightNumber"))
    of = lambda rows: rows.join(chosen, "flightNumber", "left_semi")
    merged = feeds.merge_feeds(
        feeds.core_10s(latest_revision(of(t.core_samples)), c.windows()),
        [
            feeds.tidy_nitrates(latest_revision(of(t.nitrate_samples)), c.windows()),
            feeds.fgga_10s(latest_revision(of(t.fgga_samples))),
            *[of(feeds.tidy_particles(t.instrument_text, c.flights(), kind)) for kind in ("AMS", "SP2")],
        ],
    )
    return merged.select(*feeds.MERGED_COLUMNS)


def _current_record(spark: SparkSession, table_dir: str) -> DataFrame:
    records = spark.read.schema(RECORD_SCHEMA).parquet(f"{table_dir}/record")
    return records.where(F.col("version") == F.lit(records.agg(F.max("version")).first()[0]))


def _publish_merged(c: Campaign, table_dir: str, version: int, changed: DataFrame, current: DataFrame, kept: DataFrame | None) -> None:
    """Write the rows of ``changed`` flights beside the old ones, then switch to them with a new record."""
    part = f"part-{uuid.uuid4().hex}"
    merged_for_flights(c, changed).write.parquet(f"{table_dir}/data/part={part}")
    record = current.join(changed, "flightNumber", "left_semi").withColumn("part", F.lit(part))
    if kept is not None:
        record = record.unionByName(kept.join(changed, "flightNumber", "left_anti").drop("version"))
    write_table(record, f"{table_dir}/record/version={version}")


def write_merged(c: Campaign, table_dir: str, version: int = 0) -> None:
    """Full build of a refreshable merged table with its input record."""
    current = materialize(input_record(c))
    _publish_merged(c, table_dir, version, current.select("flightNumber"), current, None)


def read_merged(spark: SparkSession, table_dir: str) -> DataFrame:
    """The merged table as the newest record names its parts; older parts stay for readers that began before."""
    kinds = {"flightNumber": "string", "date": "timestamp"}
    schema = ", ".join(f"{x} {kinds.get(x, 'double')}" for x in feeds.MERGED_COLUMNS)
    data = spark.read.schema(f"{schema}, part string").parquet(f"{table_dir}/data")
    live = bounded_broadcast(_current_record(spark, table_dir).select("flightNumber", "part"))
    return data.join(live, ["flightNumber", "part"], "left_semi").select(*feeds.MERGED_COLUMNS)


def _changed(current: DataFrame, previous: DataFrame) -> DataFrame:
    before = previous.select("flightNumber", *[F.col(x).alias(f"_{x}") for x in INPUTS])
    same = reduce(lambda a, b: a & b, [F.col(x).eqNullSafe(F.col(f"_{x}")) for x in INPUTS])
    return current.join(before, "flightNumber", "full").where(~same).select("flightNumber")


def changed_flights(c: Campaign, table_dir: str) -> DataFrame:
    """Flights whose recorded inputs differ from the current ones (new and vanished flights too)."""
    return _changed(input_record(c), _current_record(c.spark, table_dir))


def refresh_merged(c: Campaign, table_dir: str, version: int) -> DataFrame:
    """Rebuild only changed flights; return the whole table after the refresh.

    ``version`` must be higher than that of the last build.  A reader sees the table either as it
    was or wholly refreshed, since one rename publishes the new record, and a refresh that
    stops midway leaves the table as it was.
    """
    current, previous = materialize(input_record(c)), _current_record(c.spark, table_dir)
    changed = materialize(_changed(current, previous))
    if not changed.isEmpty():
        _publish_merged(c, table_dir, version, changed, current, previous)
    return read_merged(c.spark, table_dir)
