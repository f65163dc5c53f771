"""Instrument feeds to the common 10-second clock.

Each feed is reduced to one row per flight and 10 s bucket before anything is
joined (aggregate before join), and each resampled feed is hash-partitioned on
``(flightNumber, bucket)``.  Chained aggregations whose keys all contain that pair
therefore run without a further exchange, and the merge of the five feeds joins
co-partitioned inputs.  Dimension tables (airborne windows, aircraft, revisions)
are measured and broadcast, so the high-rate rows are shuffled once per feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortie.functions.timefn import day_start, floor_time, micros, timestamp_from_seconds
from sortie.functions.values import apply_bias, mask_spikes, nan_to_null
from sortie.operators.intervals import range_join
from sortie.operators.joins import bounded_broadcast
from sortie.operators.revisions import latest_revision
from sortie.operators.timeseries import uncertainty_aggregates, weighted_aggregates
from sortie.sources.particles import AMS_SPECIES, SP2_COLUMNS, particle_wide
from sortie.sources.tables import FAST_CORE_VARIABLES, FGGA_GASES, FGGA_STATS, CampaignTables

BUCKET = "_b10"
FAST_RATE_HZ = 32
NITRATE_SPECIES = ("no", "no2")
NITRATE_STATS = ("mr", "u", "lod", "flag")
NITRATE_FLAGS_KEPT = (0.0, 1.0, 2.0)


def nitrate_name_parts(name: str) -> tuple[Column, Column, Column]:
    """Species, statistic and validity of a nitrate variable name '<spec>_<stat>'."""
    n = F.col(name)
    spec = F.substring_index(n, "_", 1)
    stat = F.substring_index(n, "_", -1)
    valid = spec.isin(*NITRATE_SPECIES) & stat.isin(*NITRATE_STATS) & (F.length(n) == F.length(spec) + F.length(stat) + 1)
    return spec, stat, valid


# --------------------------------------------------------------------------- windows


def flight_windows(core: DataFrame) -> DataFrame:
    """Airborne window of every flight from weight-off-wheels in its newest core revision.

    One pass over four core columns: first and last airborne time per flight and
    revision (a partial aggregate), then the newest revision's pair per flight.
    Flights whose newest revision never flies get no row.
    """
    per_revision = core.groupBy("flightNumber", "revision").agg(
        F.min(F.when(F.col("airborne"), F.col("date"))).alias("startDate"),
        F.max(F.when(F.col("airborne"), F.col("date"))).alias("endDate"),
    )
    newest = per_revision.groupBy("flightNumber").agg(
        F.max_by(F.struct("startDate", "endDate"), "revision").alias("w")
    )
    return (
        newest.select("flightNumber", "w.startDate", "w.endDate")
        .where(F.col("startDate").isNotNull())
        .withColumn("dateOfFlight", day_start("startDate"))
    )


def campaign_flights(flight_list: DataFrame, core: DataFrame, nitrates: DataFrame, fgga: DataFrame) -> DataFrame:
    """One row per flight: aircraft, kind, airborne window and the newest revision of each feed.

    Every feed is read once for its few columns, and all of them meet in a single aggregate.
    A window belongs to the newest core revision, so revision and time are compared as one number.
    """
    at = micros("date").cast("decimal(18,0)")
    later = F.when(F.col("airborne"), F.col("revision").cast("decimal(19,0)") * F.lit(10**18).cast("decimal(19,0)"))
    parts = {
        "aircraft": "string", "kind": "string", "core_revision": "bigint", "nitrate_revision": "bigint", "fgga_revision": "bigint",
        "_last": "decimal(38,0)", "_first": "decimal(38,0)",
    }
    part = lambda rows, **known: rows.select("flightNumber", *[known.get(c, F.lit(None)).cast(t).alias(c) for c, t in parts.items()])
    revision = F.col("revision")
    rows = (
        part(flight_list, aircraft=F.col("aircraft"), kind=F.col("kind"))
        .union(part(core, core_revision=revision, _last=later + at, _first=later - at))
        .union(part(nitrates, nitrate_revision=revision))
        .union(part(fgga, fgga_revision=revision))
    )
    flights = rows.groupBy("flightNumber").agg(*[F.max(c).alias(c) for c in parts])
    base = F.col("core_revision").cast("decimal(19,0)") * F.lit(10**18).cast("decimal(19,0)")
    # An older revision's times differ from the newest one's by whole steps of 10^18.
    time = lambda us: F.when((us > 0) & (us < 10**17), F.timestamp_micros(us.cast("bigint")))
    flights = flights.withColumns({"startDate": time(base - F.col("_first")), "endDate": time(F.col("_last") - base)}).drop("_first", "_last")
    return flights.withColumn("dateOfFlight", day_start("startDate"))


def flight_dimension(flight_list: DataFrame, windows: DataFrame) -> DataFrame:
    """Flights with aircraft, kind and airborne window (nulls where either side lacks the flight)."""
    return flight_list.join(windows, "flightNumber", "full")


# --------------------------------------------------------------------------- core


def unpack_samples(rows: DataFrame, arrays=FAST_CORE_VARIABLES, rate_hz: int = FAST_RATE_HZ) -> DataFrame:
    """One row per sample of the per-second arrays: sample ``j`` is at ``date + j/rate``.

    The number of samples is the longest non-null array; a shorter or null array
    gives null beyond its end, and NaN elements become null.
    """
    sizes = [F.when(F.col(a).isNotNull(), F.size(a)).otherwise(F.lit(0)) for a in arrays]
    n = F.greatest(*sizes) if len(sizes) > 1 else sizes[0]
    idx = F.when(n > 0, F.sequence(F.lit(0), n - 1))
    step_us = 1_000_000 // rate_hz
    out = rows.withColumn("_j", F.explode(idx))
    return out.withColumns(
        {
            "_sample_time": F.timestamp_micros(micros("date") + F.col("_j") * step_us),
            **{a: nan_to_null(F.get(F.col(a), F.col("_j")).cast("double")) for a in arrays},
        }
    )


def unpack_fast_core(core_current: DataFrame) -> DataFrame:
    """Timed rows of the 32 Hz core variables, current revision, repeated rows once."""
    rows = core_current.dropDuplicates(["flightNumber", "date"])
    samples = unpack_samples(rows.select("flightNumber", "date", *FAST_CORE_VARIABLES))
    return samples.select("flightNumber", F.col("_sample_time").alias("date"), *FAST_CORE_VARIABLES)


def sample_sums(rows: DataFrame, arrays=FAST_CORE_VARIABLES, rate_hz: int = FAST_RATE_HZ, seconds: int = 10) -> DataFrame:
    """Each row's arrays as a sum and a count per variable, without expanding the samples.

    A row gives one result for each time bucket that its samples reach, nearly always one:
    ``_bucket``, ``_part`` (from 0), ``_n`` samples, ``_s_<array>`` and ``_c_<array>``.  NaN and
    null samples are left out of sums and counts.
    """
    step, width = 1_000_000 // rate_hz, seconds * 1_000_000
    n = F.greatest(F.lit(0), *[F.coalesce(F.size(a), F.lit(0)) for a in arrays])
    into = F.pmod(micros("date"), F.lit(width))
    last = F.floor((into + F.greatest(n - 1, F.lit(0)) * step) / width).cast("int")
    parts = rows.withColumns({"_n_row": n, "_into": into, "_part": F.explode(F.sequence(F.lit(0), last))})
    edge = lambda part: F.least(F.greatest(F.ceil((part * width - F.col("_into")) / step), F.lit(0)), F.col("_n_row")).cast("int")
    parts = parts.withColumns({"_from": edge(F.col("_part")), "_n": edge(F.col("_part") + 1) - edge(F.col("_part"))})
    held = lambda a: F.filter(F.slice(a, F.col("_from") + 1, F.col("_n")), lambda x: x.isNotNull() & ~F.isnan(x))
    parts = parts.withColumns({a: held(a) for a in arrays})
    total = lambda a: F.aggregate(a, F.lit(0.0), lambda s, x: s + x)
    return parts.withColumns(
        {
            "_bucket": F.timestamp_micros(micros("date") - F.col("_into") + F.col("_part") * width),
            **{f"_s_{a}": total(a) for a in arrays},
            **{f"_c_{a}": F.coalesce(F.size(a), F.lit(0)) for a in arrays},
        }
    ).drop("_n_row", "_into", "_from", *arrays)


def core_10s(core_current: DataFrame, windows_b: DataFrame) -> DataFrame:
    """Core navigation (32 Hz) and ozone/humidity (1 Hz) means per flight and 10 s bucket.

    Rows inside the airborne window are reduced to sums and counts where they are read, then
    shuffled once by flight and bucket, where repeated rows are dropped and the rest added up.
    A bucket exists when it holds a sample.
    """
    w = windows_b.select("flightNumber", "startDate", "endDate")
    slow = ("O3_TECO", "RH_LIQ")
    rows = (
        core_current.join(w, "flightNumber")
        .where(F.col("date").between(F.col("startDate"), F.col("endDate")))
        .select("flightNumber", "date", *FAST_CORE_VARIABLES, *[nan_to_null(v).alias(v) for v in slow])
    )
    key = ["flightNumber", "_bucket"]
    parts = sample_sums(rows).repartition(*key).dropDuplicates([*key, "date"])
    # A row's slow values count once, in the bucket of its own time.
    own = {v: F.when(F.col("_part") == 0, F.col(v)) for v in slow}
    buckets = parts.groupBy(*key).agg(
        F.sum("_n").alias("_n"),
        *[F.try_divide(F.sum(f"_s_{v}"), F.sum(f"_c_{v}")).alias(v) for v in FAST_CORE_VARIABLES],
        *[F.avg(x).alias(v) for v, x in own.items()],
    )
    return buckets.where(F.col("_n") > 0).select("flightNumber", F.col("_bucket").alias("date"), *FAST_CORE_VARIABLES, *slow)


# --------------------------------------------------------------------------- nitrates


def nitrate_ticks(nitrate_current: DataFrame, windows_b: DataFrame) -> DataFrame:
    """One row per tick and species with mr, u, lod and flag, inside the airborne window.

    The long feed is shuffled once on ``(flight, 10 s bucket)``; every later
    aggregate of the nitrate chain groups by keys containing that pair, so it reuses
    this partitioning.  Repeated rows collapse in the per-tick pivot.
    """
    w = windows_b.select("flightNumber", "startDate", "endDate")
    spec, stat, valid = nitrate_name_parts("name")
    rows = (
        nitrate_current.where(valid)
        .join(w, "flightNumber")
        .where(F.col("date").between(F.col("startDate"), F.col("endDate")))
        .select("flightNumber", "date", spec.alias("spec"), stat.alias("stat"), nan_to_null("value").alias("value"))
        .withColumn(BUCKET, floor_time("date", 10))
        .repartition("flightNumber", BUCKET)
    )
    return rows.groupBy("flightNumber", BUCKET, "date", "spec").agg(
        *[F.max(F.when(F.col("stat") == s, F.col("value"))).alias(s) for s in NITRATE_STATS]
    )


def nitrates_10hz_bucketed(nitrate_current: DataFrame, windows_b: DataFrame) -> DataFrame:
    """Quality-filtered 0.1 s means per flight and species (flags 0, 1 and 2 admitted)."""
    ticks = nitrate_ticks(nitrate_current, windows_b).where(F.col("flag").isin(*NITRATE_FLAGS_KEPT))
    return ticks.groupBy("flightNumber", BUCKET, floor_time("date", 0.1).alias("date"), "spec").agg(
        F.avg("mr").alias("mr"), F.avg("u").alias("u"), F.avg("lod").alias("lod")
    )


def nitrates_10hz(nitrate_current: DataFrame, windows_b: DataFrame) -> DataFrame:
    return nitrates_10hz_bucketed(nitrate_current, windows_b).select("flightNumber", "date", "spec", "mr", "u", "lod")


def tidy_nitrates(nitrate_current: DataFrame, windows_b: DataFrame) -> DataFrame:
    """10 s NO and NO2: mean mixing ratio, RMS uncertainty and root-N LOD, one wide row per bucket."""
    fine = nitrates_10hz_bucketed(nitrate_current, windows_b).withColumn("mr", mask_spikes("mr"))
    per_spec = fine.groupBy("flightNumber", BUCKET, "spec").agg(*uncertainty_aggregates("mr", "u", "lod"))
    wide = per_spec.groupBy("flightNumber", BUCKET).agg(
        *[
            F.max(F.when(F.col("spec") == s, F.col(stat))).alias(f"{s}_{stat}")
            for s in NITRATE_SPECIES
            for stat in ("mr", "u", "lod")
        ]
    )
    return wide.withColumnRenamed(BUCKET, "date")


def weighted_nox_10s(nitrate_current: DataFrame, windows_b: DataFrame) -> DataFrame:
    """Inverse-variance weighted 10 s NO and NO2 with their combined error."""
    fine = nitrates_10hz_bucketed(nitrate_current, windows_b).withColumn("mr", mask_spikes("mr"))
    return (
        fine.groupBy("flightNumber", BUCKET, "spec")
        .agg(*weighted_aggregates("mr", "u", "mrw", "u_mrw"))
        .withColumnRenamed(BUCKET, "date")
        .select("flightNumber", "date", "spec", "mrw", "u_mrw")
    )


# --------------------------------------------------------------------------- fgga

FGGA_COLUMNS = tuple(f"{g}_{s}" for g in FGGA_GASES for s in FGGA_STATS)


def fgga_rows(fgga_current: DataFrame) -> DataFrame:
    """Distinct current FGGA rows with NaN as null and bias-corrected mole fractions."""
    clean = {c: nan_to_null(c) for c in FGGA_COLUMNS}
    rows = fgga_current.withColumns(clean)
    rows = rows.withColumns({f"{g}_drymole": apply_bias(f"{g}_drymole", f"{g}_bias") for g in FGGA_GASES})
    return rows.withColumn(BUCKET, floor_time("date", 10)).repartition("flightNumber", BUCKET).dropDuplicates(
        ["flightNumber", BUCKET, "date"]
    )


def fgga_10s(fgga_current: DataFrame) -> DataFrame:
    """Bias-corrected CO2 and CH4 with flag, bias and uncertainty means per 10 s bucket (unclipped)."""
    return (
        fgga_rows(fgga_current)
        .groupBy("flightNumber", BUCKET)
        .agg(*[F.avg(c).alias(c) for c in FGGA_COLUMNS])
        .withColumnRenamed(BUCKET, "date")
    )


def fgga_uncertainty_10s(fgga_current: DataFrame) -> DataFrame:
    """10 s CO2 and CH4 with uncertainties combined in quadrature.

    Per bucket of N rows: the corrected mean; ``u_mean = sqrt(sum(u^2)) / N`` is the
    standard error of the mean of independent 1 Hz values (null if any ``u`` is
    missing); ``u_rms = sqrt(sum(u^2)/N)`` is the typical single-value uncertainty;
    the bias is constant over a bucket, so its mean is carried with its spread.
    """
    rows = fgga_rows(fgga_current)
    aggs = [F.count(F.lit(1)).alias("n")]
    for g in FGGA_GASES:
        d, u, b = f"{g}_drymole", f"{g}_uncert", f"{g}_bias"
        complete = F.count(u) == F.count(F.lit(1))
        aggs += [
            F.avg(d).alias(d),
            F.when(complete, F.sqrt(F.sum(F.col(u) * F.col(u))) / F.count(F.lit(1))).alias(f"{g}_u_mean"),
            F.when(complete, F.sqrt(F.sum(F.col(u) * F.col(u)) / F.count(F.lit(1)))).alias(f"{g}_u_rms"),
            F.avg(b).alias(b),
            F.stddev_samp(b).alias(f"{g}_bias_sd"),
        ]
    return rows.groupBy("flightNumber", BUCKET).agg(*aggs).withColumnRenamed(BUCKET, "date")


# --------------------------------------------------------------------------- aerosols


def particle_dated(lines: DataFrame, flights_b: DataFrame, how: str = "inner") -> DataFrame:
    """Date particle rows from their claimed flight's take-off day and assign the true flight.

    The claimed flight only supplies the day and the aircraft: files are named after
    the day's first flight.  The true flight is the flight of the same aircraft whose
    closed airborne window holds the row's time, found by a day-binned equi-join.
    With ``how='left'`` rows without a claimed window or true flight are kept with
    null ``flightNumber``.
    """
    claim = flights_b.select(
        F.col("flightNumber").alias("claimedFlight"),
        F.col("aircraft").alias("_aircraft"),
        F.col("dateOfFlight").alias("_day"),
    ).where(F.col("_day").isNotNull())
    dated = lines.join(claim, "claimedFlight", how).withColumn(
        "date", timestamp_from_seconds(F.col("_day"), F.col("seconds_since_midnight"))
    )
    windows = flights_b.where(F.col("startDate").isNotNull()).select(
        "flightNumber", F.col("aircraft").alias("_w_aircraft"), "startDate", "endDate"
    )
    return range_join(
        dated, windows, "date", "startDate", "endDate", keys=[("_aircraft", "_w_aircraft")], how=how
    ).drop("_aircraft", "_w_aircraft", "_day", "startDate", "endDate")


def tidy_particles(text: DataFrame, flights_b: DataFrame, kind: str) -> DataFrame:
    """AMS or SP2 lines to 10 s means per true flight."""
    cols = AMS_SPECIES if kind == "AMS" else SP2_COLUMNS
    rows = particle_dated(particle_wide(text, kind), flights_b)
    return (
        rows.groupBy("flightNumber", floor_time("date", 10).alias("date"))
        .agg(*[F.avg(c).alias(c) for c in cols])
    )


# --------------------------------------------------------------------------- merge

MERGED_COLUMNS = (
    "flightNumber",
    "date",
    *FAST_CORE_VARIABLES,
    "O3_TECO",
    "RH_LIQ",
    "no_mr",
    "no_u",
    "no_lod",
    "no2_mr",
    "no2_u",
    "no2_lod",
    *FGGA_COLUMNS,
    *AMS_SPECIES,
    *SP2_COLUMNS,
)


def merge_feeds(spine: DataFrame, feeds: list[DataFrame], on=("flightNumber", "date")) -> DataFrame:
    """Left-join feeds onto the spine: feeds add columns and never rows."""
    out = spine
    for feed in feeds:
        out = out.join(feed, list(on), "left")
    return out


class Campaign:
    """One campaign folder with its dimensions built once and its products as lazy plans.

    Dimension tables are materialised in the checkpoint folder and broadcast only
    within a measured row bound; fact products are returned as DataFrames that the
    caller can write, join or aggregate further.
    """

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.tables = CampaignTables(spark, root, overrides)
        self._memo: dict[str, DataFrame] = {}

    def _once(self, key: str, build) -> DataFrame:
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    # current rows of each feed
    def core_current(self) -> DataFrame:
        return self._once("core_current", lambda: latest_revision(self.tables.core_samples))

    def nitrate_current(self) -> DataFrame:
        return self._once("nitrate_current", lambda: latest_revision(self.tables.nitrate_samples))

    def fgga_current(self) -> DataFrame:
        return self._once("fgga_current", lambda: latest_revision(self.tables.fgga_samples))

    # dimensions
    def windows(self) -> DataFrame:
        return self._once("windows", lambda: bounded_broadcast(flight_windows(self.tables.core_samples)))

    def flights(self) -> DataFrame:
        """Flight list joined with airborne windows, measured and broadcast."""
        return self._once(
            "flights", lambda: bounded_broadcast(flight_dimension(self.tables.flight_list, self.windows()))
        )

    # products
    def core_10s(self) -> DataFrame:
        return self._once("core_10s", lambda: core_10s(self.core_current(), self.windows()))

    def nitrates_10hz(self) -> DataFrame:
        return nitrates_10hz(self.nitrate_current(), self.windows())

    def tidy_nitrates(self) -> DataFrame:
        return self._once("tidy_nitrates", lambda: tidy_nitrates(self.nitrate_current(), self.windows()))

    def fgga_10s(self) -> DataFrame:
        return self._once("fgga_10s", lambda: fgga_10s(self.fgga_current()))

    def tidy_ams(self) -> DataFrame:
        return self._once("tidy_ams", lambda: tidy_particles(self.tables.instrument_text, self.flights(), "AMS"))

    def tidy_sp2(self) -> DataFrame:
        return self._once("tidy_sp2", lambda: tidy_particles(self.tables.instrument_text, self.flights(), "SP2"))

    def _share_flights(self) -> None:
        """Take windows, aircraft and revisions from one table, as a product of all feeds needs them all."""
        if "windows" in self._memo:
            return
        t = self.tables
        flights = bounded_broadcast(campaign_flights(t.flight_list, t.core_samples, t.nitrate_samples, t.fgga_samples))
        window = ["startDate", "endDate", "dateOfFlight"]
        current = lambda feed, column: feed.join(flights.select("flightNumber", F.col(column).alias("revision")), ["flightNumber", "revision"], "left_semi")
        shared = {
            "windows": flights.select("flightNumber", *window).where("startDate is not null"),
            "flights": flights.where("aircraft is not null or kind is not null or startDate is not null").select("flightNumber", "aircraft", "kind", *window),
            "core_current": current(t.core_samples, "core_revision"),
            "nitrate_current": current(t.nitrate_samples, "nitrate_revision"),
            "fgga_current": current(t.fgga_samples, "fgga_revision"),
        }
        self._memo = shared | self._memo

    def merged_series(self) -> DataFrame:
        def build() -> DataFrame:
            self._share_flights()
            merged = merge_feeds(
                self.core_10s(), [self.tidy_nitrates(), self.fgga_10s(), self.tidy_ams(), self.tidy_sp2()]
            )
            return merged.select(*MERGED_COLUMNS)

        return self._once("merged_series", build)

    def science_merged(self) -> DataFrame:
        """Merged rows of flights that are not ground tests."""
        merged = self.merged_series()
        tests = self.flights().where(F.col("kind") == "test").select("flightNumber")
        return merged.join(tests, "flightNumber", "left_anti")


def add_aircraft(df: DataFrame, flights_b: DataFrame, flight_col: str = "flightNumber", out: str = "aircraft") -> DataFrame:
    """Attach each row's aircraft from the measured flight dimension (null when unknown)."""
    dim = flights_b.select(F.col("flightNumber").alias("_f"), F.col("aircraft").alias(out))
    return df.join(dim, F.col(flight_col) == F.col("_f"), "left").drop("_f")


# --------------------------------------------------------------------------- size distributions


def size_distributions_10s(regridded: DataFrame, flights_b: DataFrame) -> DataFrame:
    """Regridded scans on the 10 s clock of the file's flight.

    Scan times count from midnight of the flight's take-off day; each scan lands
    in the bucket holding its time.  Per flight and bucket: the mean total count and
    the mean concentration of each output bin, as an array in bin order.
    """
    flight = F.lower(F.trim(F.regexp_extract(F.col("path"), r"SMPS_([^/]*?)\.csv$", 1)))
    days = flights_b.select(F.col("flightNumber").alias("_f"), F.col("dateOfFlight").alias("_day")).where(F.col("_day").isNotNull())
    rows = regridded.withColumn("_f", flight).join(days, "_f").withColumn(
        "date", floor_time(timestamp_from_seconds(F.col("_day"), F.col("seconds_since_midnight")), 10)
    )
    per_bin = rows.groupBy(F.col("_f").alias("flightNumber"), "date", "diameter_start").agg(
        F.avg("n_out").alias("n_out"), F.avg("total").alias("total")
    )
    return per_bin.groupBy("flightNumber", "date").agg(
        F.avg("total").alias("smps_total"),
        F.transform(
            F.sort_array(F.collect_list(F.struct("diameter_start", "n_out"))), lambda s: s["n_out"]
        ).alias("smps_dndlogdp"),
    )
