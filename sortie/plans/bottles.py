"""Air-sample bottles: laboratory results reshaped, and the merged table averaged over fills."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortie.functions.names import measured_species
from sortie.functions.values import classify_species, trim_whitespace
from sortie.operators.intervals import BIN_COL, interval_bins, point_bin
from sortie.operators.joins import bounded_broadcast
from sortie.sources.tables import VOC_SPECIES

BOTTLE_COLUMNS = (
    "start_sample_date_time",
    "stop_sample_date_time",
    "gc_date_time",
    "comments",
    "flightNumber",
    "swas_case",
    "swas_bottle",
)
BOTTLE_KEY = ("flightNumber", "swas_case", "swas_bottle", "gc_date_time")

# Merged columns averaged over each bottle's fill interval.
BOTTLE_MERGED_AVERAGES = (
    "LAT_GIN",
    "LON_GIN",
    "ALT_GIN",
    "PS_RVSM",
    "PS_RVSM_FLAG",
    "TAT_ND_R",
    "TAT_ND_R_FLAG",
    "O3_TECO",
    "no_mr",
    "no2_mr",
    "co2_drymole",
    "ch4_drymole",
    "chl",
    "nh4",
    "no3",
    "org",
    "so4",
    "mass_bc_ugm3",
    "n_bc",
)

# Bottles last minutes; an hour bin keeps the exploded interval table small.
BOTTLE_BIN_SECONDS = 3600.0


def distinct_results(results: DataFrame) -> DataFrame:
    """Bottle analyses with repeated rows once, flight code normalised to lower case."""
    key = ["flight", "swas_case", "swas_bottle", "gc_date_time"]
    return results.dropDuplicates(key).withColumn("flightNumber", F.lower(trim_whitespace("flight")))


def tidy_lab_results(results: DataFrame, species=VOC_SPECIES) -> DataFrame:
    """One row per analysis with a column per VOC holding only good-flag (flag 0) values.

    Uncertainties and flags are dropped; analyses without any good species vanish.
    """
    rows = distinct_results(results)
    good = {s: F.col(f"{s}_flag") == 0 for s in species}
    any_good = F.lit(False)
    for cond in good.values():
        any_good = any_good | F.coalesce(cond, F.lit(False))
    return rows.where(any_good).select(
        *BOTTLE_COLUMNS, *[F.when(good[s], F.col(f"{s}_ppb_v")).alias(s) for s in species]
    )


def lab_results_long(results: DataFrame) -> DataFrame:
    """One row per analysis and species with value, uncertainty and flag, all flags kept.

    Species are taken from the column names; a column that a species lacks gives nulls.
    """
    rows = distinct_results(results)
    held = lambda name: F.col(name) if name in results.columns else F.lit(None).cast("double")
    entries = F.array(
        *[
            F.struct(
                F.lit(s).alias("species"),
                held(f"{s}_ppb_v").alias("value"),
                held(f"{s}_uncertainty_ppb_v").alias("uncertainty"),
                held(f"{s}_flag").alias("flag"),
            )
            for s in measured_species(results.columns)
        ]
    )
    return rows.select(
        "flightNumber", "swas_case", "swas_bottle", "gc_date_time", "start_sample_date_time", F.inline(entries)
    )


# Laboratory quality flags: 0 good, 1 below detection, 2 interference, 3 bad.
FLAG_COUNTS = (("n_good", 0), ("n_below_lod", 1), ("n_interference", 2), ("n_bad", 3))


def bottle_lod_summary(long_results: DataFrame) -> DataFrame:
    """Per flight and VOC, how many bottle analyses carry each quality flag.

    Shows which species the good-flag filter of the bottle merge removes, and why:
    below detection, interference or bad.  One partial aggregate on the long results.
    """
    flag = F.col("flag")
    return long_results.groupBy("flightNumber", "species").agg(
        F.count(F.lit(1)).alias("n_analyses"),
        *[F.count(F.when(flag == code, True)).alias(name) for name, code in FLAG_COUNTS],
        F.count(F.when(flag.isNull(), True)).alias("n_unflagged"),
        (F.count(F.when(flag == 0, True)) / F.count(F.lit(1))).alias("good_fraction"),
    )


def bottle_merge(bottles: DataFrame, merged: DataFrame, flights_b: DataFrame, cols=BOTTLE_MERGED_AVERAGES) -> DataFrame:
    """Mean of each merged column over the closed fill interval of every bottle.

    Merged buckets match on their label time and on the aircraft of the bottle's flight.
    The bottles' fill intervals, cut into hour bins, are the small side of an equi-join with
    the exact interval test, so the merged table is not shuffled for it.  The means then join
    back to all bottles: one without a match, or with reversed times, keeps null means.
    """
    aircraft = flights_b.select("flightNumber", F.col("aircraft").alias("_aircraft"))
    fills = bottles.join(aircraft, "flightNumber").select(
        F.struct(*BOTTLE_KEY).alias("_bottle"),
        "_aircraft",
        F.col("start_sample_date_time").alias("_start"),
        F.col("stop_sample_date_time").alias("_stop"),
        F.explode(interval_bins(F.col("start_sample_date_time"), F.col("stop_sample_date_time"), BOTTLE_BIN_SECONDS)).alias(BIN_COL),
    )
    m = merged.select("flightNumber", F.col("date").alias("_date"), *cols).join(aircraft, "flightNumber")
    m = m.withColumn(BIN_COL, point_bin(F.col("_date"), BOTTLE_BIN_SECONDS)).drop("flightNumber")
    inside = m.join(bounded_broadcast(fills), ["_aircraft", BIN_COL]).where(F.col("_date").between(F.col("_start"), F.col("_stop")))
    means = inside.groupBy("_bottle").agg(*[F.avg(c).alias(c) for c in cols])
    joined = bottles.withColumn("_bottle", F.struct(*BOTTLE_KEY)).join(means, "_bottle", "left")
    return joined.select(*BOTTLE_COLUMNS, *[c for c in bottles.columns if c not in BOTTLE_COLUMNS], *cols)


# What a bottle's row has of its position; everything else that is averaged is a measurement.
BOTTLE_POSITION = ("LAT_GIN", "LON_GIN", "ALT_GIN")


def bottle_measures(bottles_by_region: DataFrame, species: list[str]) -> DataFrame:
    """Every measurement of every bottle in long form, nulls kept, marked as a VOC or as another variable."""
    others = [c for c in BOTTLE_MERGED_AVERAGES if c not in BOTTLE_POSITION]
    entries = F.array(*[F.struct(F.lit(n).alias("name"), F.col(f"`{n}`").alias("value")) for n in (*species, *others)])
    long = bottles_by_region.select(*BOTTLE_KEY, "region", F.inline(entries))
    return long.select(*BOTTLE_KEY, "region", "name", classify_species("name", others).alias("type"), "value")


# Gases and aerosols measured on board that a VOC can share a source with.
TRACERS = ("O3_TECO", "no_mr", "no2_mr", "co2_drymole", "ch4_drymole", "chl", "nh4", "no3", "org", "so4", "mass_bc_ugm3", "n_bc")


def voc_tracer_fits(merged_bottles: DataFrame, species=VOC_SPECIES, tracers=TRACERS) -> DataFrame:
    """Correlation and least-squares line of each VOC against each tracer over all bottles.

    Every bottle gives one row for each pair, and one aggregate with partial sums makes all fits.  A pair
    without a line (fewer than two bottles, or a constant tracer) has nulls; r also if the VOC is constant.
    """
    spark = merged_bottles.sparkSession
    pairs = [F.struct(F.lit(v).alias("voc"), F.lit(t).alias("tracer"), F.col(v).alias("y"), F.col(t).alias("x")) for v in species for t in tracers]
    rows = merged_bottles.select(F.inline(F.array(*pairs))).where("x is not null and y is not null")
    slope = F.try_divide(F.covar_pop("x", "y"), F.var_pop("x"))
    fits = rows.groupBy("voc", "tracer").agg(
        F.count(F.lit(1)).alias("n"),
        (F.min("x") < F.max("x")).alias("line"),
        (F.min("y") < F.max("y")).alias("varies"),
        F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")).alias("r"),
        slope.alias("slope"),
        (F.avg("y") - slope * F.avg("x")).alias("intercept"),
    )
    every = spark.createDataFrame([(v, t) for v in species for t in tracers], "voc string, tracer string")
    return every.join(fits, ["voc", "tracer"], "left").select(
        "voc",
        "tracer",
        F.coalesce("n", F.lit(0)).alias("n"),
        F.when(F.col("line") & F.col("varies"), F.col("r")).alias("r"),
        F.when(F.col("line"), F.col("slope")).alias("slope"),
        F.when(F.col("line"), F.col("intercept")).alias("intercept"),
    )
