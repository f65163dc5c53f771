"""Report tables derived from the merged 10-second table.

All sequence logic (lags, runs, elapsed time) works per flight on the 10 s grid,
whose length per flight is bounded by the flight's duration (a 12 h flight is
4,320 buckets), so windows partitioned by flight stay small however many flights
or samples the campaign holds.  Region tagging is a broadcast lookup and never
shuffles the buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortie.functions.timefn import floor_time, micros, seconds_between
from sortie.functions.values import (
    altitude_band,
    describe_sample,
    floor_to,
    is_stratospheric,
    label_values,
    lod_flag,
    mask_spikes,
    log10_positive,
    pseudo_log,
    round_to,
    sum_species,
)
from sortie.operators.joins import bounded_broadcast
from sortie.operators.quantiles import exact_quantiles
from sortie.operators.reshape import (
    bin_domain,
    index_within,
    keep_groups_with_data,
    split_measures,
    spread_measures,
    to_long,
)
from sortie.operators.spatial import tag_regions, track_path
from sortie.operators.timeseries import elapsed_seconds, flag_level_flight, flight_window, label_islands, label_runs, uncertainty_aggregates
from sortie.sources.tables import VOC_SPECIES

NOX_SPECS = ("no", "no2")


def split_species(df: DataFrame, keep: list[str], specs=NOX_SPECS, stats=("mr", "u", "lod")) -> DataFrame:
    """NO and NO2 ``<spec>_<stat>`` columns to one row per species (no shuffle)."""
    return split_measures(df, keep, specs, stats)


def spread_species(df: DataFrame, keys: list[str], specs=NOX_SPECS, stats=("mr", "u", "lod")) -> DataFrame:
    """Inverse of :func:`split_species`: a column ``<spec>_<stat>`` per species and statistic."""
    return spread_measures(df, keys, specs, stats)


# ------------------------------------------------------------------ regions


def merged_regions(merged_science: DataFrame, polygons: DataFrame, keep_all: bool = False) -> DataFrame:
    """Tag every merged bucket with each region holding its position (null when none)."""
    tagged = tag_regions(merged_science, polygons)
    if keep_all:
        return tagged
    return tagged.select("flightNumber", "date", "LAT_GIN", "LON_GIN", "ALT_GIN", "region")


def regional_nox(merged: DataFrame, polygons: DataFrame, min_alt: float = 8000.0) -> DataFrame:
    """Detected NO and NO2 at level flight above ``min_alt`` inside the survey regions.

    Level flight is computed over every merged row of the flight before any filter;
    rows whose conditions are unknown are dropped.
    """
    w = flight_window(["flightNumber"], "date")
    leveled = merged.withColumn("level", flag_level_flight("ALT_GIN", w))
    per_spec = split_species(
        leveled, ["flightNumber", "date", "LAT_GIN", "LON_GIN", "ALT_GIN", "level"]
    ).withColumn("lod_flag", lod_flag("mr", "u", "lod"))
    candidates = per_spec.where(
        (F.col("lod_flag") == F.lit(False))
        & F.col("mr").isNotNull()
        & (F.col("level") == F.lit(True))
        & (F.col("ALT_GIN") > min_alt)
    )
    tagged = tag_regions(candidates, polygons, keep_unmatched=False)
    return tagged.select("flightNumber", "date", "spec", "region", "ALT_GIN", "mr", "u", "lod")


def nox_altitude_profile(regional: DataFrame) -> DataFrame:
    """Altitude against seconds since the first retained regional row of each flight."""
    return elapsed_seconds(regional, ["flightNumber"], "date", out="duration").select(
        "flightNumber", "date", "spec", "region", "ALT_GIN", "duration"
    )


def with_alt1000(df: DataFrame) -> DataFrame:
    return df.withColumn("alt1000", round_to("ALT_GIN", -3))


def nox_by_region_altitude(regional: DataFrame) -> DataFrame:
    """Count, flights, mean, extremes and exact median of detected NO and NO2 per group.

    The median comes from :func:`exact_quantiles`, so a group holding most of the
    rows is resolved by distributed passes rather than inside one task.
    """
    keys = ["spec", "region", "alt1000"]
    stats = exact_quantiles(
        with_alt1000(regional),
        keys,
        "mr",
        [0.5],
        out="_q",
        carry=["flightNumber"],
        extra=[
            F.countDistinct("flightNumber").alias("n_flights"),
            F.avg("mr").alias("mean_mr"),
            F.min("mr").alias("min_mr"),
            F.max("mr").alias("max_mr"),
        ],
    )
    return stats.select(*keys, "n", "n_flights", "mean_mr", "min_mr", "max_mr", F.col("_q")[0].alias("median_mr"))


def nox_flight_quantiles(regional: DataFrame, probs=(0.05, 0.5, 0.95)) -> DataFrame:
    """Exact 5th, 50th and 95th percentiles of detected NO and NO2 per flight, species and region.

    Comparing the regional levels flight by flight needs exact order statistics;
    :func:`exact_quantiles` keeps even a flight and region holding most of the rows
    out of a single task.
    """
    keys = ["flightNumber", "spec", "region"]
    q = exact_quantiles(regional, keys, "mr", list(probs), out="_q")
    return q.select(*keys, "n", *[F.col("_q")[i].alias(f"q{round(p * 100):02d}") for i, p in enumerate(probs)])


def approx_nox_quantiles(regional: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles per group from mergeable sketches.

    ``percentile_approx`` keeps a bounded-size summary per group on each task and
    merges them, so a group holding a third of all rows costs no more memory than
    a small one; with the default accuracy the rank error is at most n/10,000.
    """
    q = F.percentile_approx("mr", [0.05, 0.5, 0.95], accuracy)
    return (
        with_alt1000(regional)
        .groupBy("spec", "region", "alt1000")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("spec", "region", "alt1000", "n", F.col("_q")[0].alias("q05"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q95"))
    )


def lod_exceedance_by_region(tagged_full: DataFrame) -> DataFrame:
    """Share of 10 s NO and NO2 values above the detection limit per region, species and altitude."""
    rows = split_species(
        tagged_full.where(F.col("region").isNotNull()), ["flightNumber", "date", "region", "ALT_GIN"]
    ).withColumn("lod_flag", lod_flag("mr", "u", "lod"))
    return (
        with_alt1000(rows)
        .groupBy("region", "spec", "alt1000")
        .agg(
            F.count("lod_flag").alias("n_known"),
            F.count(F.when(~F.col("lod_flag"), True)).alias("n_detected"),
        )
        .withColumn("fraction", F.try_divide(F.col("n_detected").cast("double"), F.col("n_known").cast("double")))
    )


def time_in_region(tagged: DataFrame) -> DataFrame:
    """Buckets, seconds and first and last time of each flight inside each region."""
    return (
        tagged.where(F.col("region").isNotNull())
        .groupBy("flightNumber", "region")
        .agg(F.count(F.lit(1)).alias("n_buckets"), F.min("date").alias("first"), F.max("date").alias("last"))
        .withColumn("seconds", F.col("n_buckets") * 10)
        .select("flightNumber", "region", "n_buckets", "seconds", "first", "last")
    )


def region_visits(merged_science: DataFrame, polygons: DataFrame) -> DataFrame:
    """Separate visits: maximal runs of consecutive merged rows of a flight inside one region."""
    w = flight_window(["flightNumber"], "date")
    positioned = merged_science.select("flightNumber", "date", "LAT_GIN", "LON_GIN").withColumn(
        "_pos", F.row_number().over(w)
    )
    inside = tag_regions(positioned, polygons, keep_unmatched=False)
    wr = Window.partitionBy("flightNumber", "region").orderBy("_pos")
    visits = inside.withColumn("_visit", F.col("_pos") - F.row_number().over(wr))
    return (
        visits.groupBy("flightNumber", "region", "_visit")
        .agg(F.min("date").alias("start"), F.max("date").alias("end"), F.count(F.lit(1)).alias("n_buckets"))
        .drop("_visit")
    )


def region_tracks(tagged: DataFrame) -> DataFrame:
    """One time-ordered track line per flight and region (separate visits joined)."""
    return (
        tagged.where(F.col("region").isNotNull())
        .groupBy("flightNumber", "region")
        .agg(
            F.min("date").alias("start"),
            F.max("date").alias("end"),
            F.count(F.lit(1)).alias("n_points"),
            track_path("date").alias("path"),
        )
    )


# ------------------------------------------------------------------ sequences


def altitude_tracks(merged_science: DataFrame, width: float = 200.0) -> DataFrame:
    """Track lines split into runs of consecutive buckets in the same altitude band."""
    rows = merged_science.select("flightNumber", "date", "LAT_GIN", "LON_GIN", "ALT_GIN").withColumn(
        "alt_bin", floor_to("ALT_GIN", width)
    )
    runs = label_runs(rows, ["flightNumber"], "date", "alt_bin", out="run")
    return runs.groupBy("flightNumber", "run").agg(
        F.first("alt_bin").alias("alt_bin"),
        F.min("date").alias("start"),
        F.max("date").alias("end"),
        F.count(F.lit(1)).alias("n_points"),
        track_path("date").alias("path"),
    )


def altitude_bin_domain(tracks: DataFrame, width: float = 200.0) -> DataFrame:
    """Every band from 0 up to the highest band flown, numbered from 1."""
    return bin_domain(tracks, "alt_bin", width, out="alt_bin", ordinal="ordinal")


def level_legs(merged_science: DataFrame, tolerance: float = 20.0) -> DataFrame:
    """Level-flight legs: maximal runs of buckets whose altitude changed by under 20 m over two buckets."""
    w = flight_window(["flightNumber"], "date")
    rows = merged_science.select("flightNumber", "date", "ALT_GIN").withColumn(
        "level", F.coalesce(flag_level_flight("ALT_GIN", w, tolerance=tolerance), F.lit(False))
    )
    legs = label_islands(rows, ["flightNumber"], "date", "level", out="_leg").where("level")
    return legs.groupBy("flightNumber", "_leg").agg(
        F.min("date").alias("start"),
        F.max("date").alias("end"),
        F.count(F.lit(1)).alias("n_buckets"),
        F.avg("ALT_GIN").alias("mean_alt"),
        F.min("ALT_GIN").alias("min_alt"),
        F.max("ALT_GIN").alias("max_alt"),
    ).drop("_leg")


def stratospheric_intrusions(merged_science: DataFrame) -> DataFrame:
    """Episodes of consecutive buckets with ozone above 300 ppbv and humidity under 20 %."""
    rows = merged_science.select("flightNumber", "date", "O3_TECO", "RH_LIQ", "ch4_drymole").withColumn(
        "strat", is_stratospheric("O3_TECO", "RH_LIQ")
    )
    ep = label_islands(rows, ["flightNumber"], "date", "strat", out="_ep").where("strat")
    return ep.groupBy("flightNumber", "_ep").agg(
        F.min("date").alias("start"),
        F.max("date").alias("end"),
        F.count(F.lit(1)).alias("n_buckets"),
        F.max("O3_TECO").alias("max_o3"),
        F.min("RH_LIQ").alias("min_rh"),
        F.min("ch4_drymole").alias("min_ch4"),
        F.bool_and(F.coalesce(F.col("ch4_drymole") < 1900, F.lit(False))).alias("ch4_confirmed"),
    ).drop("_ep")


def altitude_band_summary(merged_science: DataFrame) -> DataFrame:
    """Time and mean NO, NO2 and ozone per flight in the cruise altitude bands."""
    return (
        merged_science.withColumn("band", altitude_band("ALT_GIN"))
        .groupBy("flightNumber", "band")
        .agg(
            F.count(F.lit(1)).alias("n_buckets"),
            F.avg("no_mr").alias("no_mr"),
            F.avg("no2_mr").alias("no2_mr"),
            F.avg("O3_TECO").alias("O3_TECO"),
        )
        .withColumn("seconds", F.col("n_buckets") * 10)
        .select("flightNumber", "band", "n_buckets", "seconds", "no_mr", "no2_mr", "O3_TECO")
    )


def nox_vertical_profile(merged_science: DataFrame, width: float = 200.0) -> DataFrame:
    """Mean NO, NO2, ozone and CO2 per flight in 200 m altitude bands."""
    return (
        merged_science.where(F.col("ALT_GIN").isNotNull())
        .withColumn("alt_bin", floor_to("ALT_GIN", width))
        .groupBy("flightNumber", "alt_bin")
        .agg(
            F.count(F.lit(1)).alias("n_buckets"),
            F.avg("no_mr").alias("no_mr"),
            F.avg("no2_mr").alias("no2_mr"),
            F.avg("O3_TECO").alias("O3_TECO"),
            F.avg("co2_drymole").alias("co2_drymole"),
        )
    )


def pseudo_log_nox(merged_science: DataFrame) -> DataFrame:
    """NO and NO2 on the signed pseudo-log scale and plain log10."""
    rows = split_species(merged_science, ["flightNumber", "date"], stats=("mr",)).where(F.col("mr").isNotNull())
    return rows.select(
        "flightNumber", "date", "spec", "mr", pseudo_log("mr").alias("pseudo"), log10_positive("mr").alias("log10")
    )


# ------------------------------------------------------------------ long series for charts

OVERVIEW_LABELS = {
    "ALT_GIN": "Altitude / m",
    "no_mr": "NO / pptv",
    "no2_mr": "NO<sub>2</sub> / pptv",
    "co2_drymole": "CO<sub>2</sub> / ppmv",
    "O3_TECO": "O<sub>3</sub> / ppbv",
    "ch4_drymole": "CH<sub>4</sub> / ppbv",
}
STRATOSPHERE_LABELS = {
    "ALT_GIN": "Altitude / m",
    "O3_TECO": "O<sub>3</sub> / ppbv",
    "RH_LIQ": "Relative Humidity / %",
    "ch4_drymole": "CH<sub>4</sub> / ppbv",
    "nox_mr": "NO<sub>x</sub> / pptv",
}
AMS_LABELS = {
    "ALT_GIN": "Altitude / m",
    "nh4": "NH<sub>4</sub> / &mu;g m<sup>-3</sup>",
    "no3": "NO<sub>3</sub> / &mu;g m<sup>-3</sup>",
    "org": "Organic / &mu;g m<sup>-3</sup>",
    "so4": "SO<sub>4</sub> / &mu;g m<sup>-3</sup>",
}
SP2_LABELS = {
    "ALT_GIN": "Altitude / m",
    "mass_bc_ugm3": "Black Carbon Mass / &mu;g m<sup>-3</sup>",
    "n_bc": "Black Carbon Number / cm<sup>-3</sup>",
}


def labelled_series(merged: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Long chart table: elapsed seconds since each flight's first row, name, label, value."""
    rows = elapsed_seconds(merged, ["flightNumber"], "date", out="elapsed")
    long = to_long(rows, ["flightNumber", "elapsed"], list(labels))
    return long.withColumn("label", label_values("name", labels)).select("flightNumber", "elapsed", "name", "label", "value")


def keep_flights_with_data(df: DataFrame, cols: list[str]) -> DataFrame:
    """Only flights with at least one non-null value among ``cols``."""
    return keep_groups_with_data(df, "flightNumber", cols)


def overview_series(merged_science: DataFrame) -> DataFrame:
    return labelled_series(merged_science, OVERVIEW_LABELS)


def stratosphere_series(merged_science: DataFrame, min_alt: float = 6000.0) -> DataFrame:
    rows = merged_science.where(F.col("ALT_GIN") > min_alt).withColumn("nox_mr", sum_species("no_mr", "no2_mr"))
    return labelled_series(rows, STRATOSPHERE_LABELS)


def ams_series(merged_science: DataFrame) -> DataFrame:
    return labelled_series(keep_flights_with_data(merged_science, ["nh4", "no3", "org", "so4"]), AMS_LABELS)


def sp2_series(merged_science: DataFrame) -> DataFrame:
    return labelled_series(keep_flights_with_data(merged_science, ["mass_bc_ugm3", "n_bc"]), SP2_LABELS)


def merged_long(merged: DataFrame) -> DataFrame:
    """Every merged value in long form: one row per bucket and variable, nulls kept."""
    values = [c for c in merged.columns if c not in ("flightNumber", "date")]
    return to_long(merged, ["flightNumber", "date"], values)


# ------------------------------------------------------------------ bottles by region


def bottle_regions(bottle_merged: DataFrame, polygons: DataFrame, default: str = "other") -> DataFrame:
    """Each bottle's region from its mean position ('other' when none), numbered within flight and region."""
    tagged = tag_regions(bottle_merged, polygons).withColumn("region", F.coalesce("region", F.lit(default)))
    order = ["start_sample_date_time", "swas_case", "swas_bottle", "gc_date_time"]
    return index_within(tagged, ["flightNumber", "region"], order, out="bottle_index")


def bottle_composition(bottles_by_region: DataFrame, species=VOC_SPECIES) -> DataFrame:
    """Stacked-bar extents of each bottle's VOCs in ascending species order, with the bottle total.

    Positive values stack up from 0 and negative values down from 0; a zero sits at
    the running positive sum; null values get null extents.  The running sums are
    plain column arithmetic over the bottle's own row, so nothing is shuffled.
    """
    ordered = sorted(species)
    pos_before: dict[str, Column] = {}
    neg_before: dict[str, Column] = {}
    acc_pos, acc_neg = F.lit(0.0), F.lit(0.0)
    for s in ordered:
        pos_before[s], neg_before[s] = acc_pos, acc_neg
        v = F.col(s)
        acc_pos = acc_pos + F.coalesce(F.when(v > 0, v), F.lit(0.0))
        acc_neg = acc_neg + F.coalesce(F.when(v < 0, v), F.lit(0.0))
    total = F.lit(0.0)
    for s in ordered:
        total = total + F.coalesce(F.col(s), F.lit(0.0))
    any_value = F.greatest(*[F.col(s).isNotNull().cast("int") for s in ordered]) == 1
    entries = []
    for s in ordered:
        v = F.col(s)
        ymin = F.when(v >= 0, pos_before[s]).when(v < 0, neg_before[s] + v)
        ymax = F.when(v >= 0, pos_before[s] + v).when(v < 0, neg_before[s])
        entries.append(F.struct(F.lit(s).alias("species"), v.alias("value"), ymin.alias("ymin"), ymax.alias("ymax")))
    return bottles_by_region.select(
        "flightNumber",
        "swas_case",
        "swas_bottle",
        "gc_date_time",
        "region",
        "bottle_index",
        F.when(any_value, total).alias("total"),
        F.inline(F.array(*entries)),
    ).select(
        "flightNumber", "swas_case", "swas_bottle", "gc_date_time", "region", "bottle_index",
        "species", "value", "ymin", "ymax", "total",
    )


def bottle_locations(bottles_by_region: DataFrame) -> DataFrame:
    """Where each bottle was filled, with the hover text linking index, case and bottle."""
    text = describe_sample("region", "bottle_index", "swas_case", "swas_bottle")
    return bottles_by_region.select(
        "flightNumber",
        "swas_case",
        "swas_bottle",
        "gc_date_time",
        "region",
        "bottle_index",
        "LAT_GIN",
        "LON_GIN",
        F.upper("flightNumber").alias("flight_label"),
        text.alias("text"),
    )


def bottle_voc_by_region(composition: DataFrame) -> DataFrame:
    """Mean VOC per region and species across bottles, with bottle and flight counts."""
    valued = F.when(F.col("value").isNotNull(), F.col("flightNumber"))
    return composition.groupBy("region", "species").agg(
        F.count("value").alias("n_bottles"),
        F.countDistinct(valued).alias("n_flights"),
        F.avg("value").alias("mean_value"),
    )


# ------------------------------------------------------------------ densities and backgrounds


def nox_log_values(regional: DataFrame) -> DataFrame:
    """log10 of positive detected mixing ratios with species, region and 1000 m altitude."""
    return with_alt1000(regional.where(F.col("mr") > 0)).select(
        "spec", "region", "alt1000", F.log10("mr").alias("x")
    )


def nitrate_values(tidy: DataFrame) -> DataFrame:
    """Non-null 10 s NO and NO2 mixing ratios per flight in long form."""
    return split_species(tidy, ["flightNumber", "date"], stats=("mr",)).where(F.col("mr").isNotNull())


def plume_rows(merged: DataFrame, background: DataFrame, nsigma: float = 3.0) -> DataFrame:
    """Merged rows where NO exceeds the flight's clipped background by ``nsigma`` sd, each run with its ``_ev``."""
    bg = background.where(F.col("spec") == "no").select("flightNumber", F.col("background").alias("_bg"), F.col("sd").alias("_sd"))
    rows = merged.join(bg, "flightNumber", "left")
    rows = rows.withColumn(
        "plume", F.coalesce(F.col("no_mr") > F.col("_bg") + nsigma * F.col("_sd"), F.lit(False))
    )
    return label_islands(rows, ["flightNumber"], "date", "plume", out="_ev").where("plume")


def plume_events(merged: DataFrame, background: DataFrame) -> DataFrame:
    """One row for each run of consecutive buckets with NO far above the flight's background."""
    ev = plume_rows(merged.select("flightNumber", "date", "no_mr", "no2_mr", "ALT_GIN"), background)
    return ev.groupBy("flightNumber", "_ev").agg(
        F.min("date").alias("start"),
        F.max("date").alias("end"),
        F.count(F.lit(1)).alias("n_buckets"),
        F.max("no_mr").alias("peak_no"),
        F.max_by("no2_mr", F.struct(F.col("no_mr"), -micros("date"))).alias("no2_at_peak"),
        F.avg("ALT_GIN").alias("mean_alt"),
    ).drop("_ev")


# Gases and aerosols of the merged table whose levels are compared between air masses and sources.
COMPOSITION = ("O3_TECO", "no_mr", "no2_mr", "co2_drymole", "ch4_drymole", "chl", "nh4", "no3", "org", "so4", "mass_bc_ugm3", "n_bc")


def plume_enhancement_ratios(merged: DataFrame, no_background: DataFrame, backgrounds: DataFrame, names=COMPOSITION) -> DataFrame:
    """How far each gas and aerosol rises above its background in every NO plume, and per rise of CO2.

    ``backgrounds`` has a row (flightNumber, name, background) for each variable with values.
    """
    known = backgrounds.groupBy("flightNumber").agg(*[F.max(F.when(F.col("name") == n, F.col("background"))).alias(f"_{n}") for n in names])
    events = plume_rows(merged.select("flightNumber", "date", *names), no_background).groupBy("flightNumber", "_ev").agg(
        F.min("date").alias("start"), *[F.avg(n).alias(n) for n in names]
    )
    rises = {n: F.col(n) - F.col(f"_{n}") for n in names}
    co2 = F.when(rises["co2_drymole"] > 0, rises["co2_drymole"])
    entries = [
        F.struct(F.lit(n).alias("name"), F.col(f"_{n}").alias("background"), F.col(n).alias("plume_mean"), rise.alias("enhancement"), F.try_divide(rise, co2).alias("co2_ratio"))
        for n, rise in rises.items()
    ]
    return events.join(bounded_broadcast(known), "flightNumber", "left").select("flightNumber", "start", F.inline(F.array(*entries)))


# ------------------------------------------------------------------ comparisons


def paired_flight_comparison(regional: DataFrame, flights: DataFrame) -> DataFrame:
    """NO and NO2 per region on each flight and on the next one of its day and aircraft.

    A flight without regional rows still pairs, with counts of 0.
    """
    order = Window.partitionBy("aircraft", "dateOfFlight").orderBy("startDate", "flightNumber")
    pairs = flights.where("startDate is not null and aircraft is not null").select(F.col("flightNumber").alias("first_flight"), F.lead("flightNumber").over(order).alias("second_flight"))
    sides = F.array(F.struct(F.lit("first").alias("side"), F.col("first_flight").alias("flightNumber")), F.struct(F.lit("second").alias("side"), F.col("second_flight").alias("flightNumber")))
    sides = pairs.where("second_flight is not null").select("first_flight", "second_flight", F.inline(sides))
    means = regional.groupBy("flightNumber", "region", "spec").agg(F.count(F.lit(1)).alias("n"), F.avg("ALT_GIN").alias("alt"), F.avg("mr").alias("mr"))
    of = lambda column, side: F.max(F.when(F.col("side") == side, F.col(column))).alias(f"{column}_{side}")
    both = means.join(bounded_broadcast(sides), "flightNumber").groupBy("first_flight", "second_flight", "region", "spec").agg(
        *[of(c, s) for c in ("n", "alt", "mr") for s in ("first", "second")]
    )
    return both.select(
        "first_flight", "second_flight", "region", "spec",
        F.coalesce("n_first", F.lit(0)).alias("n_first"), F.coalesce("n_second", F.lit(0)).alias("n_second"),
        "alt_first", "alt_second", (F.col("alt_second") - F.col("alt_first")).alias("alt_change"),
        "mr_first", "mr_second", (F.col("mr_second") - F.col("mr_first")).alias("mr_change"),
    )


AVERAGING_MS = (100, 1000, 10_000, 60_000)


def detection_by_averaging_time(fine: DataFrame, averaging_ms=AVERAGING_MS) -> DataFrame:
    """Share of NO and NO2 buckets above the detection limit for several averaging times.

    Each 0.1 s row counts in one bucket of every clock, in one pass over the feed.
    """
    rows = fine.withColumn("mr", mask_spikes("mr")).withColumn("averaging_ms", F.explode(F.array(*[F.lit(ms).cast("long") for ms in averaging_ms])))
    start = F.floor(micros("date") / (F.col("averaging_ms") * 1000)).alias("_bucket")
    buckets = rows.groupBy("flightNumber", "spec", "averaging_ms", start).agg(*uncertainty_aggregates("mr", "u", "lod")).withColumn("flag", lod_flag("mr", "u", "lod"))
    known = lambda c: F.avg(F.when(F.col("flag").isNotNull(), F.col(c)))
    return buckets.groupBy("flightNumber", "spec", "averaging_ms").agg(
        F.count(F.lit(1)).alias("n_buckets"),
        F.count("flag").alias("n_known"),
        F.count(F.when(~F.col("flag"), True)).alias("n_detected"),
        F.try_divide(F.count(F.when(~F.col("flag"), True)).cast("double"), F.count("flag").cast("double")).alias("fraction"),
        known("u").alias("mean_u"),
        known("lod").alias("mean_lod"),
    )


def model_grid_means(merged_science: DataFrame, degrees: float = 0.5, names=COMPOSITION) -> DataFrame:
    """Mean composition in cells of latitude, longitude, altitude and hour, as models give it."""
    placed = merged_science.where("LAT_GIN is not null and LON_GIN is not null and ALT_GIN is not null")
    cell = lambda c: F.floor(F.col(c) / degrees) * degrees
    rows = placed.select(
        "flightNumber", cell("LAT_GIN").alias("lat_cell"), cell("LON_GIN").alias("lon_cell"), round_to("ALT_GIN", -3).alias("alt1000"),
        floor_time("date", 3600).alias("hour"), *names,
    )
    keys = ["lat_cell", "lon_cell", "alt1000", "hour", "name"]
    long = to_long(rows, ["flightNumber", *keys[:4]], list(names)).where("value is not null")
    # Sums by flight first: the flights of a cell are then its rows, and none has to be told apart again.
    by_flight = long.groupBy(*keys, "flightNumber").agg(F.count("value").alias("n"), F.avg("value").alias("m"), (F.var_pop("value") * F.count("value")).alias("s"))
    n, total = F.sum("n"), F.sum(F.col("n") * F.col("m"))
    mean = total / n
    cells = by_flight.groupBy(*keys).agg(n.alias("n"), F.count(F.lit(1)).alias("n_flights"), mean.alias("mean"), F.collect_list(F.struct("n", "m", "s")).alias("parts"))
    # Squares about the common mean, so that large levels such as CO2 cost no digits.
    squares = F.aggregate("parts", F.lit(0.0), lambda a, p: a + p["s"] + p["n"] * (p["m"] - F.col("mean")) * (p["m"] - F.col("mean")))
    return cells.select(*keys, "n", "n_flights", "mean", F.when(F.col("n") > 1, F.sqrt(squares / (F.col("n") - 1))).alias("sd"))
