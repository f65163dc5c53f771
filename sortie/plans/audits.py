"""Validation and audit reports over the raw feeds and the products.

Reports are aggregates per flight (and feed or species); they read only the
columns they count and never collect rows.  Per-flight reference values (newest
revision, airborne window) are measured dimension tables joined by broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortie.functions.timefn import seconds_between
from sortie.functions.values import lod_flag
from sortie.operators.intervals import range_join
from sortie.operators.joins import bounded_broadcast
from sortie.operators.revisions import latest_revisions
from sortie.plans.catalog import parse_listing
from sortie.plans.feeds import nitrate_name_parts
from sortie.plans.reports import split_species
from sortie.sources.tables import FAST_CORE_VARIABLES

CORE_SAMPLES_PER_ROW = 32
ALTITUDE_RANGE = (-500.0, 20000.0)


def _bad_elements(arr: str) -> Column:
    return F.coalesce(F.size(F.filter(arr, lambda x: x.isNull() | F.isnan(x))), F.lit(0))


def core_quality_report(core: DataFrame) -> DataFrame:
    """Per flight: repeats, older revisions, and null, short and NaN samples and spikes of current rows.

    Each row is judged where it is read, so only its counts are shuffled.
    """
    lo, hi = ALTITUDE_RANGE
    any_array = lambda test: F.greatest(*[test(F.col(a)).cast("int") for a in FAST_CORE_VARIABLES])
    judged = core.select(
        "flightNumber",
        "date",
        "revision",
        any_array(lambda a: a.isNull()).alias("n_null_arrays"),
        any_array(lambda a: a.isNotNull() & (F.size(a) != CORE_SAMPLES_PER_ROW)).alias("n_short"),
        sum((_bad_elements(a) for a in FAST_CORE_VARIABLES), F.lit(0)).alias("n_nan_samples"),
        F.coalesce(F.size(F.filter("ALT_GIN", lambda x: x.isNotNull() & ~F.isnan(x) & ((x < lo) | (x > hi)))), F.lit(0)).alias("n_alt_spikes"),
        (F.col("O3_TECO").isNull() | F.isnan("O3_TECO")).cast("int").alias("n_null_o3"),
    )
    faults = ("n_null_arrays", "n_short", "n_nan_samples", "n_alt_spikes", "n_null_o3")
    distinct = judged.groupBy("flightNumber", "date", "revision").agg(F.count(F.lit(1)).alias("_copies"), *[F.first(c).alias(c) for c in faults])
    newest = bounded_broadcast(latest_revisions(core).withColumnRenamed("revision", "_newest"))
    current = F.col("revision") == F.col("_newest")
    return distinct.join(newest, "flightNumber").groupBy("flightNumber").agg(
        F.sum("_copies").alias("n_rows"),
        F.sum(F.col("_copies") - 1).alias("n_repeats"),
        F.sum(F.when(~current, F.col("_copies")).otherwise(0)).alias("n_old"),
        *[F.sum(F.when(current, F.col(c)).otherwise(0)).cast("long").alias(c) for c in faults],
    )


def core_quarantine(core: DataFrame) -> DataFrame:
    """Core rows with a null array or an array not of 32 samples, kept aside for inspection."""
    bad = F.lit(False)
    for a in FAST_CORE_VARIABLES:
        bad = bad | F.col(a).isNull() | (F.size(a) != CORE_SAMPLES_PER_ROW)
    return core.where(bad)


def nitrate_quality_report(nitrate_current: DataFrame) -> DataFrame:
    """Per flight and species: ticks, flag counts, spikes and missing values of the raw 10 Hz feed."""
    spec, stat, valid = nitrate_name_parts("name")
    value = F.nanvl(F.col("value"), F.lit(None).cast("double"))
    rows = nitrate_current.where(valid).select(
        "flightNumber", "date", spec.alias("spec"), stat.alias("stat"), value.alias("value")
    )
    ticks = rows.groupBy("flightNumber", "date", "spec").agg(
        *[F.max(F.when(F.col("stat") == s, F.col("value"))).alias(s) for s in ("mr", "u", "lod", "flag")]
    )
    return ticks.groupBy("flightNumber", "spec").agg(
        F.count(F.lit(1)).alias("n_ticks"),
        *[F.count(F.when(F.col("flag") == k, True)).alias(f"n_flag{k}") for k in range(4)],
        F.count(F.when(~F.col("mr").between(-1e6, 1e6), True)).alias("n_spike"),
        F.count(F.when(F.col("mr").isNull(), True)).alias("n_null_mr"),
        F.count(F.when(F.col("u").isNull(), True)).alias("n_null_u"),
        F.count(F.when(F.col("lod").isNull(), True)).alias("n_null_lod"),
    )


FEED_TYPES = (("core", "core.nc"), ("nitrates", "core-nitrates.nc"), ("fgga", "fgga.na"))


def revision_audit(listing: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """Per flight and feed: newest listed revision against revisions present in the decoded rows."""
    types = {t: f for f, t in FEED_TYPES}
    mapping = F.create_map(*[x for t, f in types.items() for x in (F.lit(t), F.lit(f))])
    listed = (
        parse_listing(listing)
        .withColumn("feed", F.try_element_at(mapping, F.col("fileType")))
        .where(F.col("feed").isNotNull())
        .groupBy("flightNumber", "feed")
        .agg(F.max("revision").alias("listed_revision"))
    )
    decoded = None
    for feed, table in feeds.items():
        per_rev = table.groupBy("flightNumber", "revision").agg(F.count(F.lit(1)).alias("_n"))
        per_flight = per_rev.groupBy("flightNumber").agg(
            F.max("revision").alias("decoded_revision"),
            F.max_by("_n", "revision").alias("n_current"),
            (F.sum("_n") - F.max_by("_n", "revision")).alias("n_older"),
        ).withColumn("feed", F.lit(feed))
        decoded = per_flight if decoded is None else decoded.unionByName(per_flight)
    out = listed.join(decoded, ["flightNumber", "feed"], "full")
    agree = F.coalesce(F.col("listed_revision") == F.col("decoded_revision"), F.lit(False))
    return out.select(
        "flightNumber",
        "feed",
        "listed_revision",
        "decoded_revision",
        F.coalesce("n_current", F.lit(0)).cast("long").alias("n_current"),
        F.coalesce("n_older", F.lit(0)).cast("long").alias("n_older"),
        agree.alias("agree"),
    )


FEED_COLUMNS = (
    ("nitrates", ("no_mr", "no2_mr")),
    ("fgga", ("co2_drymole", "ch4_drymole")),
    ("ams", ("chl", "nh4", "no3", "org", "so4")),
    ("sp2", ("mass_bc_ugm3", "n_bc")),
)


def feed_coverage(merged: DataFrame) -> DataFrame:
    """Per flight and feed: merged buckets, buckets carrying data and their fraction."""

    def has(cols) -> Column:
        cond = F.lit(False)
        for c in cols:
            cond = cond | F.col(c).isNotNull()
        return cond

    counts = merged.groupBy("flightNumber").agg(
        F.count(F.lit(1)).alias("n_buckets"),
        *[F.count(F.when(has(cols), True)).alias(f"_{feed}") for feed, cols in FEED_COLUMNS],
    )
    entries = F.array(*[F.struct(F.lit(feed).alias("feed"), F.col(f"_{feed}").alias("n_with_data")) for feed, _ in FEED_COLUMNS])
    return counts.select("flightNumber", "n_buckets", F.inline(entries)).select(
        "flightNumber",
        "feed",
        "n_buckets",
        "n_with_data",
        (F.col("n_with_data") / F.col("n_buckets")).alias("fraction"),
    )


def fgga_window_coverage(fgga_current: DataFrame, windows_b: DataFrame) -> DataFrame:
    """Per flight: FGGA rows inside, before and after the airborne window, or with no window."""
    rows = fgga_current.dropDuplicates(["flightNumber", "date"]).select("flightNumber", "date")
    joined = rows.join(windows_b.select("flightNumber", "startDate", "endDate"), "flightNumber", "left")
    known = F.col("startDate").isNotNull()
    return joined.groupBy("flightNumber").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(known & F.col("date").between(F.col("startDate"), F.col("endDate")), True)).alias("n_inside"),
        F.count(F.when(known & (F.col("date") < F.col("startDate")), True)).alias("n_before"),
        F.count(F.when(known & (F.col("date") > F.col("endDate")), True)).alias("n_after"),
        F.count(F.when(~known, True)).alias("n_outside_unknown"),
    )


def bottle_flight_check(bottles: DataFrame, flights_b: DataFrame) -> DataFrame:
    """Each bottle's labelled flight against the flight whose airborne window holds its fill start."""
    key = ["flightNumber", "swas_case", "swas_bottle", "gc_date_time"]
    aircraft = flights_b.select(F.col("flightNumber").alias("_bf"), F.col("aircraft").alias("_aircraft"))
    b = bottles.select(*key, "start_sample_date_time").join(
        aircraft, F.col("flightNumber") == F.col("_bf"), "left"
    ).drop("_bf")
    windows = flights_b.where(F.col("startDate").isNotNull()).select(
        F.col("flightNumber").alias("_wf"), F.col("aircraft").alias("_w_aircraft"), "startDate", "endDate"
    )
    matched = range_join(
        b, windows, "start_sample_date_time", "startDate", "endDate", keys=[("_aircraft", "_w_aircraft")], how="left"
    )
    best = matched.groupBy(*key).agg(
        F.first("start_sample_date_time").alias("start_sample_date_time"), F.min("_wf").alias("window_flight")
    )
    status = (
        F.when(F.col("window_flight").isNull(), "outside")
        .when(F.col("window_flight") == F.col("flightNumber"), "match")
        .otherwise("other_flight")
    )
    return best.select(*key, "start_sample_date_time", "window_flight", status.alias("status"))


def flight_summary_stats(flights_b: DataFrame, merged: DataFrame, bottles: DataFrame) -> DataFrame:
    """One row per science flight: window, bucket count, mean trace gases and good bottles."""
    science = flights_b.where((F.col("kind") == "science") & F.col("startDate").isNotNull()).select(
        "flightNumber", "startDate", "endDate"
    )
    stats = merged.groupBy("flightNumber").agg(
        F.count(F.lit(1)).alias("n_buckets"),
        F.avg("no_mr").alias("mean_no"),
        F.avg("no2_mr").alias("mean_no2"),
        F.avg("O3_TECO").alias("mean_o3"),
        F.avg("co2_drymole").alias("mean_co2"),
        F.avg("ch4_drymole").alias("mean_ch4"),
    )
    bottle_counts = bottles.groupBy("flightNumber").agg(F.count(F.lit(1)).alias("n_bottles"))
    return (
        science.join(stats, "flightNumber", "left")
        .join(bottle_counts, "flightNumber", "left")
        .select(
            "flightNumber",
            "startDate",
            "endDate",
            seconds_between(F.col("endDate"), F.col("startDate")).alias("airborne_seconds"),
            F.coalesce("n_buckets", F.lit(0)).cast("long").alias("n_buckets"),
            "mean_no",
            "mean_no2",
            "mean_o3",
            "mean_co2",
            "mean_ch4",
            F.coalesce("n_bottles", F.lit(0)).cast("long").alias("n_bottles"),
        )
    )


def nitrate_time_slice(nitrate_current: DataFrame, flight: str, t0, t1, names=None) -> DataFrame:
    """Chosen NO and NO2 variables of one flight in the closed time range ``[t0, t1]``, at full rate."""
    rows = nitrate_current.where(
        (F.col("flightNumber") == flight) & F.col("date").between(F.lit(t0), F.lit(t1))
    )
    if names is not None:
        rows = rows.where(F.col("name").isin(list(names)))
    value = F.nanvl(F.col("value"), F.lit(None).cast("double"))
    return rows.select("flightNumber", "date", "seconds_since_midnight", "name", value.alias("value")).dropDuplicates(
        ["flightNumber", "date", "name"]
    )


def compare_resolutions(ten_hz: DataFrame, merged: DataFrame, flight: str, day, segments) -> DataFrame:
    """NO and NO2 of one flight at 0.1 s and 10 s over labelled segments ``(label, start, end]``.

    Segment bounds are seconds since 00:00 UTC of ``day`` (the flight's take-off day);
    each row's offset is rebased to its segment start; rows with unknown detection
    flag are dropped.
    """
    fine = ten_hz.where(F.col("flightNumber") == flight).select(
        F.lit("10Hz").alias("resolution"), "date", "spec", "mr", "u", "lod"
    )
    coarse = split_species(merged.where(F.col("flightNumber") == flight), ["date"]).select(
        F.lit("10s").alias("resolution"), "date", "spec", "mr", "u", "lod"
    )
    rows = fine.unionByName(coarse).withColumn("_s", seconds_between(F.col("date"), F.lit(day).cast("timestamp")))
    seg = F.array(
        *[F.struct(F.lit(lbl).alias("label"), F.lit(float(a)).alias("a"), F.lit(float(b)).alias("b")) for lbl, a, b in segments]
    )
    tagged = rows.withColumn("_seg", F.explode(F.filter(seg, lambda s: (F.col("_s") > s["a"]) & (F.col("_s") <= s["b"]))))
    return tagged.select(
        "resolution",
        F.col("_seg.label").alias("label"),
        "spec",
        (F.col("_s") - F.col("_seg.a")).alias("offset"),
        "mr",
        "u",
        "lod",
        lod_flag("mr", "u", "lod").alias("lod_flag"),
    ).where(F.col("lod_flag").isNotNull())



# ------------------------------------------------------------------ reissued files


def _sample_changes(variable: Column, old: Column, new: Column) -> Column:
    """Counts and differences of two arrays of samples, position by position; NaN is a missing sample."""
    clean = lambda samples: F.transform(F.coalesce(samples.cast("array<double>"), F.array().cast("array<double>")), lambda x: F.when(~F.isnan(x), x))
    known = lambda samples: F.size(F.filter(clean(samples), lambda x: x.isNotNull())).cast("long")
    pairs = F.zip_with(clean(old), clean(new), lambda a, b: F.when(a.isNotNull() & b.isNotNull(), F.struct((b - a).alias("by"), (a != b).alias("changed"))))
    both = F.filter(pairs, lambda p: p.isNotNull())
    return F.struct(
        variable.alias("variable"),
        known(old).alias("n_old"),
        known(new).alias("n_new"),
        F.size(both).cast("long").alias("n_both"),
        F.size(F.filter(both, lambda p: p["changed"])).cast("long").alias("n_changed"),
        F.aggregate(both, F.lit(0.0), lambda s, p: s + p["by"]).alias("change"),
        F.array_max(F.transform(both, lambda p: F.abs(p["by"]))).alias("largest"),
    )


def revision_changes(feeds: dict[str, DataFrame]) -> DataFrame:
    """How far each variable of a flight moved between its latest revision and the one before.

    ``feeds`` maps a feed's name to its rows of all revisions.  Rows of the two revisions meet at equal times,
    and array samples at equal positions.  Each pair of rows is reduced to counts and sums
    before anything is added up by flight.  Flights with a single revision have no row.
    """
    out = None
    for feed, rows in feeds.items():
        present = rows.groupBy("flightNumber").agg(F.sort_array(F.collect_set("revision"), asc=False).alias("_all")).where(F.size("_all") > 1)
        last_two = bounded_broadcast(present.select("flightNumber", F.col("_all")[0].alias("new_revision"), F.col("_all")[1].alias("old_revision")))
        rows = rows.join(last_two, "flightNumber").where(F.col("revision").isin(F.col("new_revision"), F.col("old_revision")))
        long = "name" in rows.columns
        values = ["value"] if long else [c for c in rows.columns if c not in ("flightNumber", "date", "revision", "airborne", "new_revision", "old_revision")]
        keys = ["flightNumber", "old_revision", "new_revision", *(["name"] if long else [])]
        held = [F.col(c) if rows.schema[c].dataType.typeName() == "array" else F.array(c) for c in values]
        side = lambda revision: F.first(F.when(F.col("revision") == F.col(revision), F.struct(*[h.alias(c) for h, c in zip(held, values)])), ignorenulls=True)
        # Rows that are equal in time and revision are copies, so any of them will do.
        paired = rows.groupBy(*keys, "date").agg(side("old_revision").alias("old"), side("new_revision").alias("new"))
        changes = F.array(*[_sample_changes(F.col("name") if long else F.lit(c), F.col(f"old.{c}"), F.col(f"new.{c}")) for c in values])
        counts = ("n_old", "n_new", "n_both", "n_changed")
        summed = paired.select(*keys[:3], F.inline(changes)).groupBy(*keys[:3], "variable").agg(
            *[F.sum(n).alias(n) for n in counts],
            F.try_divide(F.sum("change"), F.sum("n_both")).alias("mean_change"),
            F.max("largest").alias("max_abs_change"),
        )
        summed = summed.select("flightNumber", F.lit(feed).alias("feed"), "variable", "old_revision", "new_revision", *counts, "mean_change", "max_abs_change")
        out = summed if out is None else out.union(summed)
    return out
