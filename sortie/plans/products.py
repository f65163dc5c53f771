"""Campaign products as functions of ``(spark, root)``, where ``root`` holds the landed tables.

Each function reads what it needs from ``root`` and returns a lazy DataFrame; the
caller decides whether to write, show or join it.  Shared dimensions are built
once per call through :class:`sortie.plans.feeds.Campaign`.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortie.functions.names import measured_species
from sortie.plans import audits
from sortie.plans import bottles as bottle_plans
from sortie.plans import build as build_plans
from sortie.plans import catalog as catalog_plans
from sortie.plans import feeds
from sortie.plans import lags
from sortie.plans import reports
from sortie.plans.feeds import Campaign
from sortie.operators import clipping, clusters, density, sizedist, spatial
from sortie.operators.joins import bounded_broadcast, materialize
from sortie.operators.revisions import latest_revision
from sortie.sources import particles
from sortie.session import pin_utc, scratch_path, table_path
from sortie.streaming import incremental


def campaign(spark: SparkSession, root: str) -> Campaign:
    pin_utc(spark)
    return Campaign(spark, root)


# ------------------------------------------------------------------ feeds


def flight_windows(spark: SparkSession, root: str) -> DataFrame:
    """Airborne window and take-off day of every flight."""
    return campaign(spark, root).windows()


def file_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Latest archive files per flight and type with the flight's airborne window."""
    c = campaign(spark, root)
    return catalog_plans.file_catalog(c.tables.file_listing, c.windows())


def unpack_fast_core(spark: SparkSession, root: str) -> DataFrame:
    """One timed row per 32 Hz core sample of the current revision."""
    return feeds.unpack_fast_core(campaign(spark, root).core_current())


def core_10s(spark: SparkSession, root: str) -> DataFrame:
    """Core navigation and meteorology on the 10 s clock."""
    return campaign(spark, root).core_10s()


def nitrates_10hz(spark: SparkSession, root: str) -> DataFrame:
    """Quality-filtered NO and NO2 at 0.1 s inside the airborne windows."""
    return campaign(spark, root).nitrates_10hz()


def tidy_nitrates(spark: SparkSession, root: str) -> DataFrame:
    """NO and NO2 on the 10 s clock with uncertainty and detection limit."""
    return campaign(spark, root).tidy_nitrates()


def weighted_nox_10s(spark: SparkSession, root: str) -> DataFrame:
    """Inverse-variance weighted 10 s NO and NO2."""
    c = campaign(spark, root)
    return feeds.weighted_nox_10s(c.nitrate_current(), c.windows())


def fgga_10s(spark: SparkSession, root: str) -> DataFrame:
    """Bias-corrected CO2 and CH4 on the 10 s clock."""
    return campaign(spark, root).fgga_10s()


def fgga_uncertainty_10s(spark: SparkSession, root: str) -> DataFrame:
    """10 s CO2 and CH4 with uncertainties combined in quadrature."""
    return feeds.fgga_uncertainty_10s(campaign(spark, root).fgga_current())


def particle_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every raw particle file with type, claimed flight, header and line counts."""
    return particles.file_inventory(campaign(spark, root).tables.instrument_text)


def particle_samples(spark: SparkSession, root: str) -> DataFrame:
    """AMS and SP2 lines as typed long rows bound to their own file's header."""
    return particles.particle_samples(campaign(spark, root).tables.instrument_text)


def particle_reassignment_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many particle rows each claimed flight gives to each true flight (or loses)."""
    c = campaign(spark, root)
    text = c.tables.instrument_text
    wide = particles.particle_wide(text, "AMS").unionByName(particles.particle_wide(text, "SP2"), allowMissingColumns=True)
    dated = feeds.particle_dated(wide, c.flights(), how="left")
    return dated.groupBy("type", "claimedFlight", "flightNumber").count().withColumnRenamed("count", "n_rows")


def tidy_ams(spark: SparkSession, root: str) -> DataFrame:
    """Aerosol composition 10 s means per true flight."""
    return campaign(spark, root).tidy_ams()


def tidy_sp2(spark: SparkSession, root: str) -> DataFrame:
    """Black-carbon 10 s means per true flight."""
    return campaign(spark, root).tidy_sp2()


def merged_series(spark: SparkSession, root: str) -> DataFrame:
    """The merged 10 s table: core left-joined to every other feed."""
    return campaign(spark, root).merged_series()


# ------------------------------------------------------------------ bottles


def tidy_lab_results(spark: SparkSession, root: str) -> DataFrame:
    """Bottle analyses with a column per VOC holding good-flag values only."""
    return bottle_plans.tidy_lab_results(campaign(spark, root).tables.bottle_results)


def lab_results_long(spark: SparkSession, root: str) -> DataFrame:
    """Bottle analyses in long form with value, uncertainty and flag."""
    return bottle_plans.lab_results_long(campaign(spark, root).tables.bottle_results)


def bottle_lod_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts of each laboratory quality flag per flight and VOC species."""
    return bottle_plans.bottle_lod_summary(lab_results_long(spark, root))


def bottle_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merged 10 s means over each bottle's fill interval beside its good VOC results."""
    c = campaign(spark, root)
    bottles = bottle_plans.tidy_lab_results(c.tables.bottle_results)
    return bottle_plans.bottle_merge(bottles, c.merged_series(), c.flights())


# ------------------------------------------------------------------ regions and report tables


def _polygons(c: Campaign) -> DataFrame:
    return spatial.build_polygons(c.tables.region_vertices)


def region_polygons(spark: SparkSession, root: str) -> DataFrame:
    """One closed ring per survey region."""
    return _polygons(campaign(spark, root))


def merged_regions(spark: SparkSession, root: str) -> DataFrame:
    """Every merged bucket of science flights tagged with the region(s) holding it."""
    c = campaign(spark, root)
    return reports.merged_regions(c.science_merged(), _polygons(c))


def regional_nox(spark: SparkSession, root: str) -> DataFrame:
    """Detected level-flight NO and NO2 above 8000 m inside the survey regions."""
    c = campaign(spark, root)
    return reports.regional_nox(c.merged_series(), _polygons(c))


def nox_altitude_profile(spark: SparkSession, root: str) -> DataFrame:
    """Altitude against time since each flight's first retained regional row."""
    return reports.nox_altitude_profile(regional_nox(spark, root))


def nox_by_region_altitude(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of detected regional NO and NO2 per species, region and 1000 m altitude."""
    return reports.nox_by_region_altitude(materialize(regional_nox(spark, root)))


def nox_flight_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact percentiles of detected regional NO and NO2 per flight, species and region."""
    return reports.nox_flight_quantiles(materialize(regional_nox(spark, root)))


def approx_nox_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of detected regional NO and NO2."""
    return reports.approx_nox_quantiles(regional_nox(spark, root))


def lod_exceedance_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Share of 10 s values above the detection limit per region, species and altitude."""
    c = campaign(spark, root)
    return reports.lod_exceedance_by_region(reports.merged_regions(c.science_merged(), _polygons(c), keep_all=True))


def time_in_region(spark: SparkSession, root: str) -> DataFrame:
    """Time each flight spent inside each survey region."""
    return reports.time_in_region(merged_regions(spark, root))


def region_visits(spark: SparkSession, root: str) -> DataFrame:
    """Separate visits of each flight to each region."""
    c = campaign(spark, root)
    return reports.region_visits(c.science_merged(), _polygons(c))


def region_tracks(spark: SparkSession, root: str) -> DataFrame:
    """One track line per flight and region."""
    return reports.region_tracks(merged_regions(spark, root))


def altitude_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Track lines split by runs of constant 200 m altitude band."""
    return reports.altitude_tracks(campaign(spark, root).science_merged())


def altitude_bin_domain(spark: SparkSession, root: str) -> DataFrame:
    """Every 200 m band from zero to the highest band flown."""
    return reports.altitude_bin_domain(altitude_tracks(spark, root))


def level_legs(spark: SparkSession, root: str) -> DataFrame:
    """Level-flight legs of every science flight."""
    return reports.level_legs(campaign(spark, root).science_merged())


def stratospheric_intrusions(spark: SparkSession, root: str) -> DataFrame:
    """Episodes of stratospheric air with a methane check."""
    return reports.stratospheric_intrusions(campaign(spark, root).science_merged())


def altitude_band_summary(spark: SparkSession, root: str) -> DataFrame:
    """Time and mean NO, NO2 and ozone per flight in the cruise altitude bands."""
    return reports.altitude_band_summary(campaign(spark, root).science_merged())


def nox_vertical_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean NO, NO2, ozone and CO2 per flight in 200 m bands."""
    return reports.nox_vertical_profile(campaign(spark, root).science_merged())


def pseudo_log_nox(spark: SparkSession, root: str) -> DataFrame:
    """NO and NO2 on the signed pseudo-log and log10 scales."""
    return reports.pseudo_log_nox(campaign(spark, root).science_merged())


def overview_series(spark: SparkSession, root: str) -> DataFrame:
    """Altitude, NO, NO2, CO2, O3 and CH4 against elapsed time, with labels."""
    return reports.overview_series(campaign(spark, root).science_merged())


def stratosphere_series(spark: SparkSession, root: str) -> DataFrame:
    """Altitude, ozone, humidity, methane and NOx above 6000 m against elapsed time."""
    return reports.stratosphere_series(campaign(spark, root).science_merged())


def ams_series(spark: SparkSession, root: str) -> DataFrame:
    """Altitude and aerosol composition against time for flights with aerosol data."""
    return reports.ams_series(campaign(spark, root).science_merged())


def sp2_series(spark: SparkSession, root: str) -> DataFrame:
    """Altitude and black carbon against time for flights with black-carbon data."""
    return reports.sp2_series(campaign(spark, root).science_merged())


def merged_long(spark: SparkSession, root: str) -> DataFrame:
    """The merged table in long form, nulls kept."""
    return reports.merged_long(campaign(spark, root).merged_series())


def _bottles_by_region(c: Campaign) -> DataFrame:
    bottles = bottle_plans.tidy_lab_results(c.tables.bottle_results)
    merged_bottles = bottle_plans.bottle_merge(bottles, c.merged_series(), c.flights())
    return reports.bottle_regions(merged_bottles, _polygons(c))


def bottle_composition(spark: SparkSession, root: str) -> DataFrame:
    """VOC composition of each bottle with stacked extents and total."""
    return reports.bottle_composition(_bottles_by_region(campaign(spark, root)))


def bottle_locations(spark: SparkSession, root: str) -> DataFrame:
    """Where each bottle was filled, with its chart index and labels."""
    return reports.bottle_locations(_bottles_by_region(campaign(spark, root)))


def bottle_voc_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Mean VOC per region and species across all bottles."""
    return reports.bottle_voc_by_region(bottle_composition(spark, root))


# ------------------------------------------------------------------ densities, backgrounds, events


def _nox_log_values(spark: SparkSession, root: str) -> DataFrame:
    return materialize(reports.nox_log_values(regional_nox(spark, root)))


def nox_density(spark: SparkSession, root: str) -> DataFrame:
    """Exact Gaussian kernel density of log10 NO and NO2 per species, region and altitude."""
    return density.kde_exact(_nox_log_values(spark, root), ["spec", "region", "alt1000"])


def nox_density_binned(spark: SparkSession, root: str) -> DataFrame:
    """Linearly binned kernel density, within 1 % of the exact one, for large inputs."""
    return density.kde_binned(_nox_log_values(spark, root), ["spec", "region", "alt1000"])


def nox_background(spark: SparkSession, root: str) -> DataFrame:
    """Background NO and NO2 per flight by iterative three-sigma clipping of 10 s values."""
    c = campaign(spark, root)
    values = reports.nitrate_values(c.tidy_nitrates())
    return clipping.sigma_clip(values, ["flightNumber", "spec"], x="mr").select(
        "flightNumber", "spec", "background", "sd", "n_total", "n_kept", "rounds"
    )


def plume_events(spark: SparkSession, root: str) -> DataFrame:
    """NO plume encounters above each flight's clipped background."""
    c = campaign(spark, root)
    background = clipping.sigma_clip(reports.nitrate_values(c.tidy_nitrates()), ["flightNumber", "spec"], x="mr")
    return reports.plume_events(c.merged_series(), bounded_broadcast(background))


# ------------------------------------------------------------------ particle-size distributions


def parse_size_scans(spark: SparkSession, root: str) -> DataFrame:
    """Complete particle-size scans with diameters, counts, time and total."""
    return sizedist.parse_size_scans(campaign(spark, root).tables.instrument_text)


def incomplete_size_scans(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Particle-size scans with missing counts, written to a quarantine table and read back."""
    target = quarantine_path or scratch_path(spark, "incomplete-size-scans")
    build_plans.write_table(sizedist.incomplete_size_scans(campaign(spark, root).tables.instrument_text), target)
    return build_plans.read_table(spark, target)


def size_bins_from_bounds(spark: SparkSession, root: str) -> DataFrame:
    """log10 diameter bins between consecutive lower bounds of each named grid."""
    return sizedist.bins_from_bounds(campaign(spark, root).tables.size_bounds)


def size_bins_from_centres(spark: SparkSession, root: str) -> DataFrame:
    """Default bins of each size file from its first complete scan."""
    return sizedist.bins_from_centres(parse_size_scans(spark, root))


def size_distributions(spark: SparkSession, root: str) -> DataFrame:
    """Every complete scan regridded onto its file's default bins."""
    return sizedist.size_distributions(materialize(parse_size_scans(spark, root)))


def size_distributions_on_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every complete scan regridded onto each named common grid."""
    c = campaign(spark, root)
    scans = sizedist.parse_size_scans(c.tables.instrument_text)
    return sizedist.size_distributions_on_grids(scans, sizedist.bins_from_bounds(c.tables.size_bounds))


def merge_size_distributions(spark: SparkSession, root: str, grid: str = "standard") -> DataFrame:
    """The merged table with particle-size distributions on a named grid beside the other aerosols."""
    c = campaign(spark, root)
    bins = sizedist.bins_from_bounds(c.tables.size_bounds.where(F.col("grid") == grid))
    if bins.isEmpty():
        raise ValueError(f"size_bounds has no bins for the grid {grid!r}")
    scans = sizedist.parse_size_scans(c.tables.instrument_text)
    size_10s = feeds.size_distributions_10s(sizedist.size_distributions_on_grids(scans, bins, carried=("total",)), c.flights())
    return c.merged_series().join(size_10s, ["flightNumber", "date"], "left")


# ------------------------------------------------------------------ audits and validation


def core_quality_report(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Validation of the core feed per flight; rows with null or short arrays go to a quarantine table."""
    c = campaign(spark, root)
    target = quarantine_path or scratch_path(spark, "core-quarantine")
    audits.core_quarantine(c.tables.core_samples).write.mode("overwrite").parquet(target)
    return audits.core_quality_report(c.tables.core_samples)


def nitrate_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Flag, spike and missing-value counts of the raw NO and NO2 feed per flight and species."""
    return audits.nitrate_quality_report(campaign(spark, root).nitrate_current())


def revision_audit(spark: SparkSession, root: str) -> DataFrame:
    """Newest listed revision against revisions present in each decoded feed."""
    t = campaign(spark, root).tables
    return audits.revision_audit(
        t.file_listing, {"core": t.core_samples, "nitrates": t.nitrate_samples, "fgga": t.fgga_samples}
    )


def feed_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Merged buckets with data per flight and feed."""
    return audits.feed_coverage(campaign(spark, root).merged_series())


def fgga_window_coverage(spark: SparkSession, root: str) -> DataFrame:
    """FGGA rows inside and outside each flight's airborne window."""
    c = campaign(spark, root)
    return audits.fgga_window_coverage(c.fgga_current(), c.windows())


def bottle_flight_check(spark: SparkSession, root: str) -> DataFrame:
    """Bottle flight labels checked against the airborne window holding the fill start."""
    c = campaign(spark, root)
    return audits.bottle_flight_check(bottle_plans.tidy_lab_results(c.tables.bottle_results), c.flights())


def flight_summary_stats(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per science flight."""
    c = campaign(spark, root)
    bottles = bottle_plans.tidy_lab_results(c.tables.bottle_results)
    return audits.flight_summary_stats(c.flights(), c.merged_series(), bottles)


def first_science_flight(c: Campaign):
    """The science flight with the lowest code that has an airborne window (a small lookup)."""
    return (
        c.flights()
        .where((F.col("kind") == "science") & F.col("startDate").isNotNull())
        .orderBy("flightNumber")
        .select("flightNumber", "startDate", "dateOfFlight")
        .first()
    )


def nitrate_time_slice(spark: SparkSession, root: str, flight: str | None = None, t0=None, t1=None, names=None) -> DataFrame:
    """Full-rate NO and NO2 of one flight in a closed time range.

    Without arguments: the first science flight from take-off over 5,500 s.
    """
    c = campaign(spark, root)
    if flight is None or t0 is None or t1 is None:
        first = first_science_flight(c)
        if first is None:
            return audits.nitrate_time_slice(c.nitrate_current(), "", None, None)
        flight = first["flightNumber"]
        t0 = first["startDate"]
        t1 = t0 + datetime.timedelta(seconds=5500)
    current = latest_revision(c.tables.nitrate_samples.where(F.col("flightNumber") == flight))
    return audits.nitrate_time_slice(current, flight, t0, t1, names)


def compare_resolutions(spark: SparkSession, root: str, flight: str | None = None, segments=None) -> DataFrame:
    """NO and NO2 of one flight at 0.1 s and 10 s over labelled segments.

    Without arguments: the first science flight, segments A and B of 300 s starting
    60 s and 600 s after take-off (bounds in seconds since the take-off day's midnight).
    """
    c = campaign(spark, root)
    first = first_science_flight(c) if flight is None else (
        c.flights().where(F.col("flightNumber") == flight).select("flightNumber", "startDate", "dateOfFlight").first()
    )
    if first is None:
        return audits.compare_resolutions(c.nitrates_10hz(), c.merged_series(), "", datetime.datetime(1970, 1, 1), [])
    day = first["dateOfFlight"]
    if segments is None:
        start = (first["startDate"] - day).total_seconds()
        segments = [("A", start + 60, start + 360), ("B", start + 600, start + 900)]
    return audits.compare_resolutions(c.nitrates_10hz(), c.merged_series(), first["flightNumber"], day, segments)


# ------------------------------------------------------------------ streaming


def stream_nitrates_10s(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """10 s NO and NO2 maintained by a stream over the nitrate files (run until caught up)."""
    state = state_dir or incremental.new_state_dir(spark, "stream-nitrates")
    core = campaign(spark, root).tables.core_samples
    return incremental.stream_nitrates_10s(spark, table_path(root, "nitrate_samples"), core, state)


def stream_core_10s(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """10 s core table maintained by a stream over the core files."""
    state = state_dir or incremental.new_state_dir(spark, "stream-core")
    return incremental.stream_core_10s(spark, table_path(root, "core_samples"), state)


def stream_flight_windows(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Airborne windows maintained with per-flight streaming state."""
    state = state_dir or incremental.new_state_dir(spark, "stream-windows")
    return incremental.stream_flight_windows(spark, table_path(root, "core_samples"), state)


def stream_merged_series(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Merged 10 s table maintained while all feeds stream in."""
    state = state_dir or incremental.new_state_dir(spark, "stream-merged")
    paths = {name: table_path(root, name) for name in incremental.FEED_TABLES}
    return incremental.stream_merged_series(spark, paths, campaign(spark, root).tables.flight_list, state)


def stream_size_distributions(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Particle-size files regridded once each as their lines land."""
    state = state_dir or incremental.new_state_dir(spark, "stream-sizes")
    return incremental.stream_size_distributions(spark, table_path(root, "instrument_text"), state)


# ------------------------------------------------------------------ build


def campaign_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build every campaign table in dependency order into ``out`` (a fresh folder by default)."""
    pin_utc(spark)
    return build_plans.build_campaign(spark, root, out or scratch_path(spark, "campaign"))


# ------------------------------------------------------------------ inlet delays


def _inlet_lags(c: Campaign) -> DataFrame:
    return lags.inlet_lags(lags.second_means(c.core_current(), c.nitrates_10hz(), c.fgga_current(), c.windows()))


def inlet_lags(spark: SparkSession, root: str) -> DataFrame:
    """Each gas instrument's inlet delay per flight, from its agreement with ozone."""
    return _inlet_lags(campaign(spark, root))


def lag_corrected_merge(spark: SparkSession, root: str) -> DataFrame:
    """The merged 10 s table with each gas instrument's inlet delay removed."""
    c = campaign(spark, root)
    return lags.lag_corrected_merge(c.core_10s(), c.nitrate_current(), c.fgga_current(), [c.tidy_ams(), c.tidy_sp2()], c.windows(), _inlet_lags(c))


# ------------------------------------------------------------------ comparisons


def bottle_measures(spark: SparkSession, root: str) -> DataFrame:
    """Every measurement of every bottle in long form, VOCs of the laboratory's columns included."""
    c = campaign(spark, root)
    results = c.tables.bottle_results
    species = measured_species(results.columns, ("_ppb_v",))
    merged_bottles = bottle_plans.bottle_merge(bottle_plans.tidy_lab_results(results, species), c.merged_series(), c.flights())
    return bottle_plans.bottle_measures(reports.bottle_regions(merged_bottles, _polygons(c)), species)


def voc_tracer_fits(spark: SparkSession, root: str) -> DataFrame:
    """Correlation and line of every VOC against every gas and aerosol over all bottles."""
    return bottle_plans.voc_tracer_fits(bottle_merge(spark, root))


def plume_enhancement_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Rise of each gas and aerosol in every NO plume, and its ratio to the rise of CO2."""
    c = campaign(spark, root)
    merged = materialize(c.merged_series())
    values = reports.to_long(merged, ["flightNumber"], list(reports.COMPOSITION)).where("value is not null")
    backgrounds = clipping.sigma_clip(values, ["flightNumber", "name"], x="value")
    no_background = clipping.sigma_clip(reports.nitrate_values(c.tidy_nitrates()).where("spec = 'no'"), ["flightNumber", "spec"], x="mr")
    return reports.plume_enhancement_ratios(merged, no_background, backgrounds)


def paired_flight_comparison(spark: SparkSession, root: str) -> DataFrame:
    """NO and NO2 per region on the two flights of each same-day pair."""
    c = campaign(spark, root)
    return reports.paired_flight_comparison(reports.regional_nox(c.merged_series(), _polygons(c)), c.flights())


def detection_by_averaging_time(spark: SparkSession, root: str) -> DataFrame:
    """Share of NO and NO2 above the detection limit at 0.1, 1, 10 and 60 s."""
    return reports.detection_by_averaging_time(campaign(spark, root).nitrates_10hz())


def model_grid_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean composition of science flights on a latitude, longitude, altitude and hour grid."""
    return reports.model_grid_means(campaign(spark, root).science_merged())


def revision_changes(spark: SparkSession, root: str) -> DataFrame:
    """How far each variable moved when a flight's file was last reissued."""
    t = campaign(spark, root).tables
    nitrates = t.nitrate_samples.drop("seconds_since_midnight")
    return audits.revision_changes({"core": t.core_samples, "nitrates": nitrates, "fgga": t.fgga_samples})


def air_mass_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Merged rows of science flights in three air masses by ozone, humidity and methane."""
    cols = ["O3_TECO", "RH_LIQ", "ch4_drymole"]
    rows = campaign(spark, root).science_merged().select("flightNumber", "date", *cols).dropna(subset=cols)
    return clusters.cluster_rows(rows, cols)
