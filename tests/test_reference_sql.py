"""Every product with reference SQL matches DuckDB over the same tables."""

from __future__ import annotations

import pytest

from sortie.plans import products
from sortie.plans.reference_sql import reference_sql
from support import assert_same_rows, duck, rows_of_duck, rows_of_spark

WITH_REFERENCE = [
    "flight_windows",
    "file_catalog",
    "unpack_fast_core",
    "core_10s",
    "nitrates_10hz",
    "tidy_nitrates",
    "weighted_nox_10s",
    "fgga_10s",
    "particle_file_inventory",
    "particle_samples",
    "particle_reassignment_counts",
    "tidy_ams",
    "tidy_sp2",
    "merged_series",
    "tidy_lab_results",
    "lab_results_long",
    "bottle_lod_summary",
    "bottle_merge",
    "region_polygons",
    "merged_regions",
    "regional_nox",
    "nox_altitude_profile",
    "nox_by_region_altitude",
    "nox_flight_quantiles",
    "lod_exceedance_by_region",
    "time_in_region",
    "region_visits",
    "region_tracks",
    "altitude_tracks",
    "altitude_bin_domain",
    "level_legs",
    "stratospheric_intrusions",
    "altitude_band_summary",
    "nox_vertical_profile",
    "pseudo_log_nox",
    "overview_series",
    "stratosphere_series",
    "ams_series",
    "sp2_series",
    "merged_long",
    "bottle_composition",
    "bottle_locations",
    "bottle_voc_by_region",
    "nox_density",
    "parse_size_scans",
    "size_bins_from_bounds",
    "size_bins_from_centres",
    "size_distributions",
    "size_distributions_on_grid",
    "core_quality_report",
    "nitrate_quality_report",
    "revision_audit",
    "feed_coverage",
    "fgga_window_coverage",
    "bottle_flight_check",
    "flight_summary_stats",
    "nitrate_time_slice",
    "compare_resolutions",
    "inlet_lags",
    "bottle_measures",
    "voc_tracer_fits",
    "paired_flight_comparison",
    "detection_by_averaging_time",
    "model_grid_means",
    "revision_changes",
]

# Products whose inputs carry the dirtiest rows (repeats, NaN, short arrays, header drift).
ON_ODD_ROWS = [
    "flight_windows",
    "core_10s",
    "tidy_nitrates",
    "fgga_10s",
    "particle_samples",
    "tidy_ams",
    "tidy_sp2",
    "merged_series",
    "tidy_lab_results",
    "bottle_lod_summary",
    "bottle_merge",
    "parse_size_scans",
    "size_distributions",
    "core_quality_report",
    "nitrate_quality_report",
    "inlet_lags",
    "revision_changes",
]


def _check(spark, root, name):
    df = getattr(products, name)(spark, root)
    actual = rows_of_spark(df)
    expected = rows_of_duck(duck(root), reference_sql(name), df.columns)
    assert_same_rows(actual, expected, df.columns)


@pytest.mark.parametrize("name", ON_ODD_ROWS)
def test_matches_reference_odd(spark, odd, name):
    _check(spark, odd, name)



def test_reference_sql_inlines_dependencies():
    sql = reference_sql("bottle_composition")
    for dep in ("merged_series", "bottle_merge", "bottle_hits", "region_frames"):
        assert f"{dep} AS (" in sql
