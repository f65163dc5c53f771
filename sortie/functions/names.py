"""Parsing of file and column names that carry data (flight codes, types, revisions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def base_name(path) -> Column:
    """Text after the last '/'."""
    return F.substring_index(_c(path), "/", -1)


def remove_first(col, literal: str) -> Column:
    """Remove the first occurrence of ``literal`` (anchored, so later copies stay)."""
    escaped = "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in literal)
    return F.regexp_replace(_c(col), f"^(.*?){escaped}", "$1")


def particle_file_type(file_name) -> Column:
    """'AMS' if the name contains AMS, else 'SP2' if it contains SP2, else 'SMPS' (case-sensitive)."""
    n = _c(file_name)
    return F.when(n.contains("AMS"), "AMS").when(n.contains("SP2"), "SP2").otherwise("SMPS")


def claimed_flight(file_name) -> Column:
    """Flight code from a particle file name, e.g. ``SP2_export_C409.csv`` gives ``c409``.

    The first 'AMS', 'SP2', 'export' and '.csv' are removed, then every '_', and
    the rest is lower-cased and trimmed.
    """
    n = _c(file_name)
    for token in ("AMS", "SP2", "export", ".csv"):
        n = remove_first(n, token)
    return F.trim(F.lower(F.regexp_replace(n, "_", "")))


def parse_file_name(path) -> dict[str, Column]:
    """File name, instrument type and claimed flight of a particle-instrument file path."""
    name = base_name(path)
    return {"fileName": name, "type": particle_file_type(name), "claimedFlight": claimed_flight(name)}


# Archive file names: <type>_<yyyymmdd>_r<revision>_<flight>.<ext>
ARCHIVE_NAME_PATTERN = r"^(.+)_(\d{8})_r(\d+)_([^.]+)\.(.+)$"


def archive_file_parts(path) -> dict[str, Column]:
    """Type, day, revision, flight and extension of an archive file path."""
    name = base_name(path)

    def part(i: int) -> Column:
        return F.regexp_extract(name, ARCHIVE_NAME_PATTERN, i)

    return {
        "fileType": F.concat(part(1), F.lit("."), part(5)),
        "fileDay": part(2),
        "revision": part(3).try_cast("long"),
        "flightNumber": F.lower(part(4)),
    }


# Measure names <species>_<statistic> of the bottle results.
MEASURE_SUFFIXES = ("_uncertainty_ppb_v", "_ppb_v", "_flag")


def measured_species(columns, suffixes=MEASURE_SUFFIXES) -> list[str]:
    """The species that the bottle results have columns for, in the order of the columns."""
    found = {}
    for name in columns:
        suffix = next((s for s in MEASURE_SUFFIXES if name.endswith(s)), None)
        if suffix in suffixes:
            found[name.removesuffix(suffix)] = True
    return list(found)


def parse_measure_name(name) -> tuple[Column, Column]:
    """Split a bottle column name into (species, statistic): value, uncertainty or flag."""
    n = _c(name)
    species = F.regexp_replace(n, r"(_uncertainty_ppb_v|_ppb_v|_flag)$", "")
    stat = (
        F.when(n.endswith("_uncertainty_ppb_v"), "uncertainty")
        .when(n.endswith("_ppb_v"), "value")
        .when(n.endswith("_flag"), "flag")
    )
    return species, stat
