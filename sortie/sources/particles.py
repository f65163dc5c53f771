"""Raw particle-instrument text files (AMS, SP2, SMPS) held as one row per line.

Files are stored as ``(path, line_no, line)`` rows, so many files are read as one
distributed table.  Each file's first line is its header; columns are bound to
header names per file (never by position across files, since header order and
case drift between flights).  The small per-file header table is measured and
broadcast to the data lines, so lines are never shuffled to be parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortie.functions.names import base_name, claimed_flight, parse_file_name, particle_file_type
from sortie.operators.joins import bounded_broadcast

AMS_SPECIES = ("chl", "nh4", "no3", "org", "so4")
SP2_COLUMNS = ("mass_bc_ugm3", "n_bc")
MISSING_TOKENS = ("", "NaN", "NA")


def parse_number(text: Column) -> Column:
    """A number from text; '', 'NaN' and 'NA' (after trimming) are missing."""
    t = F.trim(text)
    return F.when(t.isin(*MISSING_TOKENS) | t.isNull(), F.lit(None).cast("double")).otherwise(t.try_cast("double"))


def file_inventory(text: DataFrame) -> DataFrame:
    """One row per file: name, type, claimed flight, header line, line and blank-line counts."""
    files = text.groupBy("path").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("header"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("line") == "", True)).alias("n_blank"),
    )
    parts = parse_file_name(F.col("path"))
    return files.select(
        "path",
        *[c.alias(n) for n, c in parts.items()],
        "header",
        "n_lines",
        "n_blank",
    )


def _clean_header_names(header: Column) -> Column:
    """Header names lower-cased, trimmed and without '_export', in file order."""
    return F.transform(
        F.split(header, ","),
        lambda n: F.lower(F.trim(F.regexp_replace(n, "(?i)_export", ""))),
    )


def particle_lines(text: DataFrame) -> DataFrame:
    """Data lines of AMS and SP2 files with their fields bound to the file's header names.

    One row per non-empty data line: path, line_no, type, claimedFlight,
    seconds_since_midnight and ``fields``, an array of ``(name, species,
    claimedFlight, value)`` for every non-time column.
    """
    name = base_name(F.col("path"))
    headers = (
        text.where(F.col("line_no") == 1)
        .select(
            "path",
            particle_file_type(name).alias("type"),
            claimed_flight(name).alias("fileFlight"),
            _clean_header_names(F.col("line")).alias("names"),
        )
        .where(F.col("type").isin("AMS", "SP2"))
    )
    headers = bounded_broadcast(headers)
    lines = text.where((F.col("line_no") > 1) & (F.col("line") != "")).join(headers, "path")
    zipped = F.arrays_zip(F.col("names").alias("name"), F.split(F.col("line"), ",").alias("raw"))
    lines = lines.select("path", "line_no", "type", "fileFlight", zipped.alias("z"))
    secs = F.element_at(F.filter("z", lambda x: x["name"].contains("secs")), 1)["raw"]
    fields = F.transform(
        F.filter("z", lambda x: x["name"].isNotNull() & ~x["name"].contains("secs")),
        lambda x: F.struct(
            x["name"].alias("name"),
            F.when(F.col("type") == "AMS", F.substring_index(x["name"], "_", 1))
            .otherwise(x["name"])
            .alias("species"),
            F.when(F.col("type") == "AMS", _after_first_underscore(x["name"]))
            .otherwise(F.col("fileFlight"))
            .alias("claimedFlight"),
            parse_number(x["raw"]).alias("value"),
        ),
    )
    return lines.select(
        "path",
        "line_no",
        "type",
        parse_number(secs).alias("seconds_since_midnight"),
        fields.alias("fields"),
    )


def _after_first_underscore(col: Column) -> Column:
    """Text after the first '_' (the flight part of an AMS '<species>_<flight>' name)."""
    return F.trim(F.regexp_extract(col, r"^[^_]*_(.*)$", 1))


def particle_samples(text: DataFrame) -> DataFrame:
    """Long rows: one per data line and species, with claimed flight, time and value."""
    lines = particle_lines(text)
    return lines.select(
        "path", "line_no", "type", "seconds_since_midnight", F.inline("fields")
    ).select(
        "path",
        "line_no",
        "type",
        F.col("claimedFlight"),
        "seconds_since_midnight",
        F.col("species").alias("name"),
        "value",
    )


def particle_wide(text: DataFrame, kind: str) -> DataFrame:
    """One row per AMS or SP2 data line with a column per species, built without a shuffle."""
    cols = AMS_SPECIES if kind == "AMS" else SP2_COLUMNS
    lines = particle_lines(text).where(F.col("type") == kind)

    def pick(species: str) -> Column:
        return F.element_at(F.filter("fields", lambda f: f["species"] == species), 1)["value"]

    claimed = F.array_min(F.transform("fields", lambda f: f["claimedFlight"]))
    return lines.select(
        "path",
        "line_no",
        "type",
        claimed.alias("claimedFlight"),
        "seconds_since_midnight",
        *[pick(s).alias(s) for s in cols],
    )
