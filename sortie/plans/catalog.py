"""Archive catalogue: landed files by flight, type and revision, with airborne windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortie.functions.names import archive_file_parts
from sortie.operators.revisions import latest_revision


def parse_listing(listing: DataFrame) -> DataFrame:
    """Flight, file type ('<type>.<ext>') and revision parsed from each archive path."""
    parts = archive_file_parts(F.col("path"))
    return listing.select(
        "path", parts["flightNumber"].alias("flightNumber"), parts["fileType"].alias("fileType"), parts["revision"].alias("revision")
    )


def file_catalog(listing: DataFrame, windows_b: DataFrame) -> DataFrame:
    """Files at the latest revision of their flight and type (ties kept), with the flight's window."""
    parsed = parse_listing(listing)
    latest = latest_revision(parsed, by=("flightNumber", "fileType"), revision="revision")
    return latest.join(windows_b, "flightNumber", "left").select(
        "path", "flightNumber", "fileType", "revision", "startDate", "endDate", "dateOfFlight"
    )
