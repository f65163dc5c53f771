"""Typed readers for the landed campaign tables.

Every feed is read with an explicit schema, so a drifted file fails the read
instead of silently changing a column's type, and only the columns a plan uses
reach the scan (Catalyst prunes the rest and pushes filters into Parquet).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sortie.functions.names import MEASURE_SUFFIXES
from sortie.session import table_path

FAST_CORE_VARIABLES = (
    "LAT_GIN",
    "LON_GIN",
    "ALT_GIN",
    "PS_RVSM",
    "PS_RVSM_FLAG",
    "TAT_ND_R",
    "TAT_ND_R_FLAG",
)
SLOW_CORE_VARIABLES = ("O3_TECO", "RH_LIQ")

# Volatile organic compounds analysed in the air-sample bottles, in file order.
VOC_SPECIES = (
    "ethane",
    "ethene",
    "propane",
    "propene",
    "ethyne",
    "iso_butane",
    "n_butane",
    "benzene",
    "toluene",
    "isoprene",
)

FGGA_GASES = ("co2", "ch4")
FGGA_STATS = ("drymole", "flag", "bias", "uncert")

_ts = T.TimestampType()
_str = T.StringType()
_dbl = T.DoubleType()
_long = T.LongType()


def _fields(*pairs) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


SCHEMAS: dict[str, T.StructType] = {
    "flight_list": _fields(("flightNumber", _str), ("aircraft", _str), ("kind", _str)),
    "file_listing": _fields(("path", _str), ("size_bytes", _long), ("modified", _ts)),
    "core_samples": _fields(
        ("flightNumber", _str),
        ("date", _ts),
        *[(v, T.ArrayType(T.FloatType(), True)) for v in FAST_CORE_VARIABLES],
        ("O3_TECO", _dbl),
        ("RH_LIQ", _dbl),
        ("airborne", T.BooleanType()),
        ("revision", _long),
    ),
    "nitrate_samples": _fields(
        ("flightNumber", _str),
        ("date", _ts),
        ("seconds_since_midnight", _dbl),
        ("name", _str),
        ("value", _dbl),
        ("revision", _long),
    ),
    "fgga_samples": _fields(
        ("flightNumber", _str),
        ("date", _ts),
        *[(f"{g}_{s}", _dbl) for g in FGGA_GASES for s in FGGA_STATS],
        ("revision", _long),
    ),
    "instrument_text": _fields(("path", _str), ("line_no", _long), ("line", _str)),
    "bottle_results": _fields(
        ("start_sample_date_time", _ts),
        ("stop_sample_date_time", _ts),
        ("gc_date_time", _ts),
        ("comments", _str),
        ("flight", _str),
        ("swas_case", _str),
        ("swas_bottle", _str),
        *[
            (f"{s}{suffix}", _dbl)
            for s in VOC_SPECIES
            for suffix in ("_ppb_v", "_uncertainty_ppb_v", "_flag")
        ],
    ),
    "region_vertices": _fields(("region", _str), ("vertex", _long), ("lat", _dbl), ("lon", _dbl)),
    "size_bounds": _fields(("grid", _str), ("bound_nm", _dbl)),
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landed table ``name`` from folder ``root`` with its declared schema.

    Bottle results have three columns for each species that the laboratory reports.  Species
    beyond the usual ones are found by their column names and read with the same types.
    """
    schema, path = SCHEMAS[name], table_path(root, name)
    if name == "bottle_results":
        known = set(schema.names)
        more = [c for c in spark.read.parquet(path).columns if c not in known and c.endswith(MEASURE_SUFFIXES)]
        schema = T.StructType([*schema, *_fields(*[(c, _dbl) for c in more])])
    return spark.read.schema(schema).parquet(path)


class CampaignTables:
    """The landed tables of one campaign folder, read lazily with their schemas.

    ``overrides`` replaces named tables with given DataFrames (for example a
    snapshot of the feeds as they stood at an earlier build).
    """

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.overrides = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
