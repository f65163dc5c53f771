"""Landed files read straight from storage: the archive listing and raw text lines.

``list_files`` gives the same shape as the ``file_listing`` table and
``read_text_lines`` the same shape as ``instrument_text``, so a campaign that lands
raw files instead of those tables runs through the same products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _qualified(spark: SparkSession, root: str) -> str:
    """``root`` as the file system writes paths in file metadata, without a trailing '/'."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString().rstrip("/")


def _relative(path_col, spark: SparkSession, root: str):
    """A file path relative to ``root`` (paths outside ``root`` stay whole)."""
    prefix = _qualified(spark, root) + "/"
    plain = F.regexp_replace(path_col, "^file:///", "file:/")
    return F.when(plain.startswith(prefix), F.substring(plain, len(prefix) + 1, 1 << 30)).otherwise(plain)


def list_files(spark: SparkSession, root: str, relative: bool = False) -> DataFrame:
    """Every file under ``root``, recursively: path, size_bytes, modified.

    Uses the ``binaryFile`` source without selecting ``content``, so no file is read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    path = _relative(F.col("path"), spark, root) if relative else F.col("path")
    return files.select(
        path.alias("path"), F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified")
    )


def read_text_lines(spark: SparkSession, root: str, pattern: str = "*.csv", relative: bool = True) -> DataFrame:
    """One row per line of every matching text file under ``root``: path, line_no (from 1), line.

    Each file is read whole, so line numbers follow the file; a final line break
    does not add an empty line, and blank lines inside a file stay as empty strings.
    """
    texts = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .text(root, wholetext=True)
        .select(F.col("_metadata.file_path").alias("_path"), "value")
    )
    body = F.regexp_replace("value", r"\r?\n\z", "")
    path = _relative(F.col("_path"), spark, root) if relative else F.col("_path")
    return texts.select(path.alias("path"), F.posexplode(F.split(body, r"\r?\n")).alias("_i", "line")).select(
        "path", (F.col("_i") + 1).cast("long").alias("line_no"), "line"
    )
