"""From raw documents to padded training batches, one written table after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortie.llm.decontaminate import benchmark_hits
from sortie.llm.near_copies import near_copy_classes
from sortie.llm.packing import pack_batches
from sortie.llm.quality import fit_rules, score_quality
from sortie.llm.repeats import remove_repeats
from sortie.llm.samples import labelled_sample
from sortie.session import checkpoint_root, scratch_path, small_batches

MIN_QUALITY = 0.7


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    checkpoint_root(spark)
    small_batches(spark)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    rules = fit_rules(labelled_sample(docs, labels, "quality"), "quality")
    scored = score_quality(docs, rules, result="_quality")
    return scored.where(F.col("_quality") >= MIN_QUALITY).drop("_quality")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of copies and near copies, that with the least id.

    Each different pair of id and text is a document of its own, so that a missing or repeated
    id costs no text.  Documents without an id come after all others.
    """
    checkpoint_root(spark)
    last = F.lit(2**63 - 1)
    row = F.struct(F.coalesce("doc_id", last).alias("id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text"))
    keyed = docs.withColumn("_row", row)
    first = near_copy_classes(keyed, key="_row").select(F.col("class_id").alias("_row")).distinct()
    return keyed.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur earlier in the corpus; other documents keep their text as it is."""
    small_batches(spark)
    found = remove_repeats(docs, result="_repeats")
    text = F.when(F.col("_repeats.n_removed") > 0, F.col("_repeats.kept")).otherwise(F.col("text"))
    cut = found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))
    return cut.select(*docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that repeat a good part of a benchmark passage."""
    small_batches(spark)
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = benchmark_hits(docs, benchmark, result="_hits")
    return found.where(~F.col("_hits.contaminated")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in training batches with little padding."""
    return pack_batches(docs, carried=("text",))


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("benchmark", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
