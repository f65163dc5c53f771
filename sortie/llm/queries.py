"""Corpus products: each reads the landed tables in a folder and returns its full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortie.llm.decontaminate import benchmark_hits
from sortie.llm.language import identify_language, learn_dictionaries
from sortie.llm.language_model import count_tokens, learn_vocabulary, score_texts, train
from sortie.llm.near_copies import near_copy_classes
from sortie.llm.packing import pack_batches
from sortie.llm.quality import fit_rules, score_quality
from sortie.llm.repeats import remove_repeats
from sortie.llm.samples import labelled_sample
from sortie.llm.secret_scan import find_secrets, fit_secrets, labelled_candidates
from sortie.llm.toxicity import fit_toxicity, score_toxicity
from sortie.llm.warc import read_archives, write_archives
from sortie.session import checkpoint_root, scratch_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the share that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages that occur earlier in the corpus."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "repeats.n_words", "repeats.n_removed", "repeats.kept_sha256")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The class of copies and near copies that each document belongs to."""
    checkpoint_root(spark)
    return near_copy_classes(_table(spark, root, "documents"))


def length_packing(spark: SparkSession, root: str) -> DataFrame:
    """Every document placed in a padded training batch of its length bucket."""
    return pack_batches(_table(spark, root, "documents"))


def web_archive_records(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as WARC files and list the records read back from them."""
    path = scratch_path(spark, "warc")
    write_archives(_table(spark, root, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "intact")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark, and of which items."""
    found = benchmark_hits(_table(spark, root, "documents"), _table(spark, root, "benchmark")).select("doc_id", "benchmark_hits.*")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_identification(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labelled share of the corpus."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang")
    dictionaries = learn_dictionaries(docs.where(~held_out(4, 2)))
    found = identify_language(docs.select("doc_id", "text"), dictionaries)
    return found.select("doc_id", held_out(4, 2).alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score", "language.confident")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document by rules learned from the labelled share."""
    checkpoint_root(spark)
    docs = _table(spark, root, "documents").select("doc_id", "text")
    sample = labelled_sample(docs.where(~held_out(4, 2)), _table(spark, root, "labels"), "quality")
    scored = score_quality(docs, fit_rules(sample, "quality"), result="score")
    return scored.select("doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A calibrated toxicity score for every document, learned from the labelled share."""
    checkpoint_root(spark)
    docs = _table(spark, root, "documents").select("doc_id", "text")
    sample = labelled_sample(docs.where(~held_out(4, 2)), _table(spark, root, "labels"), "toxic")
    scored = score_toxicity(docs, fit_toxicity(sample, "toxic"), result="score")
    return scored.select("doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is under a language model trained on four fifths of the corpus."""
    checkpoint_root(spark)
    docs = _table(spark, root, "documents").select("doc_id", "text")
    learned = docs.where(~held_out(5, 1))
    counts = count_tokens(learned).checkpoint()
    vocabulary = learn_vocabulary(counts)
    scored = score_texts(docs, train(learned, vocabulary), vocabulary, counts)
    return scored.withColumn("held_out", held_out(5, 1))


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """The secrets of every document: how many the patterns find, and all spans with those learned beside them."""
    checkpoint_root(spark)
    docs = _table(spark, root, "documents").select("doc_id", "text")
    network = fit_secrets(labelled_candidates(docs))
    found = docs.select("doc_id", find_secrets(network, "text").alias("spans"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("spans", lambda s: s["kind"] != "learned")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(known), 256).alias("base_sha256"), listed("spans").alias("spans"))
