"""Toxicity: boosted trees over dense features of a text, with calibrated scores."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortie.llm.text_stats import CLASSES, byte_counts
from sortie.llm.words import ALPHANUMERIC, Words, split_words

# Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta vous votre vos ti usted ustedes"

# Numbers of bytes at the beginning of a word that the lexicon compares, so that it covers inflected forms.
BEGINNINGS = (4, 5, 6, 7, 8)

# Words within this distance of a lexicon word count as near it.
NEAR = 5

FEATURES = ("strongest", "hits", "forms", "density", "addressed", "second_person", "capitals", "stops", "marks", "obfuscated", "log_words")

_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_DISGUISE = np.zeros(256, dtype=bool)
_DISGUISE[list(b"0123456789!#$%&*+<=>@^_|~.")] = True



@dataclass(frozen=True)
class Lexicon:
    """Share of toxic texts among those with a word beginning, or a whole word, by ascending hash."""

    beginnings: np.ndarray
    beginning_shares: np.ndarray
    whole: np.ndarray
    whole_shares: np.ndarray

    def shares(self, words: Words) -> np.ndarray:
        """For each word the highest share of its beginnings, but no more than its own; else 0."""
        found = np.zeros(len(words.hashes))
        for size in BEGINNINGS:
            found = np.maximum(found, _lookup(words.beginnings(size), self.beginnings, self.beginning_shares, 0.0))
        return np.minimum(found, _lookup(words.hashes, self.whole, self.whole_shares, 1.0))


def _lookup(hashes: np.ndarray, known: np.ndarray, values: np.ndarray, other: np.ndarray | float) -> np.ndarray:
    if not len(known):
        return np.broadcast_to(other, hashes.shape)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, values[at], other)


def _per_document(words: Words, values: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return total[words.first[1:]] - total[words.first[:-1]]


def _distinct(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Positions of the first of each different pair."""
    order = np.lexsort((hashes, owner))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (np.diff(owner[order]) != 0) | (hashes[order][1:] != hashes[order][:-1])
    return order[new]


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts, and how many toxic ones, have each whole word and each beginning."""
    for batch in batches:
        label = batch["label"].to_numpy(zero_copy_only=False)
        for whole in (True, False):
            keys, toxic = [np.zeros(0, dtype=np.uint64)], [np.zeros(0)]
            for words in split_words(batch["text"], ALPHANUMERIC, lower=True):
                for hashes in [words.hashes] if whole else map(words.beginnings, BEGINNINGS):
                    kept = _distinct(words.owner(), hashes)
                    keys.append(hashes[kept])
                    toxic.append(label[words.rows.start + words.owner()[kept]])
            entries, at = np.unique(np.concatenate(keys), return_inverse=True)
            counts = [np.bincount(at, minlength=len(entries)).astype(float), np.bincount(at, np.concatenate(toxic), len(entries))]
            columns = [np.full(len(entries), whole), entries.view(np.int64), *counts]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["whole", "entry", "n", "toxic"])


def learn_lexicon(sample: DataFrame, label: str, text: str = "text", min_share: float = 0.3) -> Lexicon:
    """Learn from labelled texts which words mark toxic ones.

    A beginning of a word enters if at least ``min_share`` of the texts that have it are
    toxic, and their number is 5 standard deviations above what chance gives.  Whole words that are in 5
    texts or more enter with their own share, which may clear a harmless form of a marked
    beginning.  The size of the lexicon is bounded by that of the sample.
    """
    base = sample.agg(F.avg(label)).first()[0] or 0.0
    counts = sample.select(F.col(label).cast("double").alias("label"), F.col(text).alias("text"))
    counts = counts.mapInArrow(_count_entries, "whole boolean, entry bigint, n double, toxic double")
    counts = counts.groupBy("whole", "entry").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    expected = base * F.col("n")
    marked = (F.col("toxic") >= min_share * F.col("n")) & (F.col("toxic") - expected >= 5 * F.sqrt(expected))
    tables = []
    for kept in (counts.where(~F.col("whole") & marked), counts.where(F.col("whole") & (F.col("n") >= 5))):
        found = kept.select("entry", (F.col("toxic") / F.col("n")).alias("share")).toArrow()
        entries = found["entry"].to_numpy().astype(np.int64).view(np.uint64)
        shares = found["share"].to_numpy().astype(float)
        order = np.argsort(entries)
        tables += [entries[order], shares[order]]
    return Lexicon(*tables)


def _features(words: Words, lexicon: Lexicon, persons: np.ndarray) -> np.ndarray:
    shares, owner = lexicon.shares(words), words.owner()
    hit = shares >= 0.3
    strongest = np.zeros(len(words.rows))
    np.maximum.at(strongest, owner[hit], shares[hit])
    forms = np.bincount(owner[hit][_distinct(owner[hit], words.hashes[hit])], minlength=len(words.rows))
    person = np.isin(words.hashes, persons)
    beside = np.concatenate([[0], np.cumsum(person)])
    at = np.arange(len(person))
    near = beside[np.minimum(at + NEAR + 1, words.first[owner + 1])] > beside[np.maximum(at - NEAR, words.first[owner])]
    letters, inner = _LETTERS[words.data], np.zeros(len(words.data) + 1, dtype=np.int64)
    if len(letters) > 2:
        np.cumsum(letters[:-2] & _DISGUISE[words.data[1:-1]] & letters[2:], out=inner[2:-1])
        inner[-1] = inner[-2]
    n, size, hits = np.maximum(words.counts, 1), np.maximum(np.diff(words.bounds), 1), _per_document(words, hit)
    return np.array(
        [
            strongest,
            hits,
            forms,
            _per_document(words, np.where(hit, shares, 0.0)) / n,
            _per_document(words, hit & near) / np.maximum(hits, 1),
            _per_document(words, person) / n,
            words.capitals / size,
            byte_counts(words, CLASSES["stops"]) / size,
            byte_counts(words, CLASSES["marks"]) / size,
            (inner[words.bounds[1:]] - inner[words.bounds[:-1]]) / n,
            np.log1p(words.counts),
        ],
        dtype=float,
    )


def toxicity_features(spark: SparkSession, lexicon: Lexicon, text: str = "text") -> Column:
    """A struct of dense features of a text.

    ``strongest``: the highest lexicon share of a word; ``hits`` and ``forms``: lexicon words, and
    how many different ones; ``density``: their summed shares for each word; ``addressed``: the
    part of the hits near a second-person word; ``second_person``: share of such words;
    ``capitals``, ``stops``, ``marks``: shares of bytes; ``obfuscated``: digits and marks between
    letters, for each word; ``log_words``: logarithm of one more than the number of words.
    Null and empty texts have 0 everywhere.
    """
    shared = spark.sparkContext.broadcast(lexicon)

    @F.arrow_udf("struct<" + ", ".join(f"{x}: double" for x in FEATURES) + ">")
    def features(column: pa.Array) -> pa.Array:
        persons = np.unique(next(split_words(pa.array([SECOND_PERSON]), ALPHANUMERIC)).hashes)
        parts = [np.zeros((len(FEATURES), 0))]
        parts += [_features(words, shared.value, persons) for words in split_words(column, ALPHANUMERIC, lower=True)]
        return pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(parts, axis=1)], names=list(FEATURES))

    return features(F.col(text))


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, trees over the features, and the calibration curve of their output.

    ``trees`` is None where the sample had one class only; then every score is ``constant``.
    """

    lexicon: Lexicon
    trees: GBTClassificationModel | None
    curve: tuple[tuple[float, float], ...]
    constant: float


def _margin(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    """``rows`` with the trees' probability in ``margin``."""
    assembled = VectorAssembler(inputCols=[f"features.{x}" for x in FEATURES], outputCol="vector").transform(rows)
    scored = trees.transform(assembled)
    return scored.withColumn("margin", vector_to_array("probability")[1]).drop("vector", "rawPrediction", "probability", "prediction")


def fit_toxicity(sample: DataFrame, label: str, text: str = "text", trees: int = 15, depth: int = 3) -> ToxicityModel:
    """Learn the model from a bounded sample of labelled texts.

    Different texts are dealt by their hash: half of them give the lexicon, a quarter the
    trees, which so learn from words that the lexicon has not seen, and a quarter calibrates
    the trees' output by isotonic regression.
    """
    rows = sample.select(F.col(label).cast("double").alias("label"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.dropDuplicates(["text"]).withColumn("part", F.pmod(F.xxhash64("text"), F.lit(4)))
    lexicon = learn_lexicon(rows.where("part >= 2"), "label")
    features = toxicity_features(sample.sparkSession, lexicon).alias("features")
    measured = rows.where("part < 2").select("label", "part", features).coalesce(4).checkpoint()
    learn, rest = measured.where("part = 0"), measured.where("part = 1")
    positive, n = learn.agg(F.sum("label"), F.count("*")).first()
    if not n or positive in (0, n):
        return ToxicityModel(lexicon, None, (), positive / n if n else 0.0)
    vectors = VectorAssembler(inputCols=[f"features.{x}" for x in FEATURES], outputCol="vector").transform(learn)
    model = GBTClassifier(featuresCol="vector", maxIter=trees, maxDepth=depth, seed=7).fit(vectors.select("label", "vector"))
    held = _margin(model, rest).select("label", "margin")
    if held.isEmpty():
        held = _margin(model, learn).select("label", "margin")
    fitted = IsotonicRegression(featuresCol="margin").fit(held)
    curve = tuple(zip(map(float, fitted.boundaries.toArray()), map(float, fitted.predictions.toArray())))
    return ToxicityModel(lexicon, model, curve, 0.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", result: str = "toxicity_score") -> DataFrame:
    """``docs`` with a calibrated probability from 0 to 1 that each whole text is toxic.

    Between the points of the calibration curve scores are interpolated.  Null and empty
    texts are scored by their features, which are all 0.  A column already named ``result``
    is replaced.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    names = [c for c in docs.columns if c != result]
    if model.trees is None:
        return docs.withColumn(result, F.lit(model.constant))
    rows = docs.select(kept.alias("row"), toxicity_features(docs.sparkSession, model.lexicon, text).alias("features"))
    x = F.col("margin")
    score = F.lit(model.curve[-1][1])
    for (x0, y0), (x1, y1) in reversed(list(zip(model.curve, model.curve[1:]))):
        between = y0 + (x - x0) * ((y1 - y0) / (x1 - x0)) if x1 > x0 else F.lit(y1)
        score = F.when(x < x1, between).otherwise(score)
    score = F.when(x <= model.curve[0][0], model.curve[0][1]).otherwise(score)
    return _margin(model.trees, rows).select(*[F.col(f"row.`{c}`") for c in names], score.alias(result))
