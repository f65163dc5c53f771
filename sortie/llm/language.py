"""Language identification by compression with a dictionary for each language."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")
_NOT_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")

# Texts are compressed in pieces of this many bytes, so that the dictionary matters throughout a long text.
PIECE_BYTES = 16384


def _letters(text: str | None) -> bytes:
    """The distinct words of a text in lower case, without digits and punctuation.

    Repetition compresses well in any language and would hide the dictionary's share.  A text
    without a letter has no words, even if it has combining marks.
    """
    if not _LETTER.search(text or ""):
        return b""
    return " ".join(dict.fromkeys(_NOT_LETTERS.sub(" ", text or "").lower().split())).encode()


def learn_dictionaries(
    examples: DataFrame, text: str = "text", lang: str = "lang", dictionary_bytes: int = 65536, sample_rows: int = 400
) -> dict[str, bytes]:
    """Raw zstandard dictionary content for each language of labelled ``examples``.

    About ``sample_rows`` rows of each language are drawn by a hash of their text, spread
    over the whole table.  The words that most of these whole texts use fill the dictionary, the commonest last,
    where references to them are shortest.  Rows without a language or a letter are left out.
    """
    rows = examples.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text rlike '\\\\p{L}'")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample_rows / n))])
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    words = F.array_distinct(F.split(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{M}]+", " "), " "))
    counts = drawn.select("lang", F.explode(words).alias("word")).where("word != ''").groupBy("lang", "word").agg(F.count("*").alias("n"))
    filled = F.sum(F.octet_length("word") + 1).over(W.partitionBy("lang").orderBy(F.desc("n"), "word").rowsBetween(W.unboundedPreceding, 0))
    kept: dict[str, list[tuple[int, str]]] = {}
    for r in counts.withColumn("filled", filled).where(F.col("filled") <= dictionary_bytes).collect():
        kept.setdefault(r["lang"], []).append((r["n"], r["word"]))
    return {k: " ".join(word for _, word in sorted(v)).encode() for k, v in sorted(kept.items())}


def identify_language(
    docs: DataFrame,
    dictionaries: dict[str, bytes],
    text: str = "text",
    min_margin: float = 0.02,
    level: int = 6,
    result: str = "language",
) -> DataFrame:
    """``docs`` with a struct naming the language whose dictionary compresses each text best.

    ``result`` holds ``lang``; ``score`` from 0 to 1, the share by which the best size is
    under the second best; and ``confident``, whether that share reaches ``min_margin``.
    A text that is null or has no letter, or an empty set of dictionaries, gives ``und``
    with score 0, not confident.  Ties go to the first language in alphabetical order.  A
    column already named ``result`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(sorted(dictionaries.items()))

    @F.arrow_udf("struct<lang: string, score: double, confident: boolean>")
    def classify(column: pa.Array) -> pa.Array:
        names = [k for k, _ in shared.value]
        compressors = []
        for _, content in shared.value:
            held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            held.precompute_compress(level=level)
            compressors.append(zstandard.ZstdCompressor(dict_data=held, write_content_size=False, write_dict_id=False))
        langs, scores = [], []
        for value in column:
            words = _letters(value.as_py())
            if not words or not names:
                langs.append(UNDETERMINED)
                scores.append(0.0)
                continue
            pieces = [words[i : i + PIECE_BYTES] for i in range(0, len(words), PIECE_BYTES)]
            sizes = np.array([sum(len(c.compress(p)) for p in pieces) for c in compressors])
            best = int(sizes.argmin())
            second = np.delete(sizes, best).min() if len(sizes) > 1 else 2 * sizes[best]
            langs.append(names[best])
            scores.append(1.0 - sizes[best] / second)
        sure = [lang != UNDETERMINED and s >= min_margin for lang, s in zip(langs, scores)]
        return pa.StructArray.from_arrays(
            [pa.array(langs, type=pa.string()), pa.array(scores, type=pa.float64()), pa.array(sure, type=pa.bool_())],
            names=["lang", "score", "confident"],
        )

    return docs.withColumn(result, classify(F.col(text)))
