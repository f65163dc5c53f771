"""Removal of passages that repeat within a corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W
from pyspark.sql.types import BinaryType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

from sortie.llm.words import Words, split_words

# Documents, and bytes of their texts, that are handled together; bytes of window hashes that one task compares.
BLOCK_ROWS = 512
BLOCK_BYTES = 16 << 20
BUCKET_BYTES = 8 << 20


def _window_hashes(column: pa.Array, window: int) -> tuple[list[Words], np.ndarray, np.ndarray, np.ndarray]:
    """The words of a block, and for all its windows in order: hash, chunk and first word."""
    chunks = list(split_words(column))
    starts = [w.run_starts(window) for w in chunks]
    hashes = [w.run_hashes(window)[s] for w, s in zip(chunks, starts)]
    none = np.zeros(0, dtype=np.int64)
    chunk = np.repeat(np.arange(len(chunks)), [len(s) for s in starts])
    return chunks, np.concatenate([none.astype(np.uint64), *hashes]), chunk, np.concatenate([none, *starts])


def _by_bucket(distinct: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of the hashes by bucket, and where each bucket begins in it."""
    bucket = (distinct % np.uint64(buckets)).astype(np.int64)
    return np.argsort(bucket, kind="stable"), np.searchsorted(np.sort(bucket), np.arange(buckets + 1))


def _in_blocks(rows: DataFrame) -> DataFrame:
    """``rows`` (at, words, row) with ``block``, which ascends with ``at`` and then with ``words``.

    A block has at most ``BLOCK_ROWS`` rows, and ``BLOCK_BYTES`` of text beyond its first one.
    Keys are cut where their running counts fill a block; the rows of a key that
    fills more than one are cut by their texts.  Rows without a key come last.
    """
    size = F.coalesce(F.octet_length("words"), F.lit(0)).cast("long")
    keys = rows.where("at is not null").groupBy("at").agg(F.count("*").alias("n"), F.sum(size).alias("size"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = total = None
        for batch in batches:
            first, split = [], []
            for i, (more, long) in enumerate(zip(batch["n"].to_pylist(), batch["size"].to_pylist())):
                wide = more > 1 and (more > BLOCK_ROWS or long > BLOCK_BYTES)
                if n is None or wide or n + more > BLOCK_ROWS or total + long > BLOCK_BYTES:
                    first.append(i)
                    split.append(wide)
                    n = total = 0
                n, total = (None, None) if wide else (n + more, total + long)
            yield pa.record_batch([batch["at"].take(pa.array(first, pa.int64())), pa.array(split, pa.bool_())], names=["at", "split"])

    kinds = StructType([keys.schema["at"], StructField("split", BooleanType())])
    edges = keys.repartitionByRange("at").sortWithinPartitions("at").mapInArrow(cut, kinds).toArrow().sort_by("at")
    shared = rows.sparkSession.sparkContext.broadcast((edges["at"].to_numpy(), edges["split"].to_numpy()))

    @F.arrow_udf("struct<part: bigint, split: boolean>")
    def place(column: pa.Array) -> pa.Array:
        first, split = shared.value
        part = np.full(len(column), len(first), dtype=np.int64)
        known = column.is_valid().to_numpy(zero_copy_only=False)
        part[known] = np.searchsorted(first, column.drop_null().to_numpy(zero_copy_only=False), side="right") - 1
        return pa.StructArray.from_arrays([pa.array(part), pa.array(np.append(split, True).astype(bool)[part])], names=["part", "split"])

    # Spark would call a deterministic function once more for the filter, in another Python worker.
    placed = rows.withColumn("place", place.asNondeterministic()("at"))
    start = F.shiftleft(F.col("place.part"), 32)
    whole = placed.where("not place.split").withColumn("block", start)
    if not edges["split"].to_numpy().any() and rows.where("at is null").isEmpty():
        return whole.drop("place")
    order = W.partitionBy("place.part").orderBy("words").rowsBetween(W.unboundedPreceding, W.currentRow)
    full = F.floor((F.count("*").over(order) - 1) / BLOCK_ROWS) + F.floor(F.sum(size).over(order) / BLOCK_BYTES)
    return whole.union(placed.where("place.split").withColumn("block", start + full)).drop("place")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 20, result: str = "repeats") -> DataFrame:
    """``docs`` with a struct of what is left when repeated passages are removed.

    A window is ``window`` consecutive white-space separated words of one document.  Every
    word inside a window whose words also start earlier, in a document with a smaller
    ``key`` or before in the same one, is removed, so the first occurrence of a passage stays.
    Windows are judged on the input, not on what is left.

    ``result`` holds ``n_words``, ``n_removed``, ``kept`` (the remaining words joined by one
    space) and ``kept_sha256``.  Null and empty texts have no words.  Rows that share a key are
    ordered by their text; rows without one come last.  A column already named ``result`` is replaced.

    Documents are taken in blocks of neighbouring keys.  A block sends each different window
    once, as a 64-bit hash, to the bucket of that hash; the bucket answers with one bit for
    each, whether an earlier block has it.  So a passage that fills the corpus arrives once
    from a block, no task sees a whole group of copies, and texts are shuffled once.
    """
    spark = docs.sparkSession
    docs = docs.drop(result)
    names = docs.columns
    size = docs.agg(F.sum(F.octet_length(text))).first()[0]
    # About six bytes of text make a word, and so a window of eight bytes.
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), int((size or 0) * 8 / 6 / BUCKET_BYTES) + 1)

    row = F.struct(*[F.col(f"`{c}`") for c in names])
    rows = _in_blocks(docs.select(F.col(key).alias("at"), F.col(text).alias("words"), row.alias("row")))
    rows = rows.repartition("block")

    def send(block: pa.Table) -> pa.Table:
        distinct = np.unique(_window_hashes(block["words"].combine_chunks(), window)[1])
        order, begin = _by_bucket(distinct, buckets)
        filled = np.flatnonzero(np.diff(begin))
        packed = [distinct[order[begin[b] : begin[b + 1]]].tobytes() for b in filled]
        number = block["block"][0].as_py()
        return pa.table({"block": pa.array([number] * len(filled), pa.int64()), "bucket": pa.array(filled, pa.int32()), "hashes": pa.array(packed, pa.binary())})

    def answer(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("block")
        parts = [np.frombuffer(x.as_py(), dtype=np.uint64) for x in bucket["hashes"]]
        first = np.ones(sum(map(len, parts)), dtype=bool)
        # A stable sort keeps equal hashes in the order of their blocks.
        order = np.argsort(joined := np.concatenate(parts), kind="stable")
        first[order[1:]] = joined[order[1:]] != joined[order[:-1]]
        seen = np.split(~first, np.cumsum([len(p) for p in parts])[:-1])
        return bucket.select(["block", "bucket"]).append_column("seen", pa.array([np.packbits(s).tobytes() for s in seen], pa.binary()))

    def remove(block: pa.Table, answers: pa.Table) -> pa.Table:
        block = block.sort_by([("at", "ascending"), ("words", "ascending")])
        chunks, hashes, chunk, start = _window_hashes(block["words"].combine_chunks(), window)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        order, begin = _by_bucket(distinct, buckets)
        earlier = np.zeros(len(distinct), dtype=bool)
        for b, seen in zip(answers["bucket"].to_pylist(), answers["seen"].to_pylist()):
            at = order[begin[b] : begin[b + 1]]
            earlier[at] = np.unpackbits(np.frombuffer(seen, dtype=np.uint8), count=len(at)).astype(bool)
        again = earlier[which] | (first[which] != np.arange(len(hashes)))
        found = []
        for i, words in enumerate(chunks):
            at = start[again & (chunk == i)]
            change = np.bincount(at, minlength=len(words.hashes) + 1) - np.bincount(at + window, minlength=len(words.hashes) + 1)
            gone = np.cumsum(change[:-1]) > 0
            for a, b in zip(words.first[:-1], words.first[1:]):
                left = np.flatnonzero(~gone[a:b]) + a
                kept = b" ".join([words.data[s:e].tobytes() for s, e in zip(words.start[left], words.end[left])])
                found.append((b - a, b - a - len(left), kept.decode(errors="replace"), hashlib.sha256(kept).hexdigest()))
        columns = list(zip(*found)) or [[]] * 4
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string())
        made = pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["n_words", "n_removed", "kept", "kept_sha256"])
        return pa.table({"row": block["row"], "result": made})

    hashes = StructType([StructField("block", LongType()), StructField("bucket", IntegerType()), StructField("hashes", BinaryType())])
    bits = StructType([*hashes[:2], StructField("seen", BinaryType())])
    made = StructType([StructField(c, t()) for c, t in (("n_words", LongType), ("n_removed", LongType), ("kept", StringType), ("kept_sha256", StringType))])
    sent = rows.groupBy("block").applyInArrow(send, hashes)
    answers = sent.groupBy("bucket").applyInArrow(answer, bits)
    out = StructType([StructField("row", rows.schema["row"].dataType), StructField("result", made)])
    cleaned = rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(remove, out)
    return cleaned.select(*[F.col(f"row.`{c}`") for c in names], F.col("result").alias(result))
