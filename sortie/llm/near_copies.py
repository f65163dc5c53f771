"""Near-duplicate documents by order-sensitive MinHash and alignment."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sortie.llm.words import Words, mix, split_words
from sortie.operators.joins import DEFAULT_MAX_BROADCAST_ROWS
from sortie.session import scratch_path, small_batches

# Bytes of text that are aligned at once.
SLICE_BYTES = 2 << 20
# Ways to draw the member that stands for a class.
DRAWS = 4
# A bucket of at most so many classes is settled at once, in the first round and in later ones.
FEW, FEW_LATER = 8, 64
# Bits that bound how many shingles two texts can share.
PARITIES = 1024


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to the shared folder and read back, which ends their history.

    A checkpoint would hand on all that is known about equal columns, and the optimiser would
    spend longer on it in each round.
    """
    path = scratch_path(rows.sparkSession, "near-copies")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _labelled_shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles with their occurrence number, and where each document's begin.

    A shingle is ``size`` consecutive words; a shorter text is one shingle.
    """
    counts = np.where(words.counts > 0, np.maximum(words.counts - size + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(counts)])
    owner = np.repeat(np.arange(len(counts)), counts)
    start = np.arange(first[-1]) - first[owner] + words.first[owner]
    hashes = words.spans(start, np.minimum(start + size, words.first[owner + 1]))
    order = np.lexsort((np.arange(len(hashes)), hashes, owner))
    same = np.zeros(len(hashes), dtype=bool)
    same[1:] = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    at = np.arange(len(hashes))
    number = np.empty(len(hashes), dtype=np.uint64)
    number[order] = at - np.maximum.accumulate(np.where(same, 0, at))
    return mix(hashes + number * np.uint64(0x9E3779B97F4A7C15)), first


def _sketch(shingles: np.ndarray, sketches: int, picks: int) -> list[int]:
    """One value for each two neighbouring sketches.

    A sketch is the ``picks`` shingles with the least hashes, in the order of the text.
    """
    if not len(shingles):
        return []
    seeds = np.arange(1, sketches + 1, dtype=np.uint64)[:, None]
    ranks = (shingles ^ mix(seeds)) * np.uint64(0xFF51AFD7ED558CCD)
    ranks ^= ranks >> np.uint64(32)
    if len(shingles) > picks:
        least = np.sort(np.argpartition(ranks, picks, axis=1)[:, :picks], axis=1)
    else:
        least = np.broadcast_to(np.arange(len(shingles)), (sketches, len(shingles)))
    value = seeds[:, 0]
    for column in least.T:
        value = mix(value * np.uint64(31) + shingles[column])
    return mix(value + mix(np.roll(value, 1))).view(np.int64).tolist()


def _parities(shingles: np.ndarray) -> list[int]:
    """``PARITIES`` bits: whether an odd number of the shingles falls to each.

    Each bit that differs between two texts takes a shingle that only one of them has.
    """
    odd = np.bincount((shingles % np.uint64(PARITIES)).astype(np.int64), minlength=PARITIES) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def alignment_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Aligned shingles of two texts as a share of all their shingles.

    Equal labelled shingles are paired, and the longest chain that ascends in both texts is
    counted.  Pairs further from the diagonal than a similarity of ``least`` allows are left out.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = (1 - least) * (len(a) + len(b))
    order = np.argsort(i)
    j = j[order][np.abs(i[order] - j[order]) <= band]
    if (np.diff(j) > 0).all():
        chain = len(j)
    else:
        ends: list[int] = []
        for x in j.tolist():
            at = bisect_left(ends, x)
            ends[at : at + 1] = [x]
        chain = len(ends)
    return chain / (len(a) + len(b) - chain)


def _slices(left: pa.Array, right: pa.Array) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Both columns a few MB of text at a time."""
    size = pc.add(pc.binary_length(left), pc.binary_length(right)).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(size) // SLICE_BYTES
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(left)]
    for a, b in zip(edges[:-1], edges[1:]):
        yield left[a:b], right[a:b]


def _compared(pairs: DataFrame, number: int, texts: DataFrame, size: int, least: float) -> DataFrame:
    """All ``number`` rows of ``pairs`` with ``similar``, whether an alignment of their texts confirms them, and ``next`` buckets.

    ``held`` lists the buckets that the leader leaves, each with its seed.  The next bucket comes from the one
    held and one shingle that the leader's text lacks.  So the part that all
    members have from the leader no longer keeps them together.
    """
    kind = "struct<similar: boolean, next: array<struct<seed: int, bucket: bigint>>>"

    def compare(left: pa.Array, right: pa.Array, held: pa.Array) -> pa.Array:
        def shingles(column: pa.Array) -> list[np.ndarray]:
            # Many pairs have the same leader, whose text is taken apart once.
            coded, found = column.dictionary_encode(), []
            for words in split_words(coded.dictionary):
                values, first = _labelled_shingles(words, size)
                found += np.split(values, first[1:-1])
            return [found[i] for i in coded.indices.to_pylist()]

        similar, following, at = [], [], 0
        for some, others in _slices(left, right):
            for a, b in zip(shingles(some), shingles(others)):
                buckets = held[at].as_py()
                at += 1
                similar.append(alignment_similarity(a, b, least) >= least)
                seeds = np.array([x["seed"] for x in buckets], dtype=np.uint64)
                rest = np.setdiff1d(a, b, assume_unique=True)
                own = rest[np.argmin(mix(rest ^ mix(seeds + np.uint64(1))[:, None]), axis=1)] if len(rest) else np.zeros(len(seeds), dtype=np.uint64)
                moved = mix(np.array([x["bucket"] for x in buckets], dtype=np.int64).view(np.uint64) * np.uint64(31) + own)
                following.append([{"seed": int(s), "bucket": int(x)} for s, x in zip(seeds, moved.view(np.int64))])
        listed = pa.array(following, pa.list_(pa.struct([("seed", pa.int32()), ("bucket", pa.int64())])))
        return pa.StructArray.from_arrays([pa.array(similar, pa.bool_()), listed], names=["similar", "next"])

    named = pairs.select("node").union(pairs.select("leader"))
    if number <= DEFAULT_MAX_BROADCAST_ROWS:
        texts = texts.join(F.broadcast(named), "node", "left_semi").repartition("node")
    else:
        texts = texts.join(named, "node", "left_semi")
    texts = texts.dropDuplicates(["node", "text"])
    joined = pairs.join(texts.select(F.col("node"), F.col("text").alias("left")), "node")
    joined = joined.join(texts.select(F.col("node").alias("leader"), F.col("text").alias("right")), "leader")
    compared = F.arrow_udf(compare, kind).asNondeterministic()("left", "right", "held")
    return joined.select(*pairs.columns, compared.alias("found")).select(*pairs.columns, "found.*")


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the least node that the links (node, leader) connect it to.

    Each round takes the least label of all neighbours and then the label's own label, so the
    number of rounds grows with the logarithm of the longest chain.
    """
    both = _stored(links.select("node", "leader").union(links.select("leader", "node")).distinct())
    labels = _stored(both.groupBy("node").agg(F.least("node", F.min("leader")).alias("label")))
    while True:
        near = both.join(labels.withColumnRenamed("node", "leader"), "leader").groupBy("node").agg(F.min("label").alias("near"))
        lower = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        moved = _stored(lower.join(jump, "label").select("node", "old", F.least("label", "next").alias("label")))
        labels = moved.select("node", "label")
        if moved.where("label < old").isEmpty():
            return labels


def connected_at_once(links: DataFrame) -> DataFrame:
    """The same as ``connected`` in a single task, for a number of links that was checked before."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above, plain, kind = {}, {}, None

        def top(x: object) -> object:
            while above[x] != x:
                above[x] = x = above[above[x]]
            return x

        for batch in batches:
            kind = batch.schema.field("node").type
            for pair in zip(batch["node"].to_pylist(), batch["leader"].to_pylist()):
                ends = [tuple(x.values()) if isinstance(x, dict) else x for x in pair]
                for end, value in zip(ends, pair):
                    above.setdefault(end, end)
                    plain[end] = value
                low, high = sorted(map(top, ends))
                above[high] = low
        if above:
            columns = [list(plain.values()), [plain[top(x)] for x in plain]]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c in columns], names=["node", "label"])

    kind = links.schema["node"].dataType
    return links.select("node", "leader").coalesce(1).mapInArrow(settle, StructType([StructField("node", kind), StructField("label", kind)]))


def _merge_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` (node, label) after links (node, leader) between their labels.

    Up to ``DEFAULT_MAX_BROADCAST_ROWS`` links are followed in one task, more of them in distributed rounds.
    """
    number = links.count()
    if not number:
        return classes
    few = number <= DEFAULT_MAX_BROADCAST_ROWS
    moved = (connected_at_once if few else connected)(links).select(F.col("node").alias("label"), F.col("label").alias("new"))
    joined = classes.join(F.broadcast(moved) if few else moved, "label", "left")
    return _stored(joined.select("node", F.coalesce("new", "label").alias("label")))


def _link_in_buckets(classes: DataFrame, buckets: DataFrame, texts: DataFrame, size: int, least: float) -> DataFrame:
    """``classes`` (node, label) after the members of buckets (node, seed, bucket) were compared.

    In each round, one member stands for each class in a bucket, and is compared with the class of the
    least label, which then leaves.  Members are drawn in ``DRAWS`` ways by the bucket's seed: a
    large class is tried through several of its texts, yet the same few in all its buckets.  The others meet again if they
    share something that it lacks, so each round costs at most one pair for each row of ``buckets``, and
    pages that only share a form part at once.  Buckets of one class are done, and in one of up to
    ``FEW`` classes (later ``FEW_LATER``) each two are compared, so that remainders take few rounds.
    """
    few = FEW
    while True:
        known = buckets.join(classes, "node")
        drawn = F.min_by("node", F.xxhash64("node", F.col("seed") % DRAWS))
        members = _stored(known.groupBy("bucket", "seed", "label").agg(drawn.alias("node")))
        sizes = members.groupBy("bucket").agg(F.min(F.struct("label", "node")).alias("first"), F.count("*").alias("classes")).where("classes > 1")
        large, small = sizes.where(F.col("classes") > few), sizes.where(F.col("classes") <= few).select("bucket")
        leaders = large.select("bucket", F.col("first.label").alias("to"), F.col("first.node").alias("leader"), F.lit(True).alias("again"))
        leaders = leaders.union(members.join(small, "bucket").select("bucket", F.col("label").alias("to"), F.col("node").alias("leader"), F.lit(False)))
        pairs = members.join(leaders, "bucket").where("label > to")
        pairs = _stored(pairs.groupBy("node", "leader", "label", "to").agg(F.collect_list(F.when(F.col("again"), F.struct("seed", "bucket"))).alias("held")))
        number = pairs.count()
        if not number:
            return classes
        compared = _stored(_compared(pairs, number, texts, size, least))
        found = compared.where("similar").select(F.col("label").alias("node"), F.col("to").alias("leader"))
        classes = _merge_classes(classes, found)
        buckets, few = compared.select("node", F.inline("next")).distinct(), FEW_LATER


def _link_the_rest(classes: DataFrame, buckets: DataFrame, prints: DataFrame, texts: DataFrame, size: int, least: float) -> DataFrame:
    """``classes`` (node, label) after every two texts of a bucket that are still apart were compared.

    ``prints`` (node, shingles, parities) rules out pairs without their texts: texts that reach ``least`` differ in at most
    (1 - least) / (1 + least) of their shingles together, and so in no more parities.  Of the pairs left,
    the closest one of each two classes is aligned first, and then all those whose classes are still apart.
    """
    known = _stored(buckets.join(classes, "node"))
    mixed = known.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("bucket")
    known = _stored(known.join(mixed, "bucket").select("bucket", "node", "label").distinct().join(prints, "node").distinct())
    left, right = (known.select("bucket", *(F.col(c).alias(f"{side}_{c}") for c in known.columns if c != "bucket")) for side in "ab")
    apart = reduce(add, (F.bit_count(F.col("a_parities")[i].bitwiseXOR(F.col("b_parities")[i])) for i in range(PARITIES // 64)))
    both = F.col("a_shingles") + F.col("b_shingles")
    near = (F.col("a_label") > F.col("b_label")) & (apart * (1 + least) <= both * (1 - least) + 1e-6)
    pairs = left.join(right, "bucket").where(near).groupBy(F.col("a_node").alias("node"), F.col("b_node").alias("leader"))
    pairs = _stored(pairs.agg(F.min(apart / both).alias("apart")))
    tops = classes.select(F.col("node").alias("leader"), F.col("label").alias("to"))
    for closest in (True, False):
        ends = pairs.join(classes, "node").join(tops, "leader").where("label != to")
        if closest:
            ends = ends.groupBy("label", "to").agg(F.min_by(F.struct("node", "leader"), "apart").alias("pair")).select("pair.*", "label", "to")
        ends = _stored(ends.withColumn("held", F.array().cast("array<struct<seed: int, bucket: bigint>>")))
        number = ends.count()
        if not number:
            break
        found = _compared(ends, number, texts, size, least).where("similar").select(F.col("label").alias("node"), F.col("to").alias("leader"))
        classes = _merge_classes(classes, _stored(found.distinct()))
        tops = classes.select(F.col("node").alias("leader"), F.col("label").alias("to"))
    return classes


def near_copy_classes(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5, least: float = 0.8, sketches: int = 32, picks: int = 2
) -> DataFrame:
    """``key`` and ``class_id`` for every row: the least key among its copies and near copies.

    Texts are near copies if their aligned shingles of ``shingle`` words reach the share
    ``least``; classes are closed under such links.  Equal texts are one node from the start.
    For each of ``sketches`` hash functions, the ``picks`` least occurrence-labelled shingles, in
    the order of the text, make a sketch, so texts with the same content in another order
    rarely agree.  Texts that agree in two neighbouring sketches share a bucket, where each is aligned
    with one leader; those that share more than the leader has meet again.  That connects most copies with
    about one pair for each text.  In the end every two texts of a bucket that are still in different classes are compared,
    unless a bound on their common shingles rules them out, so no link within a bucket is lost.  Two texts
    just at ``least`` share each bucket with a chance of about 0.35, and all of them are missed
    in about one case in a million.  A quarter of the buckets is searched first, which
    connects most copies, and the others only where they hold several classes.

    Null and empty texts form one class.  Rows that share a key are one document, near to another
    if any of its texts is.  A text that only rows without a key have gets no class.
    """

    @F.arrow_udf("struct<buckets: array<bigint>, parities: array<bigint>, shingles: int>")
    def sketch(column: pa.Array) -> pa.Array:
        found, parities, shingles = [], [], []
        for words in split_words(column):
            values, first = _labelled_shingles(words, shingle)
            for x in np.split(values, first[1:-1]):
                found.append(_sketch(x, sketches, picks))
                parities.append(_parities(x))
                shingles.append(len(x))
        columns = [pa.array(found, pa.list_(pa.int64())), pa.array(parities, pa.list_(pa.int64())), pa.array(shingles, pa.int32())]
        return pa.StructArray.from_arrays(columns, names=["buckets", "parities", "shingles"])

    small_batches(docs.sparkSession)
    docs = docs.select(F.col(key).alias("node"), F.coalesce(text, F.lit("")).alias("text"))
    sketched = docs.select("node", F.md5("text").alias("digest"), sketch("text").alias("sketch"))
    sketched = _stored(sketched)
    same = sketched.groupBy("digest").agg(F.min("node").alias("first"))
    copies = _stored(sketched.select("node", "digest").join(same, "digest").select("node", "first"))
    firsts = copies.where("node = first").select("node").distinct()
    buckets = sketched.join(firsts, "node", "left_semi").select("node", F.posexplode("sketch.buckets").alias("seed", "bucket"))
    # A key with different texts ties their classes together.
    tied = copies.groupBy("node").agg(F.max("first").alias("last"), F.min("first").alias("leader")).where("leader < last")
    classes = _merge_classes(firsts.withColumn("label", F.col("node")), tied.select(F.col("last").alias("node"), "leader"))
    for part in (F.col("seed") % 4 == 0, F.col("seed") % 4 > 0):
        classes = _link_in_buckets(classes, buckets.where(part), docs, shingle, least)
    prints = sketched.select("node", "sketch.parities", "sketch.shingles")
    classes = _link_the_rest(classes, buckets, prints, docs, shingle, least)
    labels = classes.withColumnRenamed("node", "first")
    return copies.join(labels, "first", "left").select(F.col("node").alias(key), F.coalesce("label", "first").alias("class_id"))
