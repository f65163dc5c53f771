"""The stages of the corpus pipeline on small tables with missing and repeated ids.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, cut_repeats, keep_good, keep_one_of_each, keep_uncontaminated, pack, run
from sortie.llm.repeats import _in_blocks
from sortie.llm.words import split_words

DOCUMENT = "doc_id long, source string, lang string, n_chars long, text string"


def words(seed: int, n: int) -> str:
    picked = random.Random(seed)
    return " ".join(f"w{picked.randrange(5000)}" for _ in range(n))


def test_one_of_each_text_stays_whatever_its_id(spark):
    a, b, c, d, e = (words(i, 60) for i in range(5))
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (None, c), (3, d), (3, e), (4, None), (4, "")]
    kept = keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert kept.columns == ["doc_id", "text"]
    assert Counter((r.doc_id, r.text or "") for r in kept.collect()) == Counter([(1, a), (None, b), (None, c), (3, d), (3, e), (4, "")])


def test_python_workers_get_few_texts_at_once(spark):
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    keep_one_of_each(spark, spark.createDataFrame([(1, words(1, 60))], "doc_id long, text string"), "")
    together = F.arrow_udf("int")(lambda column: pa.array([len(column)] * len(column), pa.int32()))
    assert spark.range(0, 5000, 1, 1).select(together("id").alias("n")).agg(F.max("n")).first()[0] <= 1000


def test_splitting_many_texts_takes_little_memory():
    column = pa.array([words(i, 2000) for i in range(400)])
    tracemalloc.start()
    try:
        assert sum(len(part.hashes) for part in split_words(column)) == 800_000
        assert tracemalloc.get_traced_memory()[1] < 32 << 20
    finally:
        tracemalloc.stop()


def test_a_task_needs_one_python_worker_to_place_documents(spark, capsys):
    rows = spark.createDataFrame([(i, words(i, 5)) for i in range(20)], "at long, words string")
    _in_blocks(rows.withColumn("row", F.struct("at"))).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def documents(spark, rows):
    return spark.createDataFrame([(i, "web", None, None if t is None else len(t), t) for i, t in rows], DOCUMENT)


def test_rejected_texts_go_and_good_ones_stay(spark, tmp_path):
    good = [(i, f"{words(i, 80).capitalize()}.") for i in range(200)]
    bad = [(i, "$$$ !!! " * 20 + words(i, 3)) for i in range(200, 400)]
    docs = documents(spark, good + bad)
    labels = [(i, int(i < 200)) for i in range(0, 400, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = keep_good(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(200))


def test_only_the_later_passage_is_cut(spark):
    passage, a, b = words(1, 40), words(2, 30), words(3, 30)
    docs = documents(spark, [(1, f"{a} {passage}"), (2, f"{passage}  {b}"), (3, f"{a[:50]}  apart\n"), (4, None)])
    cut = cut_repeats(spark, docs, "")
    assert cut.columns == docs.columns
    assert {r.doc_id: (r.text, r.n_chars) for r in cut.collect()} == {
        1: (f"{a} {passage}", len(a) + 1 + len(passage)),
        2: (b, len(b)),
        3: (f"{a[:50]}  apart\n", 57 + 1),
        4: (None, None),
    }


def test_copies_of_a_benchmark_go(spark, tmp_path):
    item = words(1, 30)
    spark.createDataFrame([("q1", item), ("q2", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, [(1, f"{words(2, 50)} {item.upper()}"), (2, words(3, 80)), (3, f"{words(4, 900)} {item}"), (None, None)])
    kept = keep_uncontaminated(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    # The third has the item too, but it is less than a twentieth of its words.
    assert {r.doc_id for r in kept.collect()} == {2, 3, None}


def test_every_document_is_packed_with_its_text(spark):
    rows = [(i, words(i, i)) for i in range(50)] + [(7, words(7, 7)), (None, None)]
    packed = pack(spark, documents(spark, rows), "").collect()
    assert Counter((r.doc_id, r.document.text) for r in packed) == Counter(rows)


def test_the_stages_run_one_after_another(spark, tmp_path):
    item = words(9000, 30)
    texts = [(i, f"{words(i, 80).capitalize()}.") for i in range(100)]
    bad = [(i, "$$$ !!! " * 20 + words(i, 3)) for i in range(100, 200)]
    rows = texts + bad + [(200, texts[5][1]), (201, f"{words(201, 50)} {item}.")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100)) for i in range(200)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert [name for name, _ in STAGES] == ["quality", "near copies", "repeated passages", "benchmark", "packing"]
    assert sorted(r.doc_id for r in run(spark, str(tmp_path)).collect()) == list(range(100))
