"""The corpus operators on small tables with odd rows, against brute force or exact round trips.

All texts are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sortie.llm.decontaminate import benchmark_hits
from sortie.llm.fingerprint import containment, fingerprint, sketch
from sortie.llm.language import identify_language, learn_dictionaries
from sortie.llm.language_model import count_tokens, learn_vocabulary, score_texts, train
from sortie.llm.near_copies import near_copy_classes
from sortie.llm.packing import pack_batches
from sortie.llm.quality import fit_rules, score_quality
from sortie.llm.repeats import BLOCK_ROWS, _in_blocks, remove_repeats
from sortie.llm.toxicity import fit_toxicity, score_toxicity
from sortie.llm.warc import read_archives, write_archives

# Names that the operators use inside, as further columns of the input.
CLASHING = ("row", "block", "at", "words", "node", "digest", "bucket", "group", "token", "n", "stats", "features", "margin", "label")
SCHEMA = "doc_id long, text string, " + ", ".join(f"`{c}` string" for c in CLASHING)


def words(seed: int, n: int) -> str:
    picked = random.Random(seed)
    return " ".join(f"w{picked.randrange(5000)}" for _ in range(n))


PASSAGE = words(0, 60)
LONG = words(1, 40_000)
TEXTS = [
    (1, f"{words(2, 30)} {PASSAGE} {words(3, 30)}"),
    (2, None),
    (3, ""),
    (4, " \t\n "),
    (5, f"{PASSAGE}\n{words(4, 10)}  {PASSAGE}"),
    (6, LONG),
    (7, "a " * 50),
    (8, LONG),
    (8, LONG),
    (9, "Ünïcode wörds ☃ one"),
    (None, words(5, 40)),
]


def table(spark, rows):
    return spark.createDataFrame([(*r, *CLASHING) for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, TEXTS)


@pytest.fixture(scope="module")
def empty(spark):
    return table(spark, [])


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def naive_repeats(texts, window=20):
    """Counts and remaining words by looking up every window among all earlier ones."""
    seen, found = set(), []
    for _, text in texts:
        w = split(text)
        gone = set()
        for i in range(len(w) - window + 1):
            run = tuple(w[i : i + window])
            if run in seen:
                gone.update(range(i, i + window))
            seen.add(run)
        found.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return found


def test_repeats_equal_a_search_of_all_earlier_windows(docs, empty):
    keyed = [t for t in TEXTS if t[0] is not None]
    found = remove_repeats(docs)
    assert found.columns == [*docs.columns, "repeats"]
    got = [(r.doc_id, r.repeats.n_words, r.repeats.n_removed, r.repeats.kept) for r in found.where("doc_id is not null").collect()]
    assert sorted(got) == sorted((t[0], *r) for t, r in zip(keyed, naive_repeats(keyed)))
    loose = found.where("doc_id is null").first()
    assert (loose.repeats.n_words, loose.repeats.kept_sha256) == (40, hashlib.sha256(loose.repeats.kept.encode()).hexdigest())
    assert remove_repeats(empty).collect() == []


def test_blocks_are_bounded_for_any_spread_of_keys(spark):
    keys = [*range(3000), 10**15, *[7] * 1500, *[None] * 1100]
    made = [(k, words(i, 5), i) for i, k in enumerate(keys)]
    rows = _in_blocks(spark.createDataFrame(made, "at long, words string, row long")).collect()
    assert sorted(r.row for r in rows) == list(range(len(keys)))
    assert max(Counter(r.block for r in rows).values()) <= BLOCK_ROWS
    order = sorted(rows, key=lambda r: (r.at is None, r.at or 0, r.words))
    assert [r.block for r in order] == sorted(r.block for r in rows)


def test_near_copies_share_the_least_key(spark, empty):
    base = words(10, 400).split()
    edited, turned = [*base[:200], "new", "words", *base[200:]], [*base[200:], *base[:200]]
    rows = [(1, " ".join(base)), (2, " ".join(edited)), (3, " ".join(turned)), (4, None), (5, ""), (6, words(11, 3)), (7, words(11, 3)), (8, words(12, 400))]
    rows += [(20 + i, " ".join(base)) for i in range(200)] + [(8, words(12, 400)), (9, words(13, 50)), (9, words(12, 400)), (None, words(14, 9))]
    found = near_copy_classes(table(spark, rows))
    classes = Counter((r.doc_id, r.class_id) for r in found.collect())
    assert sum(classes.values()) == len(rows)
    least = {1: 1, 2: 1, 3: 3, 4: 4, 5: 4, 6: 6, 7: 6, 8: 8, 9: 8, None: None} | {20 + i: 1 for i in range(200)}
    assert set(classes) == set(least.items())
    assert near_copy_classes(empty).collect() == []


def test_near_copies_among_pages_of_one_form_are_found(spark):
    def page(i):
        picked = random.Random(i)
        return " ".join(words(2 * part + (picked.random() < 0.12), 10) for part in range(150))

    # Any two pages are less than 0.78 alike, but for the last 20 and their copies.
    rows = [(i, page(i)) for i in range(200)] + [(i + 20, f"{page(i)} another last line") for i in range(180, 200)]
    found = {r.doc_id: r.class_id for r in near_copy_classes(table(spark, rows)).collect()}
    assert found == {k: k - 20 if k >= 200 else k for k, _ in rows}


def test_near_copies_of_any_member_join_a_large_class(spark):
    base = words(20, 400).split()

    def edited(text, places, name):
        return [f"{name}{i}" if i in places else word for i, word in enumerate(text)]

    # Each branch is the base but for one word; each twig is just near its own branch and just not near any other text.
    rows = [(0, " ".join(base))]
    for i in range(1, 61):
        places = random.Random(i).sample(range(4, 396, 5), 9)
        branch = edited(base, places[:1], f"branch{i}x")
        rows += [(i, " ".join(branch)), (i + 1000, " ".join(edited(branch, places[1:], f"twig{i}x")))]
    assert {r.class_id for r in near_copy_classes(table(spark, rows)).collect()} == {0}


def test_batches_hold_every_row_within_the_budget(docs, empty):
    rows = pack_batches(docs, batch_tokens=100, buckets=3, carried=("text",)).collect()
    assert Counter((r.doc_id, r.document.text) for r in rows) == Counter(TEXTS)
    assert all(r.n_tokens == len(split(r.document.text)) and r.padding >= 0 for r in rows)
    batches = Counter(r.batch for r in rows)
    assert all(batches[r.batch] == 1 or batches[r.batch] * r.bucket_length <= 100 or r.bucket_length == 0 for r in rows)
    assert len({(r.batch, r.slot) for r in rows}) == len(rows)
    assert pack_batches(empty).collect() == []


def test_sketches_merge_and_tell_texts_apart(spark, docs):
    halves = spark.createDataFrame([(words(20, 500), words(21, 500))], "a string, b string")
    both = halves.select(sketch(F.col("a")).alias("a"), sketch(F.concat_ws(" ", "a", "b")).alias("ab"), sketch(F.col("b")).alias("b"))
    shares = both.select(containment(F.col("a"), F.col("ab")), containment(F.col("a"), F.col("b"))).first()
    assert shares[0] > 0.95 and shares[1] < 0.05
    prints = {(r[0], r[1]) for r in docs.select("doc_id", fingerprint(sketch(F.col("text")))).collect()}
    by_id = dict(prints)
    assert by_id[2] == by_id[3] == by_id[4] and by_id[6] == by_id[8] != by_id[1] and all(by_id.values())


def naive_hits(text, items, window):
    """Counts and items by comparing every window of every item with every place of the text."""
    lowered = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    w, hit, found = lowered(text), set(), set()
    for name, item in items:
        i = lowered(item)
        size = min(window, len(i))
        for a in range(len(i) - size + 1) if size else ():
            for b in range(len(w) - size + 1):
                if w[b : b + size] == i[a : a + size]:
                    hit.update(range(b, b + size))
                    found.add(str(name))
    return len(w), len(hit), sorted(found)


def test_benchmark_hits_equal_a_search_of_every_window(spark, docs, empty):
    items = [("q10", PASSAGE.upper()), ("q9", f"{PASSAGE} tail"), ("q1", "WÖRDS ☃"), ("q2", None), ("q3", "..."), ("q4", "a"), ("q4", "a")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    short = docs.where("length(text) < 5000 or text is null")
    got = [(r.doc_id, r.h.n_words, r.h.n_hit, r.h["items"], r.h.contaminated) for r in benchmark_hits(short, benchmark, result="h").collect()]
    expected = [(k, *naive_hits(t, items, 13)) for k, t in TEXTS if len(t or "") < 5000]
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(got, key=key) == sorted([(*r, r[2] > 0 and 20 * r[2] >= r[1]) for r in expected], key=key)
    assert benchmark_hits(empty, benchmark).collect() == []
    assert benchmark_hits(short, benchmark.limit(0), result="h").where("h.n_hit > 0").isEmpty()


def test_archives_give_back_every_page(spark, scratch):
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    rows = [(1, "http://a/1", "<p>é</p>"), (2, "http://a/2", None), (3, None, "<p>é</p>"), (4, "http://a/4", inner), (5, "http://a/5", inner * 3), (6, "u", ""), (6, "u", "")]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/warc")
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.intact) for r in read_archives(spark, f"{scratch}/warc").collect()]
    first = {1: None, 2: None, 3: 1, 4: None, 5: None, 6: 2}
    expected = []
    for page, _, html in rows:
        body = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        expected.append((page, len(body), digest, "revisit" if first[page] else "response", first[page], True))
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_language_model_counts_like_brute_force_and_predicts_better_on_its_texts(spark, docs, empty):
    counts = count_tokens(docs).checkpoint()
    vocabulary = learn_vocabulary(counts, size=50)
    model = train(docs, vocabulary, states=2, rounds=1)
    tokens = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in split(t)] + [None]
    known = Counter(x for _, t in TEXTS for x in tokens(t))
    total = sum(known.values())
    fresh = table(spark, [*TEXTS, (50, "never seen words")])
    got = score_texts(fresh, model, vocabulary, counts).collect()
    base = lambda t: sum(math.log10((known[x] + 0.5) / (total + 0.5 * (len(known) + 1))) for x in tokens(t))
    expected = [(k, len(tokens(t)), sum(known[x] > 0 for x in tokens(t)), total, base(t)) for k, t in [*TEXTS, (50, "never seen words")]]
    key = lambda r: (r[0] is None, r[0] or 0)
    assert len(got) == len(expected)
    for r, e in zip(sorted(got, key=key), sorted(expected, key=key)):
        assert tuple(r[:4]) == e[:4] and r.base_score == pytest.approx(e[4], rel=1e-9)
        assert math.isfinite(r.score) and r.score < 0
    assert score_texts(empty, model, vocabulary, counts).collect() == []


def test_models_score_odd_texts_and_learn_plain_signals(spark, docs, empty):
    made = [(i, f"{words(i, 40)}{' !!! $$$ 123' * 8 if i % 4 == 0 else ''}", float(i % 4 == 0)) for i in range(400)]
    sample = spark.createDataFrame(made, "doc_id long, text string, label double")
    rules = fit_rules(sample, "label")
    scored = score_quality(sample, rules, result="s")
    assert scored.where("(s >= 0.5) <> (label = 1.0)").isEmpty()
    insult = [(i, f"{words(i, 30)} {'you grumblefish' if i % 4 == 0 else 'thanks'} {words(-i, 5)}", float(i % 4 == 0)) for i in range(1200)]
    toxic = fit_toxicity(spark.createDataFrame(insult, "doc_id long, text string, label double"), "label")
    for result in (score_quality(docs, rules, result="score"), score_toxicity(docs, toxic, result="score")):
        assert result.columns == [*docs.columns, "score"]
        rows = result.collect()
        assert len(rows) == len(TEXTS) and all(0 <= r.score <= 1 for r in rows)
        assert len({r.score for r in rows if r.doc_id in (2, 3)}) == 1
    found = score_toxicity(table(spark, [(1, "oh you grumblefish"), (2, "oh thanks")]), toxic, result="score")
    assert {r.doc_id: r.score >= 0.3 for r in found.collect()} == {1: True, 2: False}
    assert score_quality(empty, rules).collect() == score_toxicity(empty, toxic).collect() == []
    for constant in (fit_rules(empty.withColumn("label", F.lit(1.0)), "label"),):
        assert {r.quality_score for r in score_quality(docs, constant).collect()} == {0.5}


def test_language_is_that_of_the_dictionary_that_compresses_best(spark, docs, empty):
    spoken = {"aa": "the house and the river of this old town were quiet when evening came", "bb": "das haus und der fluss dieser alten stadt waren still als der abend kam"}
    rows = [(i, " ".join(random.Random(i).sample(t.split(), 12)), lang) for lang, t in spoken.items() for i in range(40)] + [(99, "x", None), (98, None, "aa")]
    dictionaries = learn_dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert sorted(dictionaries) == ["aa", "bb"]
    asked = table(spark, [(1, spoken["aa"]), (2, spoken["bb"].upper()), (3, None), (4, ""), (5, "123 ... 7")])
    got = {r.doc_id: (r.language.lang, 0 <= r.language.score <= 1) for r in identify_language(asked, dictionaries).collect()}
    assert got == {1: ("aa", True), 2: ("bb", True), 3: ("und", True), 4: ("und", True), 5: ("und", True)}
    assert identify_language(docs, {}).where("language.lang <> 'und'").isEmpty()
    assert identify_language(empty, dictionaries).collect() == []


def test_a_bucket_is_as_long_as_its_longest_document(spark):
    rows = [(i, "a " * n) for i, n in enumerate([2049, 700, 3])]
    assert [r.padding for r in pack_batches(spark.createDataFrame(rows, "doc_id long, text string")).collect()] == [0, 0, 0]


def test_dictionaries_hold_the_commonest_words_of_whole_texts(spark):
    rows = [("x", f"{words(i, 300)} common") for i in range(20)]
    found = learn_dictionaries(spark.createDataFrame(rows, "lang string, text string"), dictionary_bytes=40)["x"]
    assert found.split()[-1] in (b"common", b"w") and b"common" in found.split() and len(found) <= 40
    marks = spark.createDataFrame([("́̈",)], "text string")
    assert identify_language(marks, {"x": found}).first().language.lang == "und"
