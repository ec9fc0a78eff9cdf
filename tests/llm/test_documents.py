"""Operators over documents: brute-force comparisons, odd rows and held-out accuracy.

All texts, ids and card numbers built here are made up for the tests.
"""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from millrun.llm import (
    decontaminate, exact_dedup, language_id, mixing, near_dedup, pseudonyms, queries, repeated_passages, texts_sql,
)
from millrun.sources.store import work_root
from tests.compare import duck

DOCUMENT = "doc_id long, text string, lang string, source string, digest string, n_words int, score double, size string"
WORDS = [a + b for a in "bcdfghjklm" for b in ("ra", "to", "nel", "si")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, empty and long texts, repeated rows, and columns named like results."""
    rng = random.Random(5)
    long = prose(rng, 30_000)
    rows = [(1, "", "en", "a"), (2, None, "en", "a"), (3, "  ... ", None, None), (3, "  ... ", None, None),
            (None, "some words here", "en", "b"), (4, "some words here", "de", "b"), (5, long, None, "b"),
            (6, long + " more", "en", None), (7, "a\x00b \U0001f600 ça", "fr", ""), (None, None, None, None)]
    return spark.createDataFrame([(*r, "own", 1, 0.5, "big") for r in rows], DOCUMENT).repartition(3).cache()


def word_list(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_exact_copies_match_sql(spark, small_dir):
    got = {tuple(r) for r in queries.exact_copies(spark, small_dir).collect()}
    assert got == set(duck(small_dir, ["documents"]).execute(texts_sql.EXACT_COPIES).fetchall())


def test_index_keeps_earlier_texts_and_takes_a_batch_once(spark):
    where = work_root(spark, "index-test")
    one = spark.createDataFrame([(1, "x"), (2, "x"), (3, "y")], "doc_id long, text string")
    two = spark.createDataFrame([(9, "x"), (8, "z"), (7, None)], "doc_id long, text string")
    exact_dedup.DigestIndex(spark, where, "index_one", 4).add(one, "one")
    again = exact_dedup.DigestIndex(spark, where, "index_two", 4)  # as a later application would
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in again.add(two, "two").collect()}
    assert got == {9: (2, 1, False), 8: (8, 1, True), 7: (7, 1, True)}
    assert again.table().count() == 4
    again.add(two, "two")
    assert again.table().count() == 4


def test_a_repeated_batch_keeps_the_same_documents(spark):
    index = exact_dedup.DigestIndex(spark, work_root(spark, "repeated"), "repeated_batch", 4)
    batch = spark.range(200).selectExpr("id as doc_id", "concat('text ', id % 50) as text")
    kept = [{r.doc_id for r in index.add(batch.repartition(n, *by), "one").where("kept").collect()}
            for n, by in ((1, []), (7, ["text"]), (3, ["doc_id"]))]
    assert kept == [set(range(150, 200))] * 3


def test_exact_copies_of_odd_rows(spark, odd):
    index = exact_dedup.DigestIndex(spark, work_root(spark, "odd"), "odd_index", 4)
    found = index.add(odd, "all")
    assert found.count() == odd.count()
    kept = exact_dedup.keep_first_copies(odd, found)
    assert kept.columns == odd.columns
    texts = [r.text or "" for r in kept.collect()]
    assert sorted(texts) == sorted({r.text or "" for r in odd.collect()})


def test_benchmark_windows_match_brute_force(spark, small_dir):
    documents = queries.table(spark, small_dir, "documents").select("doc_id", "text").collect()
    windows = defaultdict(set)
    for r in queries.table(spark, small_dir, "benchmark").collect():
        words = word_list(r.text)
        for i in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[i:i + 13])].add(str(r.item_id))
    sizes = {len(w) for w in windows}
    got = {r.doc_id: r for r in queries.benchmark_overlap(spark, small_dir).collect()}
    for r in documents:
        words, hit, items = word_list(r.text), set(), set()
        for n in sizes:
            for i in range(len(words) - n + 1):
                if found := windows.get(tuple(words[i:i + n])):
                    hit.update(range(i, i + n))
                    items |= found
        own = got[r.doc_id]
        assert (own.n_words, own.n_hit, own.n_items) == (len(words), len(hit), len(items))
        assert own.items_sha256 == hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        assert own.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_benchmark_spans_and_blocks(spark):
    text = "Before it: one TWO, three -- four five! and after; Seven eight."
    documents = spark.createDataFrame([(1, text), (2, None), (3, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([(10, "one two three"), (11, "two three four five"), (12, "seven eight"), (13, ""),
                                   (None, "before"), (12, "seven eight")], "item_id long, text string")
    whole = decontaminate.scan(documents, items, window=3).orderBy("doc_id").collect()
    assert [text[s.start:s.end] for s in whole[0].spans] == ["Before", "one TWO, three -- four five", "Seven eight"]
    assert whole[0].items == ["10", "11", "12"] and whole[1].n_words == 0 and whole[2].n_hit == 0
    assert decontaminate.scan(documents, items, window=3, block_bytes=10).orderBy("doc_id").collect() == whole


def test_repeated_strings_in_pieces():
    rng = random.Random(1)
    for _ in range(40):
        pieces = [bytes(rng.choices(b"ab", k=rng.randint(0, 60))) for _ in range(rng.randint(1, 12))]
        count = Counter(p[i:i + 8] for p in pieces for i in range(len(p) - 7))
        want = [[count[p[i:i + 8]] > 1 for i in range(len(p) - 7)] for p in pieces]
        assert [list(x) for x in repeated_passages.repeated_in(pieces, 8)] == want


@pytest.mark.parametrize("shard_bytes", [2 << 20, 1000])
def test_repeated_passages_match_brute_force(spark, shard_bytes):
    rng = random.Random(2)
    shared = [prose(rng, 12) for _ in range(6)]
    texts = [None, "", "short", "ab" * 90, "é" * 130, shared[0], shared[0], prose(rng, 60)]
    for _ in range(60):
        texts.append(" ".join(rng.choice([prose(rng, rng.randint(1, 20)), rng.choice(shared)]) for _ in range(5)))
    length = 60
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in repeated_passages.repeated_passages(documents, length, shard_bytes).collect():
        own = data[r.doc_id]
        gone = np.zeros(len(own), bool)
        for i in range(len(own) - length + 1):
            gone[i:i + length] |= count[own[i:i + length]] > 1
        edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.view(np.int8), [0]])))
        assert [(s.start, s.end) for s in r.spans] == list(zip(edges[::2].tolist(), edges[1::2].tolist()))
        assert r.kept_sha256 == hashlib.sha256(bytes(np.frombuffer(own, np.uint8)[~gone])).hexdigest()


def shingled(text):
    words = word_list(text)
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4) if words else 0))


def grouped(links, n):
    root = list(range(n))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        root[find(a)] = find(b)
    groups = defaultdict(set)
    for x in range(n):
        groups[find(x)].add(x)
    return {frozenset(g) for g in groups.values()}


@pytest.mark.parametrize("crowd", [2, 32])
def test_near_copies_match_brute_force(spark, crowd):
    """Copies with one to twelve changed words: similarities lie on both sides of the limit."""
    rng = random.Random(3)
    texts = ["", None, "one two", "One, two!", "one two three"]
    for size in (90, 140, 200):
        base = prose(rng, size).split()
        for _ in range(25):
            copy = base[:]
            for _ in range(rng.randint(0, 12)):
                copy[rng.randrange(size)] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    sets = [shingled(t) for t in texts]
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if (texts[a] or "") == (texts[b] or "")
             or (both := sum((sets[a] & sets[b]).values())) and both >= 0.8 * sum((sets[a] | sets[b]).values())]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = near_dedup.near_duplicates(documents, crowd=crowd).collect()
    found = defaultdict(set)
    for r in rows:
        found[r.class_id].add(r.doc_id)
    assert {frozenset(g) for g in found.values()} == grouped(links, len(texts))
    assert all(k == min(g) for k, g in found.items())
    assert {r.doc_id for r in rows if r.kept} == set(found)


def test_signatures_estimate_the_weighted_overlap():
    """Two multisets of the same elements with other counts agree in about their weighted Jaccard similarity."""
    hashes = np.arange(40, dtype=np.uint64) * np.uint64(977)
    one, two = np.array([1, 5, 9, 2] * 10), np.array([2, 5, 3, 2] * 10)
    signatures = near_dedup.bag_minhash(np.repeat([0, 1], 40), np.tile(hashes, 2), np.concatenate([one, two]), 2, 4000)
    want = np.minimum(one, two).sum() / np.maximum(one, two).sum()
    assert abs((signatures[0] == signatures[1]).mean() - want) < 0.03


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    sizes = {"a": 600, "b": 60, "c": 150, None: 90, "empty": 0}
    documents = spark.createDataFrame([(k, t if s != "empty" else None, s) for k, (t, s) in enumerate(
        (prose(rng, rng.randint(5, 40)), s) for s, n in sizes.items() for _ in range(max(n, 1)))],
        "doc_id long, text string, source string")
    got = mixing.mix(documents, keep=("doc_id", "source")).cache()
    total = got.agg(F.sum("size")).first()[0]
    targets, taken = {}, Counter()
    for r in got.collect():
        targets[r.source] = (r.target, r.source_size)
        taken[r.source] += r.taken
        assert r.taken in (0, r.size, 2 * r.size, 3 * r.size)
    assert abs(sum(t for t, _ in targets.values()) - total) < 1e-6 * total
    weights = dict(zip(["a", "b", "c", "empty", None], [1, 2, 3, 1, 2]))
    rates = {t / weights[s] for s, (t, size) in targets.items() if t < 3 * size - 1e-6}
    assert max(rates) - min(rates) < 1e-6 and all(t <= 3 * size + 1e-6 for t, size in targets.values())
    assert all(abs(taken[s] - t) <= 40 for s, (t, _) in targets.items())
    again = mixing.mix(documents.repartition(5), keep=("doc_id", "source"))
    assert got.exceptAll(again).isEmpty()


def test_mix_orders_few_documents_of_a_source_full_of_digits(spark, monkeypatch):
    """Numbers made up for the test: all have the lowest quality weight, and the budget ends among the smallest keys."""
    documents = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.concat(F.col("id") * 7919, F.lit(" 12 345")).alias("text"),
        F.when(F.col("id") % 10 == 0, "small").otherwise("hot").alias("source"))
    crowd = mixing._sized(documents, 7).groupBy("source", F.floor(F.col("_key") * mixing.SLICES)).count()
    assert crowd.agg(F.max("count")).first()[0] < 20
    whole = mixing.mix(documents, weights=(9, 1), keep=("doc_id", "source")).cache()
    taken = {r.source: (r.taken, r.target) for r in whole.groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()}
    assert all(abs(a - b) <= 3 for a, b in taken.values())
    monkeypatch.setattr(mixing, "SLICES", 16)  # so that slices are cut again
    monkeypatch.setattr(mixing, "ORDERED", 50)
    finer = mixing.mix(documents, weights=(9, 1), keep=("doc_id", "source"))
    assert whole.exceptAll(finer).isEmpty() and finer.count() == whole.count()


def test_language_of_held_out_documents(spark, small_dir):
    documents = queries.table(spark, small_dir, "documents").select("doc_id", "lang", "text")
    found = queries.document_languages(spark, small_dir).join(documents, "doc_id").where("held_out").cache()
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count()
    assert found.where("accepted").count() >= 0.98 * found.count()
    assert found.where("score < 0 or score > 1").isEmpty()


def test_probabilities_sum_to_one():
    """Over all continuations of a context, seen or not, the smoothed probabilities add up to 1."""
    bits = language_id.BITS
    rng = np.random.default_rng(1)
    keys, n = np.unique(rng.integers(1, 5, 300) << bits * 2 | rng.integers(1, 5, 300) << bits | rng.integers(1, 5, 300),
                        return_counts=True)
    model = language_id.kneser_ney([(keys.astype(np.uint64), n)], ["x"], 3)
    every = (np.uint64(keys[0] >> bits) << np.uint64(bits)) | np.arange(1 << bits, dtype=np.uint64)
    assert abs(np.exp2(-model._bits(every)[:, 0].astype(float)).sum() - 1) < 1e-3


def test_languages_of_odd_rows(spark, odd):
    model = language_id.train(odd)
    rows = language_id.identify(odd, model, keep=("doc_id", "text", "score")).collect()
    for r in rows:
        letters = any(c.isalpha() for c in r.text or "")
        assert (r.lang_pred == "und") == (not letters) and 0 <= r.score <= 1
    assert language_id.train(odd.where("false")) is None
    assert language_id.identify(odd, None).where("accepted").isEmpty()


def test_a_language_with_many_copies_of_one_text_is_learned(spark):
    english = [("en", f"the weather of day {i} was fair and the wind came from the west") for i in range(500)]
    spanish = spark.range(20_000).selectExpr("'es' as lang", "'el perro grande corre por la calle vieja' as text")
    model = language_id.train(spanish.unionByName(spark.createDataFrame(english, "lang string, text string")), per_language=100)
    texts = spark.createDataFrame([(1, "la calle grande"), (2, "the fair wind")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language_id.identify(texts, model).collect()} == {1: "es", 2: "en"}


def test_text_that_fits_no_language_is_rejected(spark, small_dir):
    model = language_id.train(queries.table(spark, small_dir, "documents"))
    noise = spark.createDataFrame([(1, "xqzj wvkq zzxj kqwv " * 40)], "doc_id long, text string")
    assert not language_id.identify(noise, model).first().accepted


# A valid card number made up for the test, in three spellings, and numbers that are not valid.
PRIVATE = ["4539578763621486", "4539 5787 6362 1486", "+1 (212) 555-0100", "123-45-6789", "10.20.30.40", "2024-02-29",
           "31/12/1999", "jane.roe@mail.example.com", "+44 20 7946 0958", "+49 30 901820", "+551155550123"]
PLAIN = ["4539578763621487", "300.1.1.1", "2024-02-31", "12345", "v1.2.3.4.5", "3.14159"]


def test_pseudonyms_keep_format_and_links(spark):
    texts = [f"see {v}, then {v}." for v in PRIVATE + PLAIN]
    documents = spark.createDataFrame([*enumerate(texts), (98, None), (99, "")], "doc_id long, text string")
    rows = {r.doc_id: r for r in pseudonyms.pseudonymise(documents, "k").collect()}
    for k, value in enumerate(PRIVATE):
        new = re.fullmatch(r"see (.*), then \1\.", rows[k].text)[1]
        assert new != value and rows[k].n_replaced == 2
        if "@" not in value:
            assert re.sub(r"\d+" if value.startswith("10.") else r"\d", "0", new) == re.sub(
                r"\d+" if value.startswith("10.") else r"\d", "0", value)
    assert rows[0].text.split()[1].strip(",") == rows[1].text[4:23].replace(" ", "")
    assert [rows[len(PRIVATE) + k].text for k in range(len(PLAIN))] == texts[len(PRIVATE):]
    assert rows[98].text is None and rows[99].text == ""
    assert pseudonyms.pseudonymise(documents, "other").where("doc_id = 0").first().text != rows[0].text


def test_long_texts_of_host_labels_and_an_unseen_key(spark):
    texts = ["x@" + "a." * 500_000, "x@a." * 100_000, "1-" * 300_000, "+1 " * 300_000, "mail x@" + "a." * 90 + "com"]
    found = pseudonyms.pseudonymise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "my secret key")
    rows = {r.doc_id: r for r in found.collect()}
    assert [rows[i].text == t for i, t in enumerate(texts)] == [True] * 4 + [False]
    assert "my secret key" not in found._jdf.queryExecution().toString()


def test_permutation_is_one_to_one(spark):
    moved = spark.range(1000).select(pseudonyms.feistel(F.col("id"), F.lit(1000), "k", "x").alias("x"))
    assert sorted(r.x for r in moved.collect()) == list(range(1000))


def test_stages_on_odd_rows(spark, odd, small_dir):
    """Every stage takes nulls, repeats, clashing names and an empty table, and keeps the columns."""
    for docs in (odd, odd.where("false")):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, small_dir).columns == docs.columns, name
        mixed = corpus_pipeline.source_mix(spark, docs, small_dir)
        assert {"doc_id", "text", "epoch"} <= set(mixed.columns)
        mixed.count()
    for find in (near_dedup.near_duplicates, repeated_passages.repeated_passages):
        assert find(odd).count() == odd.count() and find(odd.where("false")).count() == 0


def test_pipeline_result(spark, small_dir):
    documents = queries.table(spark, small_dir, "documents")
    mixed = corpus_pipeline.run(spark, small_dir).cache()
    assert mixed.join(documents, ["doc_id", "text"], "left_anti").isEmpty()
    once = mixed.where("epoch = 1")
    assert once.select("text").distinct().count() == once.count()
    assert not mixed.isEmpty()
