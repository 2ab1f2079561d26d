"""Corpus operators over documents, against brute-force versions on small made-up rows."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesforge.llm import fingerprints, language, near_duplicates, quality, word_bpe
from salesforge.llm.components import connected_components
from salesforge.llm.contamination import contaminated_documents
from salesforge.llm.near_duplicates import near_duplicate_groups
from salesforge.llm.superminhash import signatures

DOCS = "doc_id long, text string, bands int, hood string, component_id string"


def docs_of(spark, rows):
    """Rows with more columns, named like those that the operators use inside."""
    return spark.createDataFrame([(i, text, 0, None, "x") for i, text in rows], DOCS)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def made_up_texts():
    """Families of copies with more and more changed words, and odd texts."""
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choices("abcdefgh", k=4))
    rows = []
    for family in range(12):
        base = [word() for _ in range(60 if family else 3000)]
        for copy in range(8):
            text = list(base)
            for _ in range(rnd.randrange(4)):
                text[rnd.randrange(len(text))] = word()
            rows.append(" ".join(text))
    rows += [None, "", " \n\t", "one", "One", "one two", "one  two", "é ü\u00a0x", rows[0].upper()]
    return list(enumerate(rows, start=10))


def reachable(nodes, linked):
    low = {i: i for i in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def test_components(spark):
    rnd = random.Random(2)
    edges = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(180)] + [(i, i + 1) for i in range(400, 440)] + [(500, 500)]
    low = reachable({n for e in edges for n in e}, edges)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame([*edges, (None, 3)], "a long, b long")).collect()}
    assert got == {n: low[n] for n in low if n in {x for e in edges if e[0] != e[1] for x in e}}


def test_superminhash_estimates_similarity():
    rnd = np.random.default_rng(1)
    pool = rnd.integers(0, 1 << 62, 3000, dtype=np.uint64)
    one, other = signatures([pool[:2000], pool[1000:]], 256)
    assert abs((one == other).mean() - 1000 / 3000) < 0.12
    assert len(set(signatures([pool[:1], pool[:1]], 8)[0].tolist())) == 8


@pytest.mark.parametrize("percent, block", [(80, 500), (85, 500), (80, 2), (85, 2)])
def test_near_duplicates(spark, percent, block, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
    rows = made_up_texts()
    sets = {i: shingles(text) for i, text in rows}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    low = reachable(sets, linked)
    got = {r.doc_id: tuple(r)[1:] for r in near_duplicate_groups(docs_of(spark, rows), percent).collect()}
    assert got == {i: (len(sets[i]), low[i], low[i] == i) for i in sets}
    without_id = near_duplicate_groups(docs_of(spark, [(None, "a b"), (3, "a b"), (3, "a b")]), percent).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in without_id) == [(0, True), (3, True), (3, True)]
    assert near_duplicate_groups(docs_of(spark, []), percent).count() == 0


def test_contamination(spark):
    rnd = random.Random(3)
    words = lambda n: [rnd.choice("abcdefghijkl") + str(rnd.randrange(40)) for _ in range(n)]
    items = [(i, " ".join(words(rnd.randrange(5, 60)))) for i in range(20)] + [(90, None), (91, ""), (92, "just three words"), (None, "a b c d e f")]
    docs = [(i, " ".join(words(rnd.randrange(5, 4000)))) for i in range(30)]
    for i in range(30, 60):  # whole items, and parts of them, inside long texts
        item = items[i % 20][1].split()
        docs.append((i, " ".join([*words(rnd.randrange(3000)), *item[: len(item) - rnd.randrange(8)], *words(50)])))
    docs += [(100, None), (101, "Just  three words"), (102, "a b just three words")]
    want = {
        (d, i) for d, text in docs for i, item in items
        if i is not None and shingles(item) and 100 * len(shingles(item) & shingles(text)) >= 80 * len(shingles(item))
    }
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = contaminated_documents(docs_of(spark, docs), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want) > 10
    assert contaminated_documents(docs_of(spark, docs), benchmark.limit(0)).count() == 0
    assert contaminated_documents(docs_of(spark, []), benchmark).count() == 0


def test_common_phrases_and_short_items(spark):
    """Items of up to eight shingles that share a phrase which all documents hold, with parts missing."""
    phrase = "all of them hold this phrase"
    items = [(n, f"{phrase} " + " ".join(f"i{n}w{k}" for k in range(n))) for n in range(1, 9)]
    docs = [(i, f"{i} x " + " ".join((items[i % 8][1].split())[: 14 - i % 3])) for i in range(200)]
    want = {(d, i) for d, text in docs for i, item in items if 100 * len(shingles(item) & shingles(text)) >= 80 * len(shingles(item))}
    got = contaminated_documents(docs_of(spark, docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want)


def test_short_items_are_found_in_long_texts(spark):
    rnd = random.Random(8)
    items = [(n, " ".join(f"i{n}w{k}" for k in range(n + 4))) for n in (1, 2, 3, 8, 9)]
    docs = [(i, " ".join([*(f"{rnd.random()}" for _ in range(50 + i % 14)), items[i % 5][1], "end"])) for i in range(2000)]
    got = contaminated_documents(docs_of(spark, docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.containment) for r in got) == [(i, items[i % 5][0], 1.0) for i in range(2000)]


@pytest.mark.parametrize("most", [None, 0, 40, 100_000])
def test_word_bpe_equals_the_library(spark, most):
    """Without a table of distinct words, and with tables that hold none, some and all of them."""
    vocabulary = word_bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library = Tokenizer.from_str(vocabulary)
    rnd = random.Random(4)
    pool = [*map(chr, range(0x1C, 0x250)), "\u0301", "Σ", "İ", "\u2028", "\ufeff", "漢", "😀", "'s", "'LL", "<|endoftext|>", " ", " ", "\n"]
    texts = ["".join(rnd.choices(pool, k=rnd.randrange(40))) for _ in range(2000)] + ["word " * 20_000, "x" * 5000, None]
    docs = docs_of(spark, list(enumerate(texts)))
    table = None if most is None else word_bpe.distinct_words(docs, vocabulary, most=most)
    assert table is None or len(table.value) <= most and (len(table.value) > 0) == (most > 0)
    rows = docs.withColumn("ids", word_bpe.encode_text(vocabulary, "text", table))
    rows = rows.withColumn("decoded", word_bpe.decode_ids(vocabulary, "ids")).withColumn("bytes", word_bpe.id_bytes(vocabulary, "ids"))
    for r in rows.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == library.decode(ids, skip_special_tokens=False)
        assert r.bytes == np.array(ids, "<u4").tobytes()


def test_word_bpe_of_no_texts_and_unknown_ids(spark):
    vocabulary = word_bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    none = docs_of(spark, [])
    assert none.select(word_bpe.encode_text(vocabulary, "text", word_bpe.distinct_words(none, vocabulary))).collect() == []
    rows = spark.createDataFrame([([320, 10**6, -1],), ([],), (None,)], "ids array<int>")
    assert [r[0] for r in rows.select(word_bpe.decode_ids(vocabulary, "ids")).collect()] == ["a</w>  ", "", None]


def test_language_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.col("doc_id") % 4 == 1
    model = language.fit_language_model(docs.filter(~held_out))
    found = docs.filter(held_out).withColumn("p", language.predict_language(model, "text"))
    rows = found.select("lang", "p.*", F.col("p.lang").alias("found")).toPandas()
    assert (rows.iloc[:, 0] == rows["found"]).mean() > 0.97 and rows["score"].between(0, 1).all()
    odd = docs_of(spark, [(1, None), (2, ""), (3, "12 !?"), (4, "the")]).select(language.predict_language(model, "text").alias("p"))
    assert [r.p.lang == "und" for r in odd.collect()] == [True, True, True, False]
    empty = language.fit_language_model(docs.limit(0))
    assert docs.limit(3).select(language.predict_language(empty, "text").lang.alias("l")).distinct().collect()[0].l == "und"


def test_quality_on_held_out_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.fit_quality_model(docs, labels.filter("doc_id % 4 <> 1"))
    shares = quality.site_posteriors(docs, model, "source", "lang")
    rows = quality.with_quality(docs, model, shares, "source", "lang").join(labels.filter("doc_id % 4 = 1"), "doc_id").toPandas()
    wanted = (rows.quality == 1) & (rows.toxic == 0)
    assert ((rows.quality_score >= 0.5) == wanted).mean() > 0.85


def test_small_sites_stay_near_their_parent(spark):
    none = np.empty(0)
    flat = quality.QualityModel(none.astype(np.uint64), none, np.zeros(1), np.ones(1), np.zeros(2), 0.0)
    docs = spark.createDataFrame([("a", "x", "t")] * 5 + [("b", None, None), (None, "x", "t")], "site string, section string, text string")
    shares = quality.site_posteriors(docs, flat, "site", "section")
    assert all(r.section_share == pytest.approx(0.5) for r in shares.collect()) and shares.count() == 3
    scored = quality.with_quality(docs, flat, shares, "site", "section")
    assert scored.count() == 7 and scored.columns == [*docs.columns, "quality_score"]


def winnowed(text):
    """Tokens and grams of a text in plain letters."""
    tokens = re.findall(r"[a-z]+|[0-9]+|\S", (text or "").lower())
    grams = [tuple(tokens[i : i + fingerprints.GRAM]) for i in range(max(1, len(tokens) - fingerprints.GRAM + 1))] if tokens else []
    return tokens, grams


def test_winnowing(spark):
    rnd = random.Random(6)
    texts = [" ".join(rnd.choices("abc", k=n)) for n in (1, 2, 3, 9, 10, 11, 200)] + ["x1" * 300, "", None, "Same text", "same  TEXT"]
    rows = docs_of(spark, list(enumerate(texts))).withColumn("s", fingerprints.winnow(F.col("text"))).select(
        "doc_id", "text", fingerprints.positions(F.col("s")).alias("at"), F.transform("s", lambda v: F.shiftright(v, fingerprints.POSITION_BITS)).alias("hash"),
    ).orderBy("doc_id").collect()
    for r in rows:
        _, grams = winnowed(r.text)
        of = dict(zip(r.at, r.hash))
        assert len({(grams[i], h) for i, h in of.items()}) == len({grams[i] for i in of})  # equal grams, equal hashes
        for start in range(max(1, len(grams) - fingerprints.WINDOW + 1)) if grams else []:
            window = range(start, min(start + fingerprints.WINDOW, len(grams)))
            chosen = min((i for i in window if i in of), key=lambda i: (of[i], -i))
            assert all(grams[i] != grams[chosen] for i in window if i > chosen)  # the rightmost of equals
    assert rows[-1].hash == rows[-2].hash and not rows[8].at and not rows[9].at


def test_shared_runs_share_fingerprints(spark):
    shared = " ".join(f"w{i}" for i in range(fingerprints.GRAM + fingerprints.WINDOW - 1))
    rows = docs_of(spark, [(1, "a b c " + shared + " d e"), (2, shared), (3, "q r s " * 9 + shared)])
    found = [set(r.h) for r in rows.select(fingerprints.hashes(fingerprints.winnow(F.col("text"))).alias("h")).collect()]
    assert found[0] & found[1] & found[2]
    assert Counter(len(f) > 0 for f in found)[True] == 3


@pytest.mark.parametrize("shared", ["敏捷的棕色狐狸跳过懒狗", "すばやい茶色の狐が跳ぶ", "สุนัขจิ้งจอกกระโดด", "0a1b2c3d4e5f"])
def test_shared_passages_without_spaces_share_fingerprints(spark, shared):
    before = [chr(ord(shared[0]) + 1 + i) * (40 + i) for i in range(8)]  # another character and offset in each text
    rows = docs_of(spark, [(i, text + shared) for i, text in enumerate(before)])
    found = [set(r.h) for r in rows.select(fingerprints.hashes(fingerprints.winnow(F.col("text"))).alias("h")).collect()]
    assert set.intersection(*found)
