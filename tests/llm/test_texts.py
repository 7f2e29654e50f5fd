"""Operators that search, compare, encode or judge texts, against brute force, exact round trips and held-out accuracy."""

import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from scoreloom.llm import bpe, decontaminate, fmindex, langid, quality, sharding, simhash, spotsigs

DOCS = "doc_id long, text string"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


# -- benchmark passages -----------------------------------------------------
def test_fm_index_finds_every_occurrence():
    rng = np.random.default_rng(3)
    symbols = np.append(rng.integers(0, 4, 3000), 0).astype(np.int32)
    index = fmindex.FMIndex(symbols, 4)
    for phrase in ([1], [2, 2], [1, 2, 3], [3, 3, 3, 3], [4]):
        low, high = index.search(np.array([phrase], np.int32))
        want = [i for i in range(len(symbols)) if symbols[i : i + len(phrase)].tolist() == phrase]
        assert sorted(index.locate(np.arange(low[0], high[0])).tolist()) == want


@pytest.mark.parametrize("block", [3, 100_000])
def test_passages_match_a_plain_search(spark, block):
    rng = random.Random(5)
    items = [("b", prose(rng, 14)), ("a", prose(rng, 4)), ("none", None), ("", "..."), ("b", prose(rng, 12)), (None, prose(rng, 11))]
    texts = [prose(rng, 300) for _ in range(6)] + [f"É {items[0][1].upper()}! {prose(rng, 5)}", f"x, {items[5][1]}", items[1][1], "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    rows = docs.select("*", decontaminate.benchmark_passages(F.col("text"), benchmark, block_phrases=block).alias("p")).collect()
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    phrases = {}
    for item, text in items:
        words = word.findall((text or "").lower())
        for k in range(max(1, len(words) - 9) if words else 0):
            phrases.setdefault(tuple(words[k : k + 10]), set()).add(item or "")
    for row in rows:
        places = list(word.finditer((row.text or "").lower()))
        words, hit, found = [m[0] for m in places], set(), set()
        for phrase, owners in phrases.items():
            for k in range(len(words) - len(phrase) + 1):
                if tuple(words[k : k + len(phrase)]) == phrase:
                    hit |= set(range(k, k + len(phrase)))
                    found |= owners
        assert (row.p.n_words, row.p.n_hit, row.p["items"]) == (len(words), len(hit), sorted(found))
        covered = {k for k, m in enumerate(places) for s in row.p.spans if s.start <= m.start() and m.end() <= s.end}
        assert covered == hit
    left = decontaminate.remove_passages(docs, benchmark)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == set(range(11)) - {8}


# -- fingerprints -----------------------------------------------------------
def test_golay_keys_meet_within_three_bits():
    rng, keys = np.random.default_rng(4), simhash.GolayKeys()
    for _ in range(3000):
        a = int(rng.integers(0, 2**64, dtype=np.uint64))
        b = a
        for bit in rng.choice(64, rng.integers(0, 4), replace=False):
            b ^= 1 << int(bit)
        (filed, has), (asked, had) = (keys(np.array([x], np.uint64).view(np.int64), side) for x, side in ((a, True), (b, False)))
        assert set(filed[has].tolist()) & set(asked[had].tolist())


def test_near_duplicate_groups_match_all_pairs(spark):
    rng = random.Random(6)
    texts = [prose(rng, 80) for _ in range(60)]
    texts += [t + " end" for t in texts[:30]] + texts[:5] + [None, "", "  ", "one", "One"]
    docs = spark.createDataFrame([(500 - i, t, "x") for i, t in enumerate(texts)] + [(None, "one", "x")], DOCS + ", print string")
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(texts) + 1
    prints = {r.doc_id: r.print for r in rows}
    roots = {d: d for d in prints if d}
    for _ in roots:
        linked = {a: min(roots[b] for b in roots if ((prints[a] ^ prints[b]) % 2**64).bit_count() <= 3) for a in roots}
        if linked == roots:
            break
        roots = linked
    assert {r.doc_id: r.component_id for r in rows if r.doc_id} == roots
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted({*roots.values()})


def test_one_row_stays_of_each_group_whatever_the_ids(spark):
    rng = random.Random(9)
    a, b, c, d = (prose(rng, 80) for _ in range(4))
    docs = spark.createDataFrame([(1, a), (1, b), (2, b), (None, c), (None, c), (None, d), (3, d), (3, d)], DOCS)
    kept = simhash.one_of_each(docs).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(1, a), (1, b), (0, c), (3, d)])


def test_common_word_chains(spark):
    docs = [(1, "The cat sat on the mat and slept"), (2, "the CAT sat, on the mat and slept!"), (3, "Die Katze saß auf der Matte"), (4, None), (5, ""), (6, "the of")]
    long = " ".join(f"the thing{i} was made{i}" for i in range(60))
    docs += [(7, long), (8, long + " the end"), (9, "unrelated words only"), (7, long)]
    rows = spark.createDataFrame(docs, DOCS).select("doc_id", spotsigs.signatures(F.col("text")).alias("s")).collect()
    sizes = {r.doc_id: len(r.s) for r in rows}
    assert rows[0].s == rows[1].s and sizes[4] == sizes[5] == sizes[6] == 0 and sizes[1] == 4 and sizes[9] == 3
    groups = {r.doc_id: r.component_id for r in spotsigs.near_duplicates(spark.createDataFrame(docs, DOCS)).collect()}
    assert groups == {1: 1, 2: 1, 3: 3, 4: 4, 5: 4, 6: 4, 7: 7, 8: 7, 9: 9}


def test_texts_without_common_words_count_as_a_whole(spark):
    texts = ["Кошка сидела тихо возле двери пока хозяин читал старую книгу", "我们昨天在公园里看见一只白色的猫", "x1 = f2 ( y3 , z4 ) ; return x1 * 10 + y3", prose(random.Random(1), 40)]
    texts += ["It is what it was. " + prose(random.Random(2), 40)]
    pairs = [(t, t[: len(t) // 2] + " other7 words8 stand9 here6 instead5 today4") for t in texts]
    rows = spark.createDataFrame(pairs, "a string, b string").select(*(spotsigs.signatures(F.col(c)).alias(c) for c in "ab"))
    for row in rows.select("a", spotsigs.likeness(F.col("a"), F.col("b")).alias("near")).collect():
        assert len(row.a) >= 8 and 0 < row.near < 0.7


def test_short_texts_are_told_apart(spark):
    texts = ["red green blue", "red green yellow", "The cat sat on red green blue pink", "The cat sat on red green grey lime"]
    rows = spark.createDataFrame(list(enumerate(texts)), DOCS).select(spotsigs.signatures(F.col("text")).alias("s")).collect()
    assert len({tuple(r.s) for r in rows}) == len(texts)


def test_classes_equal_those_of_all_pairs(spark):
    """Families of near copies that drift away from their first text, repeated ids and rows, and texts without words."""
    rng, texts = random.Random(3), [None, "", "the of"]
    for _ in range(6):
        words = prose(rng, 60).split()
        for _ in range(12):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = f"new{rng.randrange(9)}"
            if rng.random() < 0.3:
                words = words[: -rng.randrange(1, 9)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(5, texts[5]), (None, texts[7])], DOCS)
    sets = {r.doc_id: set(r.s) for r in docs.where("doc_id is not null").select("doc_id", spotsigs.signatures(F.col("text")).alias("s")).collect()}
    root = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    got = [(r.doc_id, r.component_id) for r in spotsigs.near_duplicates(docs).collect()]
    assert sorted(got, key=str) == sorted([*root.items(), (5, root[5]), (None, root[7])], key=str)
    assert 7 < len(set(root.values())) < 60


def test_likeness(spark):
    pairs = [([1, 2, 3], [2, 3, 4]), ([], []), ([1], []), ([1, 2, 3, 4], [1])]
    rows = spark.createDataFrame(pairs, "a array<int>, b array<int>").select(spotsigs.likeness(F.col("a"), F.col("b")), spotsigs.likeness(F.col("a"), F.col("b"), 0.5))
    assert [tuple(r) for r in rows.collect()] == [(0.5, 0.5), (1.0, 1.0), (0.0, 0.0), (0.25, 0.0)]


# -- tokens and shards ------------------------------------------------------
def test_tokens_equal_those_of_another_encoder(spark):
    pieces = bpe.default_ranks()
    other = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks={p: i for i, p in enumerate(pieces)}, special_tokens={})
    texts = ["Hello  world's\n\n  end ", "ünïcode ١٢ 　 日本語 \x1c\x85x", "", None, "a" * 5000, "<unk> <|endoftext|> ▁x", "\x00\t\t1234 ", "It'S it's"]
    tokenizer = bpe.Tokenizer(spark)
    rows = spark.createDataFrame(list(enumerate(texts)), DOCS).select("text", tokenizer.encode(F.col("text")).alias("ids"), tokenizer.round_trip(F.col("text")).alias("both"))
    for row in rows.select("*", tokenizer.decode(F.col("ids")).alias("back")).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == other.encode_ordinary(row["text"] or "")
        assert row.back.decode() == (row["text"] or "") and tuple(row.both) == (row.ids, row.back)


def test_shards_are_contiguous_and_balanced(spark):
    rng = random.Random(7)
    docs = [(i // 2, "é" * rng.randrange(50)) for i in range(999)] + [(None, None)] * 2
    rows = sharding.balanced_shards(spark.createDataFrame(docs, DOCS), 7).collect()
    assert len(rows) == len(docs) and {r.shard for r in rows} == set(range(7))
    shards = [[r for r in rows if r.shard == k] for k in range(7)]
    sums = [sum(r.size for r in s) for s in shards]
    assert max(sums) - min(sums) <= 2 * max(r.size for r in rows)
    for before, after in zip(shards, shards[1:]):
        assert max(r.doc_id or -1 for r in before) <= min(r.doc_id or -1 for r in after)
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards)
    assert sharding.balanced_shards(spark.createDataFrame([], DOCS), 7).count() == 0


# -- models -----------------------------------------------------------------
def test_quality_rules_generalise(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scores, model = quality.scored(docs, labels.where(~held_out))
    judged = scores.join(labels, "doc_id").where(held_out & F.col("quality").isNotNull()).collect()
    assert model.weights and sum((r.score >= 0.3) == (r.quality == 1) for r in judged) >= 0.9 * len(judged)


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, "x"), (2, None), (2, ""), (None, "y")], DOCS)
    labels = spark.createDataFrame([(9, 1), (1, None)], "doc_id long, quality int")
    assert [r.score for r in quality.scored(docs, labels)[0].collect()] == [0.5] * 4
    assert quality.of_quality(docs, labels).count() == 4


def test_languages_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    models = langid.learn_languages(docs.where("doc_id % 4 <> 2"))
    odd = docs.where("doc_id % 4 = 2 and lang is not null").select("lang", "text").unionByName(
        spark.createDataFrame([("und", None), ("und", ""), ("und", "12 !!")], "lang string, text string"))
    rows = odd.select("lang", langid.language(F.col("text"), models, spark).alias("l")).collect()
    assert sum(r.lang == r.l.lang for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.l.score <= 1 for r in rows) and all(r.l.lang == "und" for r in rows if r.lang == "und")


def test_a_rare_language_has_its_own_limit(spark):
    """Many copies of one text beside a few rows of another language, then a text in neither."""
    common, rare = "the quick brown fox jumps over the lazy dog and runs away", "der schnelle braune fuchs springt über den faulen hund"
    docs = spark.createDataFrame([("en", common)] * 3000 + [("de", rare), ("de", rare + " und schläft"), ("de", None)], "lang string, text string")
    models = langid.learn_languages(docs)
    assert models.languages == ["de", "en"] and np.isfinite(models.limits).all()
    asked = spark.createDataFrame([(rare,), (common,), ("zzxq qqwz xxkj vvqp jjzx wwqk",)], "text string")
    got = [r.l for r in asked.select(langid.language(F.col("text"), models, spark).alias("l")).collect()]
    assert [(g.lang, g.fits) for g in got[:2]] == [("de", True), ("en", True)] and not got[2].fits


def test_smoothed_probabilities_sum_to_one():
    counts = np.zeros((langid.SYMBOLS,) * 3, np.int64)
    np.add.at(counts, tuple(np.random.default_rng(8).integers(0, 6, (3, 400))), 1)
    assert np.allclose(np.exp(langid.kneser_ney(counts).astype(float)).sum(axis=-1), 1, atol=1e-3)


def test_nothing_to_learn_languages_from(spark):
    docs = spark.createDataFrame([(None, "text")], "lang string, text string")
    models = langid.learn_languages(docs)
    assert docs.select(langid.language(F.col("text"), models, spark).alias("l")).first().l.lang == "und"
