"""Word encoding, periodic runs and whitening, against another encoder, plain loops and a dense eigenvalue solver."""

import os
import random

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from scoreloom.llm import periodic, whitening, wordbpe


# -- words through a trie ---------------------------------------------------
def test_word_ids_equal_those_of_another_encoder(spark):
    other = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(4)
    texts = ["It'S  it's\n\n", "ΑΣ É İ x</w>y </w>", "日本語 ١٢ \x00\x1c\x85꟝", "", None, " \t", "a" * 3000, "!" * 99]
    texts += ["<|endoftext|>a<|startoftext|><|endoftext|> <|endoftext", "<|ENDOFTEXT|>"]
    texts += ["".join(rng.choice("aabinerst ") for _ in range(400)) for _ in range(40)]
    rows = spark.createDataFrame(list(enumerate(texts)), "ids int, text string")
    for text, both in rows.select("text", wordbpe.WordTokenizer(spark).round_trip(F.col("text"))).collect():
        ids = other.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(both.ids, "<u4").tolist() == ids
        assert both.decoded == other.decode(ids, skip_special_tokens=False)


def test_trie_shares_beginnings():
    trie = wordbpe.Trie()
    for word in ("carT", "carD", "caT", "carT", "doG"):
        trie.insert(word)
    assert trie.root == {"c": ["ca", {"r": ["r", {"T": ["T", {}], "D": ["D", {}]}], "T": ["T", {}]}], "d": ["doG", {}]}


# -- periodic runs ----------------------------------------------------------
def plain_runs(words, shortest=12):
    """Start, period and length of each run, by comparing all words with those a period later."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for end, goes_on in enumerate(same):
            if not goes_on:
                if end - start >= max(period, shortest - period):
                    found.setdefault((start, end - start + period), period)
                start = end + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def repeating_texts():
    rng = random.Random(3)
    texts = [None, "", " \t ", "x", " ".join(["x"] * 700), " ".join(str(i % 90) for i in range(400))]
    for _ in range(120):
        n, letters = rng.randrange(150), rng.choice([1, 2, 3, 30])
        words = [str(rng.randrange(letters)) for _ in range(n)]
        if n > 1:
            start = rng.randrange(n)
            period = rng.randrange(1, (n - start) // 2 + 2)
            words = [words[i if i < start else start + (i - start) % period] for i in range(n)]
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("tile", [1, 64, 8192])
def test_runs_match_plain_comparison(spark, tile):
    texts = repeating_texts()
    docs = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts + texts[4:20])] + [(None, None, 0)], "doc_id int, text string, runs int")
    rows = periodic.with_runs(docs, tile=tile).collect()
    assert len(rows) == len(texts) + 17
    for row in rows:
        words = (row.text or "").split()
        runs = plain_runs(words)
        assert [tuple(r) for r in row.runs] == runs
        repeated = {i for start, period, length in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_shorter_runs_on_request(spark):
    docs = spark.createDataFrame([("a b a b a c c",), ("a a",)], "text string")
    rows = periodic.with_runs(docs, shortest=2).collect()
    assert [[tuple(r) for r in row.runs] for row in rows] == [plain_runs(row.text.split(), 2) for row in rows]
    assert periodic.with_runs(docs.limit(0)).count() == 0


# -- whitening --------------------------------------------------------------
@pytest.mark.parametrize("size", [1, 3, 64])
@pytest.mark.parametrize("spectrum", ["falling", "equal", "flat"])
def test_interval_holds_the_largest_eigenvalues(size, spectrum):
    rng = np.random.default_rng(size)
    values = {"falling": 1.5 ** -np.arange(size), "equal": np.repeat([5.0, 1.0], size)[size // 2 :][:size], "flat": np.ones(size)}[spectrum]
    turn, _ = np.linalg.qr(rng.normal(size=(size, size)))
    matrix = turn * values @ turn.T
    low, high, count = whitening.interval(matrix, min(4, size))
    assert count == (values > low).sum() == whitening.above(matrix, low) >= min(4, size)
    found, vectors = whitening.feast(matrix, low, high, count)
    assert np.allclose(found, values[:count], atol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(count), atol=1e-12) and np.allclose(vectors @ matrix, found[:, None] * vectors, atol=1e-12)


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(5)
    rows = np.floor(rng.normal(size=(300, 6)) * [90, 50, 20, 9, 3, 1]).astype(int)
    vectors = spark.createDataFrame([(v.tolist(),) for v in rows] + [([1, 2],), (None,), ([],)], "v array<bigint>")
    model = whitening.learn_whitening(vectors.where("size(v) > 0"), 4)
    assert model.count == 300 and (model.sums == rows.sum(axis=0)).all() and model.sums.dtype == np.int64
    white = [r[0] for r in vectors.select(model.whitened(F.col("v"))).collect()]
    assert white[300:] == [None] * 3
    assert np.allclose(np.cov(np.array(white[:300]).T, bias=True), np.eye(4), atol=1e-9)
    assert np.allclose(model.variances, np.linalg.eigvalsh(np.cov(rows.T, bias=True))[:1:-1])
    assert whitening.identity_error(vectors.where("size(v) = 6"), model) < 1e-9


@pytest.mark.parametrize("rows", [[], [([2.0, 2.0],), ([2.0, 2.0],)]])
def test_nothing_to_whiten(spark, rows):
    vectors = spark.createDataFrame(rows, "v array<double>")
    model = whitening.learn_whitening(vectors)
    assert not len(model.variances) and whitening.identity_error(vectors, model) == 0
    assert all(r[0] == [] for r in vectors.select(model.whitened(F.col("v"))).collect())
