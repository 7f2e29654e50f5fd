"""Near-duplicate texts by SimHash fingerprints, linked through Golay-code keys.

A fingerprint is cut into three segments.  The perfect binary Golay code has
a codeword within three bits of every 23-bit word, so segments that differ in
at most one bit share a codeword: one side is filed under its nearest
codeword, the other asks for all codewords within four bits (one or six).
Three differing bits leave two cases, and each has selective keys:

* some segment is equal, and one of the others differs in at most one bit:
  keys join the equal segment with a codeword of the other;
* every segment differs in one bit: half of each segment is equal, and all
  three parities differ.

Every pair within three bits meets under some key, and the distance itself is
checked at the join, so nothing is missed and nothing wrong is linked.
"""

from __future__ import annotations

from itertools import combinations, permutations, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_root
from .components import components

SEED = 42
MAX_BITS = 3
SEGMENTS = ((0, 22), (22, 21), (43, 21))
GENERATOR = 0b101011100011
_LETTERS = bytes(range(256)).lower()


# -- fingerprints -----------------------------------------------------------
def fingerprint_of(text: bytes, shingle: int) -> int:
    """The bits set in over half of the shingles' hashes; zero for a text without words."""
    words = text.translate(_LETTERS).split()
    if not words:
        return 0
    windows = zip(*(words[k:] for k in range(shingle))) if len(words) > shingle else (words,)
    hashes = [xxhash.xxh64_intdigest(x, SEED) for x in map(b" ".join, windows)]
    octets = np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8)
    votes = np.concatenate([_BITS.T @ np.bincount(column, minlength=256) for column in octets.T])
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.int64)[0])


_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The 64-bit fingerprint of each text, as a signed long.

    Words are split at ASCII white space, with A-Z taken as a-z.  Shorter
    texts are one shingle; null and empty texts have fingerprint zero.
    """

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t or b"", shingle) for t in texts.cast(pa.binary()).to_pylist()], pa.int64())

    return of(text)


# -- keys -------------------------------------------------------------------
def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words modulo the generator polynomial."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= (words >> bit & 1) * (GENERATOR << bit - 11)
    return words


def _error_patterns() -> tuple[np.ndarray, np.ndarray]:
    """For each syndrome, the error patterns of at most four bits, lightest first, and their number."""
    patterns, counts = np.zeros((2048, 6), np.int64), np.zeros(2048, np.int64)
    for weight in range(5):
        errors = np.array([sum(1 << bit for bit in bits) for bits in combinations(range(23), weight)])
        for syndrome, error in zip(_syndromes(errors).tolist(), errors.tolist()):
            patterns[syndrome, counts[syndrome]] = error
            counts[syndrome] += 1
    return patterns, counts


class GolayKeys:
    """The keys under which a fingerprint is filed, and those under which it asks for others."""

    def __init__(self):
        self.patterns, self.counts = _error_patterns()

    def codewords(self, segment: np.ndarray, nearest: bool) -> tuple[np.ndarray, np.ndarray]:
        """Indices of nearby codewords (their 12 leading bits), and which of the six columns hold one."""
        syndromes = _syndromes(segment)
        width = 1 if nearest else 6
        found = (segment[:, None] ^ self.patterns[syndromes, :width]) >> 11
        return found, np.arange(width) < self.counts[syndromes][:, None]

    def __call__(self, prints: np.ndarray, filed: bool) -> tuple[np.ndarray, np.ndarray]:
        """Keys as a matrix with a row for each fingerprint, and which cells hold a key."""
        segments = [(prints.view(np.uint64) >> np.uint64(at)).astype(np.int64) & (1 << size) - 1 for at, size in SEGMENTS]
        keys, held = [], []
        near = [self.codewords(s, filed) for s in segments]
        for case, (i, j) in enumerate(permutations(range(3), 2)):
            codes, there = near[j]
            keys.append((case << 22 | segments[i][:, None]) << 12 | codes)
            held.append(there)
        parity = sum((np.bitwise_count(s).astype(np.int64) & 1 ^ (not filed)) << k for k, s in enumerate(segments))
        for case, halves in enumerate(product((0, 1), repeat=3), 6):
            key = case << 3 | parity
            for half, s in zip(halves, segments):
                key = key << 11 | (s >> 11 if half else s & 0x7FF)
            keys.append(key[:, None])
            held.append(np.ones((len(prints), 1), bool))
        return np.concatenate(keys, axis=1), np.concatenate(held, axis=1)


def _keys(prints: Column, filed: bool) -> Column:
    made: list[GolayKeys] = []

    @F.arrow_udf("array<bigint>")
    def of(values: pa.Array) -> pa.Array:
        if not made:
            made.append(GolayKeys())
        keys, held = made[0](values.to_numpy(zero_copy_only=False).astype(np.int64), filed)
        offsets = np.concatenate(([0], np.cumsum(held.sum(axis=1)))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[held]))

    return of(prints)


# -- links and groups -------------------------------------------------------
def links(prints: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of the distinct values in column ``print`` that differ in at most three bits."""
    filed = prints.select(F.col("print").alias("a"), F.explode(_keys(F.col("print"), True)).alias("key"))
    asked = prints.select(F.col("print").alias("b"), F.explode(_keys(F.col("print"), False)).alias("key"))
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)
    return filed.join(asked, "key").where(close).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``doc_id``, ``print`` and ``component_id`` of every row.

    ``component_id`` is the smallest id reachable over links of at most three
    differing bits, the row's own included.  Rows with equal fingerprints are
    linked, texts without words among them.  Rows that repeat an id are
    linked like others and keep a row each.  A null id never names a
    component, which is null only if no row in it has an id.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle).alias("print"))
    return _grouped(rows).select("doc_id", "print", "component_id")


def _grouped(rows: DataFrame) -> DataFrame:
    """``rows`` (``doc_id``, ``print`` and others) with ``root``, a fingerprint that only their component has, and ``component_id``."""
    scratch_root(rows.sparkSession)
    rows = rows.checkpoint()
    prints = rows.groupBy("print").agg(F.min("doc_id").alias("least")).checkpoint()
    roots = components(links(prints))
    placed = prints.join(roots, prints["print"] == roots["node"], "left").select(
        "print", "least", F.coalesce("root", "print").alias("root"))
    named = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    return rows.join(placed.join(named, "root").select("print", "root", "component_id"), "print")


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """One row of ``docs`` for each component: the one with the smallest id, a row without an id only if none has one.

    Rows are told apart by id and text, so texts that share an id, or have
    none, are kept or dropped each by its own component.
    """
    key = F.sha2(F.concat_ws(":", F.col(doc_id).isNull(), F.col(doc_id).cast("string"), F.sha2(F.coalesce(F.col(text), F.lit("")), 256)), 256)
    found = _grouped(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle).alias("print"), key.alias("key")))
    first = found.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first"))
    columns = [docs[c] for c in docs.columns]
    keyed = docs.select(F.struct(*columns).alias("_row"), key.alias("_key"))
    kept = keyed.join(first.select(F.col("first.key").alias("_key")), "_key", "left_semi").dropDuplicates(["_key"])
    return kept.select(*(F.col("_row")[c].alias(c) for c in docs.columns))
