"""Find and cut passages of benchmark items in training texts.

Words are runs of ASCII digits, letters (A-Z taken as a-z) and non-ASCII
characters.  Every ``window`` consecutive words of an item are a phrase; an
item with fewer words is one phrase.  Each batch of texts is a shard with its
own FM-index, in which all phrases are searched, so texts never move between
tasks.  Phrases reach the tasks in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .fmindex import FMIndex
from .spans import replaced

RESULT = "struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<struct<start:int,end:int>>>"
_ARROW_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_ARROW_RESULT = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(_ARROW_SPAN)),
])

#: ASCII letters in lower case, digits and non-ASCII bytes stay; every other byte becomes a space.
_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


@dataclass
class Phrases:
    """A block of phrases: their vocabulary, their word numbers by length, and the items each belongs to."""

    words: dict[bytes, int]
    by_length: dict[int, tuple[np.ndarray, list[list[str]]]]


def _block(owners: dict[tuple[bytes, ...], list[str]]) -> Phrases:
    words: dict[bytes, int] = {}
    lengths: dict[int, tuple[list, list]] = {}
    for phrase, items in owners.items():
        rows, of = lengths.setdefault(len(phrase), ([], []))
        rows.append([words.setdefault(w, len(words) + 1) for w in phrase])
        of.append(items)
    return Phrases(words, {n: (np.array(rows, np.int32), of) for n, (rows, of) in lengths.items()})


def phrase_blocks(benchmark: DataFrame, window: int, block_phrases: int, item_id: str, item_text: str) -> Iterator[Phrases]:
    """The phrases of all items, at most ``block_phrases`` at a time; items stream through the driver."""
    owners: dict[tuple[bytes, ...], list[str]] = {}
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")), F.col(item_text)).dropna()
    for item, text in items.toLocalIterator():
        words = text.encode().translate(_FOLD).split()
        for start in range(max(1, len(words) - window + 1) if words else 0):
            owners.setdefault(tuple(words[start : start + window]), []).append(item)
            if len(owners) >= block_phrases:
                yield _block(owners)
                owners = {}
    if owners:
        yield _block(owners)


def _long_runs(words: np.ndarray, least: int) -> np.ndarray:
    """Positions in runs of at least ``least`` known words, each run followed by its end: no phrase lies elsewhere."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], words != 0, [0]))))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= least
    marks = np.zeros(len(words) + 2, np.int8)
    marks[starts[long]] += 1
    marks[ends[long] + 1] -= 1
    return np.flatnonzero(np.cumsum(marks))


def _mark(block: Phrases, words: np.ndarray, ends: np.ndarray, hit: np.ndarray, items: dict[int, set[str]]) -> None:
    """Mark the words of a shard inside phrases of the block, and note the items by text."""
    kept = _long_runs(words, min(block.by_length))
    if not len(kept):
        return
    index = FMIndex(words[kept], len(block.words))
    for length, (phrases, owners) in block.by_length.items():
        low, high = index.search(phrases)
        counts = high - low
        found = np.repeat(np.arange(len(phrases)), counts)
        rows = np.arange(len(found)) - np.repeat(np.cumsum(counts) - counts, counts) + low[found]
        starts = kept[index.locate(rows)]
        inside = np.zeros(len(words) + 1, np.int64)
        np.add.at(inside, starts, 1)
        np.add.at(inside, starts + length, -1)
        hit |= np.cumsum(inside[:-1]) > 0
        texts = np.searchsorted(ends, starts, side="right")
        for pair in np.unique(texts * len(phrases) + found).tolist():
            items.setdefault(pair // len(phrases), set()).update(owners[pair % len(phrases)])


def _hit_spans(text: bytes, hit: np.ndarray) -> list[dict[str, int]]:
    """Code point spans from the first to the last word of each run of hit words."""
    inside = np.concatenate(([0], np.frombuffer(text.translate(_FOLD), np.uint8) != 0x20, [0]))
    edges = np.flatnonzero(np.diff(inside))
    runs = np.flatnonzero(np.diff(np.concatenate(([0], hit, [0]))))
    points = np.concatenate(([0], np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)))
    starts, ends = points[edges[::2][runs[::2]]], points[edges[1::2][runs[1::2] - 1]]
    return [{"start": a, "end": b} for a, b in zip(starts.tolist(), ends.tolist())]


def search_shard(texts: list[bytes], blocks: list[Phrases]) -> list[dict]:
    """Hit words, items and spans of each text of one shard."""
    sizes = np.zeros(len(texts), np.int64)
    hit, items = np.zeros(0, bool), {}
    for block in blocks:
        known = []
        for i, text in enumerate(texts):
            words = text.translate(_FOLD).split()
            sizes[i] = len(words)
            known.append(np.fromiter(map(block.words.get, words, repeat(0)), np.int32, len(words)))
            known.append(np.zeros(1, np.int32))  # no phrase crosses from one text to the next
        words, ends = np.concatenate([*known, np.zeros(1, np.int32)]), np.cumsum(sizes + 1)
        hit = hit if len(hit) else np.zeros(len(words), bool)
        _mark(block, words, ends, hit, items)
    out, start = [], 0
    for i, text in enumerate(texts):
        own = hit[start : start + sizes[i]]
        start += sizes[i] + 1
        n_hit = int(own.sum())
        out.append({"n_words": int(sizes[i]), "n_hit": n_hit, "items": sorted(items.get(i, ())),
                    "spans": _hit_spans(text, own) if n_hit else []})
    return out


def benchmark_passages(text: Column, benchmark: DataFrame, window: int = 10, block_phrases: int = 100_000,
                       item_id: str = "item_id", item_text: str = "text") -> Column:
    """A struct for each text: words, hit words, items with an occurring phrase, and spans to remove.

    Null and empty texts have no words.  Items with a null or empty text are
    never found; rows that share an id are one item, and a null id counts as
    an empty one.  Item ids are returned as sorted strings.  Marked as not
    deterministic, so that Spark searches once however often the result is used.
    """
    context = benchmark.sparkSession.sparkContext
    blocks = [context.broadcast(b) for b in phrase_blocks(benchmark, window, block_phrases, item_id, item_text)]

    @F.arrow_udf(RESULT)
    def search(texts: pa.Array) -> pa.Array:
        shard = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
        held = [b.value for b in blocks] or [Phrases({}, {1: (np.zeros((0, 1), np.int32), [])})]
        return pa.array(search_shard(shard, held), _ARROW_RESULT)

    return search.asNondeterministic()(text)


def remove_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The same rows and columns with benchmark passages cut from the text, one space in place of each.

    A row goes only if passages made up all its words.
    """
    found = docs.select(F.struct(*docs.columns).alias("row"), F.col(text).alias("body"), benchmark_passages(F.col(text), benchmark, **options).alias("passages"))
    left = found.where((F.col("passages.n_hit") == 0) | (F.col("passages.n_hit") < F.col("passages.n_words")))
    clean = replaced(F.col("body"), F.col("passages.spans"), " ")
    return left.select(*(clean.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns))
