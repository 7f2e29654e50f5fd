"""Find stretches of words that repeat with a fixed period, and cut the repetitions.

Periods are searched by octave: those from ``s`` to under ``2 * s`` for each
power of two ``s``, and the shortest in one go.  A stretch with such a period that lasts for two periods
crosses a boundary, a multiple of ``s``, and there it shows in two
Z-functions: how far the words after the boundary go on like those a period
later, and how far the words before it do.  So a text is dealt into
overlapping tiles for each octave, each tile is solved by itself, and the
fragments found are joined by text and period.  Time grows with the length of
a text times its logarithm, whatever it repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words of all tiles in one batch.
BATCH = 1 << 20
#: Words that must match beside a boundary before its Z-functions are worth computing.
PROBE = 4

RUNS = "array<struct<start:bigint,period:bigint,length:bigint>>"
_TILES = "text_key string, step bigint, least bigint, first bigint, words binary"
_FRAGMENTS = "text_key string, period bigint, start bigint, end bigint"


def numbered(text: bytes) -> np.ndarray:
    """The words of a text, split at ASCII white space, as numbers from 0."""
    words = text.split()
    table = {word: i for i, word in enumerate(set(words))}
    return np.fromiter(map(table.__getitem__, words), np.int32, len(words))


def octaves(n: int, shortest: int) -> Iterator[tuple[int, int]]:
    """The step and the least period of each octave that ``n`` words have room for.

    A run of ``shortest`` words crosses a boundary even if these lie half as
    far apart as it is long, so all shorter periods belong to the first octave.
    """
    step, least = 1 << max(shortest // 2, 1).bit_length() - 1, 1
    while n >= shortest and 2 * least <= n:
        yield step, least
        step, least = 2 * step, 2 * step


def tiles(words: np.ndarray, shortest: int, tile: int) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """Step, least period, number of the first word, and words of each tile of a text.

    A tile answers for the boundaries among ``tile`` words, or for four if
    they lie further apart, and holds a step of words before the first and
    three after the last, or as many as are probed.  Places beyond the text
    hold negative numbers that match nothing.
    """
    n = len(words)
    for step, least in octaves(n, shortest):
        held, margin = max(tile // step, 4), max(step, PROBE)
        padded = np.concatenate((np.full(margin, -1, np.int32), words, np.arange(-2, -2 - 3 * step - margin, -1, dtype=np.int32)))
        bounds = (n - least) // step + 1
        for first in range(0, bounds, held):
            last = min(first + held, bounds)
            yield step, least, first * step - margin, padded[first * step : (last + 2) * step + 2 * margin]


def z_function(words: list[int]) -> list[int]:
    """For each place, how many words from there equal those from the start."""
    n = len(words)
    z, left, right = [n] + [0] * (n - 1), 0, 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and words[k] == words[i + k]:
            k += 1
        if i + k > right:
            left, right = i, i + k
        z[i] = k
    return z


def _primitive(z: list[int], step: int, least: int) -> np.ndarray:
    """For each period of the octave, whether the words of that length after the boundary aren't themselves repetitions."""
    repeats = np.zeros(2 * step, bool)
    for p in range(1, step):
        if z[p] >= p and not repeats[p]:
            repeats[2 * p : p + z[p] + 1 : p] = True
    return ~repeats[least:]


def _beside(words: np.ndarray, bounds: np.ndarray, step: int, least: int, shortest: int) -> np.ndarray:
    """Boundaries next to which some words match those a period of the octave later, as half of those in a run must."""
    matching = min(max(period, shortest - period) for period in range(least, min(2 * step, least + shortest)))
    probe, near = min(PROBE, (matching + 1) // 2), []
    for way in (1, -1):
        at = bounds if way > 0 else bounds - 1
        later = np.lib.stride_tricks.sliding_window_view(words, 2 * step - least)[at + least]
        row, period = np.nonzero(later == words[at][:, None])
        for k in range(1, probe):
            places = at[row] + way * k
            same = words[places] == words[places + least + period]
            row, period = row[same], period[same]
        near.append(row)
    return bounds[np.unique(np.concatenate(near))]


def solve(words: np.ndarray, bounds: np.ndarray, step: int, least: int, shortest: int) -> np.ndarray:
    """Rows of period, start and end: where words equal those a period later, up to a step to either side of each boundary."""
    found = [np.zeros((0, 3), np.int64)]
    for at in _beside(words, bounds, step, least, shortest).tolist():
        after = z_function(words[at : at + 3 * step].tolist())
        turned = words[at - step : at + 2 * step][::-1].tolist()
        before = z_function([*turned[2 * step :], -1, *turned])[step + 1 :]
        forward = np.minimum(after[least : 2 * step], step)
        backward = np.minimum(before[2 * step - least : 0 : -1], step)
        periods = np.flatnonzero((forward + backward > 0) & _primitive(after, step, least))
        found.append(np.column_stack((periods + least, at - backward[periods], at + forward[periods])))
    return np.concatenate(found)


def merged(found: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fragments of one owner and period that touch, as one."""
    order = np.lexsort((found[:, 1], found[:, 0], owner))
    found, owner = found[order], owner[order]
    fresh = np.ones(len(found), bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (found[1:, 0] != found[:-1, 0]) | (found[1:, 1] > found[:-1, 2])
    heads = np.flatnonzero(fresh)
    ends = np.maximum.reduceat(found[:, 2], heads) if len(heads) else found[:, 2]
    return np.column_stack((found[heads, :2], ends)), owner[heads]


def _dealt(batches: Iterator[pa.RecordBatch], shortest: int, tile: int) -> Iterator[pa.RecordBatch]:
    """Tiles of all texts, in batches of bounded size."""
    rows, size = [], 0

    def batch() -> pa.RecordBatch:
        columns = zip(*rows)
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["text_key", "step", "least", "first", "words"])

    for given in batches:
        for key, text in zip(given.column(0).to_pylist(), given.column(1).cast(pa.binary())):
            for step, least, first, words in tiles(numbered(text.as_py()), shortest, tile):
                rows.append((key, step, least, first, words.tobytes()))
                size += len(words)
                if size > BATCH:
                    yield batch()
                    rows, size = [], 0
    if rows:
        yield batch()


def _solved(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    """Fragments of all tiles that last for a period or reach the edge of their tile; tiles of an octave are solved together."""
    for given in batches:
        steps, leasts, firsts = (given.column(c).to_numpy() for c in (1, 2, 3))
        for step in np.unique(steps).tolist():
            rows = np.flatnonzero(steps == step)
            margin = max(step, PROBE)
            parts = [np.frombuffer(given.column(4)[int(r)].as_buffer(), np.int32) for r in rows]
            sizes = np.array([len(p) for p in parts])
            starts = np.cumsum(sizes) - sizes
            bounds = np.concatenate([np.arange(a + margin, a + n - 2 * step - margin, step) for a, n in zip(starts.tolist(), sizes.tolist())])
            found = solve(np.concatenate(parts), bounds, step, int(leasts[rows[0]]), shortest)
            found, tile = merged(found, np.searchsorted(starts, found[:, 1], side="right") - 1)
            period, start, end = found.T
            edge = (start <= starts[tile] + margin - step) | (end >= starts[tile] + sizes[tile] - 2 * step - margin)
            kept = (end - start >= period) | edge
            tile, shift = tile[kept], (firsts[rows] - starts)[tile[kept]]
            yield pa.RecordBatch.from_arrays(
                [given.column(0).take(pa.array(rows[tile])), pa.array(period[kept]), pa.array(start[kept] + shift), pa.array(end[kept] + shift)],
                names=["text_key", "period", "start", "end"])


def periodic_runs(texts: DataFrame, shortest: int = 12, tile: int = 8192) -> DataFrame:
    """``text_key`` and ``runs`` of each text that has any; ``texts`` has columns ``text_key`` and ``text``.

    A run is a stretch of at least ``shortest`` words and two periods that
    can't be longer on either side; its period is the smallest it has.  Runs
    are sorted by start, then period.  Rows that share a key must share the
    text, and are joined as one.
    """
    dealt = texts.where("text is not null").select("text_key", "text").mapInArrow(lambda b: _dealt(b, shortest, tile), _TILES)
    fragments = dealt.mapInArrow(lambda b: _solved(b, shortest), _FRAGMENTS).distinct()
    own = Window.partitionBy("text_key", "period").orderBy("start", "end")
    reached = F.max("end").over(own.rowsBetween(Window.unboundedPreceding, -1))
    fragments = fragments.withColumn("fresh", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    fragments = fragments.withColumn("run", F.sum("fresh").over(own))
    runs = fragments.groupBy("text_key", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    runs = runs.select("text_key", F.struct("start", "period", (F.col("end") - F.col("start") + F.col("period")).alias("length")).alias("run"))
    long = (F.col("run.length") >= 2 * F.col("run.period")) & (F.col("run.length") >= shortest)
    return runs.where(long).groupBy("text_key").agg(F.sort_array(F.collect_list("run")).alias("runs"))


def kept_words(text: bytes, runs: list[dict]) -> bytes:
    """The words that no run holds after its first period, joined by single spaces."""
    words = text.split()
    if not runs:
        return b" ".join(words)
    marks = np.zeros(len(words) + 1, np.int64)
    for run in runs:
        marks[run["start"] + run["period"]] += 1
        marks[run["start"] + run["length"]] -= 1
    return b" ".join(words[i] for i in np.flatnonzero(np.cumsum(marks[:-1]) == 0).tolist())


def collapsed(text: Column, runs: Column) -> Column:
    """Each text with only the first period of every run left, and single spaces between words."""

    @F.arrow_udf("string")
    def kept(texts: pa.Array, found: pa.Array) -> pa.Array:
        texts = texts.cast(pa.binary())
        return pa.array([kept_words(t.as_py() or b"", r.as_py() or []) for t, r in zip(texts, found)], pa.binary()).cast(pa.string())

    return kept(text, runs)


def with_runs(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The rows and columns of ``docs`` with ``runs`` and ``collapsed``, which replace columns of these names.

    Null, empty and short texts have no runs; a null text collapses to an
    empty one.  Equal texts are joined once and share the result.
    """
    columns = [c for c in docs.columns if c.lower() not in ("runs", "collapsed")]
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.struct(*columns).alias("row"), body.alias("text"), F.sha2(body, 256).alias("text_key"))
    found = periodic_runs(rows, **options).withColumnRenamed("text_key", "found_key")
    joined = rows.join(found, rows["text_key"] == found["found_key"], "left")
    runs = F.coalesce("runs", F.array().cast(RUNS))
    return joined.select(*(F.col("row")[c].alias(c) for c in columns), runs.alias("runs"), collapsed(F.col("text"), F.col("runs")).alias("collapsed"))
