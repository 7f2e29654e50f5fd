"""Spans of text as columns: find them by pattern, join them to a string, replace them.

A span is a struct of ``kind``, ``start`` and ``end``, counted in code points
with an exclusive end.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int>>"
MATCHES = "array<struct<start:int,end:int,found:string>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running totals of whole numbers under ``combine``, for which 0 must change nothing.

    Long arrays are added up in blocks of about the square root of their
    length, because each step copies what it has so far.
    """

    def plain(part: Column) -> Column:
        return F.aggregate(part, F.array(F.lit(0)), lambda out, v: F.concat(out, F.array(combine(F.element_at(out, -1), v))))

    def in_blocks(width: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values), width)
        parts = F.transform(starts, lambda start: plain(F.slice(values, start, width)))

        def shifted(parts: Column) -> Column:
            before = plain(F.transform(parts, lambda part: F.element_at(part, -1)))
            moved = F.zip_with(parts, F.slice(before, F.lit(1), F.size(parts)), lambda part, total: F.transform(
                F.slice(part, F.lit(2), F.size(part) - 1), lambda v: combine(total, v)))
            return F.flatten(moved)

        return let(parts, shifted)

    width = F.greatest(F.ceil(F.sqrt(F.size(values))), F.lit(32)).cast("int")
    return F.when(F.size(values) > 0, let(width, in_blocks)).otherwise(F.array().cast("array<int>"))


#: Characters of one chunk of a text.
CHUNK = 4096


def chunks(text: Column) -> Column:
    """The text in chunks of ``CHUNK`` characters, from which ``piece`` reads without counting from its start."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))


def piece(parts: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` to before ``end`` of a text given as chunks; both must lie in it."""
    first = F.floor(start / CHUNK).cast("int")
    held = F.array_join(F.slice(parts, first + 1, F.floor(end / CHUNK).cast("int") - first + 1), "")
    return F.substring(held, start - first * CHUNK + 1, end - start)


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches of a pattern, with their positions; none for a null text."""

    def placed(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), F.lit(1), F.size(found))
        steps = F.zip_with(gaps, found, lambda gap, hit: F.length(gap) + F.length(hit))
        ends = let(steps, lambda each: running(each, lambda a, b: a + b))
        return F.zip_with(ends, found, lambda end, hit: F.struct(
            (end - F.length(hit)).alias("start"), end.alias("end"), hit.alias("found")))

    none = F.array().cast(MATCHES)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(text.rlike(pattern), let(found, placed)).otherwise(none)


def as_spans(found: Column, kind: str) -> Column:
    """Matches as spans of one kind."""
    return F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m.start.alias("start"), m.end.alias("end")))


def _rank(kind: Column, kinds: Sequence[str]) -> Column:
    return F.array_position(F.array(*map(F.lit, kinds)), kind).cast("int")


def by_start(spans: Column, kinds: Sequence[str]) -> Column:
    """Spans by start, then in the order of ``kinds``, then by end."""
    keyed = F.transform(spans, lambda s: F.struct(s.start, _rank(s.kind, kinds).alias("rank"), s.end, s.kind))
    return F.transform(F.array_sort(keyed), lambda s: F.struct(s.kind, s.start, s.end))


def by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    """Spans in the order of ``kinds``, then by start, then by end."""
    keyed = F.transform(spans, lambda s: F.struct(_rank(s.kind, kinds).alias("rank"), s.start, s.end, s.kind))
    return F.transform(F.array_sort(keyed), lambda s: F.struct(s.kind, s.start, s.end))


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def replaced(text: Column, spans: Column, filler: str) -> Column:
    """The text with every span, overlapping ones merged, replaced by ``filler``; the same text if there is none."""

    def cut(places: Column) -> Column:
        def filled(reached: Column) -> Column:
            before = F.slice(F.concat(F.array(F.lit(-1)), reached), F.lit(1), F.size(places))
            opened = F.zip_with(places, before, lambda s, last: F.when(
                s.start > last, F.struct(F.greatest(last, F.lit(0)).alias("last"), s.start.alias("start"))))
            kept = F.filter(opened, lambda gap: gap.isNotNull())
            return let(chunks(text), lambda parts: F.concat(
                F.array_join(F.transform(kept, lambda gap: F.concat(piece(parts, gap.last, gap.start), F.lit(filler))), ""),
                piece(parts, F.element_at(reached, -1), F.length(text))))

        return let(running(F.transform(places, lambda s: s.end), F.greatest), filled)

    places = F.array_sort(F.transform(spans, lambda s: F.struct(s.start, s.end)))
    return F.when(F.size(spans) > 0, let(places, cut)).otherwise(text)
