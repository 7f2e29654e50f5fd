"""Fingerprints of what a text says between its most common words.

Running text is full of words such as "the" or "que"; menus, footers and
link lists are not.  Each common word is an anchor, and the content words
that follow it, up to the next anchor, make a chain.  The set of the chains'
links is the fingerprint.  Two sets can only be as alike as their sizes allow,
so a search for near-duplicates compares sets of similar size that share a
rare link.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_root
from .components import components
from .spans import let

#: The commonest words of English, French, German and Spanish.
ANCHORS = (
    "a an and are as at be been but by for from had has have he her his i in is it its not of on or she that the their they this "
    "to was were which who will with you "
    "au aux avec ce ces dans de des du elle en est et il ils je la le les leur mais ne nous ou par pas pour qu que qui sa se ses "
    "son sont sur un une vous "
    "aber als am auch auf aus bei das dem den der die ein eine einem einen einer er es im ist mit nach nicht noch sich sie sind so "
    "um und von vor war wie wir zu zum zur "
    "al como con del el ella ellos entre era esta este esto ha hay las lo los más me muy no o para pero por se sin sobre su sus "
    "también todo una uno y ya"
).split()

#: Links are counted in this many buckets.
BUCKETS = 1 << 18

#: Between words: anything but letters and digits, and both sides of a character of scripts written without spaces.
_SPACE = r"[^\p{L}\p{M}\p{N}]+"
_UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
BETWEEN = rf"{_SPACE}|(?<={_UNSPACED})|(?={_UNSPACED})"


def signatures(text: Column, anchors: list[str] = ANCHORS) -> Column:
    """The sorted set of hashed links of a text's chains.

    A chain starts after each anchor and at the start of the text, and runs to
    the next anchor, however far that is.  Each of its words begins a link of
    five words: the word before it, which for the first is the anchor, itself
    and the next three content words.  So every content word counts, also in
    code, tables and languages without anchors; the last links are shorter,
    and any text with a content word has one.  Null, empty and wordless texts
    have none.
    """
    words = let(F.lower(F.coalesce(text, F.lit(""))), lambda t: F.filter(
        F.when(t.rlike(_UNSPACED), F.split(t, BETWEEN)).otherwise(F.split(t, _SPACE)), lambda w: w != ""))

    def links(w: Column) -> Column:
        before = F.slice(F.concat(F.array(F.lit("")), w), F.lit(1), F.size(w))
        pairs = F.filter(F.zip_with(w, before, lambda word, last: F.struct(word.alias("w"), last.alias("last"))), lambda p: ~p.w.isin(anchors))
        threes = let(pairs, lambda content: F.zip_with(
            content, F.slice(content, F.lit(2), F.size(content)), lambda p, after: F.hash(p.last, p.w, after.w)))
        return let(threes, lambda h: F.zip_with(h, F.slice(h, F.lit(3), F.size(h)), lambda first, rest: F.hash(first, rest)))

    return F.array_sort(F.array_distinct(let(words, links)))


def fingerprint(chains: Column) -> Column:
    """A set of chains as text: its numbers, joined by commas."""
    return F.array_join(chains.cast("array<string>"), ",")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two sets; 0 without comparing if their sizes keep it under ``least``, 1 for two empty sets."""
    shared = F.size(F.array_intersect(a, b))
    fewer, more = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    alike = let(shared, lambda n: n / (F.size(a) + F.size(b) - n))
    return F.when(more == 0, 1.0).when(fewer < least * more, 0.0).otherwise(alike)


def _occurrences(sets: DataFrame) -> Column:
    """About how many sets each link is in, as an array by the link's bucket: one value of a fixed size, whatever the corpus."""
    counts = sets.select(F.explode("chains").alias("chain")).groupBy(F.pmod("chain", F.lit(BUCKETS)).alias("id")).count()
    every = sets.sparkSession.range(BUCKETS).join(counts, "id", "left").select("id", F.coalesce("count", F.lit(0)).alias("count"))
    return every.agg(F.transform(F.sort_array(F.collect_list(F.struct("id", "count"))), lambda b: b["count"]).alias("counts")).scalar()


def _meetings(sets: DataFrame, least: float) -> DataFrame:
    """``n``, ``band`` and ``chain`` where two sets at least ``least`` alike always meet.

    Ordered from the rarest link on, such sets share one of their first
    ``(1 - least) * size + 1``.  Bands of sizes are as wide as the likeness
    allows, so the bands of two such sets are equal or next to each other.
    """
    ordered = F.array_sort(F.transform("chains", lambda c: F.struct(F.get(F.col("counts"), F.pmod(c, F.lit(BUCKETS))).alias("count"), c.alias("chain"))))
    first = F.slice(ordered, F.lit(1), F.size("chains") - F.ceil(F.size("chains") * least - 1e-9).cast("int") + 1)
    band = F.floor(F.log(F.size("chains")) / -log(least)).cast("int")
    counted = sets.where(F.size("chains") > 0).withColumn("counts", _occurrences(sets))
    return counted.select("n", band.alias("band"), F.explode(first).alias("c")).select("n", "band", "c.chain")


def _alike(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs ``a`` and ``b`` whose sets are at least ``least`` alike; each pair's sets are fetched once."""
    one, other = (sets.select(F.col("n").alias(c), F.col("chains").alias(f"of_{c}")) for c in "ab")
    fetched = pairs.distinct().join(one, "a").join(other, "b")
    return fetched.where(likeness(F.col("of_a"), F.col("of_b"), least) >= least).select("a", "b")


def _links(sets: DataFrame, least: float) -> DataFrame:
    """Pairs of sets that connect all sets reachable from each other over likenesses of ``least`` or more.

    Where sets meet, all are compared with one of them first.  That mostly
    settles groups of many near copies; only sets that are still apart are
    then compared with each other.
    """
    met = _meetings(sets, least)
    hubs = met.groupBy("chain").agg(F.min("n").alias("a"), F.max("n").alias("most")).where("a < most").drop("most")
    met = met.join(hubs, "chain").checkpoint()
    found = _alike(met.where("a < n").select("a", F.col("n").alias("b")), sets, least).checkpoint()
    placed = met.join(components(found).withColumnRenamed("node", "n"), "n", "left").select("n", "chain", "band", F.coalesce("root", "n").alias("root"))
    groups = placed.select("chain", "band", "root").distinct()
    others = groups.select("chain", F.col("band").alias("other_band"), F.col("root").alias("other"))
    apart = groups.join(others, "chain").where("root < other and abs(band - other_band) <= 1")
    apart = apart.join(placed.withColumnRenamed("n", "a"), ["chain", "band", "root"]).join(
        placed.select("chain", F.col("band").alias("other_band"), F.col("root").alias("other"), F.col("n").alias("b")), ["chain", "other_band", "other"])
    return found.union(_alike(apart.select("a", "b"), sets, least))


def with_components(rows: DataFrame, least: float = 0.8) -> DataFrame:
    """``rows`` (``doc_id``, ``chains`` from ``signatures`` and others) with ``component_id``.

    That is the smallest id reachable over texts at least ``least`` alike.
    Equal sets are one class from the start and are compared once, texts
    without chains among them.  A null id never names a class.
    """
    scratch_root(rows.sparkSession)
    rows = rows.withColumn("set_id", F.struct(F.xxhash64("chains"), F.xxhash64(F.lit(1), "chains"))).checkpoint()
    sets = rows.groupBy("set_id").agg(F.min("doc_id").alias("least_id"), F.first("chains").alias("chains"))
    sets = sets.withColumn("n", F.monotonically_increasing_id()).checkpoint()
    roots = components(_links(sets, least)).withColumnRenamed("node", "n")
    placed = sets.select("set_id", "least_id", "n").join(roots, "n", "left").withColumn("root", F.coalesce("root", "n"))
    names = placed.join(placed.groupBy("root").agg(F.min("least_id").alias("component_id")), "root").select("set_id", "component_id")
    return rows.join(names, "set_id").drop("set_id")


def near_duplicates(docs: DataFrame, least: float = 0.8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``component_id``, the smallest id reachable over texts at least ``least`` alike, of every row."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), signatures(F.col(text)).alias("chains"))
    return with_components(rows, least).select("doc_id", "component_id")
