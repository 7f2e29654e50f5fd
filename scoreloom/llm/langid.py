"""Language identification by character trigram models with interpolated Kneser-Ney smoothing.

Letters are folded to 128 symbols: a to z, white space and anything that is no
letter as one gap, and all other letters spread over the rest by code point.
A trigram is then a number below 2**21, which bounds the size of every model
whatever the corpus.  Trigrams are counted over all learning texts in the
cluster; the driver turns the counts into one sorted array of trigram numbers
with the log probabilities of all languages beside it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = 128
UNKNOWN = "und"
RESULT = "struct<lang:string,score:double,entropy:double,fits:boolean>"
_ARROW_RESULT = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("entropy", pa.float64()), ("fits", pa.bool_())])


def _symbols() -> np.ndarray:
    """Symbol of each code point: 0 for the gap, 1 to 26 for a to z in either case, 27 to 127 for other letters."""
    table = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            table[point] = low - 0x60 if 0x61 <= low <= 0x7A else 27 + low % 101
    return table


class Alphabet:
    """Texts as trigram numbers."""

    def __init__(self):
        self.table = _symbols()

    def trigrams(self, text: str | None) -> np.ndarray:
        """One number for each letter or first gap after a letter, with two gaps before the text; none without letters."""
        symbols = self.table[np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)]
        symbols = symbols[(symbols > 0) | np.concatenate(([False], symbols[:-1] > 0))[: len(symbols)]].astype(np.int32)
        if not len(symbols):
            return symbols
        a = np.concatenate(([0, 0], symbols))
        return a[:-2] * SYMBOLS * SYMBOLS + a[1:-1] * SYMBOLS + a[2:]


def count_trigrams(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """``lang``, ``trigram`` and ``count`` over all rows with a language; each task adds up its own first."""

    def counted(batches):
        alphabet, sums = Alphabet(), {}
        for batch in batches:
            for own, words in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = alphabet.trigrams(words)
                if own not in sums:
                    sums[own] = np.zeros(SYMBOLS**3, np.int64)
                np.add.at(sums[own], found, 1)
        for own, sum_ in sums.items():
            seen = np.flatnonzero(sum_)
            yield pa.RecordBatch.from_arrays([pa.array([own] * len(seen), pa.string()), pa.array(seen), pa.array(sum_[seen])],
                                             names=["lang", "trigram", "count"])

    known = docs.where(F.col(lang).isNotNull()).select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))
    parts = known.mapInArrow(counted, "lang string, trigram bigint, count bigint")
    return parts.groupBy("lang", "trigram").agg(F.sum("count").alias("count"))


def kneser_ney(counts: np.ndarray) -> np.ndarray:
    """Log probability of the last symbol of every trigram, from counts indexed by the three symbols.

    Trigram counts are discounted, and what that frees goes to the number of
    different contexts that a bigram, and then a symbol, was seen in.
    """

    def discount(c: np.ndarray) -> float:
        once, twice = (c == 1).sum(), (c == 2).sum()
        return once / (once + 2 * twice) if once and twice else 0.5

    def level(c: np.ndarray, below: np.ndarray) -> np.ndarray:
        d, total = discount(c), c.sum(axis=-1, keepdims=True)
        left = d * (c > 0).sum(axis=-1, keepdims=True)
        with np.errstate(invalid="ignore", divide="ignore"):
            return np.where(total > 0, (np.maximum(c - d, 0) + left * below) / total, below)

    pairs = (counts > 0).sum(axis=0)
    single = level((pairs > 0).sum(axis=0), np.full(SYMBOLS, 1 / SYMBOLS))
    return np.log(level(counts, level(pairs, single)[None])).astype(np.float32)


@dataclass
class LanguageModels:
    """Sorted trigram numbers, log probabilities by language, and the calibration of scores and rejection."""

    languages: list[str]
    trigrams: np.ndarray
    logs: np.ndarray
    unseen: np.ndarray
    sharpness: float = 1.0
    limits: np.ndarray | None = None

    def entropies(self, found: np.ndarray) -> np.ndarray:
        """Cross-entropy of a text under each language, in nats a symbol."""
        at = np.minimum(np.searchsorted(self.trigrams, found), len(self.trigrams) - 1)
        known = self.trigrams[at] == found
        uses = np.bincount(at[known], minlength=len(self.trigrams)) if len(found) > len(self.trigrams) else None
        total = self.logs[at[known]].sum(axis=0, dtype=float) if uses is None else uses @ self.logs.astype(float)
        return -(total + (~known).sum() * self.unseen) / len(found)

    def judge(self, found: np.ndarray) -> dict:
        if not len(found) or not self.languages:
            return {"lang": UNKNOWN, "score": 0.0, "entropy": None, "fits": False}
        nats = self.entropies(found)
        best = int(np.argmin(nats))
        score = 1 / np.exp((nats[best] - nats) * self.sharpness * np.sqrt(len(found))).sum()
        fits = self.limits is None or bool(nats[best] <= self.limits[best])
        return {"lang": self.languages[best], "score": float(score), "entropy": float(nats[best]), "fits": fits}


#: How sharply differences of entropy may count.
SHARPNESS = 2.0 ** np.arange(-4, 5)


def _calibrated(models: LanguageModels, known: DataFrame) -> LanguageModels:
    """Set how sharply entropy differences count, by log loss, and the entropy that 99.5 % of own texts stay under.

    ``known`` holds ``lang`` and ``text``.  Every row is judged where it lies;
    one row for each language comes back.
    """
    sent, made = known.sparkSession.sparkContext.broadcast(models), []
    places = {name: k for k, name in enumerate(models.languages)}

    @F.arrow_udf("array<double>")
    def fit(langs: pa.Array, texts: pa.Array) -> pa.Array:
        """The text's entropy under its own language, and the log loss at each sharpness; null without letters."""
        if not made:
            made.append(Alphabet())
        out = []
        for own, text in zip(langs.to_pylist(), texts.to_pylist()):
            found = made[0].trigrams(text)
            if not len(found):
                out.append(None)
                continue
            nats = sent.value.entropies(found)
            logits = np.outer(SHARPNESS, nats.min() - nats) * np.sqrt(len(found))
            out.append([nats[places[own]], *(np.log(np.exp(logits).sum(axis=1)) - logits[:, places[own]])])
        return pa.array(out, pa.list_(pa.float64()))

    judged = known.select("lang", fit("lang", "text").alias("fit")).where("fit is not null")
    found = judged.groupBy("lang").agg(F.percentile_approx(F.col("fit")[0], 0.995, 10_000).alias("limit"), F.array(
        *(F.sum(F.col("fit")[i + 1]) for i in range(len(SHARPNESS)))).alias("losses")).collect()
    if found:
        models.sharpness = float(SHARPNESS[np.argmin(np.sum([r.losses for r in found], axis=0))])
        limits = {r.lang: r.limit for r in found}
        models.limits = np.array([limits.get(name, np.inf) for name in models.languages])
    return models


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModels:
    """Models of every language named in ``lang``; rows with a null language teach nothing.

    Both the counts and the calibration cover all rows, so a rare language
    has a limit of its own.
    """
    counts = count_trigrams(docs, text, lang).toPandas()
    languages = sorted(counts["lang"].unique())
    seen = np.unique(counts["trigram"].to_numpy(np.int64))
    logs, unseen = np.zeros((len(seen), len(languages)), np.float32), np.zeros(len(languages))
    for k, own in enumerate(languages):
        rows = counts[counts["lang"] == own]
        cube = np.zeros(SYMBOLS**3, np.int64)
        cube[rows["trigram"].to_numpy(np.int64)] = rows["count"]
        full = kneser_ney(cube.reshape(SYMBOLS, SYMBOLS, SYMBOLS)).ravel()
        logs[:, k], unseen[k] = full[seen], full.min()
    models = LanguageModels(languages, seen, logs, unseen)
    return _calibrated(models, docs.where(F.col(lang).isNotNull()).select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")))


def language(text: Column, models: LanguageModels, spark) -> Column:
    """A struct for each text: ``lang``, ``score`` (0 to 1), ``entropy`` and ``fits``.

    The language with the lowest cross-entropy a symbol wins, the first by
    name on ties.  ``fits`` is false where even that entropy is higher than
    in nearly all texts of the language, so the text is probably in none of
    them.  Null texts and texts without a letter are ``und`` with score 0.
    """
    sent, made = spark.sparkContext.broadcast(models), []

    @F.arrow_udf(RESULT)
    def judged(texts: pa.Array) -> pa.Array:
        if not made:
            made.append(Alphabet())
        return pa.array([sent.value.judge(made[0].trigrams(t)) for t in texts.to_pylist()], _ARROW_RESULT)

    return judged(text)
