"""A text quality score from a sparse ensemble of readable rules.

Shallow trees are fitted to statistics of labelled texts; the way to each of
their nodes is a rule such as "many symbols and few distinct words".  A lasso
logistic regression keeps the few rules that matter, and those become one
Spark expression over the statistics.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_root
from .trees import Rule, read_tree, rule_column, rules

STATISTICS = (
    "log_words", "word_length", "upper_share", "digit_share", "symbol_share", "stop_share", "space_share",
    "non_ascii_share", "distinct_words", "repeated_next", "bare_marks", "marked_words", "line_length", "distinct_lines",
)
_STRUCT = pa.struct([(name, pa.float64()) for name in STATISTICS])
_CLASS = np.full(256, 4)  # symbols
_CLASS[[*range(0x41, 0x5B)]], _CLASS[[*range(0x61, 0x7B)]] = 0, 1
_CLASS[[*range(0x30, 0x3A)]], _CLASS[[*b" \t\r\n\v\f"]] = 2, 3
_CLASS[[*b".,;:'\"()-?"]], _CLASS[0x80:] = 5, 6


def describe(text: bytes) -> tuple[float, ...]:
    """The statistics of one text, all zero for an empty one."""
    words = text.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    share = np.bincount(_CLASS, np.bincount(np.frombuffer(text, np.uint8), minlength=256), 7) / len(text)
    folded = text.lower().split()
    lines = text.split(b"\n")
    n = len(words)
    return (
        float(np.log1p(n)), sum(map(len, words)) / n, share[0], share[2], share[4], share[5], share[3], share[6],
        len(set(folded)) / n, sum(map(bytes.__eq__, folded, folded[1:])) / n,
        sum(len(w) == 1 and not w.isalnum() for w in words) / n, sum(not w[-1:].isalnum() and w[-1] < 0x80 for w in words) / n,
        float(np.log1p(len(text) / len(lines))), len(set(lines)) / len(lines),
    )


def statistics(text: Column) -> Column:
    """A struct of doubles describing each text; null counts as empty."""

    @F.arrow_udf("struct<" + ",".join(f"{name}:double" for name in STATISTICS) + ">")
    def of(texts: pa.Array) -> pa.Array:
        rows = np.array([describe(t or b"") for t in texts.cast(pa.binary()).to_pylist()], float)
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.reshape(-1, len(STATISTICS)).T], fields=list(_STRUCT))

    return of(text)


@dataclass
class RuleEnsemble:
    """Weighted rules; without any, every text scores the same."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, stats: Column) -> Column:
        """How likely label 1 is, from 0 to 1."""
        features = [stats[name] for name in STATISTICS]
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + F.when(rule_column(rule, features), F.lit(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_rules(labelled: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.002) -> RuleEnsemble:
    """Fit rules to rows with columns ``stats`` and ``label`` (0 or 1; others are left out).

    All labelled rows are used.  With one label only, or none, there is
    nothing to tell apart: every text then scores near that label, or 0.5.
    """
    rows = labelled.where("label in (0, 1)").select(
        array_to_vector(F.array(*(F.col("stats")[n] for n in STATISTICS))).alias("features"),
        "stats", F.col("label").cast("double").alias("label")).checkpoint()
    ones, n = rows.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count("*")).first()
    if ones in (0, n):
        return RuleEnsemble(float(np.log((ones + 1) / (n - ones + 1))), {})
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, subsamplingRate=0.7, featureSubsetStrategy="sqrt", seed=7)
    found = sorted({r for tree in forest.fit(rows).trees for r in rules(read_tree(tree))}, key=sorted)
    features = [F.col("stats")[name] for name in STATISTICS]
    met = rows.select("label", array_to_vector(F.array(*(rule_column(r, features).cast("double") for r in found))).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(met)
    weights = {r: float(w) for r, w in zip(found, lasso.coefficients.toArray()) if w}
    return RuleEnsemble(float(lasso.intercept), weights)


def scored(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, RuleEnsemble]:
    """``doc_id`` and ``score`` of every row, and the rules, learnt from ``labels`` (``doc_id``, ``quality``).

    Labels without a document, and null ones, teach nothing; a row that
    repeats an id is scored by its own text.  Empty texts score like any other.
    """
    scratch_root(docs.sparkSession)
    stats = docs.select(F.col(doc_id).alias("doc_id"), statistics(F.col(text)).alias("stats")).checkpoint()
    known = labels.select(F.col("doc_id").alias("_labelled"), F.col("quality").alias("label")).where("label is not null")
    model = fit_rules(stats.join(known, stats["doc_id"] == known["_labelled"]).select("stats", "label"))
    return stats.select("doc_id", model.score(F.col("stats")).alias("score")), model


def of_quality(docs: DataFrame, labels: DataFrame, least: float = 0.3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, with their columns as they were."""
    _, model = scored(docs, labels, doc_id, text)
    rated = docs.select(F.struct(*docs.columns).alias("row"), statistics(F.col(text)).alias("stats"))
    return rated.where(model.score(F.col("stats")) >= least).select(*(F.col("row")[c].alias(c) for c in docs.columns))
