"""Find personal data in texts: exact formats, and look-alikes that a boosted model recognises.

Addresses, numbers and cards in an exact format are always reported.  Looser
generators also propose whatever resembles them.  Some proposals are surely
something else by their form, such as dates and card-like numbers that fail
their checksum.  Boosted trees learn from exact finds, from these and from a
few written examples what personal data looks like, and judge every other
proposal by itself, however many there are.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_root
from .spans import as_spans, by_kind, chunks, let, matches, piece
from .trees import Node, read_tree, tree_column

#: A match starts where a run of its characters does, or where the last match ended, so long runs are read once.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
OCTETS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(?:\.|$)){4}$"

#: Proposals: addresses with a written-out or spaced at sign, and digits in any common grouping.
WRITTEN_ADDRESS = r"[A-Za-z0-9._%+-]{1,64}+\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?(?:\(dot\)|\[dot\])\x20?)[A-Za-z0-9-]++)++"
GROUPED_DIGITS = r"(?:\+|\(|\b)[0-9](?:[\x20()./-]{0,2}[0-9]){6,}+"
CONTEXT = r"(?i)(?:mail|phone|tel|call|fax|mobile|contact|card|visa|account|ip|host|address)\W{0,4}\w{0,8}\W{0,4}$"

#: Forms that hold no personal data: dates, decimal fractions, amounts in thousands, and four numbers with points between (no valid address).
OTHER_FORM = (r"^\(?(?:(?:19|20)[0-9]{2}([-/.])[0-9]{1,2}\1[0-9]{1,2}(?:\x20[0-9]{1,2})?|[0-9]{1,2}([-/.])[0-9]{1,2}\2(?:19|20)[0-9]{2}"
              r"|[0-9]+\.[0-9]+|[0-9]{1,3}(?:\.000)+|[0-9]+(?:\.[0-9]+){3})$")

#: Personal data in loose forms, and numbers that are something else; all are invented.
EXAMPLES = {
    1.0: ("write to jo.doe (at) example (dot) org", "ann [at] mail [dot] example [dot] com", "sam(at)example.org", "kim @ example.com", "lee_2 (at) example.net",
          "call (212) 555-0100 now", "212-555-0101", "212.555.0102", "we are at (030) 5550103", "030 5550104", "0171/5550105", "06 12 34 56 78", "020 7946 0958",
          "phone 555-0106", "tel. 0305550107", "mobile: 01715550108", "fax 2125550109", "0049 30 5550110", "0151 555 01 11", "1-800-555-0112"),
    0.0: ("order 99168226", "7702344", "id 1234567890", "token = 48151623", "20240131", "170000000012", "in 1999-2003 it", "1 000 000 000", "10 000 000",
          "4111 1111 1111 1112", "4111111111111112", "978-3-16-148410-1", "3.14159265", "2024-01-31", "31.01.2024", "300.400.500.600", "1.000.000", "12345678901234567890123"),
}

KINDS = ("email", "ip", "card", "phone", "likely")
FEATURES = ("length", "digits", "letters", "groups", "points", "spaces", "hyphens", "plus", "at", "checksum", "named", "glued")


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _checksum(found: Column) -> Column:
    return F.call_function("luhn_check", _digits(found))


def exact_spans(text: Column) -> Column:
    """E-mail addresses, IPv4 addresses, card numbers that pass their checksum, and international phone numbers."""
    cards = F.filter(matches(text, CARD), lambda m: F.length(_digits(m.found)).between(13, 19) & _checksum(m.found))
    phones = F.filter(matches(text, PHONE), lambda m: F.length(_digits(m.found)).between(9, 15))
    addresses = F.filter(matches(text, IP), lambda m: m.found.rlike(OCTETS))
    found = {"email": matches(text, EMAIL), "ip": addresses, "card": cards, "phone": phones}
    return F.concat(*(as_spans(spans, kind) for kind, spans in found.items()))


def proposals(text: Column) -> Column:
    """Everything that resembles personal data, with a number for each of ``FEATURES``, and ``other`` where the form rules it out."""

    def describe(m: Column, parts: Column) -> Column:
        before = piece(parts, F.greatest(m.start - 24, F.lit(0)), m.start)
        after = piece(parts, m.end, m.end + 1)
        size = F.length(m.found)

        def times(pattern: str) -> Column:
            return size - F.length(F.regexp_replace(m.found, pattern, ""))

        values = (size, times("[0-9]"), times("[A-Za-z]"), F.size(F.split(m.found, "[^A-Za-z0-9]+")), times(r"\."), times(" "), times("-"),
                  m.found.startswith("+"), m.found.contains("@"), _checksum(m.found), before.rlike(CONTEXT), after.rlike("[A-Za-z0-9]"))
        count = F.length(_digits(m.found))
        card_like = (count >= 13) & ~m.found.rlike(r"^\(?(?:\+|00)") & ~_checksum(m.found)
        other = ~m.found.rlike("[A-Za-z@]") & (card_like | (count > 19) | m.found.rlike(OTHER_FORM))
        return F.struct(m.start, m.end, F.array(*(v.cast("double") for v in values)).alias("features"), other.alias("other"))

    found = F.concat(matches(text, WRITTEN_ADDRESS), matches(text, GROUPED_DIGITS))
    return let(chunks(text), lambda parts: F.transform(found, lambda m: describe(m, parts)))


@dataclass
class Boosted:
    """Weighted trees and the score from which a proposal is reported."""

    trees: list[tuple[float, Node]]
    threshold: float = 0.5

    def score(self, features: Column) -> Column:
        """How likely a proposal is personal data, from 0 to 1."""
        each = [features[i] for i in range(len(FEATURES))]
        total = sum((weight * tree_column(tree, each) for weight, tree in self.trees), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * total))


def best_threshold(held_out: DataFrame, model: Boosted) -> float:
    """The score that best parts the labels of rows the model hasn't seen, by F-measure; the one nearest a half if several do.

    Scores are counted in hundredths, so only these sums leave the cluster.
    """
    mass = [F.sum(F.when(F.col("label") == label, F.col("weight")).otherwise(0.0)) for label in (1.0, 0.0)]
    bins = held_out.groupBy(F.floor(model.score(F.col("features")) * 100).alias("score")).agg(mass[0].alias("right"), mass[1].alias("wrong")).collect()
    every = sum(b.right for b in bins)
    if not every:
        return model.threshold

    def quality(least: int) -> float:
        right, wrong = (sum(b[side] for b in bins if b.score >= least) for side in ("right", "wrong"))
        return round(2 * right / (right + wrong + every), 9)

    return max(range(1, 100), key=lambda least: (quality(least), -abs(least - 50))) / 100


def fit_proposals(proposed: DataFrame, rounds: int = 12, depth: int = 4) -> Boosted:
    """Trees fitted to rows with ``features`` and ``label``: 1 for exact finds, 0 for other forms, null for open ones.

    Open proposals teach nothing, so their number doesn't change how each is
    judged.  ``EXAMPLES`` weigh as much as all rows together; they show the
    loose forms, and both labels are there whatever the texts hold.  A first
    fit leaves out a fifth of all different rows, on which the threshold is
    calibrated; the trees returned learn from every row.
    """
    spark = proposed.sparkSession
    told = proposed.where("label is not null").select("features", "label")
    examples = spark.createDataFrame([(text, label) for label, texts in EXAMPLES.items() for text in texts], "text string, label double")
    shown = examples.select(F.explode(proposals(F.col("text"))).alias("p"), "label").select("p.features", "label")
    weight = max(1.0, told.count() / sum(map(len, EXAMPLES.values())))
    rows = told.withColumn("weight", F.lit(1.0)).union(shown.withColumn("weight", F.lit(weight)))
    held_out = F.pmod(F.xxhash64("features"), F.lit(5)) == 0

    def fit(rows: DataFrame) -> Boosted:
        vectors = rows.select(array_to_vector("features").alias("features"), "label", "weight")
        fitted = GBTClassifier(maxIter=rounds, maxDepth=depth, seed=7, weightCol="weight").fit(vectors)
        return Boosted([(float(w), read_tree(t)) for w, t in zip(fitted.treeWeights, fitted.trees)])

    threshold = best_threshold(rows.where(held_out), fit(rows.where(~held_out)))
    return replace(fit(rows), threshold=threshold)


def personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``exact`` and ``personal`` (exact and likely spans, by kind) of every row.

    Null and empty texts have no spans.  Texts are read once: spans and
    proposals are kept in a narrow table from which the model learns and
    in which it selects.  A proposal that overlaps an exact find adds none.
    """
    scratch_root(docs.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), exact_spans(body).alias("exact"), proposals(body).alias("proposed"))

    def covered(p: Column) -> Column:
        return F.exists("exact", lambda s: (s.start < p.end) & (p.start < s.end))

    def label(p: Column) -> Column:
        return F.when(covered(p), 1.0).when(p.other, 0.0)

    labelled = F.transform("proposed", lambda p: F.struct(p.start, p.end, p.features, label(p).alias("label")))
    rows = rows.select("doc_id", "exact", labelled.alias("proposed")).checkpoint()
    model = fit_proposals(rows.select(F.explode("proposed").alias("p")).select("p.features", "p.label"))
    chosen = F.filter("proposed", lambda p: p.label.isNull() & (model.score(p.features) > model.threshold))
    every = F.concat("exact", as_spans(chosen, "likely"))
    return rows.select("doc_id", by_kind(F.col("exact"), KINDS).alias("exact"), by_kind(every, KINDS).alias("personal"))
