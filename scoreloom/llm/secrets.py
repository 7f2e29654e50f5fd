"""Find credentials in texts, and link the parts of those that come in several.

Assignments to telling names, access key ids and long hex strings are reported
wherever they stand.  A user name, a short password or a service address alone
is harmless, so such weak parts are reported only where the parts that
complete them stand nearby.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .spans import SPANS, as_spans, by_start, matches, replaced

ASSIGNMENT = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}+"
HEX = r"[0-9a-f]{32,}+"

#: Weak parts by kind: what alone proves nothing.
WEAK = {
    "user": r"""\b(?i:user|user_?name|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}+""",
    "pass": r"""\b(?i:pass|pwd|passphrase|private_?key|auth|credential)["']?\x20*[:=]\x20*["']?[^\s"',;]{4,}+""",
    "endpoint": r"""\b(?i:https?|ftp|amqp|redis|mysql|postgres|postgresql|mongodb)://[^\s"'<>]++""",
}
KINDS = ("assign", "access", "hex", *WEAK)

#: What ends a block of settings, and how a line begins before a setting: with marks and a key.
BLANK = r"\n[\x20\t\r]*+(?=\n)"
HEADER = r"(?m)^\[[^\]\n]++\][\x20\t\r]*+$"
LEAD = r"""\n[^\n\w]*+(?:(?:export|set)\x20++)?+(?:[\w.-]++["']?\x20*+[:=]\x20*+["']?)?+"""

#: The part that each kind plays in a credential.
ROLES = {"assign": "secret", "hex": "secret", "pass": "secret", "access": "name", "user": "name", "endpoint": "place"}


def strong_spans(text: Column) -> Column:
    """Assignments of 8 or more characters, access key ids of 16 or more and hex strings of 32 or more."""
    assigned = F.filter(matches(text, ASSIGNMENT), lambda m: F.length(F.regexp_extract(m.found, ASSIGNMENT, 2)) >= 8)
    return F.concat(as_spans(assigned, "assign"), as_spans(matches(text, ACCESS_KEY), "access"), as_spans(matches(text, HEX), "hex"))


def weak_spans(text: Column) -> Column:
    """Parts that count only beside others."""
    return F.concat(*(as_spans(matches(text, pattern), kind) for kind, pattern in WEAK.items()))


def placed_parts(text: Column) -> Column:
    """All spans of a text, the breaks between blocks, and the beginning of each line up to its value."""
    leads = F.transform(matches(F.concat(F.lit("\n"), text), LEAD), lambda m: F.struct(F.lit("lead").alias("kind"), (m.start - 1).alias("start"), (m.end - 1).alias("end")))
    return F.concat(strong_spans(text), weak_spans(text), as_spans(matches(text, BLANK), "blank"), as_spans(matches(text, HEADER), "header"), leads)


def linked_parts(parts: DataFrame, scope: int) -> DataFrame:
    """``text_key`` and ``linked``, the weak spans of each text that others near them complete.

    ``parts`` has a row for each of a text's ``placed_parts``.  A name needs
    a secret, a secret needs a name or a place, and a place needs both.  Parts
    are near if at most ``scope`` code points lie between them, or if both are
    settings of one block, however long it is; a setting begins its line,
    after marks and a key at most.  A block ends at a blank line,
    or in a file with headers such as ``[main]`` at the next header.  Running
    ends and starts replace a join of pairs, so many parts stay cheap.
    """
    role = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    place = ("span.start", "span.end", "span.kind")
    before = Window.partitionBy("text_key").orderBy(*place).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("text_key").orderBy(*(F.col(c).desc() for c in place)).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("text_key", "span", role[F.col("span.kind")].alias("role"))

    def seen(kind: str) -> Column:
        return F.coalesce(F.count_if(F.col("span.kind") == kind).over(before), F.lit(0))

    roles = ("name", "secret", "place")
    ends = [F.max(F.when(F.col("role") == r, F.col("span.end"))).over(before).alias(f"{r}_end") for r in roles]
    starts = [F.min(F.when(F.col("role") == r, F.col("span.start"))).over(after).alias(f"{r}_start") for r in roles]
    block = F.when(seen("header") > 0, -seen("header")).otherwise(seen("blank")).alias("block")
    lead = F.max(F.when(F.col("span.kind") == "lead", F.col("span.end"))).over(before)
    parts = parts.select("*", *ends, block, F.coalesce(lead >= F.col("span.start"), F.lit(False)).alias("setting")).select("*", *starts).where("role is not null")
    together = Window.partitionBy("text_key", "block", "setting")

    def near(r: str) -> Column:
        close = (F.col("span.start") - F.col(f"{r}_end") <= scope) | (F.col(f"{r}_start") - F.col("span.end") <= scope)
        return F.coalesce(close, F.lit(False)) | (F.col("setting") & F.max(F.col("role") == r).over(together))

    met = parts.select("text_key", "span", "role", *(near(r).alias(r) for r in roles)).where(F.col("span.kind").isin(*WEAK))
    complete = met.where("case role when 'name' then secret when 'secret' then name or place else name and secret end")
    return complete.groupBy("text_key").agg(F.collect_list("span").alias("linked"))


def with_secrets(docs: DataFrame, text: str = "text", keep: list[str] | None = None, scope: int = 200) -> DataFrame:
    """Columns ``keep`` of ``docs`` (all by default) with ``strong`` and ``secrets``, arrays of spans by start.

    Columns of these two names are replaced.  Null and empty texts have no
    spans.  Equal texts are linked once and share the result.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() not in ("strong", "secrets")]
    body = F.coalesce(F.col(text), F.lit(""))
    found = docs.select(*keep, F.sha2(body, 256).alias("_text_key"), strong_spans(body).alias("strong"))

    hints = docs.select(body.alias("body")).where(F.col("body").rlike("|".join(WEAK.values())))
    spans = hints.select(F.sha2("body", 256).alias("text_key"), placed_parts(F.col("body")).alias("spans"))
    parts = spans.dropDuplicates(["text_key"]).select("text_key", F.explode("spans").alias("span"))
    linked = linked_parts(parts, scope)

    joined = found.join(linked, found["_text_key"] == linked["text_key"], "left")
    every = F.concat("strong", F.coalesce("linked", F.array().cast(SPANS)))
    return joined.select(*keep, by_start(F.col("strong"), KINDS).alias("strong"), by_start(every, KINDS).alias("secrets"))


def redact_secrets(docs: DataFrame, text: str = "text", filler: str = "[SECRET]", **options) -> DataFrame:
    """The same rows and columns with ``filler`` in place of every span found."""
    columns = docs.columns
    held = docs.select(F.struct(*columns).alias("_row"), F.col(text).alias("_text"))
    found = with_secrets(held, "_text", **options)
    clean = replaced(F.col("_text"), F.col("secrets"), filler)
    return found.select(*(clean.alias(c) if c == text else F.col("_row")[c].alias(c) for c in columns))
