"""Jobs that apply the operators to the whole ``documents`` of a folder of tables.

Each takes a session and the folder and returns one row per document, with
digests in place of long results so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_root
from ..sources.tables import read_table
from . import bpe, decontaminate, langid, pii, quality, secrets, sharding, simhash, whitening, wordbpe
from .spans import joined


def _fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, from 0, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in passages of benchmark items, and of which."""
    docs, items = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    found = docs.select("doc_id", decontaminate.benchmark_passages(F.col("text"), items).alias("p"))
    return found.select(
        "doc_id", "p.n_words", "p.n_hit", F.size("p.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("p.items", ","), 256).alias("items_sha256"), (F.col("p.n_hit") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of each document and the smallest id among its near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of each document's ids and of the bytes they decode to."""
    docs = read_table(spark, folder, "documents")
    encoded = docs.select("doc_id", bpe.Tokenizer(spark).round_trip(F.col("text")).alias("t"))
    return encoded.select(
        "doc_id", (F.octet_length("t.ids") / 4).cast("long").alias("n_tokens"), F.sha2("t.ids", 256).alias("ids_sha256"),
        F.sha2("t.decoded", 256).alias("decoded_sha256"))


def word_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of each document's ids and pieces under the tokenizer of lower-cased words."""
    docs = read_table(spark, folder, "documents")
    encoded = docs.select("doc_id", wordbpe.WordTokenizer(spark).round_trip(F.col("text")).alias("t"))
    return encoded.select(
        "doc_id", (F.octet_length("t.ids") / 4).cast("long").alias("n_tokens"), F.sha2("t.ids", 256).alias("ids_sha256"),
        F.sha2("t.decoded", 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of each document; a fifth of the labels is held out from learning."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scores, _ = quality.scored(docs, labels.where(_fold(F.col("doc_id"), 5) != 0))
    return scores.select("doc_id", (_fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each document in 40 contiguous shards of nearly equal bytes."""
    placed = sharding.balanced_shards(read_table(spark, folder, "documents"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where credentials stand in each document."""
    found = secrets.with_secrets(read_table(spark, folder, "documents"), keep=["doc_id"])
    counts = [_count("strong", kind) for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(joined(F.col("strong")), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where personal data stands in each document."""
    found = pii.personal_data(read_table(spark, folder, "documents"))
    counts = [_count("exact", kind) for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(joined(F.col("exact")), 256).alias("base_sha256"), joined(F.col("personal")).alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; a quarter of them is held out from learning."""
    docs = read_table(spark, folder, "documents")
    held_out = _fold(F.col("doc_id"), 4) == 2
    models = langid.learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), langid.language(F.col("text"), models, spark).alias("l"))
    return found.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score", "l.fits")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding, in steps of 1/256, on the four strongest components of all different ones.

    Embeddings that are null or hold a null or an infinite entry are left out.
    """
    scratch_root(spark)
    given = read_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    finite = F.forall("v", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    rows = given.where(finite).select("vec_id", F.transform("v", lambda c: F.floor(c * 256)).alias("x"))
    different = rows.select("x").distinct().checkpoint()
    model = whitening.learn_whitening(different, 4)
    sums = F.array(*(F.lit(int(s)) for s in model.sums)).cast("array<bigint>")
    away = F.aggregate(F.zip_with("x", sums, lambda x, s: x * model.count - s), F.lit(0).cast("long"), lambda total, d: total + d * d)
    explained = F.array(*(F.lit(float(v / model.total)) for v in model.variances)).cast("array<double>")
    white = rows.select("vec_id", away.alias("deviation"), F.posexplode(model.whitened(F.col("x"))).alias("k", "whitened"))
    return white.select(
        "vec_id", (F.col("k") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("k")].alias("explained"), F.lit(whitening.identity_error(different, model)).alias("identity_error"))
