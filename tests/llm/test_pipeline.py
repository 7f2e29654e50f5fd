"""The whole corpus pipeline over a small folder of tables, and stages over columns with clashing names."""

import pytest
from pyspark.sql import functions as F

from scoreloom.llm import decontaminate, quality

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_columns_of_any_name_stay(spark):
    extra = ["row", "body", "stats", "passages", "_stats", "_passages", "score"]
    docs = spark.createDataFrame([(1, "one two three four", *extra), (2, None, *extra)], ["doc_id", "text", *extra])
    items = spark.createDataFrame([("a", "two three")], "item_id string, text string")
    cut = decontaminate.remove_passages(docs, items)
    assert cut.columns == docs.columns
    assert sorted(map(tuple, cut.collect())) == [(1, "one   four", *extra), (2, None, *extra)]
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert sorted(map(tuple, quality.of_quality(docs, labels).collect())) == sorted(map(tuple, docs.collect()))


def test_all_stages(spark, data_root, tmp_path):
    """Documents with an exact copy of each of them, under larger ids."""
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    docs.union(docs.withColumn("doc_id", F.col("doc_id") + 1_000_000)).write.parquet(f"{tmp_path}/documents.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in rows}
    assert len(kept) == len(rows) and max(kept) < 1_000_000 and len(kept) > docs.count() / 3
    assert all(len(r.ids) == 4 * r.n_tokens for r in rows)
