"""Cut a corpus into contiguous shards of nearly equal size in bytes.

Rows are put in order over range partitions.  Each partition sums its own
sizes; the totals of the partitions before it, one row each, turn those sums
into global ones, and equal targets of the grand total are the cuts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_root

#: Fixed bytes counted for each row beside its text.
ROW_BYTES = 16


def balanced_shards(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row.

    Shards hold consecutive rows by id, those without an id first; equal ids
    are ordered by text checksum and size.  A row belongs to the shard in
    whose share of all bytes its middle lies, so a shard misses its target by
    one row's size at most.  Slots count a shard's rows from 0.  A null text
    has no bytes; an empty table gives no rows.
    """
    spark = docs.sparkSession
    scratch_root(spark)
    octets = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(octets) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(octets).alias("text_crc32"),
    ).checkpoint()
    order = ["doc_id", "text_crc32", "size"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = rows.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()).checkpoint()

    totals = placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a partition
    offsets = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("all_bytes"),
    )
    inside = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = placed.select("*", F.sum("size").over(inside).alias("up_to"), F.row_number().over(
        Window.partitionBy("part").orderBy(*order)).alias("row"))
    middle = "2 * (bytes_before + up_to) - size"
    numbered = summed.join(offsets, "part").select(
        *order,
        F.expr(f"int(least({shards - 1}, ({middle}) * {shards} div (2 * all_bytes)))").alias("shard"),
        (F.col("rows_before") + F.col("row")).alias("row"),
    ).checkpoint()
    firsts = numbered.groupBy("shard").agg(F.min("row").alias("first"))
    return numbered.join(firsts, "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot"))
