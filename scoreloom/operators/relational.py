"""General relational building blocks: top-1 per key, surrogate ids, key-set deletes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Surrogate ids are spread over this many hash buckets; see assign_ids.
ID_BUCKETS = 1 << 16


def top_one(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """The first row of each key group under ``order``; NULL keys form one group.

    Written as ``row_number() = 1`` so Spark plans a partial group limit before
    the shuffle: a key holding a large share of all rows is cut to one row per
    map task before it is exchanged.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def assign_ids(df: DataFrame, keys: Sequence[str], base: int, id_col: str,
               buckets: int = ID_BUCKETS) -> DataFrame:
    """Add a unique bigint id ``base + rank * buckets + bucket`` to every row.

    The bucket is a hash of ``keys`` and the rank orders rows by ``keys`` within
    their bucket, so the ids depend only on the data: a retried task or a
    restarted job gives every row the same id, and no single task sees more
    than one bucket's rows.  Rows with equal keys get distinct ids in an
    arbitrary order, which only matters when such rows differ elsewhere.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets))
    w = Window.partitionBy("_bucket").orderBy(*[F.col(k) for k in keys])
    return (
        df.withColumn("_bucket", bucket)
        .withColumn(id_col, F.lit(base) + (F.row_number().over(w) - 1) * F.lit(buckets) + F.col("_bucket"))
        .drop("_bucket")
    )


def next_id(df: DataFrame, id_col: str) -> int:
    """One more than the largest id in ``df`` (1 for an empty table)."""
    row = df.agg(F.max(id_col).alias("m")).first()
    return int(row["m"]) + 1 if row is not None and row["m"] is not None else 1


def next_ids(columns: dict[str, tuple[DataFrame, str]]) -> dict[str, int]:
    """:func:`next_id` for several tables in one job: name -> (table, id column)."""
    parts = [df.agg(F.max(col).alias("m")).select(F.lit(name).alias("name"), "m") for name, (df, col) in columns.items()]
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part)
    found = {row["name"]: row["m"] for row in combined.collect()}
    return {name: int(found[name]) + 1 if found.get(name) is not None else 1 for name in columns}


def distinct_keys(df: DataFrame, source: str, alias: str) -> DataFrame:
    """Distinct non-NULL values of one column, pre-aggregated before any shuffle."""
    return df.where(F.col(source).isNotNull()).select(F.col(source).alias(alias)).distinct()


def spread(scan: DataFrame) -> DataFrame:
    """Spread the rows of a table held in fewer files than there are cores.

    Cleaning is CPU-bound per row, so a feed in one small file would keep a
    single task busy.  A table in many files already arrives in many tasks
    and is left as it is.  Only file names are looked at; nothing runs.
    """
    target = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(target) if len(scan.inputFiles()) < target else scan
