"""Reading the feed and core tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..layout import CORE_TABLES, FEED_COLUMNS
from ..operators.relational import spread


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_core_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four core tables of a folder, by table name."""
    return {name: read_table(spark, folder, name) for name in CORE_TABLES}


def stored(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written to a new folder and read back, so that several readers share one pass."""
    rows.write.mode("errorifexists").parquet(path)
    return rows.sparkSession.read.parquet(path)


def laid_out_by_delivery(feed: DataFrame, path: str) -> DataFrame:
    """``feed`` written with a folder for each delivery, so that reading one delivery opens its files alone."""
    feed.hint("rebalance", F.col("delivery_id")).write.mode("errorifexists").partitionBy("delivery_id").parquet(path)
    return feed.sparkSession.read.schema(feed.schema).parquet(path)


def with_feed_order(feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Attach ``feed_order``: deliveries by landing time, then delivery id, then line.

    Every staged row keeps the order in which the vendor's files landed, so
    "first row" and "later row" have one meaning across deliveries.  Feed
    rows of a delivery missing from ``deliveries`` order before all others.
    """
    landed = deliveries.select("delivery_id", "landed_at")
    return feed.join(landed, "delivery_id", "left").withColumn(
        "feed_order", F.struct(F.col("landed_at"), F.col("delivery_id"), F.col("line_no"))
    ).drop("landed_at")


def staged_feed(spark: SparkSession, folder: str) -> DataFrame:
    """All of ``sat_feed`` as one staged feed, with its feed order."""
    feed = spread(read_table(spark, folder, "sat_feed").select("delivery_id", "line_no", *FEED_COLUMNS))
    return with_feed_order(feed, read_table(spark, folder, "feed_deliveries"))


_SPARK_TYPES = {"text": "string", "school": "string", "date": "string", "flag": "int", "int": "bigint", "real": "double"}


def core_schemas() -> dict[str, str]:
    """DDL schemas of the four core tables, derived from the column layout."""
    from ..layout import DEMOGRAPHICS_FIELDS, SCORE_FIELDS

    def fields(spec):
        return ", ".join(f"{name} {_SPARK_TYPES[rule]}" for name, _, rule in spec)

    return {
        "sat_student": "sat_student_id bigint, cb_id string, student_id string, last_name string, "
                       "first_name string, middle_initial string, birth_date string",
        "sat_demographics": f"student_id bigint, {fields(DEMOGRAPHICS_FIELDS)}",
        "sat_scores": f"sat_score_id bigint, student_id bigint, {fields(SCORE_FIELDS)}",
        "sat_schools": "sat_school_id string, school_name string",
    }


def empty_core_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """The four core tables with no rows, for a first load."""
    return {name: spark.createDataFrame([], ddl) for name, ddl in core_schemas().items()}


def read_staged_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Comma-separated deliveries with a header, as raw text bound to the 61 feed columns by name.

    Every value stays text (no type inference: codes keep their leading
    zeros); spaces are kept; an empty field is NULL.  Header names match
    case-insensitively and columns the header lacks are NULL.  ``multi_line``
    allows quoted line breaks but stops Spark from splitting a file.
    """
    raw = (
        spark.read.option("header", True).option("escape", '"').option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", multi_line).option("enforceSchema", False)
        .csv(path)
    )
    by_upper = {c.upper(): c for c in raw.columns}
    cols = [
        F.col(f"`{by_upper[name.upper()]}`").cast("string").alias(name) if name.upper() in by_upper
        else F.lit(None).cast("string").alias(name)
        for name in FEED_COLUMNS
    ]
    return raw.select(F.col("_metadata.file_path").alias("file_path"), *cols)
