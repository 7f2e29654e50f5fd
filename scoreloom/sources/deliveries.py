"""Tables of a store that takes deliveries one after another without rewriting them.

What each delivery adds to the four tables is written once.  Its version names
these rows and says by which rule it matches students.  A student is valid
until the next delivery that names them; so are their demographics and
attempts.  Both ends are places in the order of the versions, so one pass gives
the tables after the last delivery, or what every single one of them changed.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from ..layout import CORE_TABLES
from .tables import core_schemas, stored

if TYPE_CHECKING:
    from .store import TableStore

FOLDER = "deliveries"
ENTRY = "slices int, delivery_id bigint, batch string, either_key boolean"


@dataclass
class Stretch:
    """Deliveries loaded in turn onto the whole tables of version ``base`` (None: the tables before the first load)."""

    base: str | None
    deliveries: list[Row] = field(default_factory=list)

    @property
    def last(self) -> str | None:
        return self.deliveries[-1]["version"] if self.deliveries else self.base


def place(version: str) -> int:
    """A version's place in the order of loads."""
    return int(version.split("-", 1)[0])


def stretches(store: TableStore, until: str | None = None) -> list[Stretch]:
    """All versions up to ``until``, oldest first; each one with whole tables begins a stretch."""
    found = [Stretch(None)]
    if store.latest_version() is None:
        return found
    entries = store.spark.read.schema(ENTRY).json(store.published_folder).select(F.col("_metadata.file_name").alias("version"), "*")
    for entry in sorted(entries.collect(), key=lambda e: e["version"]):
        if until is not None and entry["version"] > until:
            break
        if entry["slices"] is not None:
            found.append(Stretch(entry["version"]))
        else:
            found[-1].deliveries.append(entry)
    return found


def added_rows(store: TableStore, name: str) -> DataFrame:
    """The rows that deliveries add to a table, whether they have been loaded yet or not."""
    schema = f"{core_schemas()[name]}, delivery_id bigint, batch string"
    return store.spark.read.schema(schema).parquet(f"{store.root}/{FOLDER}/{name}")


def _replaced(students: DataFrame, by_school: bool) -> DataFrame:
    """sat_student_id and ``until`` of each student that a later delivery names.

    A delivery names vendor ids, students without one by their school code,
    and under the either-key rule all school codes.
    """
    vendor_id, code = F.col("cb_id"), F.col("student_id")

    def name(kind: str, key, applies, names=F.lit(True)):
        return F.when(applies, F.struct(F.lit(kind).alias("kind"), key.alias("key"), names.alias("names")))

    held = [name("vendor id", vendor_id, vendor_id.isNotNull()), name("no vendor id", code, vendor_id.isNull())]
    if by_school:
        held.append(name("school code", code, code.isNotNull(), F.col("either_key")))
    names = students.select("sat_student_id", "since", F.inline(F.array_compact(F.array(*held))))
    later = Window.partitionBy("kind", "key").orderBy(F.desc("since")).rowsBetween(Window.unboundedPreceding, -1)
    turns = names.groupBy("kind", "key", "since").agg(F.max("names").alias("names")).select(
        F.col("kind").alias("_kind"), F.col("key").alias("_key"), F.col("since").alias("_since"),
        F.min(F.when(F.col("names"), F.col("since"))).over(later).alias("until")).where("until is not null")
    same = (F.col("kind") == F.col("_kind")) & F.col("key").eqNullSafe(F.col("_key")) & (F.col("since") == F.col("_since"))
    return names.join(turns, same).groupBy("sat_student_id").agg(F.min("until").alias("until"))


def rows_over_time(store: TableStore, stretch: Stretch) -> dict[str, DataFrame]:
    """The four tables with every row a stretch ever held, valid from ``since`` and, unless NULL, before ``until``."""
    tables = store.tables_before_loads() if stretch.base is None else store.tables(stretch.base)
    columns = {name: [part.split()[0] for part in schema.split(", ")] for name, schema in core_schemas().items()}
    rows = {name: tables[name].select(*columns[name], F.lit(0).cast("long").alias("since"), F.lit(False).alias("either_key"))
            for name in CORE_TABLES}
    if not stretch.deliveries:
        return {name: table.drop("either_key").withColumn("until", F.lit(None).cast("long")) for name, table in rows.items()}

    turns = store.spark.createDataFrame(
        [(place(d["version"]), d["delivery_id"], d["batch"], d["either_key"]) for d in stretch.deliveries],
        "since bigint, delivery_id bigint, batch string, either_key boolean")
    for name in CORE_TABLES:
        added = added_rows(store, name).join(F.broadcast(turns), ["batch", "delivery_id"]).drop("batch", "delivery_id")
        rows[name] = rows[name].unionByName(added)

    if stretch.last not in store.replaced:
        found = _replaced(rows["sat_student"], any(d["either_key"] for d in stretch.deliveries))
        store.replaced[stretch.last] = stored(found, store.version_path(stretch.last, f"_replaced-{uuid.uuid4().hex[:8]}"))
    replaced = store.replaced[stretch.last].withColumnRenamed("sat_student_id", "_replaced")
    out = {}
    for name, owner in (("sat_student", "sat_student_id"), ("sat_demographics", "student_id"), ("sat_scores", "student_id")):
        out[name] = rows[name].join(replaced, F.col(owner) == F.col("_replaced"), "left").drop("_replaced", "either_key")
    schools = rows["sat_schools"].groupBy("sat_school_id").agg(
        F.min_by("school_name", "since").alias("school_name"), F.min("since").alias("since"))
    return out | {"sat_schools": schools.withColumn("until", F.lit(None).cast("long"))}


def current_rows(store: TableStore, stretch: Stretch) -> dict[str, DataFrame]:
    """The four tables after the last delivery of a stretch."""
    return {name: rows.where("until is null").drop("since", "until") for name, rows in rows_over_time(store, stretch).items()}


def row_counts(store: TableStore, stretch: Stretch) -> DataFrame:
    """The rows of each table (a column by its name) after every version of a stretch, its base included."""
    tables = rows_over_time(store, stretch)
    parts = []
    for name, rows in tables.items():
        changes = F.inline(F.array(*[F.struct(F.col(end).alias("place"), F.lit(n).alias("n")) for end, n in (("since", 1), ("until", -1))]))
        parts.append(rows.select(changes).where("place is not null").groupBy("place").agg(F.sum("n").alias("n")).withColumn("name", F.lit(name)))
    # Each version has a row of its own even where it changes no table.
    changed = store.spark.createDataFrame(
        [(stretch.base or "", 0), *((d["version"], place(d["version"])) for d in stretch.deliveries)], "version string, place bigint")
    for part in parts:
        changed = changed.unionByName(part, allowMissingColumns=True)
    by_place = changed.groupBy("place").agg(F.max("version").alias("version"), *[
        F.coalesce(F.sum(F.when(F.col("name") == name, F.col("n"))), F.lit(0)).alias(name) for name in tables])
    so_far = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return by_place.select("version", *[F.sum(name).over(so_far).alias(name) for name in tables])
