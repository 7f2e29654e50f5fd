"""Versioned snapshots of the four core tables, stored in slices.

The three tables that hold a row per student or attempt are cut into slices
by a hash of the vendor id, so all rows of a student lie in one slice of each.
A load writes only the slices it touches, into a folder of its own, and then
publishes a list of where every slice lies, with its row count.  Readers take
the newest published list; a run that fails before publishing leaves the
previous version current.  Version names sort in load order, and each attempt
writes to its own folder, so a retried load never touches a folder another
attempt wrote.  A small delivery needn't rewrite slices: its version names the
rows it adds, and readers leave out what it replaced (see ``deliveries``).
Paths go through Hadoop's FileSystem API, so the store works on
any shared file system Spark reads.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..layout import CORE_TABLES
from ..operators.relational import next_ids
from . import deliveries
from .tables import core_schemas, read_core_tables

PUBLISHED = "_published"
VERSIONS = "versions"

#: The column that names a row's slice, and the ids that loads continue.
SLICE = "slice_no"
ID_COLUMNS = {"sat_student": "sat_student_id", "sat_scores": "sat_score_id"}


def slice_of(vendor_id: Column, school_code: Column, slices: int) -> Column:
    """The slice of a student: by vendor id, or by school code where there is none."""
    key = F.when(vendor_id.isNotNull(), F.xxhash64(vendor_id)).otherwise(F.xxhash64(F.lit("school"), school_code))
    return F.pmod(key, F.lit(slices)).cast("int")


@dataclass
class Contents:
    """What a version holds: for each table, the version that wrote each slice and its rows, and the largest ids so far."""

    slices: int
    tables: dict[str, dict[int, tuple[str, int]]] = field(default_factory=dict)
    last_ids: dict[str, int] = field(default_factory=dict)

    def rows(self, table: str) -> int:
        return sum(rows for _, rows in self.tables.get(table, {}).values())

    def to_json(self) -> str:
        return json.dumps(vars(self))

    @classmethod
    def from_json(cls, text: str) -> Contents:
        told = json.loads(text)
        tables = {name: {int(k): tuple(place) for k, place in held.items()} for name, held in told["tables"].items()}
        return cls(told["slices"], tables, told["last_ids"])


class TableStore:
    """Core tables under ``root``.

    ``base`` gives the tables before the first load: a folder holding the
    four tables as Parquet, or a mapping of table name to DataFrame.  The first
    load writes all of it anew, in ``slices`` slices; later loads keep to that
    number.
    """

    def __init__(self, spark: SparkSession, root: str, base: str | Mapping[str, DataFrame] | None = None, slices: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self.slices = slices
        self.published_folder = f"{self.root}/{PUBLISHED}"
        #: For each delivery read so far, the students replaced up to it.
        self.replaced: dict[str, DataFrame] = {}

    # -- file system helpers -------------------------------------------------
    def _path(self, *parts: str):
        jvm = self.spark.sparkContext._jvm
        return jvm.org.apache.hadoop.fs.Path("/".join((self.root,) + parts))

    def _fs(self):
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return self._path().getFileSystem(conf)

    def _list(self, *parts: str) -> list[str]:
        return self.names("/".join((self.root, *parts)))

    # -- versions ------------------------------------------------------------
    def published_versions(self) -> list[str]:
        """Published version names, oldest first."""
        return [name for name in self._list(PUBLISHED) if not name.startswith(".")]

    def latest_version(self) -> str | None:
        versions = self.published_versions()
        return versions[-1] if versions else None

    def find_tagged(self, tag: str) -> str | None:
        """The published version that :meth:`new_version` named with ``tag``, if any."""
        return next((name for name in self.published_versions() if name.split("-", 1)[1].startswith(f"{tag}-")), None)

    def next_sequence(self) -> int:
        versions = self.published_versions()
        return int(versions[-1].split("-", 1)[0]) + 1 if versions else 1

    def new_version(self, tag: str) -> str:
        """A fresh version name: the next sequence number, the tag and a unique attempt suffix."""
        return self.version_name(self.next_sequence(), tag)

    @staticmethod
    def version_name(sequence: int, tag: str) -> str:
        return f"{sequence:010d}-{tag}-{uuid.uuid4().hex[:8]}"

    def version_path(self, version: str, table: str | None = None) -> str:
        parts = [self.root, VERSIONS, version] + ([table] if table else [])
        return "/".join(parts)

    def contents(self, version: str | None = None) -> Contents | None:
        """The list published with ``version``, else with the newest one.

        None before the first load, and for a delivery that only names the rows it adds.
        """
        version = version or self.latest_version()
        if version is None:
            return None
        opened = self._fs().open(self._path(PUBLISHED, version))
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(opened, "UTF-8")
            return Contents.from_json(text) if "slices" in json.loads(text) else None
        finally:
            opened.close()

    def exists(self, path: str) -> bool:
        return self._fs().exists(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path))

    def is_complete(self, path: str) -> bool:
        """Whether Spark finished writing the folder."""
        return self.exists(f"{path}/_SUCCESS")

    def names(self, folder: str) -> list[str]:
        """What lies in a folder; nothing if there is none."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        return sorted(s.getPath().getName() for s in self._fs().listStatus(path)) if self.exists(folder) else []

    def tables_before_loads(self) -> dict[str, DataFrame]:
        """The base tables."""
        if self.base is None:
            raise RuntimeError("the store has no published version and no base tables")
        return read_core_tables(self.spark, self.base) if isinstance(self.base, str) else dict(self.base)

    def _sliced_base(self) -> dict[str, DataFrame]:
        """Tables not yet in slices, with the slice of each row; rows of no student go by the id they name."""
        base = self.tables()
        students = base["sat_student"].withColumn(SLICE, slice_of(F.col("cb_id"), F.col("student_id"), self.slices))
        owners = students.groupBy(F.col("sat_student_id").alias("_owner")).agg(F.min(SLICE).alias("_slice"))
        out = {"sat_student": students, "sat_schools": base["sat_schools"].withColumn(SLICE, F.lit(0))}
        for name in ("sat_demographics", "sat_scores"):
            owned = base[name].join(owners, base[name]["student_id"] == owners["_owner"], "left")
            own = F.pmod(F.xxhash64("student_id"), F.lit(self.slices)).cast("int")
            out[name] = owned.withColumn(SLICE, F.coalesce("_slice", own)).drop("_owner", "_slice")
        return out

    def read_slices(self, contents: Contents | None, only: Collection[int] | None = None,
                    names: Sequence[str] = CORE_TABLES) -> dict[str, DataFrame]:
        """The tables with their slice numbers; of the three tables by student only the slices asked for are read."""
        if contents is None:
            return self._sliced_base()
        out, schemas = {}, core_schemas()
        for name in names:
            held, schema = contents.tables.get(name, {}), schemas[name]
            wanted = [k for k in sorted(held) if only is None or name == "sat_schools" or k in only]
            paths = [f"{self.version_path(held[k][0], name)}/slice={k}" for k in wanted]
            schema = f"{schema}, {SLICE} int"
            out[name] = self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
        return out

    def tables(self, version: str | None = None) -> dict[str, DataFrame]:
        """The four tables of ``version``, else of the newest published one, else the base."""
        version = version or self.latest_version()
        if version is None:
            return self.tables_before_loads()
        contents = self.contents(version)
        if contents is None:
            return deliveries.current_rows(self, deliveries.stretches(self, version)[-1])
        return {name: table.drop(SLICE) for name, table in self.read_slices(contents).items()}

    def next_ids(self, contents: Contents | None) -> dict[str, int]:
        """The first free student and score id; only tables not yet in slices and delivered rows are read for it."""
        if contents is None:
            tables = self.tables()
            free = next_ids({name: (tables[name], column) for name, column in ID_COLUMNS.items()})
        else:
            free = {name: contents.last_ids.get(name, 0) + 1 for name in ID_COLUMNS}
        if self._list(deliveries.FOLDER):
            added = next_ids({name: (deliveries.added_rows(self, name), column) for name, column in ID_COLUMNS.items()})
            free = {name: max(first, added[name]) for name, first in free.items()}
        return free

    def write_slices(self, version: str, name: str, rows: DataFrame, into: Contents, touched: Collection[int] | None = None) -> None:
        """Write the touched slices (all by default) of one table of an unpublished version and enter them in ``into``.

        Rows are counted by slice while they are written.
        """
        seen, last = Observation(), F.max(ID_COLUMNS.get(name, SLICE))
        spread = rows.hint("rebalance", F.col(SLICE)).withColumn("slice", F.col(SLICE))
        # With a bin for each slice there is, this histogram holds exact counts.
        counted = spread.observe(seen, F.histogram_numeric(SLICE, F.lit(into.slices + 1)).alias("rows"), last.alias("last"))
        counted.write.mode("errorifexists").partitionBy("slice").parquet(self.version_path(version, name))
        kept = {k: v for k, v in into.tables.get(name, {}).items() if touched is not None and k not in touched}
        into.tables[name] = kept | {int(bin_["x"]): (version, int(bin_["y"])) for bin_ in seen.get["rows"] or []}
        if name in ID_COLUMNS:
            into.last_ids[name] = max(into.last_ids.get(name, 0), seen.get["last"] or 0)

    def publish(self, version: str, contents: Contents) -> None:
        """Make ``version`` current; only call once all its slices are written."""
        self.write_whole(self.published_folder, version, contents.to_json())

    def publish_delivery(self, version: str, delivery_id: int, batch: str, matching: str) -> None:
        """Make a version current that loads one delivery, whose rows ``batch`` holds, onto the version before."""
        entry = {"delivery_id": delivery_id, "batch": batch, "either_key": matching == "either_key"}
        self.write_whole(self.published_folder, version, json.dumps(entry))

    def write_whole(self, folder: str, name: str, text: str) -> None:
        """Write a small file that readers see only once it is whole."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        fs, draft = self._fs(), path(f"{folder}/.{name}-{uuid.uuid4().hex[:8]}")
        out = fs.create(draft, False)
        out.write(bytearray(text, "utf-8"))
        out.close()
        if not fs.rename(draft, path(f"{folder}/{name}")):
            raise RuntimeError(f"{folder}/{name} could not be written")

    def remove_own_folder(self, path: str) -> None:
        """Delete a folder this process created under the store root (such as a staging copy)."""
        if not path.startswith(self.root + "/"):
            raise ValueError("only folders inside the store root may be removed")
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        self._fs().delete(p, True)
