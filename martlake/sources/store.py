"""Atomically published Parquet tables in a shared folder.

A table is a set of *slices* (one per extract or per load). Each write of a
slice goes to a fresh attempt folder; only after Spark has committed every
file does the writer add a small marker naming that attempt. Readers follow
the newest marker of each slice, so

* a job that dies midway through a write leaves an attempt nobody reads,
* re-running a load replaces the slice (the newer marker wins) without
  deleting anything and without appending, and
* a table the run reads is never overwritten in place.

Slices that only make sense together, even of several tables, are written first and then
published by one marker that names them all: readers see all of them or none.

Marker names carry a zero-padded nanosecond time and the attempt name, so the
newest marker sorts last. A marker holds the slice's schema: a slice without rows
can still be read, and slices to which a source added columns read as one table.
"""

from __future__ import annotations

import json
import time
import uuid

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

ALL = "all"
CODEC = "zstd"  # tables are written once per load and hold mostly numbers, which it packs about a third smaller than snappy
_MARKERS = "_published"
_TOGETHER = "_published_together"
TABLE, SLICE = "_table", "_slice"  # columns that say where a row of ``put_slices`` belongs


class Written(NamedTuple):
    """A slice whose files are complete but which no reader sees before it is published."""

    table: str
    slice_key: str
    path: str | None  # below the store's root; None if the slice has no rows
    schema: str


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


class TableStore:
    """Named tables under ``root``, each written slice by slice."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._together: dict[str, list[Written]] = {}  # markers never change once written
        self._own: dict[str, list[str]] = {}  # folders that this object wrote, by table

    # -- paths -------------------------------------------------------------
    def _marker_dir(self, table: str, slice_key: str) -> str:
        return f"{self.root}/{table}/{_MARKERS}/{slice_key}"

    # -- writing -----------------------------------------------------------
    def write(self, table: str, df: DataFrame, slice_key: str = ALL, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the new content of one slice and publish it.

        ``partition_by`` splits the slice into sub-folders by those columns
        (they come back as the last columns), so readers can prune them.
        Returns the slice read back from storage, which cuts the lineage of
        iterative jobs such as the dimension replay.
        """
        attempt = _attempt()
        path = f"{self.root}/{table}/{slice_key}/{attempt}"
        writer = df.write.mode("errorifexists").option("compression", CODEC)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._own.setdefault(table, []).append(path)
        self._mark(f"{self._marker_dir(table, slice_key)}/{attempt}", df.schema.json())
        return self._read(table, {slice_key: attempt})

    def discard(self, table: str) -> None:
        """Delete what this object wrote with ``write`` to a table that is no longer needed."""
        for path in self._own.pop(table, []):
            self._fs.delete(self._Path(path), True)

    def _mark(self, path: str, content: str) -> None:
        marker = self._fs.create(self._Path(path), False)
        marker.write(bytearray(content.encode()))
        marker.close()

    def put_slices(self, df: DataFrame, slices: list[tuple[str, str]]) -> list[Written]:
        """Write many slices in one job without publishing them.

        The columns ``TABLE`` and ``SLICE`` place each row in one of ``slices``, pairs of table
        and slice key. Slices that get no rows become empty.
        """
        folder = f"{slices[0][0]}/{_attempt()}"
        df.write.mode("errorifexists").option("compression", CODEC).partitionBy(TABLE, SLICE).parquet(f"{self.root}/{folder}")
        found = self._fs.globStatus(self._Path(f"{self.root}/{folder}/{TABLE}=*/{SLICE}=*")) or []
        filled = {(s.getPath().getParent().getName(), s.getPath().getName()) for s in found}
        schema = df.drop(TABLE, SLICE).schema.json()
        places = [(table, key, f"{TABLE}={table}", f"{SLICE}={key}") for table, key in slices]
        return [Written(t, k, f"{folder}/{a}/{b}" if (a, b) in filled else None, schema) for t, k, a, b in places]

    def publish(self, written: list[Written]) -> None:
        """Make slices written before visible, all at once: the marker gets its name when it is complete."""
        name = _attempt()
        self._mark(f"{self.root}/{_TOGETHER}/new-{name}", json.dumps(written))
        if not self._fs.rename(self._Path(f"{self.root}/{_TOGETHER}/new-{name}"), self._Path(f"{self.root}/{_TOGETHER}/{name}")):
            raise OSError(f"could not publish {name} in {self.root}")

    # -- reading -----------------------------------------------------------
    def published(self, table: str) -> dict[str, str]:
        """Slice key -> newest published attempt, from one listing of all markers.

        A single glob keeps reads cheap on object stores, where every listing
        is a request, even for tables with many slices (one per micro-batch).
        """
        found = self._fs.globStatus(self._Path(f"{self.root}/{table}/{_MARKERS}/*/*"))
        newest: dict[str, str] = {}
        for status in found or []:
            marker = status.getPath()
            key, attempt = marker.getParent().getName(), marker.getName()
            if attempt > newest.get(key, ""):
                newest[key] = attempt
        for attempt, written in self._published_together().items():
            for w in written:
                if w.table == table and attempt > newest.get(w.slice_key, ""):
                    newest[w.slice_key] = attempt
        return dict(sorted(newest.items()))

    def _published_together(self) -> dict[str, list[Written]]:
        for status in self._fs.globStatus(self._Path(f"{self.root}/{_TOGETHER}/a-*")) or []:
            name = status.getPath().getName()
            if name not in self._together:
                self._together[name] = [Written(*w) for w in json.loads(self._content(f"{self.root}/{_TOGETHER}/{name}"))]
        return self._together

    def slices(self, table: str) -> list[str]:
        """Published slice keys of a table, in sorted order."""
        return list(self.published(table))

    def has(self, table: str, slice_key: str = ALL) -> bool:
        return slice_key in self.published(table)

    def path(self, table: str, slice_key: str = ALL) -> str | None:
        attempt = self.published(table).get(slice_key)
        return self._place(table, slice_key, attempt)[0] if attempt else None

    def read_before(self, table: str, key: str) -> DataFrame | None:
        """The published slices whose keys sort before ``key``."""
        newest = self.published(table)
        return self._read(table, {k: a for k, a in newest.items() if k < key})

    def read(self, table: str, slice_keys: list[str] | None = None) -> DataFrame | None:
        """Read the published slices (all of them by default); None if there are none."""
        newest = self.published(table)
        if slice_keys is not None:
            newest = {k: newest[k] for k in slice_keys if k in newest}
        return self._read(table, newest)

    def _read(self, table: str, attempts: dict[str, str]) -> DataFrame | None:
        if not attempts:
            return None
        places = [self._place(table, key, attempt) for key, attempt in attempts.items()]
        fields = {}
        for _, schema in places:
            for field in schema.fields:
                fields.setdefault(field.name, StructField(field.name, field.dataType))
        schema, paths = StructType(list(fields.values())), [path for path, _ in places if path]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths).select(*fields)

    def _place(self, table: str, slice_key: str, attempt: str) -> tuple[str | None, StructType]:
        """Folder (None without rows) and schema of a published slice."""
        for w in self._together.get(attempt, []):
            if (w.table, w.slice_key) == (table, slice_key):
                return w.path and f"{self.root}/{w.path}", StructType.fromJson(json.loads(w.schema))
        schema = self._content(f"{self._marker_dir(table, slice_key)}/{attempt}")
        return f"{self.root}/{table}/{slice_key}/{attempt}", StructType.fromJson(json.loads(schema))

    def _content(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


def _attempt() -> str:
    return f"a-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
