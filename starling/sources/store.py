"""Namespaces of Parquet tables on shared storage.

A namespace is a folder under a root.  Every write goes to a fresh folder, and a
*listing* says which folder each table name stands for.  A new listing takes the
place of the one before in one step, after the data is complete: readers, in any
process, see the old table or the new one, and a failed write changes nothing.
:meth:`TableStore.replacing` does the same for all tables of a namespace together.

Names keep their case, so names from feed files survive as given.  Files are
reached through Hadoop's FileSystem, so the same code works on a local disk, HDFS
or an object store.  One process at a time may write to a namespace.  Only data
written by this store object is deleted; :meth:`TableStore.superseded` lists what
earlier runs left behind.
"""

from __future__ import annotations

import json
import re
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starling.functions.expressions import qcol
from starling.operators.union import ORIGIN_COLUMN, common_type

_LISTINGS = "_listings"


class TableStore:
    """Parquet tables grouped in namespaces under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._lock = threading.RLock()
        self._drafts: dict[str, dict[str, dict]] = {}
        self._written: set[str] = set()

    # -- files
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return hpath.getFileSystem(conf), hpath

    def _folders(self, path: str) -> list[str]:
        """Names of what lies in a folder, sorted; none if it is missing."""
        fs, p = self._fs(path)
        return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []

    def _delete(self, path: str) -> None:
        if path in self._written:
            fs, p = self._fs(path)
            fs.delete(p, True)
            self._written.discard(path)

    # -- listings
    def _published(self, namespace: str) -> tuple[int, dict[str, dict]]:
        """The number and the tables of the newest listing."""
        folder = f"{self.root}/{namespace}/{_LISTINGS}"
        numbers = [int(n[:-5]) for n in self._folders(folder) if re.fullmatch(r"\d+\.json", n)]
        if not numbers:
            return 0, {}
        fs, p = self._fs(f"{folder}/{max(numbers):08d}.json")
        stream = fs.open(p)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return max(numbers), json.loads(text)

    def _publish(self, namespace: str, number: int, tables: dict[str, dict]) -> None:
        """Write listing ``number`` under another name, then give it its own."""
        folder = f"{self.root}/{namespace}/{_LISTINGS}"
        fs, unnamed = self._fs(f"{folder}/.{uuid.uuid4().hex}")
        stream = fs.create(unnamed)
        try:
            stream.write(bytearray(json.dumps(tables), "utf-8"))
        finally:
            stream.close()
        _, named = self._fs(f"{folder}/{number:08d}.json")
        if fs.exists(named) or not fs.rename(unnamed, named):
            fs.delete(unnamed, False)
            raise RuntimeError(f"another process writes to {namespace!r} at the same time")

    def _layer(self, namespace: str) -> dict[str, dict]:
        with self._lock:
            draft = self._drafts.get(namespace)
            return dict(draft) if draft is not None else self._published(namespace)[1]

    def _change(self, namespace: str, table: str, entry: dict | None) -> None:
        """Let ``table`` stand for ``entry``, or for nothing."""
        with self._lock:
            number, tables = 0, self._drafts.get(namespace)
            if tables is None:
                number, tables = self._published(namespace)
            before = tables.pop(table, None)
            if entry:
                tables[table] = entry
            if namespace not in self._drafts:
                self._publish(namespace, number + 1, tables)
        if before:
            self._delete(f"{self.root}/{namespace}/{before['folder']}")

    @contextmanager
    def replacing(self, namespace: str) -> Iterator[None]:
        """Replace a whole namespace: what is written inside the block becomes
        its tables, all at once, when the block ends.  This store sees the new
        tables from the start.  If the block fails, the old ones stay."""
        with self._lock:
            if namespace in self._drafts:
                raise RuntimeError(f"{namespace!r} is being replaced already")
            self._drafts[namespace] = {}
        try:
            yield
            with self._lock:
                self._publish(namespace, self._published(namespace)[0] + 1, self._drafts[namespace])
        finally:
            del self._drafts[namespace]

    def create_namespace(self, namespace: str) -> None:
        """Create the namespace, without tables, if it is missing."""
        with self._lock:
            if not self.has_namespace(namespace):
                self._publish(namespace, 1, {})

    def has_namespace(self, namespace: str) -> bool:
        return namespace in self._drafts or self._published(namespace)[0] > 0

    def tables(self, namespace: str) -> list[str]:
        """Names of the tables in a namespace, sorted."""
        return sorted(self._layer(namespace))

    def exists(self, namespace: str, table: str) -> bool:
        return table in self._layer(namespace)

    def superseded(self, namespace: str) -> list[str]:
        """Folders of data that no table of the namespace stands for any more.
        Delete them once no reader of an older listing is left."""
        used = {entry["folder"] for entry in self._layer(namespace).values()}
        folder = f"{self.root}/{namespace}"
        return [f"{folder}/{table}/{version}" for table in self._folders(folder) if table != _LISTINGS
                for version in self._folders(f"{folder}/{table}") if f"{table}/{version}" not in used]

    # -- reading and writing
    def read(self, namespace: str, table: str) -> DataFrame:
        entry = self._layer(namespace).get(table)
        if entry is None:
            raise LookupError(f"no table {table!r} in {namespace!r}")
        path = f"{self.root}/{namespace}/{entry['folder']}"
        schema = StructType.fromJson(entry["schema"])
        if "bucket_by" not in entry:
            return self.spark.read.schema(schema).parquet(path)
        name = "starling_" + entry["folder"].rsplit("/", 1)[1]
        if not self.spark.catalog.tableExists(name):
            # The session's catalog is where Spark looks for buckets.
            columns = self.spark.createDataFrame([], schema)._jdf.schema().toDDL()
            key = entry["bucket_by"].replace("`", "``")
            place = path.replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
                           f"CLUSTERED BY (`{key}`) INTO {entry['buckets']} BUCKETS LOCATION '{place}'")
        return self.spark.table(name)

    def write(self, df: DataFrame, namespace: str, table: str, bucket_by: str | None = None) -> DataFrame:
        """Store ``df`` as ``namespace.table``, replacing any table there,
        and return the stored table read back.

        With ``bucket_by``, rows are stored by the hash of that column, and joins
        of such tables on it need no shuffle.  Pass rows that are partitioned by the
        column, or every task writes a file for every bucket."""
        version = uuid.uuid4().hex
        entry: dict = {"folder": f"{table}/{version}", "schema": df.schema.jsonValue()}
        path = f"{self.root}/{namespace}/{entry['folder']}"
        self._written.add(path)
        if bucket_by is None:
            df.write.parquet(path)
        else:
            buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            entry |= {"bucket_by": bucket_by, "buckets": buckets}
            (df.write.format("parquet").bucketBy(buckets, bucket_by).option("path", path)
             .saveAsTable(f"starling_{version}"))
        self._change(namespace, table, entry)
        return self.read(namespace, table)

    def write_if_absent(self, df: DataFrame, namespace: str, table: str) -> DataFrame:
        """Store ``df`` only when no table of that name exists; an existing
        table is left untouched.  Returns the stored table."""
        return self.read(namespace, table) if self.exists(namespace, table) else self.write(df, namespace, table)

    def read_merged(self, namespace: str, tables: Sequence[str], origin_column: str = ORIGIN_COLUMN) -> DataFrame:
        """The rows of tables with equal column names, each tagged with its
        table's name.  Tables of equal types are read in one scan, so the plan does
        not grow with their number.  Column order follows the first by name."""
        layer = self._layer(namespace)
        schemas = {t: StructType.fromJson(layer[t]["schema"]) for t in sorted(tables)}
        columns = next(iter(schemas.values())).names
        target = {c: common_type([schema[c].dataType for schema in schemas.values()]) for c in columns}
        alike: dict[tuple, list[str]] = {}
        for table, schema in schemas.items():
            alike.setdefault(tuple(schema[c].dataType.simpleString() for c in columns), []).append(table)
        versions = [(layer[t]["folder"].rsplit("/", 1)[1], t) for t in schemas]
        names = self.spark.createDataFrame(versions, f"__version string, `{origin_column}` string")
        version = F.regexp_extract("_metadata.file_path", "/([0-9a-f]{32})/[^/]*$", 1)
        merged = None
        for same in alike.values():
            scan = self.spark.read.schema(schemas[same[0]]).parquet(
                *[f"{self.root}/{namespace}/{layer[t]['folder']}" for t in same])
            part = scan.select(*[qcol(c).cast(target[c]).alias(c) for c in columns], version.alias("__version"))
            merged = part if merged is None else merged.unionByName(part)
        return merged.join(F.broadcast(names), "__version").select(  # one row for each table
            *[qcol(c) for c in columns], qcol(origin_column))

    def drop(self, namespace: str, table: str) -> None:
        """Take a table out of its namespace."""
        self._change(namespace, table, None)
