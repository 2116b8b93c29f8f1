"""Staging a feed folder: one table per top-level file.

The reader is chosen by the file's extension (case-sensitive); other files
are skipped.  A file's table name is the text before its first dot,
lower-cased, with spaces and hyphens turned into underscores.  Every row
gets ``source_file``, the file's base name.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators.union import union_aligned
from starling.sources import feeds
from starling.sources.store import TableStore

READERS = {"csv": "csv", "parquet": "parquet", "json": "json", "xlsx": "xlsx",
           "html": "html", "pickle": "pickle"}
LENIENT_READERS = {**READERS, "pkl": "pickle"}

PARALLEL_FILES = 8

REPORT_SCHEMA = "table_name string, source_file string, row_count bigint, column_count int"
STATUS_SCHEMA = "file_name string, status string, table_name string, row_count bigint"


def _parallel(fn, items: list) -> list:
    """Stage files as concurrent Spark jobs; results in input order."""
    if len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=min(PARALLEL_FILES, len(items))) as pool:
        return list(pool.map(fn, items))


def staging_name(file_name: str) -> str:
    """'Order Data-2020.v2.csv' -> 'order_data_2020'."""
    return file_name.split(".", 1)[0].lower().replace(" ", "_").replace("-", "_")


def extension(file_name: str) -> str:
    return file_name.rsplit(".", 1)[1] if "." in file_name else ""


def list_folder(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """(base name, path) of the top-level files of a folder, sorted by name."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = [(s.getPath().getName(), s.getPath().toString())
           for s in fs.listStatus(path) if s.isFile()]
    return sorted(out)


def read_file(spark: SparkSession, path: str, fmt: str, allow_pickle: bool) -> DataFrame:
    """Read one feed file with the reader for ``fmt``."""
    if fmt == "csv":
        return feeds.read_csv_feed(spark, path)
    if fmt == "parquet":
        return feeds.read_parquet_feed(spark, path)
    if fmt == "json":
        return feeds.read_json_feed(spark, path, strict=True)
    if fmt == "pickle":
        return feeds.read_pickle_feed(spark, path, allow_pickle=allow_pickle)
    return feeds.read_whole_files(spark, path, fmt)


def _plan(files: list[tuple[str, str]], readers: dict[str, str]):
    named: dict[str, str] = {}
    plan = []
    for name, path in files:
        fmt = readers.get(extension(name))
        if fmt is None:
            plan.append((name, path, None, None))
            continue
        table = staging_name(name)
        if table in named:
            raise ValueError(f"files {named[table]!r} and {name!r} both stage as "
                             f"table {table!r}")
        named[table] = name
        plan.append((name, path, fmt, table))
    return plan


def stage_file(spark: SparkSession, store: TableStore, namespace: str, name: str, path: str,
               fmt: str, table: str, allow_pickle: bool) -> DataFrame:
    df = read_file(spark, path, fmt, allow_pickle)
    tagged = df.select("*", F.lit(name).alias("source_file"))
    return store.write(tagged, namespace, table)


def ingest_folder(spark: SparkSession, folder: str, store: TableStore, namespace: str,
                  allow_pickle: bool = False) -> DataFrame:
    """Stage every readable top-level file of ``folder`` into ``namespace``
    (replacing tables of the same name).  An unreadable file fails the job.
    Returns (table_name, source_file, row_count, column_count) per table."""
    store.create_namespace(namespace)
    todo = [p for p in _plan(list_folder(spark, folder), READERS) if p[2] is not None]

    def stage(item):
        name, path, fmt, table = item
        staged = stage_file(spark, store, namespace, name, path, fmt, table, allow_pickle)
        return (table, name, staged.count(), len(staged.columns))

    return spark.createDataFrame(_parallel(stage, todo), REPORT_SCHEMA)


def ingest_lenient(spark: SparkSession, folder: str, store: TableStore, namespace: str,
                   allow_pickle: bool = False) -> DataFrame:
    """Like :func:`ingest_folder`, also accepting ``.pkl``, but a file that
    cannot be read is reported as 'failed' and the run goes on.  Returns
    (file_name, status, table_name, row_count) for every file."""
    store.create_namespace(namespace)

    def stage(item):
        name, path, fmt, table = item
        if fmt is None:
            return (name, "skipped", None, None)
        try:
            staged = stage_file(spark, store, namespace, name, path, fmt, table, allow_pickle)
            return (name, "loaded", table, staged.count())
        except Exception:
            return (name, "failed", None, None)

    rows = _parallel(stage, _plan(list_folder(spark, folder), LENIENT_READERS))
    return spark.createDataFrame(rows, STATUS_SCHEMA)


def read_tagged_folder(spark: SparkSession, folder: str, allow_pickle: bool = False,
                       source_column: str = "source_file") -> DataFrame:
    """Every readable top-level file of ``folder`` as one table, each row
    tagged with its file's base name.  Files of one format are read in one
    scan (tagged from the scan's file metadata), so the plan does not grow
    with the number of files."""
    by_format: dict[str, list[str]] = {}
    for name, path in list_folder(spark, folder):
        fmt = READERS.get(extension(name))
        if fmt is not None:
            by_format.setdefault(fmt, []).append(path)
    frames = []
    for fmt, paths in sorted(by_format.items()):
        if fmt == "csv":
            frames.append(feeds.read_csv_feed(spark, paths, source_column=source_column))
        elif fmt == "parquet":
            frames.append(feeds.read_parquet_feed(spark, paths, source_column=source_column))
        elif fmt == "json":
            frames.append(feeds.read_json_feed(spark, paths, source_column=source_column))
        elif fmt == "pickle":
            if not allow_pickle:
                raise PermissionError("folder holds pickle files; pass allow_pickle=True "
                                      "for a trusted source")
            frames.append(feeds.read_whole_files(spark, paths, fmt, source_column))
        else:
            frames.append(feeds.read_whole_files(spark, paths, fmt, source_column))
    return union_aligned(frames)
