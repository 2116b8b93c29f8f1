"""Readers for department feed files, one per format.

CSV and Parquet are read by Spark's own readers.  JSON documents are cut into
pieces, which Spark parses in parallel.  Spreadsheets, web
pages and pickled frames are read as a many-file job (``mapInPandas``), one file
per task and a few thousand rows at a time.  ``mapInPandas`` needs its schema up
front.  Unless the caller gives one, a first pass reports each file's columns
and value kinds (one small row per file and column), these are merged by column
name, and a second pass decodes with the merged schema.
"""

from __future__ import annotations

import io
import re
import sys
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from threading import Lock
from typing import BinaryIO

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark import cloudpickle

from starling.functions import patterns as P
from starling.functions.expressions import qcol
from starling.sources import decoders, split_csv, split_json

# The decoding functions run in Python tasks; ship them (and the decoders)
# with the tasks so executors need not have this package installed.
cloudpickle.register_pickle_by_value(decoders)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARALLEL_HEADERS = 32

# ---------------------------------------------------------------- helpers


def file_base_name(path: Column) -> Column:
    """Base name of a file URI column: no folder part, percent-escapes
    decoded (a literal '+' stays '+')."""
    last = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.url_decode(F.replace(last, F.lit("+"), F.lit("%2B")))


def tag_source_file(df: DataFrame, column: str = "source_file") -> DataFrame:
    """Add the base name of each row's file, from the scan's file metadata."""
    return df.select("*", file_base_name(F.col("_metadata.file_path")).alias(column))


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


# ---------------------------------------------------------------- CSV

def read_csv_feed(spark: SparkSession, paths: str | Sequence[str], multiline: bool = True,
                  index_column: str = P.INDEX_COLUMN,
                  source_column: str | None = None) -> DataFrame:
    """Comma-separated files with a header row.

    A blank first header names the file's index column; the missing-value
    tokens of :data:`CSV_NA_TOKENS` become NULL; a column whose present
    cells are all integers becomes bigint, every other column stays text
    exactly as written (dates included).  ``multiline`` allows quoted line
    breaks; files of more than one split are still read by many tasks.  Files
    whose headers differ are joined by column name; a column that a file lacks
    is NULL there.
    """
    tables = [_read_csv(spark, same, multiline, index_column, source_column)
              for same in _by_header(spark, _as_list(paths))]
    whole = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    if source_column:  # stays last, also where later files bring more columns
        whole = whole.select(*[qcol(c) for c in whole.columns if c != source_column],
                             qcol(source_column))
    return integer_columns(whole, exclude=[source_column] if source_column else [])


def _by_header(spark: SparkSession, paths: list[str]) -> list[list[str]]:
    """The files of ``paths`` grouped by their first line.  Only that line of
    each file is read."""
    files = spark.read.text(paths).inputFiles()
    if len(files) < 2:
        return [paths]
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def header(uri: str) -> tuple[str | None, str]:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
        stream = path.getFileSystem(conf).open(path)
        try:
            return jvm.java.io.BufferedReader(
                jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine(), path.toString()
        finally:
            stream.close()

    with ThreadPoolExecutor(max_workers=PARALLEL_HEADERS) as pool:
        found = sorted(pool.map(header, files), key=lambda x: x[1])
    groups: dict[str | None, list[str]] = {}
    for line, path in found:
        groups.setdefault(line, []).append(path)
    return [paths] if len(groups) == 1 else list(groups.values())


def _read_csv(spark: SparkSession, paths: list[str], multiline: bool, index_column: str,
              source_column: str | None) -> DataFrame:
    """Files with one header, as text."""
    options = {"escape": '"', "mode": "FAILFAST"}

    def read(multiline: bool) -> DataFrame:
        return (spark.read.options(header=True, multiLine=multiline, inferSchema=False, **options)
                .csv(paths))

    raw, file_path = read(multiline), F.col("_metadata.file_path")
    columns = raw.columns
    if multiline and _input_bytes(raw) > _split_bytes(spark):
        records = split_csv.split_records(spark, paths)
        if records is None:
            raw = read(False)
        else:
            fields = F.from_csv("record", ", ".join(f"c{i} string" for i in range(len(columns))),
                                options)
            raw = (records.select(split_csv.FILE, fields.alias("fields"))
                   .select(*[F.col(f"fields.c{i}").alias(c) for i, c in enumerate(columns)],
                           split_csv.FILE))
            file_path = F.col(split_csv.FILE)
    names = [index_column if (c == f"_c{i}" and i == 0) else
             (f"Unnamed: {i}" if c == f"_c{i}" else c) for i, c in enumerate(columns)]
    tag = [file_base_name(file_path).alias(source_column)] if source_column else []
    return raw.select([F.when(qcol(c).isin(*P.CSV_NA_TOKENS), F.lit(None))
                       .otherwise(qcol(c)).alias(n) for c, n in zip(columns, names)] + tag)


def _input_bytes(scan: DataFrame) -> int:
    """The size of the files behind a plain scan, as listed for its plan."""
    return int(scan._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _split_bytes(spark: SparkSession) -> int:
    """The largest part of a file that one task reads."""
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get("spark.sql.files.maxPartitionBytes"))


# ---------------------------------------------------------------- Parquet

#: Held while a read is planned, as the setting that nanoseconds need is the
#: whole session's and feeds are read from several threads.
_READS_NANOS = Lock()


def _nanos_columns(path: str) -> list[str]:
    """Columns stored as nanosecond timestamps, read from one file footer."""
    import pyarrow.parquet as pq
    from pyarrow import fs as pafs

    if path.startswith("file:") or "://" not in path:
        inner = path[len("file:"):] if path.startswith("file:") else path
        while inner.startswith("//"):
            inner = inner[1:]
        filesystem = pafs.LocalFileSystem()
    else:
        filesystem, inner = pafs.FileSystem.from_uri(path)
    info = filesystem.get_file_info(inner)
    if info.type == pafs.FileType.Directory:
        selector = pafs.FileSelector(inner, recursive=True)
        inner = next(f.path for f in filesystem.get_file_info(selector)
                     if f.path.endswith(".parquet"))
    schema = pq.read_schema(inner, filesystem=filesystem)
    return [f.name for f in schema
            if str(f.type).startswith("timestamp[ns")]


def _whole_micros(column: str) -> Column:
    """Nanoseconds as microseconds, rounded down, without passing a double."""
    quoted = "`" + column.replace("`", "``") + "`"
    return F.expr(f"({quoted} - pmod({quoted}, 1000L)) div 1000L")


def read_parquet_feed(spark: SparkSession, paths: str | Sequence[str],
                      source_column: str | None = None) -> DataFrame:
    """Parquet files as stored.  Nanosecond timestamps, which Spark rejects,
    are read as numbers and truncated to microseconds."""
    with _READS_NANOS:
        return _read_parquet(spark, _as_list(paths), source_column)


def _read_parquet(spark: SparkSession, paths: list[str], source_column: str | None) -> DataFrame:
    try:
        df = spark.read.parquet(*paths)
        return tag_source_file(df, source_column) if source_column else df
    except AnalysisException as err:
        if "NANOS" not in str(err).upper():
            raise
    nanos = {c for path in paths for c in _nanos_columns(path)}
    previous = spark.conf.get("spark.sql.legacy.parquet.nanosAsLong", "false")
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    try:
        df = spark.read.parquet(*paths)
        tag = ([file_base_name(F.col("_metadata.file_path")).alias(source_column)]
               if source_column else [])
        return df.select([
            (F.timestamp_micros(_whole_micros(c)).cast("timestamp_ntz").alias(c)
             if c in nanos else qcol(c)) for c in df.columns] + tag)
    finally:
        spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", previous)


# ---------------------------------------------------------------- files that tasks read

#: Files above this size are opened by the tasks; smaller ones arrive as a value.
STREAMED_BYTES = 16 << 20
#: File systems that pyarrow, with which tasks open files, can reach.
TASK_SCHEMES = {"file", "hdfs", "viewfs", "s3", "gs", "abfs", "abfss"}


def _files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row for each file: its path, and its bytes unless it is large."""
    files = spark.read.format("binaryFile").load(_as_list(paths))
    if not {uri.split(":", 1)[0] for uri in files.inputFiles()} <= TASK_SCHEMES:
        return files.select("path", "content")
    small = files.filter(F.col("length") <= F.lit(STREAMED_BYTES).cast("bigint"))
    large = files.filter(F.col("length") > F.lit(STREAMED_BYTES).cast("bigint"))
    return small.select("path", "content").unionByName(
        large.select("path", F.lit(None).cast("binary").alias("content")))


def _opened(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, BinaryIO]]:
    """Each file of :func:`_files` with its path, open for reading."""
    from pyarrow import fs as pafs

    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            if content is not None:
                yield path, io.BytesIO(content)
                continue
            root, inner = re.fullmatch(r"([a-z0-9]+:(?://[^/]*)?)(/.*)", path, re.DOTALL).groups()
            if root.startswith("file:"):
                filesystem, base = pafs.LocalFileSystem(), ""
            else:
                filesystem, base = pafs.FileSystem.from_uri(root + "/")
            with filesystem.open_input_file(base.rstrip("/") + inner) as file:
                yield path, file


def _plain_name(path: str | Column) -> Column:
    """Base name of a path that is plain text, not a URI."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


# ---------------------------------------------------------------- JSON

RECORDS, CELLS = "array<map<string,string>>", "map<string,string>"


def read_json_feed(spark: SparkSession, paths: str | Sequence[str],
                   strict: bool = True, source_column: str | None = None) -> DataFrame:
    """JSON documents in column form ``{column: {row: value}}`` or as an
    array of records.  Values are kept as text (JSON null is NULL).  Each
    document is cut into pieces of some thousand rows, which are parsed on the
    executors with ``from_json``; pieces of different columns that hold the same
    rows are put side by side.  Only where columns list their rows differently are
    they regrouped cell by cell.  Column order follows the keys' first position in
    the documents.  With ``strict`` a document that is neither form fails the read;
    otherwise it is left out."""
    files = _files(spark, paths)

    def outline(batches):
        for path, file in _opened(batches):
            yield pd.DataFrame(list(split_json.outline(path, file)), columns=["kind", "pos", "name"])

    found = (files.mapInPandas(outline, "kind string, pos int, name string")
             .groupBy("kind", "name").agg(F.min("pos").alias("pos")).orderBy("pos", "name").collect())
    kinds = {kind: [r["name"] for r in found if r["kind"] == kind]
             for kind in ("record", "column", "bad", "uneven")}
    if kinds["bad"] and strict:
        raise ValueError(f"not a JSON feed document: {kinds['bad'][0]}")
    names = list(dict.fromkeys(r["name"] for r in found if r["kind"] in ("record", "column")))
    if kinds["bad"]:
        files = files.filter(~F.col("path").isin(kinds["bad"]))

    def cut(batches):
        for path, file in _opened(batches):
            for place, name, number, text in split_json.pieces(file):
                yield pd.DataFrame({"path": [path], "name": [name], "part": [number], "text": [text]})

    pieces = files.mapInPandas(cut, "path string, name string, part bigint, text string")
    uneven = F.col("path").isin(kinds["uneven"])
    tables = []
    if kinds["record"] or not kinds["column"]:
        records = pieces.filter("name IS NULL").select(
            "path", F.explode(_parsed("text", RECORDS)).alias("rec"))
        tables.append(records.select("path", *[F.col("rec").getItem(n).alias(n) for n in names]))
    if kinds["column"]:
        tables.append(_side_by_side(pieces.filter(F.col("name").isNotNull() & ~uneven), names))
    if kinds["uneven"]:
        tables.append(_regrouped(pieces.filter(F.col("name").isNotNull() & uneven), names))
    both = reduce(DataFrame.union, tables)
    tag = [_plain_name("path").alias(source_column)] if source_column else []
    # By position: a column of the documents may be called "path" as well.
    numbered = both.toDF("path", *[f"c{i}" for i in range(len(names))])
    return integer_columns(numbered.select([F.col(f"c{i}").alias(n) for i, n in enumerate(names)] + tag),
                           exclude=[source_column] if source_column else [])


def _parsed(text: str | Column, schema: str) -> Column:
    return F.from_json(text, schema, {"mode": "FAILFAST"})


def _side_by_side(pieces: DataFrame, names: list[str]) -> DataFrame:
    """Rows from pieces of columns that list the same rows in the same order."""
    parts = pieces.groupBy("path", "part").agg(*[
        F.first(F.when(F.col("name") == n, F.col("text")), ignorenulls=True).alias(f"t{i}")
        for i, n in enumerate(names)])
    values = parts.select("path", F.arrays_zip(*[
        F.coalesce(F.map_values(_parsed(f"t{i}", CELLS)), F.array().cast("array<string>")).alias(f"c{i}")
        for i in range(len(names))]).alias("rows"))
    return values.select("path", F.inline("rows"))


def _regrouped(pieces: DataFrame, names: list[str]) -> DataFrame:
    """Rows put together from single cells by the keys of their rows."""
    cells = pieces.select("path", "name", F.explode(_parsed("text", CELLS)).alias("row", "value"))
    rows = cells.groupBy("path", "row").agg(
        F.map_from_entries(F.collect_list(F.struct("name", "value"))).alias("rec"))
    return rows.select("path", *[F.col("rec").getItem(n).alias(n) for n in names])


def integer_columns(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Turn text columns whose present values are all integers into bigint
    (one aggregation pass); other columns are unchanged."""
    names = [f.name for f in df.schema.fields
             if isinstance(f.dataType, T.StringType) and f.name not in exclude]
    if not names:
        return df
    checks = df.agg(*[
        (F.count(qcol(c)) > 0)
        & (F.count(qcol(c)) == F.count(F.when(qcol(c).rlike(r"^[+-]?[0-9]+$"),
                                              qcol(c).try_cast("bigint"))))
        for c in names]).first()
    ints = {c for i, c in enumerate(names) if checks[i]}
    return df.select([(qcol(c).try_cast("bigint") if c in ints else qcol(c)).alias(c)
                      for c in df.columns])


# ---------------------------------------------------------------- whole-file formats

#: Types that cells of these formats are read as.
CELL_TYPES = ("boolean", "bigint", "double", "timestamp_ntz", "string")


def _value_kind(value) -> str:
    if isinstance(value, str):
        return "string"
    if value is None or (isinstance(value, float) and pd.isna(value)) or value is pd.NA:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int) or (hasattr(value, "dtype") and pd.api.types.is_integer(value)):
        return "bigint"
    if isinstance(value, float) or pd.api.types.is_float(value):
        return "double"
    if isinstance(value, (pd.Timestamp,)) or pd.api.types.is_datetime64_any_dtype(type(value)):
        return "timestamp_ntz"
    return "string"


def _merge_kinds(kinds) -> str:
    known = {k for k in kinds if k != "null"}
    if not known:
        return "string"
    if len(known) == 1:
        return known.pop()
    if known <= {"bigint", "double"}:
        return "double"
    return "string"


def _column_kind(series: pd.Series, text_numbers: bool) -> str:
    """The type of a column's values in one part of a file; 'null' if it has none."""
    dtype = series.dtype
    if pd.api.types.is_bool_dtype(dtype):
        return "boolean"
    if pd.api.types.is_integer_dtype(dtype):
        return "bigint"
    if pd.api.types.is_float_dtype(dtype):
        present = series.dropna()
        return "bigint" if len(present) and (present == present.round()).all() and \
            pd.api.types.is_extension_array_dtype(dtype) else "double"
    if pd.api.types.is_datetime64_any_dtype(dtype):
        return "timestamp_ntz"
    kinds = {_value_kind(v) for v in series}
    if text_numbers and kinds <= {"string", "null"} and "string" in kinds:
        if all(v.lstrip("+-").isdigit() and v.lstrip("+-").isascii()
               for v in series if v is not None):
            return "bigint"
    return "null" if kinds <= {"null"} else _merge_kinds(kinds)


def _convert(series: pd.Series | None, kind: str, rows: int) -> pd.Series:
    if series is None:
        return pd.Series([None] * rows, dtype=object)
    values = series.tolist()
    if kind == "bigint":
        return pd.array([None if _value_kind(v) == "null" else int(v) for v in values],
                        dtype="Int64")
    if kind == "double":
        return pd.Series([None if _value_kind(v) == "null" else float(v) for v in values],
                         dtype="float64")
    if kind == "boolean":
        return pd.array([None if _value_kind(v) == "null" else bool(v) for v in values],
                        dtype="boolean")
    if kind == "timestamp_ntz":
        return pd.to_datetime(pd.Series(values), errors="coerce")
    out = []
    for v in values:
        k = _value_kind(v)
        if k == "null":
            out.append(None)
        elif k == "bigint":
            out.append(str(int(v)))
        else:
            out.append(str(v))
    return pd.Series(out, dtype=object)


def _found_kinds(files: DataFrame, fmt: str) -> dict[str, str]:
    """Each column of the decoded ``files`` with its type, in file order."""
    decode, text_numbers = decoders.DECODERS[fmt], fmt == "html"

    def scan(batches):
        for path, file in _opened(batches):
            found: dict[tuple[int, str], set[str]] = {}
            for frame in decode(file):
                for pos, name in enumerate(frame.columns):
                    found.setdefault((pos, str(name)), set()).add(
                        _column_kind(frame[name], text_numbers))
            yield pd.DataFrame([(path, *column, _merge_kinds(kinds)) for column, kinds in found.items()],
                               columns=["path", "pos", "name", "kind"])

    layout = (files.mapInPandas(scan, "path string, pos int, name string, kind string")
              .groupBy("name").agg(F.min(F.struct("path", "pos")).alias("first"),
                                   F.collect_set("kind").alias("kinds"))
              .orderBy("first").collect())  # one row for each column name
    return {r["name"]: _merge_kinds(r["kinds"]) for r in layout}


def _given_kinds(schema: str | T.StructType) -> dict[str, str]:
    fields = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    kinds = {f.name: f.dataType.simpleString() for f in fields}
    if other := set(kinds.values()) - set(CELL_TYPES):
        raise ValueError(f"cells can be read as {', '.join(CELL_TYPES)}, not as {sorted(other)}")
    return kinds


def read_whole_files(spark: SparkSession, paths: str | Sequence[str], fmt: str,
                     source_column: str | None = None,
                     schema: str | T.StructType | None = None) -> DataFrame:
    """Decode many ``fmt`` files ('xlsx', 'html' or 'pickle') in parallel.

    Returns the union of the files' rows by column name; with
    ``source_column`` each row is tagged with its file's base name.  With a
    ``schema`` each file is read and decoded once; its columns are returned, NULL
    where a file lacks them.  Text in a column of numbers fails the read.
    """
    decode = decoders.DECODERS[fmt]
    files = _files(spark, paths)
    target = _given_kinds(schema) if schema is not None else _found_kinds(files, fmt)
    names = list(target)
    fields = [T.StructField(n, T._parse_datatype_string(target[n]), True) for n in names]
    if source_column:
        fields.append(T.StructField(source_column, T.StringType(), True))
    schema = T.StructType(fields)

    def decode_all(batches):
        for path, file in _opened(batches):
            for frame in decode(file):
                frame.columns = [str(c) for c in frame.columns]
                for first in range(0, len(frame), decoders.PART_ROWS):
                    part = frame.iloc[first:first + decoders.PART_ROWS]
                    rows = len(part)
                    data = {n: _convert(part[n] if n in part.columns else None, target[n], rows)
                            for n in names}
                    if source_column:
                        data[source_column] = pd.Series([path] * rows, dtype=object)
                    yield pd.DataFrame(data)

    out = files.mapInPandas(decode_all, schema)
    if source_column:
        out = out.withColumn(source_column, _plain_name(source_column))
    return out


def read_excel_feed(spark: SparkSession, paths: str | Sequence[str],
                    schema: str | T.StructType | None = None) -> DataFrame:
    return read_whole_files(spark, paths, "xlsx", schema=schema)


def read_html_feed(spark: SparkSession, paths: str | Sequence[str],
                   schema: str | T.StructType | None = None) -> DataFrame:
    return read_whole_files(spark, paths, "html", schema=schema)


def read_pickle_feed(spark: SparkSession, paths: str | Sequence[str],
                     allow_pickle: bool = False,
                     schema: str | T.StructType | None = None) -> DataFrame:
    """Pickled pandas frames.  Refused unless ``allow_pickle`` is set, since
    unpickling runs code: use it for trusted feeds only."""
    if not allow_pickle:
        raise PermissionError("reading pickle feeds runs code from the files; "
                              "pass allow_pickle=True for a trusted source")
    return read_whole_files(spark, paths, "pickle", schema=schema)
