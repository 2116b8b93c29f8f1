"""Data-quality profile of a table, as long-format DataFrames.

Every measure is a whole-table aggregate computed on the executors with
partial aggregation, so no measure depends on how rows are split.  Reports
are rows of ``(table_name, column_name, ...)``; nothing is printed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.functions import patterns as P
from starling.functions.expressions import qcol

FLOAT_TYPES = (T.FloatType, T.DoubleType)


def _missing(df: DataFrame, c: str) -> Column:
    cond = qcol(c).isNull()
    if isinstance(df.schema[c].dataType, FLOAT_TYPES):
        cond = cond | F.isnan(qcol(c))
    return F.count_if(cond)


def _bad_date(c: str) -> Column:
    return F.coalesce(F.bool_or(qcol(c).cast("string").rlike(P.RX_BAD_FEB)), F.lit(False))


def _per_column(df: DataFrame, table: str, measures: dict[str, callable]) -> DataFrame:
    """One aggregation pass computing ``measures`` for every column, then
    turned into one row per column."""
    structs = [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                        *[fn(c).alias(m) for m, fn in measures.items()])
               for c in df.columns]
    return df.agg(F.array(*structs).alias("r")).select(F.inline("r"))


def missing_values(df: DataFrame, table: str) -> DataFrame:
    """NULL (and NaN) cells per column; only columns with any."""
    out = _per_column(df, table, {"missing_values": lambda c: _missing(df, c)})
    return out.filter(F.col("missing_values") > 0)


def data_types(df: DataFrame, table: str) -> DataFrame:
    """The stored type of every column, as Spark's short type name."""
    rows = [(table, f.name, f.dataType.simpleString()) for f in df.schema.fields]
    return df.sparkSession.createDataFrame(
        rows, "table_name string, column_name string, data_type string")


def distinct_values(df: DataFrame, table: str) -> DataFrame:
    """Exact distinct non-NULL values per column."""
    return _per_column(df, table, {"unique_values": lambda c: F.count_distinct(qcol(c))})


#: Distinct values (as a power of two) up to which the sketch is exact; beyond
#: them its standard error is 0.8 %.
SKETCH_BITS = 14


def approx_distinct_values(df: DataFrame, table: str) -> DataFrame:
    """Estimated distinct non-NULL values per column.

    One theta sketch per column, in one pass.  It keeps the smallest hashes
    only, so the estimate does not depend on how rows are split or merged.
    """
    def estimate(c: str) -> Column:
        # A sketch skips empty texts, so every value gets a letter before it.
        text = F.concat(F.lit("v"), qcol(c).cast("string"))
        return F.theta_sketch_estimate(F.theta_sketch_agg(text, SKETCH_BITS)).cast("double")
    return _per_column(df, table, {"approx_unique_values": estimate})


def bad_dates(df: DataFrame, table: str) -> DataFrame:
    """Whether any value's text holds an impossible February day (-02-30/31)."""
    return _per_column(df, table, {"date_validation": _bad_date})


def shape(df: DataFrame, table: str) -> DataFrame:
    return df.agg(F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                  F.lit(len(df.columns)).cast("int").alias("column_count"))


def duplicate_rows(df: DataFrame, table: str) -> DataFrame:
    """Rows beyond the first of each identical set (NULL equals NULL).

    Grouping on all columns collapses copies map-side before the shuffle.
    """
    groups = df.groupBy(*[qcol(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.lit(table).alias("table_name"),
                      F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint")
                      .alias("duplicate_rows"))


def profile_table(df: DataFrame, table: str) -> DataFrame:
    """All measures as rows of (table_name, column_name, metric, value).

    Per column: missing_values (only when above 0), data_type,
    unique_values, date_validation.  Per table (column_name NULL):
    row_count, column_count, duplicate_rows.  Two passes: one aggregation
    for the column measures and the row count, one grouping for duplicates.
    """
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    measures = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(df.columns):
        measures += [_missing(df, c).alias(f"m{i}"),
                     F.count_distinct(qcol(c)).alias(f"u{i}"),
                     _bad_date(c).alias(f"b{i}")]
    agg = df.agg(*measures)
    entries = []
    for i, c in enumerate(df.columns):
        name = F.lit(c)
        entries += [
            F.when(F.col(f"m{i}") > 0, F.struct(name.alias("column_name"),
                   F.lit("missing_values").alias("metric"),
                   F.col(f"m{i}").cast("string").alias("value"))),
            F.struct(name.alias("column_name"), F.lit("data_type").alias("metric"),
                     F.lit(types[c]).alias("value")),
            F.struct(name.alias("column_name"), F.lit("unique_values").alias("metric"),
                     F.col(f"u{i}").cast("string").alias("value")),
            F.struct(name.alias("column_name"), F.lit("date_validation").alias("metric"),
                     F.col(f"b{i}").cast("string").alias("value")),
        ]
    null_name = F.lit(None).cast("string")
    entries += [
        F.struct(null_name.alias("column_name"), F.lit("row_count").alias("metric"),
                 F.col("__rows").cast("string").alias("value")),
        F.struct(null_name.alias("column_name"), F.lit("column_count").alias("metric"),
                 F.lit(str(len(df.columns))).alias("value")),
    ]
    per_column = (agg.select(F.explode(F.array(*entries)).alias("e"))
                  .filter(F.col("e").isNotNull()).select("e.*"))
    dups = duplicate_rows(df, table).select(
        null_name.alias("column_name"), F.lit("duplicate_rows").alias("metric"),
        F.col("duplicate_rows").cast("string").alias("value"))
    return (per_column.unionByName(dups)
            .select(F.lit(table).alias("table_name"), "column_name", "metric", "value"))
