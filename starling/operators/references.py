"""References between tables: missing keys, keys that lead nowhere, unused keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions.expressions import qcol


def reference_report(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """One row on the reference from ``child.column`` to ``parent``.

    Both sides are counted by key before they meet, so a key that holds a large
    share of the rows is one row in the join.  Keys compare exactly.
    """
    used = child.groupBy(qcol(column).alias("key")).agg(F.count(F.lit(1)).alias("n"))
    known = (parent.select(qcol(parent_column).alias("parent_key")).where("parent_key IS NOT NULL")
             .distinct())
    met = used.join(known, F.col("key") == F.col("parent_key"), "full")
    orphan = F.col("key").isNotNull() & F.col("parent_key").isNull()

    def rows(condition) -> F.Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("bigint")

    return met.agg(
        rows(F.lit(True)).alias("row_count"),
        rows(F.col("key").isNull()).alias("null_rows"),
        rows(orphan).alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_keys"),
        F.count_if(F.col("key").isNull() & F.col("parent_key").isNotNull()).alias("unused_keys"))
