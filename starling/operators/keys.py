"""Dense, deterministic row numbering at any scale.

``ROW_NUMBER() OVER (ORDER BY ...)`` without a partition plans to a single
task.  Here the table is cut into key ranges of about equal size, one for each
shuffle partition.  One pass counts the rows of each range; then every range is
sorted in a task of its own, and its numbers start where the ranges before it
end.  Rows are shuffled once and never copied to disk on the way.

Ranges are cut over all columns (so even a key holding a third of all rows is
split), at values taken from a small random sample.  The sample decides how even
the ranges are, never the numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.functions.expressions import qcol
from starling.session import stored

_RANGE = "__range"
_ENDS = "__ends"
_BEFORE = "__before"
SAMPLED_PER_RANGE = 16


def sort_columns(df: DataFrame, order_by: Sequence[str]) -> list:
    """``order_by`` first, then every other column in output order; all
    ascending, NULLs last, strings in binary (code point) order."""
    rest = [c for c in df.columns if c not in order_by]
    return [qcol(c).asc_nulls_last() for c in list(order_by) + rest]


def _sort_key(columns: Sequence[str]) -> Column:
    """One value that compares as the columns do, NULLs last."""
    return F.struct(*[part for i, c in enumerate(columns) for part in (
        qcol(c).isNull().alias(f"null{i}"), qcol(c).alias(f"value{i}"))])


def _range_ends(keys: DataFrame, columns: Sequence[str], n_ranges: int) -> DataFrame:
    """One row: the sorted keys at which one range ends and the next begins.
    Stored, so that every later pass cuts at the same places."""
    wanted = n_ranges * SAMPLED_PER_RANGE
    sample = keys.sample(min(1.0, wanted / max(1, keys.count())), seed=0)
    ordered = sample.agg(F.sort_array(F.collect_list(_sort_key(columns))).alias("keys"))
    step = F.greatest(F.lit(1), F.ceil(F.size("keys") / n_ranges))
    return stored(ordered.select(F.filter("keys", lambda _, i: (i + 1) % step == 0).alias(_ENDS)), "ranges")


def _range_of(key: Column, n_ranges: int) -> Column:
    """The number of range ends below ``key``, by halving the list of ends."""
    strides = [1 << bit for bit in reversed(range(n_ranges.bit_length()))]
    return F.aggregate(F.array(*map(F.lit, strides)), F.lit(0), lambda at, stride: F.when(
        F.get(F.col(_ENDS), at + stride - 1) < key, at + stride).otherwise(at))


def number_rows(df: DataFrame, order_by: Sequence[str], name: str,
                first: bool = True, keys: DataFrame | None = None,
                counts: DataFrame | None = None) -> DataFrame:
    """Add ``name`` = position 1..N of each row in the total order given by
    :func:`sort_columns`.  Rows equal in every column get consecutive
    numbers.  Independent of the input partitioning.

    ``df`` is computed once to count and once to number, so it must give the
    same rows each time.  Where it is costly, ``keys`` can name a cheaper table
    with the ``order_by`` columns to sample from; ranges are then cut between
    values of these only.  With ``counts`` too, which gives for these values the
    exact ``count`` of rows that have them, ``df`` is computed only to number."""
    columns = df.columns
    cut_by = list(order_by) if keys is not None else [
        *order_by, *[c for c in columns if c not in order_by]]
    n_ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ends = _range_ends(df if keys is None else keys, cut_by, n_ranges)

    def in_ranges(rows: DataFrame) -> DataFrame:
        return (rows.crossJoin(F.broadcast(ends))  # one row
                .withColumn(_RANGE, _range_of(_sort_key(cut_by), n_ranges)).drop(_ENDS))

    ranged = in_ranges(df)
    sizes = (ranged.groupBy(_RANGE).count() if keys is None or counts is None else
             in_ranges(counts).groupBy(_RANGE).agg(F.sum("count").alias("count")))
    before = sizes.select(
        _RANGE, (F.sum("count").over(Window.orderBy(_RANGE)) - F.col("count")).alias(_BEFORE))
    place = F.row_number().over(Window.partitionBy(_RANGE).orderBy(*sort_columns(df, order_by)))
    numbered = (ranged.repartitionById(n_ranges + 1, F.col(_RANGE)).withColumn("__place", place)
                .join(F.broadcast(before), _RANGE, "left"))  # one row for each range
    number = (F.col(_BEFORE) + F.col("__place")).cast("bigint").alias(name)
    body = [qcol(c) for c in columns]
    return numbered.select(number, *body) if first else numbered.select(*body, number)


def number_within(df: DataFrame, group: str, order_by: Sequence[str],
                  name: str) -> DataFrame:
    """The distinct rows of ``df`` with ``name`` = 1, 2, ... inside each
    ``group`` value, in the order of ``order_by`` then the remaining columns.

    Equal rows share a rank, so one of each is kept without another shuffle:
    the rows stay partitioned by ``group``.  The sort spills to disk, so a
    large group is slow but not lost.
    """
    rest = sort_columns(df, [c for c in order_by if c != group])
    rank = F.dense_rank().over(Window.partitionBy(qcol(group)).orderBy(*rest))
    return df.withColumn(name, rank.cast("bigint")).dropDuplicates([group, name])
