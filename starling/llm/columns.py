"""Small column helpers the corpus operations share."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"
OTHER_GAPS = "\t\n\x0b\f\r"


def name(column: str) -> Column:
    """The column of exactly this name, whatever characters it holds."""
    return F.col("`" + column.replace("`", "``") + "`")


def text_of(column: str) -> Column:
    """A text column with null read as empty."""
    return F.coalesce(name(column).cast("string"), F.lit(""))


def words_of(text: Column) -> Column:
    """Words between runs of space, tab, newline, vertical tab, form feed
    and carriage return; none for a blank text.

    Splitting at one plain character is several times as fast as at a
    pattern, so the other gaps become spaces first."""
    for gap in OTHER_GAPS:
        text = F.replace(text, F.lit(gap), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def replace_columns(df: DataFrame, added: dict[str, Column]) -> DataFrame:
    """``df`` with ``added`` at its end; a column of the same name that was
    there before (in any letter case) gives way."""
    taken = {c.lower() for c in added}
    return df.select(*[name(c) for c in df.columns if c.lower() not in taken],
                     *[value.alias(c) for c, value in added.items()])


def where_computed(df: DataFrame, condition: Column) -> DataFrame:
    """The rows of ``df`` that meet a condition on costly computed columns.

    A plain filter is moved below their computation, with the expressions
    written out inside it, and so computes them many times over.  A condition
    on the task's partition keeps the filter in its place."""
    return (df.withColumn("__here", F.spark_partition_id())
            .where(condition & (F.col("__here") >= 0)).drop("__here"))


def as_batch(rows: Iterable[tuple], columns: Sequence[str]) -> pd.DataFrame:
    """Rows of a Python task as the frame Spark takes back.  Columns stay plain
    objects, so None is null and the declared types decide."""
    return pd.DataFrame(list(rows), columns=list(columns), dtype=object)
