"""DataFrame -> DataFrame transforms used by the cleaning recipes.

Each transform finds its columns by name (exactly, or by a substring rule,
like the feeds' own conventions) and is a no-op when no column matches.
Name matching happens in Python on ``df.columns`` because Spark resolves
names case-insensitively while the feeds' rules are case-sensitive.
All value work is expressed with built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.functions import expressions as X
from starling.functions import patterns as P

TEXT_TYPES = (T.StringType, T.VarcharType, T.CharType)
INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
NUMERIC_TYPES = INTEGRAL_TYPES + (T.FloatType, T.DoubleType, T.DecimalType)
TIME_TYPES = (T.TimestampType, T.TimestampNTZType, T.DateType)


def _type_of(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, TEXT_TYPES)]


def columns_containing(df: DataFrame, fragment: str) -> list[str]:
    """Columns whose lower-cased name contains ``fragment``."""
    return [c for c in df.columns if fragment in c.lower()]


def first_column_containing(df: DataFrame, fragment: str) -> str | None:
    found = columns_containing(df, fragment)
    return found[0] if found else None


def _replace_columns(df: DataFrame, new: dict[str, F.Column]) -> DataFrame:
    """Replace columns in place, keeping order and exact names."""
    if not new:
        return df
    return df.select([new[c].alias(c) if c in new else X.qcol(c) for c in df.columns])


# ---------------------------------------------------------------- headers

def upper_headers(df: DataFrame) -> DataFrame:
    """Upper-case every column name; values and order unchanged."""
    return df.toDF(*[c.upper() for c in df.columns])


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip white space (any Unicode white space) around column names."""
    return df.toDF(*[c.strip() for c in df.columns])


def drop_index(df: DataFrame, index_column: str = P.INDEX_COLUMN) -> DataFrame:
    """Drop the leftover file-index column, matched exactly, if present."""
    if index_column in df.columns:
        return df.select([X.qcol(c) for c in df.columns if c != index_column])
    return df


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop the listed columns the table has (exact, case-sensitive names);
    names it lacks are ignored."""
    gone = set(columns)
    return df.select([X.qcol(c) for c in df.columns if c not in gone])


def select_rename(df: DataFrame, columns: Sequence[str], prefix: str,
                  renames: dict[str, str] | None = None) -> DataFrame:
    """Keep ``columns`` in that order, naming each ``PREFIX_<NAME>``
    (or as ``renames`` says)."""
    renames = renames or {}
    return df.select([X.qcol(c).alias(renames.get(c, f"{prefix}_{c.upper()}"))
                      for c in columns])


# ---------------------------------------------------------------- rows

def fill_missing(df: DataFrame, value: str = P.MISSING_TEXT,
                 stringify: bool = False) -> DataFrame:
    """Write ``value`` into missing text cells.

    Other column types keep their type and NULLs unless ``stringify`` is set,
    in which case every column is cast to text first and filled too.
    """
    if stringify:
        df = df.select([X.qcol(c).cast("string").alias(c) for c in df.columns])
    targets = text_columns(df)
    return _replace_columns(df, {c: F.coalesce(X.qcol(c), F.lit(value)) for c in targets})


def by_order(df: DataFrame) -> DataFrame:
    """Partition an order table by order id.  Equal rows share it, so removing
    repeats and joining on it afterwards both use this one shuffle."""
    return df.repartition("order_id") if "order_id" in df.columns else df


def dedup_rows(df: DataFrame) -> DataFrame:
    """Drop rows equal to another in every column (NULL equals NULL).

    One hash shuffle on all columns with map-side partial aggregation, so a
    group of identical rows is collapsed before it crosses the network; none if
    the rows are partitioned by one of their columns already.
    """
    return df.dropDuplicates()


# ---------------------------------------------------------------- values

def parse_dates(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Text columns whose name contains 'date' (any case) become
    TIMESTAMP_NTZ; typed date/time and numeric columns are left alone."""
    names = columns_containing(df, "date") if columns is None else list(columns)
    new = {c: X.parse_timestamp(X.qcol(c)) for c in names
           if isinstance(_type_of(df, c), TEXT_TYPES)}
    return _replace_columns(df, new)


def parse_transaction_date(df: DataFrame) -> DataFrame:
    """Columns whose name contains 'transaction_date' become DATE."""
    new = {}
    for c in columns_containing(df, "transaction_date"):
        kind = _type_of(df, c)
        if isinstance(kind, TEXT_TYPES):
            new[c] = X.parse_timestamp(X.qcol(c)).cast("date")
        elif isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
            new[c] = X.qcol(c).cast("date")
    return _replace_columns(df, new)


def clean_phone(df: DataFrame, column: str = "contact_number") -> DataFrame:
    """Reduce the phone column to its digits, stored as bigint."""
    if column not in df.columns:
        return df
    kind = _type_of(df, column)
    if isinstance(kind, INTEGRAL_TYPES):
        expr = X.qcol(column).cast("bigint")
    elif isinstance(kind, NUMERIC_TYPES):
        expr = X.qcol(column).try_cast("bigint")
    else:
        expr = X.phone_digits(X.qcol(column))
    return _replace_columns(df, {column: expr})


def fix_values(df: DataFrame, fragment: str, mapping: dict[str, str]) -> DataFrame:
    """Replace whole values in every text column whose name contains
    ``fragment``."""
    new = {c: X.replace_whole_values(X.qcol(c), mapping)
           for c in columns_containing(df, fragment)
           if isinstance(_type_of(df, c), TEXT_TYPES)}
    return _replace_columns(df, new)


def fix_country(df: DataFrame, mapping: dict[str, str] = P.COUNTRY_FIXES) -> DataFrame:
    return fix_values(df, "country", mapping)


def fix_product_type(df: DataFrame,
                     mapping: dict[str, str] = P.PRODUCT_TYPE_FIXES) -> DataFrame:
    return fix_values(df, "product_type", mapping)


def parse_campaign(df: DataFrame) -> DataFrame:
    """Split the first column's packed campaign text into campaign_id,
    campaign_name, campaign_description and discount; other columns go."""
    parts = X.split_campaign(X.qcol(df.columns[0]))
    return df.select([expr.alias(name) for name, expr in parts.items()])


def parse_discount(df: DataFrame) -> DataFrame:
    """The first column containing 'discount' becomes a fraction (double)."""
    column = first_column_containing(df, "discount")
    if column is None:
        return df
    return _replace_columns(df, {column: X.discount_fraction(X.qcol(column))})


def parse_arrival_days(df: DataFrame) -> DataFrame:
    """Replace 'estimated arrival' (or 'estimated_arrival') by a whole
    number of days appended as ``estimated_arrival_days``."""
    if "estimated arrival" in df.columns:
        column = "estimated arrival"
    elif "estimated_arrival" in df.columns:
        column = "estimated_arrival"
    else:
        return df
    kept = [X.qcol(c) for c in df.columns if c != column]
    return df.select(*kept, X.arrival_days(X.qcol(column)).alias("estimated_arrival_days"))


def normalize_bank(df: DataFrame) -> DataFrame:
    """Normalise the first column whose name contains 'bank'."""
    column = first_column_containing(df, "bank")
    if column is None or not isinstance(_type_of(df, column), TEXT_TYPES):
        return df
    return _replace_columns(df, {column: X.normalize_bank_name(X.qcol(column))})


def currency_flags(df: DataFrame) -> dict[str, bool]:
    """For each text column, whether any value holds a currency symbol.

    One aggregation pass over the whole table (partial aggregates per
    partition, so the result does not depend on how rows are split)."""
    names = text_columns(df)
    if not names:
        return {}
    row = df.agg(*[F.coalesce(F.bool_or(X.qcol(c).rlike(P.RX_CURRENCY)), F.lit(False))
                   .alias(f"f{i}") for i, c in enumerate(names)]).first()
    return {c: bool(row[f"f{i}"]) for i, c in enumerate(names)}


def money_columns(df: DataFrame) -> list[str]:
    """The text columns flagged by :func:`currency_flags`."""
    return [c for c, hit in currency_flags(df).items() if hit]


def detect_currency(df: DataFrame) -> DataFrame:
    """Long-format currency flags: (column_name, has_currency), one row per
    text column, computed by one aggregation on the executors."""
    names = text_columns(df)
    flags = [F.struct(F.lit(c).alias("column_name"),
                      F.coalesce(F.bool_or(X.qcol(c).rlike(P.RX_CURRENCY)),
                                 F.lit(False)).alias("has_currency"))
             for c in names]
    if not flags:
        return df.sparkSession.createDataFrame([], "column_name string, has_currency boolean")
    return df.agg(F.array(*flags).alias("flags")).select(F.inline("flags"))


def parse_currency(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Convert money text to double in ``columns`` (default:
    :func:`money_columns`)."""
    if columns is None:
        columns = money_columns(df)
    return _replace_columns(df, {c: X.parse_money(X.qcol(c)) for c in columns})


def parse_quantity(df: DataFrame, column: str = "quantity") -> DataFrame:
    """Take the first unsigned number out of the quantity text."""
    if column not in df.columns:
        return df
    kind = _type_of(df, column)
    expr = (X.qcol(column).cast("double") if isinstance(kind, NUMERIC_TYPES)
            else X.parse_quantity_text(X.qcol(column).cast("string")))
    return _replace_columns(df, {column: expr})
