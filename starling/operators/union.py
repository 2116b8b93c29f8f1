"""Stacking same-shaped fragments by column name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.functions.expressions import qcol
from starling.operators.transforms import INTEGRAL_TYPES, NUMERIC_TYPES

ORIGIN_COLUMN = "original_table_name"


def common_type(types: list[T.DataType]) -> T.DataType:
    """One type every fragment's column can be cast to without loss of
    meaning: equal types stay, numbers widen (bigint, else double), a NULL
    column adopts the others' type, anything else becomes text."""
    known = [t for t in types if not isinstance(t, T.NullType)]
    if not known:
        return T.StringType()
    if all(t == known[0] for t in known):
        return known[0]
    if all(isinstance(t, INTEGRAL_TYPES) for t in known):
        return T.LongType()
    if all(isinstance(t, NUMERIC_TYPES) for t in known):
        return T.DoubleType()
    if all(isinstance(t, (T.TimestampNTZType, T.DateType)) for t in known):
        return T.TimestampNTZType()
    return T.StringType()


def union_fragments(fragments: Mapping[str, DataFrame],
                    origin_column: str = ORIGIN_COLUMN) -> DataFrame:
    """UNION ALL by column name, each row tagged with its fragment's name.

    Fragments are taken in name order; column order follows the first.
    Types are aligned first (ANSI mode rejects mixing e.g. bigint and text).
    Repeated rows are kept.
    """
    names = sorted(fragments)
    if not names:
        raise ValueError("union_fragments needs at least one fragment")
    first = fragments[names[0]]
    columns = first.columns
    for n in names[1:]:
        if sorted(fragments[n].columns) != sorted(columns):
            raise ValueError(f"fragment {n!r} has columns {fragments[n].columns}, "
                             f"expected the columns of {names[0]!r}: {columns}")
    target = {c: common_type([fragments[n].schema[c].dataType for n in names])
              for c in columns}
    parts = []
    for n in names:
        frame = fragments[n]
        parts.append(frame.select(
            *[(qcol(c) if frame.schema[c].dataType == target[c]
               else qcol(c).cast(target[c])).alias(c) for c in columns],
            F.lit(n).alias(origin_column)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def union_aligned(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL of frames by column name with types aligned; a column
    missing from a frame is NULL there.  Column order follows first sight."""
    if not frames:
        raise ValueError("union_aligned needs at least one frame")
    columns: list[str] = []
    for f in frames:
        columns += [c for c in f.columns if c not in columns]
    target = {c: common_type([f.schema[c].dataType for f in frames if c in f.columns])
              for c in columns}
    parts = [f.select(*[(qcol(c).cast(target[c]) if c in f.columns
                         else F.lit(None).cast(target[c])).alias(c) for c in columns])
             for f in frames]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
