"""A hash tree over a table, with a proof for every row.

Each row is hashed to a leaf.  The leaves of a group form a binary tree in the
order of their keys: two neighbours give one parent, a last one without a
neighbour gives a parent alone.  The roots of the groups, in the order of the
groups, form one more tree, whose root stands for the whole table.  Whoever
holds that root can check a single row with the row's *path*: the sibling
digests from its leaf up to the root.

Every node carries the interval of leaf ranks that it covers.  A parent's
interval contains those of its children, and what a child leaves of it is the
interval of the sibling.  Levels are taken ``BAND`` at a time: the nodes below one
ancestor of the next band, ``2 ** BAND`` at most, are climbed in one task, and then
each row is joined with the ancestor whose interval contains its own.  So a
hundred billion rows take four passes, and a group of any size is split.

Nulls: a null field is hashed as ``-``, the null group comes first, a null key
last.  Rows with equal keys are ordered by their digests, repeated rows get a
leaf each, an empty table gives an empty result.  Other columns are ignored,
whatever their names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.llm.columns import name
from starling.operators.keys import number_rows
from starling.session import stored

BAND = 10
_PATH = "array<struct<left:boolean,digest:string>>"


def digest(*parts: Column) -> Column:
    """The SHA-256 of the parts joined, as lowercase hex text."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(values: Sequence[Column]) -> Column:
    """The digest of a row: each value with its length in bytes before it, so
    that no two different rows read alike."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.when(text.isNull(), "-").otherwise(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))
    return digest(*map(field, values))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf gives together with the siblings on its path."""
    return F.aggregate(path, leaf, lambda own, sibling: digest(
        F.when(sibling["left"], sibling["digest"]).otherwise(""), own,
        F.when(sibling["left"], "").otherwise(sibling["digest"])))


def _climb(block: pa.Table, levels: int) -> pa.Table:
    """The nodes below one ancestor, each with the ancestor, ``levels`` up at
    most, and the siblings met on the way to it."""
    block = block.sort_by("lo")
    starts = block["lo"].to_numpy()
    paths: list[list[dict]] = [[] for _ in starts]
    level = list(zip(*(block[c].to_pylist() for c in ("lo", "hi", "digest"))))
    for _ in range(min(levels, block["height"][0].as_py())):
        digests = {(lo, hi): own for lo, hi, own in level}
        parents = []
        for i in range(0, len(level), 2):
            children = level[i:i + 2]
            first, last = children[0][0], children[-1][1]
            joined = "".join(own for _, _, own in children)
            parents.append((first, last, hashlib.sha256(joined.encode()).hexdigest()))
            for lo, hi, _ in children:
                left = lo > first
                rest = (first, lo - 1) if left else (hi + 1, last)
                sibling = {"left": left, "digest": digests.get(rest, "")}
                below = slice(*np.searchsorted(starts, [lo, hi + 1]))
                for path in paths[below]:
                    path.append(sibling)
        level = parents
    for column, value, kind in zip(("top_lo", "top_hi", "top"), level[0], (pa.int64(), pa.int64(), pa.string())):
        block = block.append_column(column, pa.repeat(pa.scalar(value, kind), len(starts)))
    sibling_type = pa.struct([("left", pa.bool_()), ("digest", pa.string())])
    return block.append_column("path", pa.array(paths, pa.list_(sibling_type)))


def prove(leaves: DataFrame, levels: int = BAND) -> DataFrame:
    """``leaves`` (``tree``, ``lo`` = ``hi`` = the rank within the tree from 0, ``digest``,
    the tree's ``height``, and any others) with the tree's ``root`` and the ``path`` to it.
    ``levels`` are climbed at a time."""
    def climb(block: pa.Table) -> pa.Table:
        return _climb(block, levels)

    highest = leaves.agg(F.max("height")).first()[0] or 0
    nodes = leaves
    bands = []
    for band in range(max(1, -(-highest // levels))):
        schema = T.StructType([*nodes.schema, *T.StructType.fromDDL(
            f"top_lo bigint, top_hi bigint, top string, path {_PATH}")])
        bucket = F.shiftright("lo", levels * (band + 1))
        bands.append(stored(nodes.groupBy("tree", bucket).applyInArrow(climb, schema), "tree-band"))
        nodes = bands[-1].where("lo = top_lo").select(
            "tree", "lo", F.col("top_hi").alias("hi"), F.col("top").alias("digest"),
            F.greatest(F.col("height") - levels, F.lit(0)).alias("height"))
    proven = bands.pop().withColumnRenamed("top", "root").drop("top_lo", "top_hi")
    while bands:
        shift = levels * len(bands)
        below = bands.pop().drop("top_lo", "top_hi", "top")
        above = proven.select("root", *[F.col(c).alias(f"above_{c}") for c in ("tree", "lo", "hi", "path")])
        contained = ((F.col("tree") == F.col("above_tree"))
                     & (F.shiftright("lo", shift) == F.shiftright("above_lo", shift))
                     & (F.col("lo") >= F.col("above_lo")) & (F.col("hi") <= F.col("above_hi")))
        proven = below.join(above, contained).withColumn("path", F.concat("path", "above_path")).drop(
            "above_tree", "above_lo", "above_hi", "above_path")
    return proven


def _as_trees(numbered: DataFrame) -> DataFrame:
    """Rows numbered in the order of ``tree`` as leaves for :func:`prove`."""
    trees = stored(numbered.groupBy("tree").agg(F.min("number").alias("first"), F.max("number").alias("last")),
                   "trees")
    rank = F.col("number") - F.col("first")
    last = F.col("last") - F.col("first")
    height = F.when(last == 0, 0).otherwise(F.length(F.bin(last)))
    return numbered.join(trees, "tree").select(
        *numbered.columns, rank.alias("lo"), rank.alias("hi"), height.alias("height")).drop("number")


def manifest(docs: DataFrame, leaf: Column, key: str = "doc_id", group: str = "lang",
             carried: dict[str, Column] | None = None, levels: int = BAND) -> DataFrame:
    """One row for each row of ``docs``: its key, ``leaf``, the ``subroot`` of its
    group, the ``root`` of the table and the ``path`` from leaf to root.

    ``carried`` adds columns computed from the same row, such as the digest of
    another version of it."""
    # The null group is the empty text, which sorts before all others.
    rows = docs.select(F.coalesce(F.concat(F.lit("="), name(group).cast("string")), F.lit("")).alias("tree"),
                       name(key).alias("key"), leaf.alias("digest"),
                       *[value.alias(f"carried_{c}") for c, value in (carried or {}).items()])
    numbered = number_rows(stored(rows, "leaves"), ["tree", "key", "digest"], "number")
    proven = prove(_as_trees(stored(numbered, "ranked-leaves")), levels)

    subroots = stored(proven.where("lo = 0").select("tree", F.col("root").alias("digest")), "subroots")
    ordered = stored(number_rows(subroots, ["tree"], "number").select(
        F.lit("").alias("tree"), F.col("tree").alias("of"), "digest", "number"), "ordered-subroots")
    upper = stored(prove(_as_trees(ordered), levels).select(
        F.col("of").alias("tree"), F.col("root").alias("whole"), F.col("path").alias("upper_path")), "upper-paths")
    return proven.join(upper, "tree").select(
        F.col("key").alias(key), F.col("digest").alias("leaf"), F.col("root").alias("subroot"),
        F.col("whole").alias("root"), F.concat("path", "upper_path").alias("path"),
        *[F.col(f"carried_{c}").alias(c) for c in carried or {}])
