"""Near-duplicate documents by SimHash with deletion-variant signatures.

A document's 64-bit fingerprint has a bit set where more than half of its
word shingles have it set in their hash.  Two fingerprints link when they
differ in at most ``max_bits`` bits.

To find the links, fingerprints are cut into so few segments that among any
two that link, at least one segment differs by one bit or none (three bits:
two segments of 32 bits).  Each segment is indexed once for every position
with that position blanked, so such a pair always shares an entry, and an
equality join on entries finds it.  Candidates are then verified on all bits.

Groups of copies can be huge, so the pairs inside an entry are never listed.
Equal fingerprints count as one node.  Every fingerprint of an entry is first
compared with the entry's smallest and largest only.  What these links leave
apart is compared in full: inside each entry, the fingerprints outside the
entry's most frequent component with all those of other components.  A pair
inside one component cannot change the components, so none is lost.

All joins here are sort-merge joins.  Each fingerprint has 64 entries, which Spark's
estimates do not count, so it would broadcast tables larger than the input.

A null text is an empty one.  A text with fewer words than a shingle is one
shingle; one without words has fingerprint zero, which links like any other.
Repeated rows share their fingerprint and component.  Rows with a null id keep
a fingerprint, and do not name a component.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm.columns import ASCII_LOWER, ASCII_UPPER, name, replace_columns, text_of
from starling.llm.components import components
from starling.session import checkpoint_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
_LOWER = str.maketrans(ASCII_UPPER, ASCII_LOWER)
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_AT_ONCE = 1 << 15


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    words = _WORD.findall((text or "").translate(_LOWER))
    if not words:
        return 0
    shingles = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, shingles, _AT_ONCE):
        part = words[start:start + _AT_ONCE + shingle_words - 1]
        joined = map(" ".join, zip(*(part[k:] for k in range(shingle_words))))
        if len(words) < shingle_words:
            joined = [" ".join(words)]
        hashes = np.array([digest(s, HASH_SEED) for s in joined], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    packed = np.packbits(2 * counts > shingles, bitorder="little")
    return int(packed.view("<i8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with ``simhash``, the fingerprint as a signed 64-bit number."""
    @F.pandas_udf("bigint")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint(x, shingle_words) for x in batch], dtype="int64")

    return replace_columns(docs, {"simhash": fingerprints(name(text).cast("string"))})


def _distance(x: str, y: str) -> Column:
    return F.bit_count(F.col(x).bitwiseXOR(F.col(y)))


def _entries(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Every node once for each segment and blanked position, with ``entry``."""
    n_segments = max_bits // 2 + 1
    edges = [round(i * 64 / n_segments) for i in range(n_segments + 1)]
    values = []
    for segment, (low, high) in enumerate(zip(edges, edges[1:])):
        for position in range(low, high):
            mask = ((1 << high) - (1 << low)) & ~(1 << position)
            signed = mask - (1 << 64) if mask >= 1 << 63 else mask
            values.append((signed, position))
    masks = F.array(*[F.struct(F.lit(m).cast("bigint").alias("mask"), F.lit(p).alias("position"))
                      for m, p in values])
    return (nodes.withColumn("by", F.explode(masks))
            .withColumn("entry", F.xxhash64(F.col("simhash").bitwiseAND(F.col("by.mask")), "by.position"))
            .drop("by"))


def linked_components(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``simhash`` and ``root``, the smallest fingerprint of its component,
    for distinct fingerprints ``nodes`` that have a link and aren't that root."""
    entries = _entries(nodes, max_bits)
    shared = (entries.groupBy("entry").agg(F.min("simhash").alias("low"), F.max("simhash").alias("high"))
              .where("low != high"))
    members = entries.join(shared.hint("merge"), "entry").checkpoint()
    stars = (members.select("simhash", F.explode(F.array("low", "high")).alias("other"))
             .where((F.col("simhash") != F.col("other")) & (_distance("simhash", "other") <= max_bits))
             .select(F.col("simhash").alias("a"), F.col("other").alias("b")).distinct().checkpoint())
    first = components(stars).select(F.col("node").alias("simhash"), F.col("component").alias("root"))

    placed = members.select("entry", "simhash").join(first.hint("merge"), "simhash", "left").withColumn(
        "root", F.coalesce("root", "simhash"))
    split = (placed.groupBy("entry", "root").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("entry").agg(F.max_by("root", F.struct("n", "root")).alias("main"),
                                   F.count(F.lit(1)).alias("parts"))
             .where("parts > 1"))
    apart = placed.join(split.hint("merge"), "entry").checkpoint()
    outside = apart.where("root != main").select(
        "entry", F.col("simhash").alias("a"), F.col("root").alias("root_a"))
    others = apart.select("entry", F.col("simhash").alias("b"), F.col("root").alias("root_b"))
    late = (outside.join(others.hint("merge"), "entry")
            .where((F.col("root_a") != F.col("root_b")) & (_distance("a", "b") <= max_bits))
            .select("a", "b"))
    return components(stars.union(late)).select(
        F.col("node").alias("simhash"), F.col("component").alias("root"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row for each row of ``docs``: its id, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest id reachable over links."""
    checkpoint_dir(docs.sparkSession)
    prints = with_fingerprint(docs.select(name(id_column), name(text)), text, shingle_words).select(
        name(id_column), "simhash").checkpoint()
    nodes = prints.groupBy("simhash").agg(F.min(name(id_column)).alias("first_id"))
    found = linked_components(nodes.select("simhash"), max_bits)
    linked = nodes.join(found.hint("merge"), "simhash", "left")
    roots = linked.withColumn("root", F.coalesce("root", "simhash"))
    smallest = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = roots.join(smallest.hint("merge"), "root").select("simhash", "component_id")
    return prints.join(named.hint("merge"), "simhash").select(
        name(id_column), F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that have a near duplicate with a
    smaller id: one document of each component stays.

    Null ids come last, equal ids in order of a hash of the text; of rows that
    agree in both, one stays."""
    key = F.struct(name(id_column).isNull().alias("unnamed"), name(id_column).alias("id"),
                   F.sha2(text_of(text), 256).alias("text"))
    keyed = docs.withColumn("__key", key)
    first = near_duplicates(keyed, "__key", text).select(F.col("component_id").alias("__key")).distinct()
    return (keyed.join(first.hint("merge"), "__key", "left_semi").dropDuplicates(["__key"])
            .select(*[name(c) for c in docs.columns]))
