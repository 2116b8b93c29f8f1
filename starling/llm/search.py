"""Ranked search: the documents that answer each query best.

A document scores by the query's terms that it holds: rare terms weigh more,
repeated ones add less and less, and long documents need more of them.  Scores are
whole numbers, so they are the same however the work is split:

    weight = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
    length = 10 + 90 * n * N div L
    score  = sum of weight * (1000000000 * tf div (1000 * tf + 8 * length))

with N documents that hold a term, L terms in all, n terms in the document, df
documents with the term and tf places of it in the document.  Terms are runs of
letters and digits; every character beyond ASCII counts as a letter, and only A-Z
are lower-cased.

Most documents are ruled out unread.  What each term adds to a document's score
is folded into a sketch of ``SLOTS`` numbers, each the largest of the terms hashed
to it.  The sum over a query's slots is never below the score.  Documents are
scored exactly from the highest bound down, until the bound falls below the last
of the best scores found.  Each task sends on its own best few, so the final
ranking reads a few rows for each task and query, whatever the table's size.

Queries are taken in blocks of about ``BLOCK_CHARACTERS``, which bounds what is sent
to every task.  A null text has no terms.  Rows with one query id are one query with
the terms of all.  Equal scores are ranked by id, null last; repeated documents are
ranked each.  Empty tables give an empty result.  Other columns are ignored,
whatever their names.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from starling.llm.columns import name, text_of
from starling.session import stored

BLOCK_CHARACTERS = 8_000_000
SLOTS = 1024
#: Documents sketched together, and scored together.
SKETCHED = 4096
SCORED = 64
#: Bytes of letters and digits in lower case, other ASCII as a space.
_TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 0x20
                    for b in range(128)) + bytes(range(128, 256))


def terms(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8."""
    return text.translate(_TERM_BYTES).split()


class Queries:
    """One block of queries with its vocabulary."""

    def __init__(self, texts: dict[object, list[str]], n_slots: int = SLOTS):
        self.n_slots = n_slots
        self.vocabulary: dict[bytes, int] = {}
        number = self.vocabulary.setdefault
        found = {key: {t for text in listed for t in terms(text.encode())} for key, listed in texts.items()}
        self.keys = [key for key, held in found.items() if held]
        self.terms = [np.array(sorted(number(t, len(self.vocabulary)) for t in sorted(found[key])), np.int64)
                      for key in self.keys]
        self.slots = np.array([zlib.crc32(t) % n_slots for t in self.vocabulary], np.int64)


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``id``, ``n`` terms, and the known terms with their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            lengths, sizes, numbers, counts = [], [0], [], []
            for text in batch.column(1):
                listed = terms(text.as_py())
                held = sorted((known[t], n) for t, n in Counter(listed).items() if t in known)
                lengths.append(len(listed))
                numbers += [t for t, _ in held]
                counts += [n for _, n in held]
                sizes.append(len(numbers))
            offsets = pa.array(sizes, pa.int32())
            yield pa.record_batch([
                batch.column(0), pa.array(lengths, pa.int64()),
                pa.ListArray.from_arrays(offsets, pa.array(numbers, pa.int32())),
                pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64()))], names=["id", "n", "terms", "counts"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.select("id", F.col("text").cast("binary")).mapInArrow(
        count, f"id {id_type}, n bigint, terms array<int>, counts array<bigint>")


class Best:
    """The best few documents of each query so far."""

    def __init__(self, queries: Queries, top: int):
        self.queries = queries
        self.top = top
        self.found: list[list[tuple]] = [[] for _ in queries.keys]

    def take(self, ids: list, sizes: np.ndarray, numbers: np.ndarray, impacts: np.ndarray) -> None:
        """Offer documents, given the terms of each (ascending) and what each
        term adds to the document's score."""
        document = np.repeat(np.arange(len(ids)), sizes)
        sketch = np.zeros(self.queries.n_slots * len(ids), np.int64)
        np.maximum.at(sketch, self.queries.slots[numbers] * len(ids) + document, impacts)
        sketch = sketch.reshape(-1, len(ids))
        width = len(self.queries.vocabulary)
        # A last entry that matches nothing keeps every search within the array.
        places = np.append(document * width + numbers, -1)
        impacts = np.append(impacts, 0)
        for query, held in enumerate(self.queries.terms):
            bounds = sketch[self.queries.slots[held]].sum(axis=0)
            best = self.found[query]
            order = np.flatnonzero(bounds >= max(1, self._least(best)))
            order = order[np.argsort(-bounds[order], kind="stable")]
            for at in range(0, len(order), SCORED):
                if bounds[order[at]] < self._least(best):
                    break
                some = order[at:at + SCORED]
                wanted = some[:, None] * width + held
                where = np.searchsorted(places[:-1], wanted)
                scores = np.where(places[where] == wanted, impacts[where], 0).sum(axis=1)
                best += [(-int(score), ids[i] is None, ids[i]) for i, score in zip(some, scores)
                         if score >= max(1, self._least(best))]
                best.sort(key=lambda hit: hit[:2] if hit[1] else hit)
                del best[self.top:]

    def _least(self, best: list[tuple]) -> int:
        """The score that a document must reach to be among the best."""
        return -best[-1][0] if len(best) == self.top else 0


def search(docs: DataFrame, queries: DataFrame, top: int = 10, id_column: str = "doc_id", text: str = "text",
           query_column: str = "item_id", query_text: str = "text", n_slots: int = SLOTS) -> DataFrame:
    """The ``top`` documents of each query with a score above 0: the query's
    id, ``rank`` (from 1), the document's id and ``score``."""
    source = docs.select(name(id_column).alias("id"), text_of(text).alias("text"))
    asked = queries.select(name(query_column).alias("query"), text_of(query_text).alias("text"))
    total = asked.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    blocks = 1 + total // BLOCK_CHARACTERS
    types = {c: frame.schema[c].dataType.simpleString() for frame, c in ((asked, "query"), (source, "id"))}
    schema = f"query {types['query']}, id {types['id']}, score bigint"
    query_type = to_arrow_type(asked.schema["query"].dataType)

    def of_block(block: int) -> DataFrame:
        texts: dict[object, list[str]] = {}
        for row in asked.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).collect():
            texts.setdefault(row["query"], []).append(row["text"])
        here = Queries(texts, n_slots)
        counted = stored(count_terms(source, here.vocabulary), "term-counts")
        n_docs, n_terms = counted.agg(F.count(F.when(F.col("n") > 0, 1)), F.sum("n")).first()
        frequencies = np.zeros(len(here.vocabulary), np.int64)
        for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            frequencies[term] = df
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1)))
                            for df in frequencies], np.int64)
        shared = docs.sparkSession.sparkContext.broadcast((here, weights))

        def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            asked_here, weight = shared.value
            best = Best(asked_here, top)
            fields = None
            for whole in batches:
                fields = whole.schema
                for start in range(0, whole.num_rows, SKETCHED):
                    batch = whole.slice(start, SKETCHED)
                    sizes = batch.column(2).value_lengths().to_numpy(zero_copy_only=False)
                    numbers = batch.column(2).flatten().to_numpy().astype(np.int64)
                    counts = batch.column(3).flatten().to_numpy()
                    # In Python's integers: the product can pass 64 bits before the division.
                    length = np.array([10 + 90 * n * n_docs // n_terms if n else 10
                                       for n in batch.column(1).to_pylist()], np.int64)
                    impacts = weight[numbers] * (
                        1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(length, sizes)))
                    best.take(batch.column(0).to_pylist(), sizes, numbers, impacts)
            if fields is not None:
                found = [(key, hit[2], -hit[0]) for key, hits in zip(asked_here.keys, best.found) for hit in hits]
                keys, ids, scores = zip(*found) if found else ((), (), ())
                yield pa.record_batch([pa.array(keys, query_type), pa.array(ids, fields.field(0).type),
                                       pa.array(scores, pa.int64())], names=["query", "id", "score"])

        return counted.mapInArrow(rank, schema)

    found = reduce(DataFrame.union, (of_block(b) for b in range(blocks)))
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id")))
    return found.withColumn("rank", place).where(F.col("rank") <= top).select(
        F.col("query").alias(query_column), "rank", F.col("id").alias(id_column), "score")
