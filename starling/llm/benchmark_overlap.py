"""Benchmark passages in training documents, by spaced-seed hashing.

A spaced seed is a fixed mask over a window of words that ignores some
positions, so a passage is still found after single words were replaced.  The
masked windows of benchmark items and of documents are joined by hash; each
hit fixes where the item would lie in the document, and there the words are
compared one by one.  An overlap counts when some window of ``WINDOW`` words
(the whole item, if shorter) agrees in at least ``MIN_AGREEMENT`` of its places.

Benchmark items go to the tasks in blocks of at most ``BLOCK_CHARACTERS``, so
the lookup table in memory is bounded however large the benchmark is; the
documents are read once for each block and never move.

Words are runs of letters and digits in lower case.  Items with fewer words
than a seed spans are found only where all their words stand in a row.  Those of
fewer than ``SHORTEST_PASSAGE`` words, which ordinary sentences hold too, count only
as the whole text of a document.  Items without words, and null texts on either
side, match nothing.  Repeated items and repeated documents are reported each.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.columns import as_batch, name, text_of

#: 1: the word counts, 0: any word may stand there.  Together they find a window of
#: 15 words wherever three of them were replaced.
SEEDS = ("11011011", "1110010111", "11001010011", "1110100011")
#: Finds two replaced words in items of 11 and 12 words, where the others miss a few.
SHORT_ITEM_SEED, SHORT_ITEM = "110111", 12
WINDOW = 15
MIN_AGREEMENT = 0.8
SHORTEST_PASSAGE = 5
BLOCK_CHARACTERS = 32_000_000

_WORD = re.compile(r"[^\W_]+")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _seed_hashes(ids: np.ndarray, seed: str) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the windows whose counting words are all known
    (ids above zero)."""
    n = len(ids) - len(seed) + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    offsets = [i for i, c in enumerate(seed) if c == "1"]
    known = reduce(np.logical_and, (ids[o:o + n] > 0 for o in offsets))
    starts = np.flatnonzero(known)
    hashes = np.full(len(starts), len(seed), np.uint64)
    for o in offsets:
        hashes = (hashes ^ ids[starts + o].astype(np.uint64)) * _FACTOR
        hashes ^= hashes >> np.uint64(29)
    return starts, hashes


class ItemIndex:
    """The lookup table of one block of benchmark items."""

    def __init__(self, items: list[tuple[object, str]]):
        self.vocabulary: dict[str, int] = {}
        number = self.vocabulary.setdefault
        self.items = [(key, np.array([number(w, len(self.vocabulary) + 1) for w in words(text)], np.int64))
                      for key, text in items]
        self.short: dict[int, list[int]] = defaultdict(list)
        self.by_seed = []
        for i, (_, ids) in enumerate(self.items):
            if 0 < len(ids) < max(map(len, SEEDS)):
                self.short[int(ids[0])].append(i)
        for seed in (*SEEDS, SHORT_ITEM_SEED):
            windows = [_seed_hashes(ids if seed in SEEDS or len(ids) <= SHORT_ITEM else ids[:0], seed)
                       for _, ids in self.items]
            hashes = np.concatenate([np.empty(0, np.uint64), *(h for _, h in windows)])
            starts = np.concatenate([np.empty(0, np.int64), *(s for s, _ in windows)])
            owners = np.repeat(np.arange(len(windows)), [len(h) for _, h in windows])
            order = np.argsort(hashes, kind="stable")
            self.by_seed.append((seed, hashes[order], owners[order].astype(np.int32),
                                 starts[order].astype(np.int32)))

    def overlaps(self, text: str | None) -> list[tuple[object, int, int, float]]:
        """(item, first word, words in place, best agreement) of each item in
        ``text``, at the place where it agrees best."""
        get = self.vocabulary.get
        listed = words(text)
        ids = np.fromiter((get(w, 0) for w in listed), np.int64, len(listed))
        places = set()
        for seed, table, owners, item_starts in self.by_seed:
            if not len(table):
                continue
            starts, hashes = _seed_hashes(ids, seed)
            low, high = (np.searchsorted(table, hashes, side) for side in ("left", "right"))
            for at in np.flatnonzero(high > low):
                found = slice(low[at], high[at])
                places.update(zip(owners[found].tolist(), (starts[at] - item_starts[found]).tolist()))
        for first, items in self.short.items():
            for at in np.flatnonzero(ids == first):
                places.update((i, int(at)) for i in items)
        best: dict[int, tuple] = {}
        for item, start in places:
            agreement, in_place = self._compare(item, ids, start)
            if agreement:
                best[item] = max(best.get(item, (0.0, 0, 0)), (agreement, in_place, -start))
        return [(self.items[i][0], max(0, -start), in_place, agreement)
                for i, (agreement, in_place, start) in sorted(best.items())]

    def _compare(self, item: int, ids: np.ndarray, start: int) -> tuple[float, int]:
        own = self.items[item][1]
        if len(own) < SHORTEST_PASSAGE and len(own) != len(ids):
            return 0.0, 0
        low, high = max(0, -start), min(len(own), len(ids) - start)
        same = np.zeros(len(own) + 1, np.int64)
        same[low + 1:high + 1] = own[low:high] == ids[start + low:start + high]
        total = np.cumsum(same)
        window = min(WINDOW, len(own))
        agreement = float((total[window:] - total[:-window]).max()) / window
        least = MIN_AGREEMENT if len(own) >= max(map(len, SEEDS)) else 1.0
        return (agreement, int(total[-1])) if agreement >= least else (0.0, 0)


def find_overlaps(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text",
                  item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row for each document and benchmark item it holds: both ids,
    ``first_word`` (where the item begins), ``n_matching`` words in place and
    ``agreement`` of the best window."""
    source = docs.select(name(id_column), name(text).cast("string"))
    items = benchmark.select(name(item_column).alias("item"), F.coalesce(
        name(item_text).cast("string"), F.lit("")).alias("text"))
    total = items.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    n_blocks = 1 + total // (BLOCK_CHARACTERS // 2)
    types = [source.schema[0].dataType.simpleString(), items.schema[0].dataType.simpleString()]
    schema = (f"`{id_column}` {types[0]}, `{item_column}` {types[1]}, first_word bigint, "
              "n_matching bigint, agreement double")
    columns = [id_column, item_column, "first_word", "n_matching", "agreement"]

    def of_block(block: int) -> DataFrame:
        here = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == block).collect()
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex([(r["item"], r["text"]) for r in here]))

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = [(doc_id, *hit) for doc_id, x in zip(batch.iloc[:, 0], batch.iloc[:, 1])
                         for hit in index.value.overlaps(x)]
                yield as_batch(found, columns)

        return source.mapInPandas(search, schema)

    return reduce(DataFrame.union, (of_block(b) for b in range(n_blocks)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage.

    Documents are told apart by their text, so null and repeated ids do no harm."""
    keyed = docs.withColumn("__key", F.sha2(text_of(text), 256))
    found = find_overlaps(keyed, benchmark, "__key", text).select("__key").distinct()
    return keyed.join(found, "__key", "left_anti").select(*[name(c) for c in docs.columns])
