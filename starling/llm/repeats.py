"""Passages that repeat across documents, removed byte by byte.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a
document with a smaller id.

Equal strings are brought together by content: every string of ``LENGTH`` bytes
has a *mark*, the smallest hash among its ``GRAM``-byte pieces, and neighbouring
strings mostly share theirs.  A document is cut into stretches of strings with
one mark, and the stretches are dealt to shards by mark, so equal strings always
meet in one shard.  Within a shard, whole stretches that are equal are settled at
once; for the first holders of the others a suffix array is built by
Larsson-Sadakane refinement in numpy: suffixes are ranked by their first 8
bytes, then 16, then 32, re-ranking only ranks that several suffixes share, and
ranks at two places give the order over all ``LENGTH`` bytes.

Texts are compared as UTF-8; a null text is an empty one.  Rows with a null id
keep their whole text and remove nothing elsewhere.  Repeated rows of one id don't
remove each other.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.columns import as_batch, name, text_of

LENGTH = 50
GRAM = 16
SHARD_BYTES = 6_000_000
CHUNK_BYTES = 4_000_000
#: Positions hashed at once, so few that they stay in a core's cache.
BLOCK = 1 << 14

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hashes of strings made of a string hashed in ``a`` and one in ``b``."""
    h = (a * _MIX) ^ b
    h ^= h >> np.uint64(32)
    return h * _MIX


def _by_block(of_block: Callable[[np.ndarray], np.ndarray], values: np.ndarray, width: int) -> np.ndarray:
    """``of_block`` over ``values``, where each result depends on ``width`` values."""
    out = np.empty(max(0, len(values) - width + 1), np.uint64)
    for start in range(0, len(out), BLOCK):
        out[start:start + BLOCK] = of_block(values[start:start + BLOCK + width - 1])
    return out


def grams(data: np.ndarray) -> np.ndarray:
    """The hash of the GRAM bytes from each position on."""
    return _by_block(_grams, data, GRAM)


def _grams(data: np.ndarray) -> np.ndarray:
    h = data.astype(np.uint64) + np.uint64(1)
    size = 1
    while size * 2 <= GRAM:
        h = _joined(h[:-size], h[size:])
        size *= 2
    if rest := GRAM - size:
        h = _joined(h[:-rest], h[rest:])
    return h ^ (h >> np.uint64(29))


def marks(hashes: np.ndarray) -> np.ndarray:
    """The smallest gram hash in the LENGTH bytes from each position on."""
    return _by_block(_marks, hashes, LENGTH - GRAM + 1)


def _marks(hashes: np.ndarray) -> np.ndarray:
    width, size, low = LENGTH - GRAM + 1, 1, hashes
    while size * 2 <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    rest = width - size
    return np.minimum(low[:-rest], low[rest:]) if rest else low


def stretches(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of strings and mark of each stretch.  ``hashes`` are the grams
    of documents one after another, ``first`` is where each begins and the end."""
    low = marks(hashes)
    if not len(low):
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),)
    inside = np.ones(len(low) + 1, bool)
    for end in first[1:]:
        inside[max(0, end - LENGTH + 1):end] = False
    inside = inside[:len(low)]
    change = np.ones(len(low), bool)
    change[1:] = (low[1:] != low[:-1]) | ~inside[:-1]
    starts = np.flatnonzero(change & inside)
    breaks = np.append(np.flatnonzero(change | ~inside), len(low))
    return starts, breaks[np.searchsorted(breaks, starts, side="right")] - starts, low[starts]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """starts[0], starts[0]+1, ... for each start and size, one after another."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


def _digests(hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One number for the bytes of each stretch, from the grams in it and their
    places, as texts of repeating parts can hold the same grams in another order."""
    def between(values: np.ndarray) -> np.ndarray:
        total = np.append(np.uint64(0), np.cumsum(values))
        return total[starts + sizes + LENGTH - GRAM] - total[starts]

    every = between(hashes)
    placed = between(hashes * np.arange(len(hashes), dtype=np.uint64)) - starts.astype(np.uint64) * every
    return _joined(every, placed) + sizes.astype(np.uint64)


def _holders(mark: np.ndarray, digest: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that puts equal stretches together, where each new one begins in
    it, and the smallest document that holds it."""
    order = np.lexsort((doc, digest, mark))
    leads = np.append(True, (np.diff(mark[order]) != 0) | (np.diff(digest[order]) != 0))
    return order, leads, doc[order][np.maximum.accumulate(np.where(leads, np.arange(len(order)), 0))]


def _packed(heads: np.ndarray) -> bytes:
    """Rows of (document, start, size) so that they compress well: documents as
    steps, and all first bytes together, then all second ones, and so on."""
    steps = heads.astype("<i8")
    steps[1:, 0] -= heads[:-1, 0]
    return np.ascontiguousarray(steps.view(np.uint8).T).tobytes()


def _unpacked(raw: np.ndarray) -> np.ndarray:
    """Documents, starts and sizes from the bytes of :func:`_packed`."""
    heads = np.ascontiguousarray(raw.reshape(24, -1).T).view("<i8").T.copy()
    heads[0] = np.cumsum(heads[0])
    return heads


def _cut(batches: Iterator[pd.DataFrame], n_shards: int) -> Iterator[pd.DataFrame]:
    """Shard and packed stretches (documents, starts, sizes, bytes).  A stretch
    that an earlier document of the same chunk holds too is settled: it goes
    without its bytes and with a negative size, so copies cost little."""
    pack = zstandard.ZstdCompressor(level=6)

    def flush(ids: list, texts: list) -> pd.DataFrame:
        first = np.cumsum([0, *map(len, texts)])
        data = np.frombuffer(b"".join(texts), np.uint8)
        hashes = grams(data)
        starts, sizes, mark = stretches(hashes, first)
        if not len(starts):
            return as_batch([], ["shard", "n", "packed"])
        shard = (mark >> np.uint64(7)) % np.uint64(n_shards)
        order = np.argsort(shard, kind="stable")
        cuts = np.flatnonzero(np.diff(shard[order].astype(np.int64), prepend=-1))
        owner = np.searchsorted(first, starts, side="right") - 1
        doc = np.asarray(ids, np.int64)[owner]
        equal, _, holder = _holders(mark, _digests(hashes, starts, sizes), doc)
        settled = np.zeros(len(starts), bool)
        settled[equal] = doc[equal] > holder
        rows = []
        for part in np.split(order, cuts[1:]):
            at, n, done = starts[part], sizes[part], settled[part]
            heads = np.column_stack([doc[part], at - first[owner[part]], np.where(done, -n, n)])
            body = data[_ranges(at[~done], n[~done] + LENGTH - 1)]
            rows.append((int(shard[part[0]]), len(part), pack.compress(_packed(heads) + body.tobytes())))
        return as_batch(rows, ["shard", "n", "packed"])

    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.iloc[:, 0], batch.iloc[:, 1]):
            ids.append(doc_id)
            texts.append(text.encode())
            size += len(texts[-1])
            if size >= CHUNK_BYTES:
                yield flush(ids, texts)
                ids, texts, size = [], [], 0
    if ids:
        yield flush(ids, texts)


def _eight_bytes(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position on as one number, in byte order."""
    head = data.astype(np.uint64)
    for size in (1, 2, 4):
        head = (head[:-size] << np.uint64(8 * size)) | head[size:]
    return head


def suffix_ranks(data: np.ndarray) -> np.ndarray:
    """Ranks of the suffixes of ``data`` by their first 32 bytes: equal where
    these are equal.  Past the end counts as smallest."""
    head = _by_block(_eight_bytes, np.concatenate([data, np.zeros(7, np.uint8)]), 8)
    order = np.argsort(head)
    rank = np.empty(len(data), np.int64)
    sorted_head = head[order]
    starts = np.maximum.accumulate(np.where(np.append(True, sorted_head[1:] != sorted_head[:-1]),
                                            np.arange(len(data)), 0))
    rank[order] = starts
    for step in (8, 16):
        # Only ranks that several suffixes share can change; they sort within their places.
        shared = np.bincount(rank, minlength=len(data))[rank] > 1
        open_ = np.flatnonzero(shared)
        if not len(open_):
            break
        ahead = np.where(open_ + step < len(data), rank[np.minimum(open_ + step, len(data) - 1)] + 1, 0)
        order = np.lexsort((ahead, rank[open_]))
        group, key = rank[open_][order], ahead[order]
        new_group = np.append(True, group[1:] != group[:-1])
        new_key = new_group | np.append(True, key[1:] != key[:-1])
        places = np.arange(len(order))
        offset = places - np.maximum.accumulate(np.where(new_group, places, 0))
        lead = np.maximum.accumulate(np.where(new_key, places, 0))
        refined = rank.copy()
        refined[open_[order]] = group + offset[lead]
        rank = refined
    return rank


def _settle(packed: pd.DataFrame) -> pd.DataFrame:
    """The strings of one shard that also start in an earlier document: document,
    and (start, number) of each run of them."""
    unpack = zstandard.ZstdDecompressor()
    heads, bodies, every_mark, every_digest, found = [], [], [], [], []
    for n, blob in zip(packed["n"], packed["packed"]):
        raw = np.frombuffer(unpack.decompress(blob), np.uint8)
        head, body = _unpacked(raw[:24 * n]), raw[24 * n:]
        done = head[2] < 0
        found.append(np.column_stack([head[0][done], head[1][done], -head[2][done]]))
        if done.all():
            continue
        head = head[:, ~done]
        at = np.cumsum(head[2] + LENGTH - 1) - (head[2] + LENGTH - 1)
        hashes = grams(body)
        heads.append(head)
        bodies.append(body)
        every_mark.append(marks(hashes)[at])
        every_digest.append(_digests(hashes, at, head[2]))
    doc, start, size = np.concatenate(heads, axis=1) if heads else np.empty((3, 0), np.int64)
    if not len(doc):
        return pd.DataFrame(np.concatenate(found), columns=["doc", "start", "n"])
    body, mark = np.concatenate(bodies), np.concatenate(every_mark)
    del bodies
    spans = size + LENGTH - 1
    at = np.cumsum(spans) - spans

    order, leads, holder = _holders(mark, np.concatenate(every_digest), doc)
    doc_in_order = doc[order]
    new_mark = np.append(True, np.diff(mark[order]) != 0)
    whole = order[doc_in_order > holder]
    found.append(np.column_stack([doc[whole], start[whole], size[whole]]))

    # First holders of stretches whose mark has others: compare string by string.
    stretches_of_mark = np.bincount(np.cumsum(new_mark) - 1, weights=leads)[np.cumsum(new_mark) - 1]
    rest = order[(doc_in_order == holder) & (stretches_of_mark > 1)]
    if len(rest):
        text = body[_ranges(at[rest], spans[rest])]
        begin = np.cumsum(spans[rest]) - spans[rest]
        rank = suffix_ranks(text)
        places = _ranges(begin, size[rest])
        one, two = rank[places], rank[places + LENGTH - 32]
        owner = np.repeat(doc[rest], size[rest])
        order = np.lexsort((owner, two, one))
        lead = np.append(True, (one[order][1:] != one[order][:-1]) | (two[order][1:] != two[order][:-1]))
        first = owner[order][np.maximum.accumulate(np.where(lead, np.arange(len(order)), 0))]
        covered = np.zeros(len(order), bool)
        covered[order] = owner[order] > first
        offset = _ranges(start[rest], size[rest])[covered]
        of = owner[covered]
        run = np.flatnonzero(np.append(True, (np.diff(offset) != 1) | (np.diff(of) != 0))) if len(of) else []
        if len(run):
            found.append(np.column_stack([of[run], offset[run], np.diff(np.append(run, len(of)))]))
    rows = np.concatenate(found)
    return pd.DataFrame({"doc": rows[:, 0], "start": rows[:, 1], "n": rows[:, 2]})


def _removed(text: bytes, runs) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(text, np.uint8)
    edge = np.zeros(len(data) + 1, np.int64)
    for run in runs if runs is not None else ():
        edge[run["start"]] += 1
        edge[run["start"] + run["n"] + LENGTH - 1] -= 1
    return data, np.cumsum(edge)[:-1] > 0


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its id, ``kept`` (the remaining bytes),
    and the numbers of bytes, removed bytes and removed runs.  Ids are whole
    numbers."""
    slim = docs.select(name(id_column).cast("bigint").alias("id"), text_of(text).alias("text"))
    total = slim.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = 1 + total // SHARD_BYTES

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _cut(batches, n_shards)

    @F.pandas_udf("binary")
    def pack(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        packer = zstandard.ZstdCompressor()
        for batch in batches:
            yield pd.Series([packer.compress(x.encode()) for x in batch], dtype=object)

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            rows = []
            for doc_id, x, runs in zip(batch["id"], batch["packed"], batch["runs"]):
                data, gone = _removed(unpacker.decompress(x), runs)
                n_runs = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                rows.append((None if pd.isna(doc_id) else int(doc_id), data[~gone].tobytes(), len(data),
                             int(gone.sum()), n_runs))
            yield as_batch(rows, [id_column, "kept", "n_bytes", "n_removed", "n_spans"])

    covered = (slim.where("id is not null").mapInPandas(cut, "shard bigint, n bigint, packed binary")
               .groupBy("shard").applyInPandas(_settle, "doc bigint, start bigint, n bigint")
               .groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias("runs")))
    # Texts are shuffled once more to meet their runs, and go packed.
    return slim.select("id", pack("text").alias("packed")).join(
        covered, F.col("id") == F.col("doc"), "left").select("id", "packed", "runs").mapInPandas(
        finish, f"`{id_column}` bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")

