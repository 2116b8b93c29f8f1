"""Packing tokenised documents into training sequences of one length.

Documents are placed as they come, each into one of the windows that are being
filled.  A level array counts the open windows at each fill level, and a document
goes where the sum of the squared counts becomes least, which fills windows up
and keeps their levels apart, so that later documents of any length find a fit.
A document longer than a window is cut: whole windows first, the rest is placed.

Windows that no document fits would be padded.  Instead they are *settled* at the
end of a task, or as soon as ``MAX_OPEN`` are open: pieces of the emptiest windows
fill the gaps of the fullest.  The one window left over at the end is dealt into
sequences whose lengths are powers of two, which trainers take without padding.

Each task packs its own rows, so nothing is shuffled, and a lost task gives the
same sequences again from the same rows.  A null text is an empty one: a document
of its end token only.  Repeated rows are packed each, an empty table gives an
empty result.  Other columns are ignored, whatever their names.  Strings that
look like special tokens are ordinary text.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from starling.llm.columns import name, text_of

SEQUENCE_TOKENS = 2048
MAX_OPEN = 2048
END_TOKEN = 1
VOCABULARY = "byte_bpe_50k.tiktoken"
#: How byte-level BPE cuts a text before it merges: English endings, words,
#: numbers, other signs, white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

#: A piece: (row of the task, first token in the document, tokens).
Piece = tuple[int, int, np.ndarray]


@functools.lru_cache(maxsize=2)
def tokenizer(path: str) -> tiktoken.Encoding:
    """The tokenizer of a file of ranked byte strings."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranked", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


class Packer:
    """Places documents; yields finished sequences as lists of pieces."""

    def __init__(self, size: int = SEQUENCE_TOKENS, max_open: int = MAX_OPEN):
        self.size = size
        self.max_open = max_open
        self.counts = np.zeros(size + 1, np.int64)
        self.windows: list[list[list[Piece]]] = [[] for _ in range(size + 1)]

    def level_for(self, length: int) -> int:
        """The fill level (0: a new window) at which a document of this length
        makes the sum of squared counts least; the fullest of equal ones."""
        before = self.counts[:self.size - length + 1]
        after = self.counts[length:]
        # Taking one window from level h and adding one at level h + length.
        change = 2 * (after - before) + 2
        change[0] = 2 * after[0] + 1
        change[-1] = 1 - 2 * before[-1]  # the window is full and leaves
        change[1:][before[1:] == 0] = np.iinfo(np.int64).max
        return len(change) - 1 - int(np.argmin(change[::-1]))

    def add(self, row: int, tokens: np.ndarray) -> Iterator[list[Piece]]:
        rest = len(tokens) - len(tokens) % self.size
        for start in range(0, rest, self.size):
            yield [(row, start, tokens[start:start + self.size])]
        if rest == len(tokens):
            return
        piece = (row, rest, tokens[rest:])
        length = len(tokens) - rest
        level = self.level_for(length)
        window = []
        if level:
            window = self.windows[level].pop()
            self.counts[level] -= 1
        window.append(piece)
        if level + length == self.size:
            yield window
            return
        self.windows[level + length].append(window)
        self.counts[level + length] += 1
        if self.counts.sum() > self.max_open:
            yield from self.settle()

    def settle(self) -> Iterator[list[Piece]]:
        """Fill the fullest open windows with pieces of the emptiest; one
        window at most stays open."""
        open_windows = [(level, w) for level, held in enumerate(self.windows) for w in held]
        self.counts[:] = 0
        self.windows = [[] for _ in range(self.size + 1)]
        first = 0
        spare: list[Piece] = []
        while len(open_windows) > first:
            level, window = open_windows.pop()
            while level < self.size:
                if not spare:
                    if len(open_windows) == first:
                        break
                    spare = open_windows[first][1]
                    first += 1
                row, start, tokens = spare.pop()
                gap = self.size - level
                window.append((row, start, tokens[:gap]))
                level += min(gap, len(tokens))
                if len(tokens) > gap:
                    spare.append((row, start + gap, tokens[gap:]))
            if level == self.size:
                yield window
            else:
                spare = window
        if spare:
            level = sum(len(tokens) for _, _, tokens in spare)
            self.windows[level].append(spare)
            self.counts[level] = 1

    def finish(self) -> Iterator[list[Piece]]:
        """The sequences still open, without padding."""
        yield from self.settle()
        for level in np.flatnonzero(self.counts):
            left = self.windows[level].pop()[::-1]
            for length in (1 << bit for bit in reversed(range(int(level).bit_length())) if level >> bit & 1):
                sequence = []
                while length:
                    row, start, tokens = left.pop()
                    sequence.append((row, start, tokens[:length]))
                    if len(tokens) > length:
                        left.append((row, start + length, tokens[length:]))
                    length -= len(sequence[-1][2])
                yield sequence
        self.counts[:] = 0


def pack(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
         vocabulary: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of all sequences: the document's id, ``start`` (tokens of the
    document before the piece), ``length``, ``ids`` (little-endian unsigned 32-bit
    numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` (tokens of the sequence
    before the piece).

    ``vocabulary`` is a path that every executor can open; by default the
    byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    source = docs.select(name(id_column), text_of(text).alias("__text"))
    id_type = source.schema[0].dataType.simpleString()
    schema = (f"`{id_column}` {id_type}, start bigint, length bigint, ids binary, doc_tokens bigint, "
              "sequence_id bigint, offset bigint")

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)).encode_ordinary
        packer = Packer(size)
        known: dict[int, list] = {}  # row: id, tokens, tokens not yet given out
        next_id = TaskContext.get().partitionId() << 33
        row = 0
        id_field = None

        def as_rows(sequences: Iterator[list[Piece]]) -> Iterator[tuple]:
            nonlocal next_id
            for sequence in sequences:
                offset = 0
                for of, start, tokens in sequence:
                    doc = known[of]
                    yield doc[0], start, len(tokens), tokens.tobytes(), doc[1], next_id, offset
                    offset += len(tokens)
                    doc[2] -= len(tokens)
                    if not doc[2]:
                        del known[of]
                next_id += 1

        def as_batch(rows: list[tuple]) -> pa.RecordBatch:
            types = [id_field, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = [id_column, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            columns = zip(*rows) if rows else [[]] * len(names)
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        for batch in batches:
            id_field = batch.schema.field(0).type
            out = []
            for key, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = np.array([*encode(content.as_py()), END_TOKEN], "<u4")
                known[row] = [key, len(tokens), len(tokens)]
                out += as_rows(packer.add(row, tokens))
                row += 1
                if len(out) >= 4096:
                    yield as_batch(out)
                    out = []
            yield as_batch(out)
        if id_field is not None:
            yield as_batch(list(as_rows(packer.finish())))

    return source.mapInArrow(pack_task, schema)
