"""Chat formatting that is proven reversible for every conversation.

A conversation becomes one text of turns, each ``### role: text </turn>`` and a
newline.  Texts that hold a marker themselves would be misread, so every
rendered conversation is parsed again and compared with its source.  Turns are
first written as they are; where the turns read back differ, markers inside
texts and colons and backslashes inside roles get a backslash, and the check is
repeated and must succeed.  The parser takes it off again, so any text survives.

``loss_spans`` marks the assistant's texts in the formatted text, by code point
and end exclusive, for training on the assistant's words alone.

Rows are ordered by turn, then role and text; null turns come first.  A null
role or text is an empty one.  Repeated rows are repeated turns.  Rows with a
null conversation id form one conversation.  A conversation is one training
example and so one row; conversations are spread over tasks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.columns import as_batch, name

OPEN, AFTER_ROLE, CLOSE = "### ", ": ", " </turn>\n"
LEARNED_ROLE = "assistant"
_MARKER = re.compile(r"(\\*)(###|</turn>)")
_ROLE_SIGN = re.compile(r"[\\:]")
_ROLE = re.compile(r"### ((?:[^:\\]|\\.)*+): ", re.DOTALL)

Turn = tuple[str, str]


def _escape(text: str) -> str:
    return _MARKER.sub(r"\\\1\2", text)


def _unescape(text: str) -> str:
    # Most texts hold no backslash, and seeing that is much faster than looking for markers.
    return _MARKER.sub(lambda m: m[1][1:] + m[2], text) if "\\" in text else text


def render(turns: list[Turn], escaped: bool) -> str:
    if escaped:
        turns = [(_ROLE_SIGN.sub(r"\\\g<0>", role), _escape(text)) for role, text in turns]
    return "".join(OPEN + role + AFTER_ROLE + text + CLOSE for role, text in turns)


def parse(formatted: str) -> tuple[list[Turn], list[tuple[int, int]]] | None:
    """The turns of a formatted text and the spans of the assistant's texts,
    or None if the text isn't a row of turns."""
    turns, spans, at = [], [], 0
    while at < len(formatted):
        opening = _ROLE.match(formatted, at)
        end = formatted.find(CLOSE, opening.end()) if opening else -1
        if end < 0:
            return None
        role = re.sub(r"(?s)\\(.)", r"\1", opening[1])
        turns.append((role, _unescape(formatted[opening.end():end])))
        if role == LEARNED_ROLE:
            spans.append((opening.end(), end))
        at = end + len(CLOSE)
    return turns, spans


def format_turns(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    for escaped in (False, True):
        formatted = render(turns, escaped)
        read = parse(formatted)
        if read and read[0] == turns:
            return formatted, read[1]
    raise ValueError("a conversation does not survive formatting")


def format_conversations(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """One row a conversation: its id, ``formatted`` and ``loss_spans``."""
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv, roles, texts in zip(batch.iloc[:, 0], batch["roles"], batch["texts"]):
                formatted, spans = format_turns(list(zip(roles, texts)))
                rows.append((conv, formatted, [{"start": a, "end": b} for a, b in spans]))
            yield as_batch(rows, [conversation, "formatted", "loss_spans"])

    line = F.struct(name(turn).alias("turn"), F.coalesce(name(role), F.lit("")).alias("role"),
                    F.coalesce(name(text), F.lit("")).alias("text"))
    whole = (rows.groupBy(name(conversation)).agg(F.sort_array(F.collect_list(line)).alias("turns"))
             .select(name(conversation), F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts")))
    kind = whole.schema[0].dataType.simpleString()
    return whole.mapInPandas(write, f"`{conversation}` {kind}, formatted string, "
                             "loss_spans array<struct<start:bigint,end:bigint>>")


def digest(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """What a reader of ``formatted`` recovers: the number of turns, digests of
    all turns and of the assistant's texts, and lengths in code points."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv, text, spans in zip(batch.iloc[:, 0], batch["formatted"], batch["loss_spans"]):
                turns, _ = parse(text)
                learned = "".join(_unescape(text[s["start"]:s["end"]]) for s in spans)
                every = "".join(f"{role}\n{said}\n" for role, said in turns)
                rows.append((conv, len(turns), hashlib.sha256(every.encode()).hexdigest(), len(learned),
                             hashlib.sha256(learned.encode()).hexdigest(), len(text)))
            yield as_batch(rows, columns)

    columns = [conversation, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kind = formatted.schema[conversation].dataType.simpleString()
    return formatted.select(name(conversation), "formatted", "loss_spans").mapInPandas(
        read, f"`{conversation}` {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, "
        "loss_sha256 string, formatted_chars bigint")
