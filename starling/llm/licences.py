"""Licence notices in documents, by a positional index of rare words.

``TEMPLATES`` holds the notices to recognise, full texts and short references.  Each is indexed under the few of
its words that are rarest in the whole corpus (highest inverse document
frequency).  A document's words look up these postings; every posting proposes
where the notice would begin, and only beginnings that several rare words
agree on are checked.  There the notice's mandatory phrase must stand word for
word, and the share of all template words in place is the match's score.

Fixed phrases (``PHRASES``) are labelled wherever their words stand in a row.

Null and blank texts have no words and no labels.  Repeated rows get the same
answer each, an empty table an empty result; in a corpus without documents that
hold a template word, all words count as equally rare.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.columns import ASCII_LOWER, ASCII_UPPER, as_batch, name

#: Words that stand in a row, and the label they give.
PHRASES = {
    ("cc", "by"): "cc-by",
    ("general", "public", "license"): "gpl",
    ("all", "rights", "reserved"): "reserved",
}
#: (Label, notice, the part of it that must be there word for word).
TEMPLATES = (
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("apache-2.0", "licensed under the apache license 2 0", "apache license 2 0"),
    ("gpl-3.0", "licensed under the gnu general public license version 3",
     "gnu general public license version 3"),
    ("gpl-3.0", "licensed under the gnu gpl v3", "gnu gpl v3"),
    ("cc-by-4.0", "licensed under cc by 4 0", "cc by 4 0"),
    ("cc-by-4.0", "licensed under a creative commons attribution 4 0 international license",
     "creative commons attribution 4 0"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    ("cc-by-sa-4.0", "licensed under a creative commons attribution sharealike 4 0 international license",
     "creative commons attribution sharealike 4 0"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    ("cc-by-nc-4.0", "licensed under a creative commons attribution noncommercial 4 0 international license",
     "creative commons attribution noncommercial 4 0"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
     "software and associated documentation files", "hereby granted free of charge"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "licensed under the mit license", "mit license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or "
     "without fee is hereby granted", "with or without fee"),
    ("isc", "released under the isc license", "isc license"),
    ("isc", "licensed under the isc license", "isc license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are "
     "permitted", "source and binary forms"),
    ("bsd", "released under the bsd license", "bsd license"),
    ("bsd", "licensed under the bsd license", "bsd license"),
    ("bsd", "licensed under the bsd 2 clause license", "bsd 2 clause license"),
    ("bsd", "licensed under the bsd 3 clause license", "bsd 3 clause license"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0",
     "mozilla public license v 2 0"),
    ("mpl-2.0", "licensed under the mozilla public license version 2 0", "mozilla public license version 2 0"),
    ("mpl-2.0", "licensed under the mozilla public license 2 0", "mozilla public license 2 0"),
)
RARE_WORDS = 3
MIN_AGREEING = 2
MIN_SCORE = 0.6

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = str.maketrans(ASCII_UPPER, ASCII_LOWER)
_VOCABULARY = frozenset(w for _, notice, _ in TEMPLATES for w in notice.split())


def words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").translate(_LOWER))


def document_frequencies(docs: DataFrame, text: str = "text") -> dict[str, int]:
    """In how many documents each template word occurs, and under "" the
    number of documents.  The answer is no longer than the templates."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            seen[""] += len(batch)
            for x in batch.iloc[:, 0]:
                seen.update(_VOCABULARY.intersection(words(x)))
        yield as_batch(seen.items(), ["word", "n"])

    counted = docs.select(name(text).cast("string")).mapInPandas(count, "word string, n bigint")
    return {r["word"]: r["n"] for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def rare_word_index(frequencies: dict[str, int]) -> dict[str, list[tuple[int, int]]]:
    """Word: (place of the notice in TEMPLATES, position in the notice), for each
    notice's rarest words."""
    total = frequencies.get("", 0)
    idf = {w: math.log((total + 1) / (frequencies.get(w, 0) + 1)) for w in _VOCABULARY}
    index = defaultdict(list)
    for template, (_, notice, _) in enumerate(TEMPLATES):
        listed = notice.split()
        for word in sorted(set(listed), key=lambda w: (-idf[w], w))[:RARE_WORDS]:
            index[word] += [(template, at) for at, w in enumerate(listed) if w == word]
    return dict(index)


def _phrase_places(found: list[str], where: dict[str, list[int]]) -> list[tuple[int, str]]:
    return [(at, label) for phrase, label in PHRASES.items() for at in where.get(phrase[0], ())
            if tuple(found[at:at + len(phrase)]) == phrase]


def _notices(found: list[str], where: dict[str, list[int]], index: dict) -> dict[str, float]:
    """Label: score of each notice found."""
    agreeing: dict[tuple[int, int], set[str]] = defaultdict(set)
    for word, postings in index.items():
        for at in where.get(word, ()):
            for template, position in postings:
                agreeing[template, at - position].add(word)
    scores: dict[str, float] = {}
    for (template, start), by in agreeing.items():
        if len(by) < MIN_AGREEING:
            continue
        label, *texts = TEMPLATES[template]
        notice, key = (x.split() for x in texts)
        offset = next(i for i in range(len(notice)) if notice[i:i + len(key)] == key)
        if start + offset < 0 or found[start + offset:start + offset + len(key)] != key:
            continue
        in_place = sum(0 <= start + i < len(found) and found[start + i] == w
                       for i, w in enumerate(notice))
        if (score := in_place / len(notice)) >= MIN_SCORE:
            scores[label] = max(score, scores.get(label, 0.0))
    return scores


def scan(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: its number of words, the places of fixed
    phrases, its labels, and the best score of a notice (0 without one)."""
    index = rare_word_index(document_frequencies(docs, text))
    wanted = frozenset(index) | {p[0] for p in PHRASES}

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, x in zip(batch.iloc[:, 0], batch.iloc[:, 1]):
                found = words(x)
                where = defaultdict(list)
                if not wanted.isdisjoint(found):
                    for at, w in enumerate(found):
                        if w in wanted:
                            where[w].append(at)
                places = _phrase_places(found, where)
                notices = _notices(found, where, index)
                starts = [at for at, _ in places]
                base = {label for _, label in places}
                rows.append((doc_id, len(found), len(places), min(starts, default=None),
                             max(starts, default=None), ",".join(sorted(base)),
                             ",".join(sorted(base | set(notices))), max(notices.values(), default=0.0)))
            yield as_batch(rows, columns)

    columns = [id_column, "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    source = docs.select(name(id_column), name(text).cast("string"))
    kind = source.schema[0].dataType.simpleString()
    return source.mapInPandas(look, f"`{id_column}` {kind}, n_words bigint, n_base bigint, first_word bigint, "
                              "last_word bigint, base_labels string, labels string, score double")
