"""The hash tree, sequence packing and ranked search against plain versions.

All texts here are made up.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starling.llm import manifest, packing, search

DOCS = "doc_id long, text string, lang string, source string, n_chars long, tree string, id long, rank int"


def _texts():
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdeé", k=pick.randint(1, 4))) for _ in range(60)]
    texts = [" ".join(pick.choices(words, k=pick.randint(1, 90))) for _ in range(60)]
    texts += [texts[3], texts[3], "", None, "A-B a_b 7É7", " ".join(pick.choices(words, k=9000)), "...", "x" * 3000]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    langs = ["en", "en", "en", "de", None, "é"]
    rows = [(i, t, langs[i % 6] if i != 5 else "alone", None if i % 5 == 0 else "s", None if t is None else len(t),
             "x", 1, 2) for i, t in enumerate(_texts())]
    rows += [rows[7], (None, "no id", "en", "s", 5, "x", 1, 2)]
    return spark.createDataFrame(rows, DOCS)


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(leaves):
    """Root and, for each leaf, its siblings from the bottom up."""
    paths = [[] for _ in leaves]
    level = [(d, [i]) for i, d in enumerate(leaves)]
    while len(level) > 1:
        runs = [level[i:i + 2] for i in range(0, len(level), 2)]
        for run in runs:
            for own, below in run:
                for i in below:
                    paths[i].append("".join(d for d, other in run if other != below))
        level = [(_h(*[d for d, _ in run]), [i for _, below in run for i in below]) for run in runs]
    return level[0][0], paths


@pytest.mark.parametrize("levels", [1, 2, 10])
def test_manifest_matches_a_plain_tree(docs, levels):
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    leaf = manifest.row_digest([F.col(c) for c in fields])
    got = manifest.manifest(docs, leaf, carried={"same": leaf}, levels=levels).withColumn(
        "folded", manifest.fold(F.col("same"), F.col("path"))).collect()

    def plain(r):
        return _h(*["-" if r[c] is None else f"{len(str(r[c]).encode())}:{r[c]}" for c in fields])

    groups = defaultdict(list)
    for r in docs.collect():
        groups[(r["lang"] is not None, (r["lang"] or "").encode())].append((r["doc_id"] is None, r["doc_id"] or 0, plain(r)))
    built = {g: _tree([d for *_, d in sorted(rows)]) for g, rows in groups.items()}
    root, above = _tree([built[g][0] for g in sorted(built)])
    expected = sorted((0 if no_id else doc_id, leaf, built[g][0], root, _h(*path, *up))
                      for g, up in zip(sorted(built), above)
                      for (no_id, doc_id, leaf), path in zip(sorted(groups[g]), built[g][1]))
    assert sorted((r["doc_id"] or 0, r["leaf"], r["subroot"], r["root"], _h(*[s["digest"] for s in r["path"]]))
                  for r in got) == expected
    assert {r["folded"] for r in got} == {root}


def test_an_altered_row_does_not_fold_to_the_root(docs):
    leaf = manifest.row_digest([F.col("doc_id"), F.col("text")])
    other = manifest.row_digest([F.col("doc_id"), F.concat(F.col("text"), F.lit("!"))])
    rows = manifest.manifest(docs.where("text is not null"), leaf, carried={"given": other})
    assert rows.where(manifest.fold(F.col("given"), F.col("path")) == F.col("root")).count() == 0


def test_empty_tables(docs):
    none = docs.where("false")
    assert manifest.manifest(none, manifest.row_digest([F.col("text")])).count() == 0
    assert packing.pack(none).count() == 0
    assert search.search(none, docs, query_column="doc_id").count() == 0
    assert search.search(docs, none, query_column="lang").count() == 0


def test_packed_ids_give_every_document_back(docs):
    import os

    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack(docs).collect()
    parts, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        parts[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        assert r["length"] * 4 == len(r["ids"]) > 0
    expected = defaultdict(list)
    for r in docs.collect():
        expected[r["doc_id"]] += reference.encode(r["text"] or "", add_special_tokens=False).ids + [1]
    assert set(parts) == set(expected)
    for doc_id, pieces in parts.items():
        pieces.sort()
        if doc_id == 7:  # twice in the table
            pieces = pieces[::2]
            expected[7] = expected[7][:len(expected[7]) // 2]
        assert [i for _, ids in pieces for i in ids] == expected[doc_id]
        assert all(start == sum(len(ids) for s, ids in pieces if s < start) for start, _ in pieces)
    for pieces in sequences.values():
        total = 0
        for offset, length in sorted(pieces):
            assert offset == total
            total += length
        assert total <= 2048 and total & (total - 1) == 0


@pytest.mark.parametrize("lengths", [[1100] * 500, list(range(1, 900)), [2048, 4096, 5000, 1], [3] * 50])
def test_sequences_are_whole_for_any_lengths(lengths):
    packer = packing.Packer(max_open=64)
    out = []
    for row, n in enumerate(lengths):
        out += packer.add(row, np.arange(n))
        assert packer.counts.sum() <= 64
    out += packer.finish()
    seen = Counter((row, int(t)) for sequence in out for row, _, tokens in sequence for t in tokens)
    assert len(seen) == sum(lengths) == sum(seen.values())
    sizes = Counter(sum(len(t) for *_, t in sequence) for sequence in out)
    assert sizes[2048] == sum(lengths) // 2048
    assert all(n & (n - 1) == 0 for n in sizes)


def test_a_document_goes_where_squared_counts_become_least():
    pick = random.Random(2)
    packer = packing.Packer(size=40)
    for _ in range(200):
        packer.counts[1:40] = [pick.choice([0, 0, 1, 2, 5]) for _ in range(39)]
        length = pick.randint(1, 39)

        def squares(level):
            counts = packer.counts.copy()
            counts[level] -= 1 if level else 0
            counts[level + length] += 1
            return sum(int(n) ** 2 for n in counts[1:40])

        levels = [0, *[h for h in range(1, 41 - length) if packer.counts[h]]]
        assert squares(packer.level_for(length)) == min(map(squares, levels))


@pytest.mark.parametrize("n_slots", [3, 1024])
def test_search_matches_scoring_every_document(spark, docs, n_slots):
    queries = [(i, t) for i, t in enumerate(_texts()[:12])] + [(90, None), (91, "nowhere zzz"), (92, "é a"), (92, "b")]
    asked = spark.createDataFrame(queries, "item_id long, text string")
    got = defaultdict(list)
    for r in search.search(docs, asked, n_slots=n_slots).orderBy("item_id", "rank").collect():
        got[r["item_id"]].append((r["rank"], r["doc_id"], r["score"]))

    def terms(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]

    rows = [(r["doc_id"], Counter(terms(r["text"]))) for r in docs.collect()]
    n_docs = sum(1 for _, c in rows if c)
    n_terms = sum(c.total() for _, c in rows)
    df = Counter(t for _, c in rows for t in c)
    merged = defaultdict(set)
    for key, text in queries:
        merged[key] |= set(terms(text))
    for key, wanted in merged.items():
        scores = []
        for doc_id, held in rows:
            m = 10 + 90 * held.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10 ** 9 * held[t] // (1000 * held[t] + 8 * m)) for t in wanted if held[t])
            if score:
                scores.append((-score, doc_id is None, doc_id or 0))
        expected = [(i + 1, None if none else d, -s) for i, (s, none, d) in enumerate(sorted(scores)[:10])]
        assert got[key] == expected
