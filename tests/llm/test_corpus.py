"""The corpus operations on small hand-built rows, odd ones included.

All texts, addresses, numbers and conversations here are made up.
"""

from __future__ import annotations

import hashlib
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from starling.llm import (
    benchmark_overlap, chat, licences, main_text, mixing, privacy, quality, repeats, simhash, url_rules)

DOCS = "doc_id long, text string, lang string, source string, n_words string"


def _words(n, seed):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    long = _words(300, 1)
    rows = [(0, long, "en"), (1, long, "en"), (2, long.replace(" a", " b", 1), "en"), (3, None, None),
            (4, "", "en"), (5, "one two", "xx"), (6, _words(200, 2) + " " + long[100:400], "de"),
            (7, "x y z " * 40, "en"), (8, _words(4000, 3), "fr"), (9, "é😀 " * 60, None)]
    return spark.createDataFrame([(*r, f"s{r[0] % 2}" if r[0] != 3 else None, "old") for r in rows], DOCS)


def _by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_quality_signals_match_a_plain_count(docs):
    got = _by_id(quality.judge(quality.measure(docs)))
    assert len(got) == 10
    for r in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert (got[r["doc_id"]]["n_words"], got[r["doc_id"]]["n_repeat_words"]) == (len(words), len(covered))
    assert got[0]["kept"] and not got[7]["kept"] and not got[3]["kept"]


def test_simhash_components_match_all_pairs(docs):
    got = _by_id(simhash.near_duplicates(docs))
    prints = {i: int(r["fingerprint"], 16) for i, r in got.items()}
    component = {i: i for i in got}
    for _ in got:
        for a in got:
            for b in got:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    component[a] = component[b] = min(component[a], component[b])
    assert {i: r["component_id"] for i, r in got.items()} == component
    assert got[3]["fingerprint"] == got[4]["fingerprint"] == "0" * 16


@pytest.fixture
def plans(spark, monkeypatch):
    """The plans of all tables that are checkpointed during a test."""
    found, frame = [], type(spark.range(1))
    checkpoint = frame.checkpoint

    def noted(df, *args, **kwargs):
        found.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpoint(df, *args, **kwargs)

    monkeypatch.setattr(frame, "checkpoint", noted)
    return found


def test_linked_fingerprints_are_never_broadcast(spark, plans):
    near = F.xxhash64(F.floor(F.col("id") / 2)).bitwiseXOR(F.col("id") % 2)
    found = simhash.linked_components(spark.range(40).select(near.alias("simhash")))
    assert found.count() == 20
    assert any("SortMergeJoin" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)


def test_finding_the_first_of_each_group_broadcasts_nothing(docs, plans):
    plans.append(simhash.keep_first(docs)._jdf.queryExecution().executedPlan().toString())
    assert not any("Broadcast" in plan for plan in plans)


def test_repeated_bytes_match_brute_force(docs):
    got = _by_id(repeats.remove_repeats(docs))
    seen = set()
    for r in sorted(docs.collect()):
        data = (r["text"] or "").encode()
        strings = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = {i + k for i, s in enumerate(strings) if s in seen for k in range(50)}
        seen |= set(strings)
        assert bytes(got[r["doc_id"]]["kept"]) == bytes(b for i, b in enumerate(data) if i not in gone)


def test_texts_hashed_in_blocks_have_the_same_grams_and_marks():
    data = np.random.default_rng(1).integers(97, 123, 3 * repeats.BLOCK + 5, dtype=np.uint8)
    hashes = repeats.grams(data)
    assert len(hashes) == len(data) - repeats.GRAM + 1
    for at in (0, repeats.BLOCK - 1, repeats.BLOCK, 2 * repeats.BLOCK + 7, len(hashes) - 1):
        assert hashes[at] == repeats.grams(data[at:at + repeats.GRAM])[0]
    width = repeats.LENGTH - repeats.GRAM + 1
    assert (repeats.marks(hashes) == np.lib.stride_tricks.sliding_window_view(hashes, width).min(axis=1)).all()


def test_the_same_parts_in_another_order_are_no_repeat(spark):
    rule = "-" * 30
    texts = [f"{rule}{a}{rule}{b}{rule}" for a, b in (("left", "wing"), ("wing", "left"))]
    got = _by_id(repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert bytes(got[1]["kept"]).decode() == "".join(
        c for i, c in enumerate(texts[1]) if not any(
            texts[1][s:s + 50] in texts[0] for s in range(max(0, i - 49), min(i, len(texts[1]) - 50) + 1)))


def test_benchmark_items_are_found_with_replaced_words(spark):
    item = _words(30, 5)
    changed = item.split()
    changed[10], changed[20] = "zz", "zz"
    rows = [(1, _words(50, 6) + " " + item), (2, " ".join(changed)), (3, _words(400, 7)), (4, None)]
    found = benchmark_overlap.find_overlaps(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(1, 7), (2, 7)]


def test_null_and_repeated_ids_keep_no_copy_and_no_benchmark_passage(spark):
    a, b, c, item = (_words(60, seed) for seed in (21, 22, 23, 24))
    rows = [(1, a), (1, a), (None, a), (None, b), (None, b), (2, c), (2, item), (None, f"{a} {item}")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.keep_first(df)
    assert sorted(map(str, kept.collect())) == sorted(map(str, spark.createDataFrame(
        [(1, a), (None, b), (2, c), (2, item), (None, f"{a} {item}")], df.schema).collect()))
    benchmark = spark.createDataFrame([(0, item)], "item_id long, text string")
    clean = benchmark_overlap.drop_contaminated(df, benchmark)
    assert sorted(map(str, clean.collect())) == sorted(map(str, spark.createDataFrame(rows[:6], df.schema).collect()))


def test_personal_data_and_disclosing_terms(spark):
    rows = [(i, f"the {w} met Zorbax at +1 555 123 4567 {w}") for i, w in enumerate(["rain", "snow", "wind"])]
    rows += [(10 + i, f"the sky number {i}") for i in range(60)]
    rows += [(90, "a@b.c-d_e@f.g, 1.2.3.4 and 256.1.1.1; 4111 1111 1111 1111, 4111 1111 1111 1112"), (91, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    masked = {r["doc_id"]: r["text"] for r in privacy.mask(df).collect()}
    assert masked[90] == "[email][email], [ip] and 256.1.1.1; [card], 4111 1111 1111 1112"
    assert "Zorbax" not in masked[0] and "[phone]" in masked[0] and masked[0].startswith("the rain")
    assert masked[10] == "the sky number 0" and masked[91] is None


def test_personal_data_is_masked_whatever_the_other_columns_are_called(spark):
    rows = [(None, f"the {w} met Zorbax at a@b.cd {w}", "x@y.z", "p") for w in ("rain", "snow", "wind")]
    rows += [(1, f"the sky met number {i}", None, None) for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, email string, term string")
    got = privacy.mask(df)
    assert got.columns == df.columns
    found = [r for r in got.collect() if r["email"]]
    assert sorted(r["text"] for r in found) == [
        f"the {w} met [term] at [email] {w}" for w in ("rain", "snow", "wind")]
    assert {(r["doc_id"], r["email"], r["term"]) for r in found} == {(None, "x@y.z", "p")}


def test_copies_are_one_witness(spark):
    text = "the rain met Zorbax at a@b.cd with Quimby"
    rows = [(i, text) for i in range(5)] + [(10 + i, f"the sky number {i}") for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["text"] for r in privacy.mask(df).where("doc_id < 5").collect()} == {text.replace("a@b.cd", "[email]")}


def test_masking_time_grows_with_the_number_of_addresses(spark):
    def seconds(n):
        df = spark.createDataFrame([(1, "".join(f"u{i}@b.cd é " for i in range(n)))], "doc_id long, text string")
        start = time.monotonic()
        assert privacy.mask(df).first()["text"] == "[email] é " * n
        return time.monotonic() - start

    seconds(100)
    short = seconds(4_000)
    assert seconds(32_000) < 16 * short + 5


def test_base_spans_match_a_plain_search(spark):
    pick = random.Random(9)
    pieces = ["a.b@c.de", "@x.y", "1.2.3.4", "300.1.1.1", "001.2.3.4.5", "4111 1111 1111 1111", "4111-1111", "+1 (555) 123-4567",
              "+12", "+1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6", " ", "é😀", "x", ".", "-", "7", "@", "\n"]
    texts = ["".join(pick.choices(pieces, k=pick.randint(1, 25))) for _ in range(400)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def luhn(digits):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    def holds(kind, match):
        digits = re.sub("[^0-9]", "", match)
        return {"email": True, "ip": all(int(p) <= 255 for p in match.split(".") if kind == "ip"),
                "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]

    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    for r in privacy.with_entities(df).collect():
        for kind, pattern in plain.items():
            assert [(s["start"], s["end"]) for s in r[kind]] == [
                m.span() for m in re.finditer(pattern, r["text"]) if holds(kind, m[0])], (kind, r["text"])


@pytest.mark.parametrize("weights, others, blocks", [
    ({"a": 200.0, "b": 80.0, "c": 80.0, "d": 39.0, "e": 1.0}, 0, 3),
    ({"a": 4.0, "b": 3.0, "c": 2.0}, 17, 150),
    ({"a": 0.5, "b": 1.5}, 20, 30),
    ({"a": 300.0}, 300, 6),
])
def test_every_source_stays_within_one_block_of_its_weight(spark, weights, others, blocks):
    weights_of = weights | {f"other{i}": 1.0 for i in range(others)}
    rows = [(s, int(w * blocks) * mixing.BLOCK) for s, w in weights_of.items()]
    docs = (spark.createDataFrame(rows, "source string, n int")
            .selectExpr("source", "explode(sequence(1, n)) AS i").selectExpr("source", "concat(source, i) AS doc_id"))
    slots = mixing.mix(docs, weights).groupBy((F.col("position") / mixing.BLOCK).cast("long").alias("slot")).agg(
        F.count("*").alias("n"), F.min("source").alias("source"), F.max("source").alias("last")).orderBy("slot").collect()
    assert [r["slot"] for r in slots] == list(range(sum(n for _, n in rows) // mixing.BLOCK))
    total, seen = sum(weights_of.values()), dict.fromkeys(weights_of, 0)
    for at, r in enumerate(slots, 1):
        assert (r["n"], r["source"]) == (mixing.BLOCK, r["last"])
        seen[r["source"]] += 1
        assert all(abs(seen[s] - at * w / total) < 1 for s, w in weights_of.items())


def test_mixing_places_every_row_once(docs):
    got = mixing.mix(docs, {"s0": 3.0}).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(10))
    assert len({r["position"] for r in got}) == 10


@pytest.mark.parametrize("text", ["", "### user: x </turn>\n", "\\", "\\### a", "\\\\</turn>", " </turn>\n### ", None])
def test_any_text_survives_chat_formatting(text):
    turns = [("user", text or ""), ("assistant", text or ""), ("a: b", "end"), (text or "", "\\")]
    formatted, spans = chat.format_turns(turns)
    assert chat.parse(formatted)[0] == turns
    assert len(spans) == 1


def test_chat_digest(spark):
    rows = [(1, 1, "assistant", "yes"), (1, 0, "user", "### q"), (2, None, None, None)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat.digest(chat.format_conversations(df)).collect()}
    assert got[1]["turns_sha256"] == hashlib.sha256(b"user\n### q\nassistant\nyes\n").hexdigest()
    assert got[1]["loss_sha256"] == hashlib.sha256(b"yes").hexdigest()
    assert (got[2]["n_turns"], got[2]["loss_chars"]) == (1, 0)


def test_licence_labels(spark):
    rows = [(1, "x. Licensed under the Apache License, Version 2.0."), (2, "All rights reserved. CC BY"), (3, None)]
    got = _by_id(licences.scan(spark.createDataFrame(rows, "doc_id long, text string")))
    assert (got[1]["base_labels"], got[1]["labels"], got[1]["score"]) == ("", "apache-2.0", 1.0)
    assert (got[2]["base_labels"], got[2]["first_word"], got[2]["last_word"]) == ("cc-by,reserved", 0, 3)
    assert (got[3]["n_words"], got[3]["first_word"]) == (0, None)


def test_short_licence_notices(spark):
    notices = [
        ("Released under the MIT License.", "mit"), ("Licensed under the MIT license", "mit"),
        ("Licensed under CC BY-NC 4.0.", "cc-by,cc-by-nc-4.0"), ("All rights reserved.", "reserved"),
        ("Licensed under the Apache License, Version 2.0.", "apache-2.0"),
        ("This work is licensed under the GNU General Public License, version 3.", "gpl,gpl-3.0"),
        ("Released under the BSD License.", "bsd"), ("Licensed under the BSD 3-Clause License", "bsd"),
        ("Released under the ISC License.", "isc"),
        ("Licensed under the Mozilla Public License, version 2.0.", "mpl-2.0"),
        ("Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "cc-by-sa-4.0"),
        ("They were admitted to MIT. A license is under the table.", "")]
    rows = [(i, f"some words before. {text} And after.") for i, (text, _) in enumerate(notices)]
    got = _by_id(licences.scan(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [got[i]["labels"] for i in range(len(rows))] == [labels for _, labels in notices]


def test_url_rules(spark):
    rows = [(i, f"http://{h}/{p}/{i}.html") for i, (h, p) in enumerate(
        [("a.com", "de"), ("b.com", "de"), ("c.com", "fr"), ("d.com", "fr"), ("x.net", "en")] * 5)]
    rows += [(90, None), (91, "no url"), (92, "HTTP://X.COM?q")]
    rules = [("block", "com", "/de/"), ("allow", "com", "/fr/")]
    got = {r["page_id"]: r for r in url_rules.judge(
        spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert (got[0]["rule"], got[0]["verdict"], got[2]["verdict"]) == ("com/de/", "block", "allow")
    assert (got[90]["host"], got[90]["rule"], got[90]["verdict"]) == ("", None, "allow")
    assert (got[92]["host"], got[92]["path"]) == ("x.com", "")


def test_main_text():
    page = ("<body><nav><a href=x>menu</a></nav><article><h1>Title</h1><p>One &amp; two<br>three<p>Four"
            "<script>var t='</p>'</script></article><div class='ad'>Buy this now, it is very cheap!</div>"
            "<section id=comments><p>I disagree with every word of it.</p></section></body>")
    assert main_text.main_text(page) == "Title\n\nOne & two three\n\nFour"
    assert main_text.main_text(None) == main_text.main_text("<nav>x</nav>") == ""


def test_empty_tables_give_empty_results(docs):
    none = docs.where("doc_id < 0")
    bench = none.select(F.col("doc_id").alias("item_id"), "text")
    for result in (quality.judge(quality.measure(none)), simhash.near_duplicates(none), licences.scan(none),
                   repeats.remove_repeats(none), benchmark_overlap.find_overlaps(none, bench),
                   privacy.find_personal_data(none), mixing.mix(none, {})):
        assert result.count() == 0
