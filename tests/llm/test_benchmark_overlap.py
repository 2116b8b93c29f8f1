"""Benchmark items in texts written for the tests."""

from __future__ import annotations

from itertools import combinations

import pytest

from starling.llm.benchmark_overlap import MIN_AGREEMENT, ItemIndex, find_overlaps


@pytest.mark.parametrize("length", range(11, 16))
def test_every_placement_of_replaced_words_is_found(length):
    item = [f"w{i}" for i in range(length)]
    index = ItemIndex([(1, " ".join(item))])
    replaced = int(length * (1 - MIN_AGREEMENT) + 1e-9)
    for places in combinations(range(length), replaced):
        text = " ".join("other" if i in places else w for i, w in enumerate(item))
        found = index.overlaps(f"before it {text} and after")
        assert found == [(1, 2, length - replaced, (length - replaced) / length)]
    for places in combinations(range(length), replaced + 1):
        text = " ".join("other" if i in places else w for i, w in enumerate(item))
        assert not index.overlaps(text)


def test_short_items_do_not_match_ordinary_sentences(spark):
    items = [(1, "Paris"), (2, "who wrote the first novel"), (3, "?"), (3, "Paris")]
    docs = [(1, "We saw Paris in spring"), (2, "paris!"), (3, "Nobody knows who wrote the first novel."),
            (4, "who wrote the second novel"), (5, "")]
    found = find_overlaps(spark.createDataFrame(docs, "doc_id int, text string"),
                          spark.createDataFrame(items, "item_id int, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(2, 1), (2, 3), (3, 2)]


def test_items_that_share_a_passage_are_found_at_each_place():
    shared = " ".join(f"s{i}" for i in range(15))
    index = ItemIndex([("a", f"{shared} end of a"), ("b", f"start of b {shared}")])
    assert [(i, first) for i, first, _, _ in index.overlaps(f"x y z {shared} q")] == [("a", 3), ("b", 0)]
