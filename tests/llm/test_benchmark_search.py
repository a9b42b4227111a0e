"""Benchmark passages held word for word are found whatever the size of the collection."""

from __future__ import annotations

import difflib

import numpy as np
import pyarrow as pa
import pytest

from planmetrics.llm import latent_search
from planmetrics.llm.text_arrays import Words, text_blocks
from tests.llm.test_text_operators import words


def search(spark, rows: list[tuple[int, str | None]], items: list[tuple[int, str]]) -> set[tuple[int, int]]:
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'kept' matches")
    space = latent_search.fit(docs, [text for _, text in items])
    found = latent_search.matches(docs, items, space, ["doc_id", "matches"]).collect()
    assert len(found) == len(rows)
    return {(r.doc_id, m.item_id) for r in found for m in r.matches}


@pytest.mark.parametrize("size", [1, 3, 10])
def test_exact_items_are_found_in_small_collections(spark, size):
    # Made-up items, long and short, each in one document.
    items = [(i, words((40, 12, 3)[i % 3], 700 + i)) for i in range(size)]
    rows = [(i, f"{words(60, 800 + i)} {text}, {words(60, 900 + i)}") for i, text in items]
    assert search(spark, rows, items) == {(i, i) for i in range(size)}


def test_found_items_share_the_words_that_a_plain_comparison_counts(spark):
    # Made-up items with more and more words changed, all sharing one phrase with every document.
    phrase, items, rows = words(6, 1), [], []
    for i in range(12):
        item = (words(30, 50 + i) + " " + phrase).split()
        held = [w if (k * 7 + i) % 36 >= 3 * i else f"new{k}" for k, w in enumerate(item)]
        items.append((i, " ".join(item)))
        rows.append((i, " ".join([*words(80, 150 + i).split(), *held, *words(80, 250 + i).split()])))
    found = search(spark, [*rows, (98, None), (99, "")], items)
    for i, text in items:
        for j, held in rows:
            same = sum(b.size for b in difflib.SequenceMatcher(None, text.split(), held.split(), autojunk=False).get_matching_blocks()) / 36
            if abs(same - 0.7) > 0.2:  # near the limit the last words decide as well
                assert ((j, i) in found) == (same > 0.7), (i, j, same)


def test_latent_space_knows_the_words_of_every_document(spark):
    # Made-up documents: fifty common pairs of words, and fifty that stand in one document each.
    pairs = [f"left{i} right{i}" for i in range(100)]
    rows = [(i, pairs[i % 50]) for i in range(4000)] + [(4000 + i, pairs[50 + i]) for i in range(50)]
    space = latent_search.fit(spark.createDataFrame(rows, "doc_id long, text string"), [words(20, 1)])
    _, data, offsets = next(text_blocks(pa.array(pairs)))
    vectors = space.vectors[latent_search._buckets(Words(data, offsets))].astype(float)
    left, right = vectors[::2], vectors[1::2]
    cosine = (left * right).sum(1) / (np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1) + 1e-9)
    assert (cosine > 0.9).sum() >= 97  # a few words may share a bucket
