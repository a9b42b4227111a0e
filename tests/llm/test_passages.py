"""Passages shared by documents, also reworded ones and beside common phrases, against plain Python."""

from __future__ import annotations

import random

import numpy as np
import pytest

from planmetrics.llm import compact_windows
from tests.llm.test_text_operators import words


def test_passage_is_the_longest_range_with_that_share():
    rng = np.random.default_rng(2)
    for _ in range(300):
        same = rng.random(rng.integers(1, 40)) < 0.75
        centre = int(rng.integers(len(same)))
        same[centre] = True
        longest = max(b - a for a in range(centre + 1) for b in range(centre + 1, len(same) + 1) if same[a:b].mean() >= 0.8 - 1e-12)
        first, last = compact_windows._passage(same, centre, 0.8)
        assert first <= centre < last and same[first] and same[last - 1] and same[first:last].mean() >= 0.8 - 1e-12
        # Only false values at the ends of a longest range are left out.
        assert any(
            b - a == longest and a <= first and b >= last and not same[a:first].any() and not same[last:b].any()
            for a in range(centre + 1) for b in range(centre + 1, len(same) + 1))


@pytest.mark.parametrize("common", [False, True])
def test_passages_with_two_changed_words_are_found(spark, common):
    # Made-up texts: forty passages in two documents each, two words changed; with ``common``, a phrase of 12 words
    # in each passage also stands in many other documents, and all its runs in the first one.
    rng, phrase, rows = random.Random(5), words(12, 77), []
    for i in range(40):
        passage = [*words(30, 1000 + i).split(), *(phrase.split() if common else words(12, 2000 + i).split()), *words(30, 3000 + i).split()]
        changed = list(passage)
        for place in (rng.randrange(5, 25), rng.randrange(47, 67)):
            changed[place] = f"new{place}"
        for side, held in enumerate((passage, changed)):
            rows.append((100 + 2 * i + side, " ".join([*words(70, 4000 + 2 * i + side).split(), *held, *words(70, 5000 + 2 * i + side).split()])))
    rows += [(i, f"{words(60, 6000 + i)} {phrase} {words(60, 7000 + i)}") for i in range(60)] + [(90, None), (91, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.passages for r in compact_windows.near_duplicate_passages(docs).collect()}
    caught = [i for i in range(100, 180, 2) if any(p["like"] == i and p["first"] < 85 and p["last"] > 127 for p in found.get(i + 1, ()))]
    assert len(caught) >= 36 and not [i for i in found if i < 100]


@pytest.mark.parametrize("others, many", [(1, 100), (15, 100), (15, 3)])
def test_passages_are_found_whose_parts_all_stand_in_other_texts_too(spark, others, many):
    # Made-up texts: five passages in two documents each, two words changed; smaller documents hold two of the three
    # unchanged parts in the same order, but none holds enough of a passage.
    rows = []
    for i in range(5):
        parts = [words(20, 100 * i + part) for part in range(3)]
        texts = [parts[:2], parts[1:]] * others + [parts] * 2
        for n, held in enumerate(texts):
            passage = "".join(f" new{i}x{n}x{place} {part}" for place, part in enumerate(held))
            rows.append((len(rows) + (1000 if len(held) == 3 else 0), words(70, 10_000 + 2 * len(rows)) + passage + " " + words(70, 10_001 + 2 * len(rows))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.passages for r in compact_windows.near_duplicate_passages(docs, many=many).collect()}
    pairs = [i for i, _ in rows if i >= 1000]
    wanted = dict(zip(pairs, (pairs[n ^ 1] for n in range(len(pairs)))))
    assert {i: {(p["first"], p["last"], p["like"]) for p in passages} for i, passages in found.items()} == {i: {(71, 133, like)} for i, like in wanted.items()}


def test_near_duplicate_passages_have_so_many_words_in_a_row():
    rng = np.random.default_rng(3)
    least = compact_windows.common_words(46, 5, 0.8)
    for _ in range(3000):
        # Each edit between two words costs the four runs over it, each changed word five.
        same = np.ones(rng.integers(46, 130), bool)
        for _ in range(rng.integers(1, 8)):
            start = rng.integers(len(same))
            same[start : start + rng.integers(4, 6)] = False
        if same[0] and same[-1] and same.mean() >= 0.8:
            edges = np.flatnonzero(np.diff(np.concatenate([[0], same, [0]])))
            assert (edges[1::2] - edges[::2]).max() + 4 >= least


def test_repeated_word_is_found_in_a_text_that_repeats_it_less(spark):
    # Made-up texts: one repeats a word sixty times, another six times.
    rows = [(1, f"{words(70, 1)} {'again ' * 60}{words(70, 2)}"), (2, f"{words(70, 3)} {'again ' * 6}{words(70, 4)}"), (3, words(150, 5))]
    found = compact_windows.near_duplicate_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, [p["like"] for p in r.passages]) for r in found] == [(1, [2])]


def test_texts_to_compare_are_told_by_the_rarest_runs_that_a_passage_needs(spark):
    # Around string 1, forty runs stand in a thousand texts and thirty in five: no 46 runs do without the latter.
    # Around string 2, all runs of a passage stand in a thousand texts. Around string 3, there is none.
    runs = [(1, 7, [0], r, [r], 1000 if r < 40 else 5) for r in range(70)]
    runs += [(2, 7, [100], r, [r], 1000 if r < 160 else 5) for r in range(100, 170)]
    runs += [(3, 7, [200], r, [r], 5) for r in range(200, 220)]
    telling = compact_windows._telling(spark.createDataFrame(runs, "hash long, id long, at array<int>, run long, places array<int>, n long"), 46, 0.9)
    found = {}
    for r in telling.collect():
        found.setdefault(r["hash"], set()).add(r.run)
    assert found[1] == set(range(40, 70)) and found[2] == set(range(100, 170))
