"""Repeated strings against plain Python: maximal repeats, all their occurrences, and crowded anchors."""

from __future__ import annotations

import collections
import itertools
import random

import pytest

from planmetrics.llm import repeated_strings
from tests.llm.test_text_operators import TEXTS, words


def test_prefix_intervals_are_all_groups_that_begin_alike():
    rng = random.Random(1)
    for _ in range(200):
        texts = ["".join(rng.choices("ab", k=rng.randrange(6))).encode() for _ in range(rng.randrange(1, 9))]
        found = {(n, frozenset(same)) for n, same in repeated_strings.prefix_intervals(texts, list(range(len(texts))), 1)}
        wanted = set()
        for text, n in itertools.product(texts, range(1, 6)):
            same = [i for i, other in enumerate(texts) if len(text) >= n and other[:n] == text[:n]]
            if len(same) > 1 and (any(len(texts[i]) == n for i in same) or len({texts[i][: n + 1] for i in same}) > 1):
                wanted.add((n, frozenset(same)))
        assert found == wanted


def test_maximal_repeats_extend_to_neither_side():
    rng = random.Random(2)
    for _ in range(200):
        sides = [tuple("".join(rng.choices("ab", k=rng.randrange(5))) for _ in range(2)) for _ in range(rng.randrange(2, 7))]
        pieces, leads = [f"{a}X{b}".encode() for a, b in sides], [len(a) for a, _ in sides]
        found = {(before, after, frozenset(same)) for before, after, same in repeated_strings.maximal_repeats(pieces, leads, 3)}
        wanted = set()
        for before, after in itertools.product(range(5), range(1, 6)):
            groups = collections.defaultdict(set)
            for i, (piece, lead) in enumerate(zip(pieces, leads)):
                if lead >= before and len(piece) - lead >= after:
                    groups[piece[lead - before : lead + after]].add(i)
            for same in groups.values():
                further = [{pieces[i][leads[i] - before - 1 : leads[i] - before] if leads[i] > before else i for i in same}]
                further.append({pieces[i][leads[i] + after : leads[i] + after + 1] or i for i in same})
                if len(same) > 1 and before + after >= 3 and all(len(x) > 1 for x in further):
                    wanted.add((before, after, frozenset(same)))
        assert found == wanted


# Made-up texts: a line below the length in changing company, one above it, and the odd rows of the other tests.
LINE, LONGER = words(30, 40)[:170], words(50, 41)[:230]
CROWD = [f"{words(30, 50 + i)} {(LINE, LONGER)[i % 2]} {words(30, 90 + i)}" for i in range(40)] + TEXTS


@pytest.mark.parametrize("most", [400, 5])
def test_repeats_and_what_is_left_of_crowds(spark, monkeypatch, most):
    monkeypatch.setattr(repeated_strings, "PIECES_PER_ANCHOR", most)
    docs = spark.createDataFrame(list(enumerate(CROWD)), "doc_id long, text string").repartition(3)
    data = [(t or "").encode() for t in CROWD]
    seen = collections.Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    covered = [{b for s in range(len(d) - 199) if seen[d[s : s + 200]] > 1 for b in range(s, s + 200)} for d in data]
    for r in repeated_strings.without_repeats(docs).collect():
        assert bytes(r.kept) == bytes(b for i, b in enumerate(data[r.doc_id]) if i not in covered[r.doc_id])
        assert (r.n_bytes, r.n_removed) == (len(data[r.doc_id]), len(covered[r.doc_id]))
    strings = collections.defaultdict(set)
    for r in repeated_strings.repeats(docs).collect():
        assert r.end - r.start >= 200 and set(range(r.start, r.end)) <= covered[r.doc_id]
        strings[r.repeat].add(data[r.doc_id][r.start : r.end])
    assert all(len(same) == 1 for same in strings.values())
