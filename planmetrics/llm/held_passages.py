"""Which passages of a list stand in texts, word for word or reworded, by counting shared words.

A text holds a passage of n words where some n consecutive words of the text
contain enough of the passage's words, in any order. To hold it, a text must
have at least one of the passage's rarest words, so only such texts are
compared. There, every occurrence of a word counts for a range of stretches,
and the most ranges that overlap are the most words held, so that no stretch
has to be tried on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planmetrics.llm.mapping import map_texts
from planmetrics.llm.text_arrays import Words, text_blocks
from planmetrics.llm.text_pieces import plain_words

HELD = "array<struct<passage_id: long, word_share: double>>"


@dataclass
class PassageIndex:
    """Passages with any words: ids, lengths, and places in ``vocabulary`` of their different words with the times each occurs."""

    ids: list[int]
    lengths: list[int]
    vocabulary: np.ndarray
    words: list[np.ndarray]
    times: list[np.ndarray]


def passage_index(passages: list[tuple[int, str]]) -> PassageIndex:
    """Index of ``passages`` (id, plain words)."""
    ids, hashes = [], []
    for first, data, offsets in text_blocks(pa.array([text for _, text in passages], pa.string())):
        words = Words(data, offsets)
        own = words.hashes()
        for i, (a, b) in enumerate(zip(words.rows[:-1], words.rows[1:]), first):
            if b > a:
                ids.append(passages[i][0])
                hashes.append(own[a:b])
    vocabulary = np.unique(np.concatenate(hashes)) if hashes else np.zeros(0, np.uint64)
    counted = [np.unique(np.searchsorted(vocabulary, h), return_counts=True) for h in hashes]
    return PassageIndex(ids, [len(h) for h in hashes], vocabulary, [w for w, _ in counted], [n for _, n in counted])


def _known_words(words: Words, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of all words of a block that are in the vocabulary, their texts, and their places in the vocabulary."""
    hashes = words.hashes()
    which = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    place = np.flatnonzero(vocabulary[which] == hashes)
    return place, np.searchsorted(words.rows, place, "right") - 1, which[place]


def word_uses(docs: DataFrame, vocabulary: np.ndarray, text: str = "text") -> np.ndarray:
    """In how many texts each word of the vocabulary occurs, over all of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0)):
                _, row, which = _known_words(Words(data, offsets), vocabulary)
                seen += np.bincount(np.unique(row * len(vocabulary) + which) % len(vocabulary), minlength=len(vocabulary))
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["word", "n"])

    uses = np.zeros(len(vocabulary), np.int64)
    if len(vocabulary):
        for word, n in docs.select(plain_words(F.col(text))).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect():
            uses[word] = n
    return uses


def _rarest(index: PassageIndex, uses: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray]:
    """Words and their passages, such that a text without any of a passage's words here cannot hold it."""
    rare, owner = [], []
    for i, (n, words, times) in enumerate(zip(index.lengths, index.words, index.times)):
        least = next(m for m in range(1, n + 1) if m / n >= share or m == n)
        order = np.argsort(uses[words], kind="stable")
        enough = int(np.searchsorted(np.cumsum(times[order]), n - least + 1)) + 1
        rare.append(words[order[:enough]])
        owner.append(np.full(len(rare[-1]), i))
    return (np.concatenate(rare), np.concatenate(owner)) if rare else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def held_passages(docs: DataFrame, passages: list[tuple[int, str]], keep: list[str | Column], text: str = "text", share: float = 0.8) -> DataFrame:
    """The columns ``keep`` with ``held``: every one of the ``passages`` (id, plain words) that the whole text holds.

    ``word_share`` is the largest part of the passage's words, repeats counted,
    that stands in as many consecutive words of the text, or in all of them if
    it has fewer; it is ``share`` or more, which must be above 0. Null and
    wordless texts hold nothing, nor are wordless passages held. Every task gets
    all passages, so pass long lists in parts. A kept column named ``held`` is replaced.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    index = passage_index(passages)
    rare = _rarest(index, word_uses(docs, index.vocabulary, text), share)
    shared = docs.sparkSession.sparkContext.broadcast((index, *rare))

    def search(column: pa.Array) -> list[pa.Array]:
        index, rare, owner = shared.value
        found: list[list[dict]] = [[] for _ in range(len(column))]
        longest = max(index.lengths, default=0)
        for first, data, offsets in text_blocks(column) if longest else ():
            place, row, which = _known_words(Words(data, offsets), index.vocabulary)
            place = place + row * longest  # so far apart that no stretch reaches into two texts
            order = np.argsort(which, kind="stable")
            place, row, which = place[order], row[order], which[order]
            begins = np.searchsorted(which, np.arange(len(index.vocabulary) + 1))
            uses = np.diff(begins)

            def occurrences(words: np.ndarray) -> np.ndarray:
                n = uses[words]
                return np.repeat(begins[words] - (np.cumsum(n) - n), n) + np.arange(n.sum())

            present = uses[rare] > 0
            rare_here, owner_here = rare[present], owner[present]
            cuts = np.flatnonzero(np.diff(owner_here, prepend=-1))
            for a, b in zip(cuts, np.append(cuts[1:], len(owner_here))):
                i = owner_here[a]
                n, words = index.lengths[i], index.words[i]
                possible = np.zeros(len(offsets), bool)
                possible[row[occurrences(rare_here[a:b])]] = True
                at, times = occurrences(words), np.repeat(index.times[i], uses[words])
                chosen = possible[row[at]]
                at, times = at[chosen], times[chosen]
                # A word that the passage has k times counts unless k others of it stand before it in the stretch.
                back = np.arange(len(at)) - times
                earlier = at[back]
                limited = (back >= 0) & (which[earlier] == which[at]) & (row[earlier] == row[at])
                start = np.maximum(np.where(limited, place[earlier] + 1, -longest), place[at] - n + 1)
                order = np.argsort(start, kind="stable")
                start, text_of = start[order], row[at][order]
                held = np.searchsorted(start, start, "right") - np.searchsorted(np.sort(place[at]), start, "left")
                firsts = np.flatnonzero(np.diff(text_of, prepend=-1))
                for r, most in zip(text_of[firsts].tolist(), np.maximum.reduceat(held, firsts).tolist()):
                    if most / n >= share:
                        found[first + r].append({"passage_id": index.ids[i], "word_share": most / n})
        return [pa.array(found, pa.list_(pa.struct([("passage_id", pa.int64()), ("word_share", pa.float64())])))]

    return map_texts(docs, keep, f"held {HELD}", search, plain_words(F.col(text)))
