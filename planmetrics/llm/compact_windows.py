"""Near-duplicate passages by compact windows.

The strings of some words in a text form a Cartesian tree by their hashes. Each
of its nodes wide enough is a compact window: all passages within it that contain
its lowest string share that string's hash as their min-hash. Windows are as wide
as the words that two near-duplicate passages have in a row at least, so any two
share a hash. Where a word is repeated, texts also meet at that. The passages
around shared strings are verified run by run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planmetrics.llm.mapping import map_texts, stored
from planmetrics.llm.text_arrays import Words, shingles, text_blocks


def compact_windows(keys: np.ndarray, width: int) -> list[tuple[int, int, int]]:
    """(first, lowest, last) of all Cartesian tree nodes over ``keys`` that span at least ``width`` of them.

    Only minima of some ``width`` neighbours can be such nodes; a stack finds
    how far each of them stays the lowest. Of equal keys the first is the lower.
    """
    if len(keys) < width:
        return []
    lowest, reach = keys, 1
    while reach < width:
        step = min(reach, width - reach)
        lowest, reach = np.minimum(lowest[:-step], lowest[step:]), reach + step
    cover = np.concatenate([np.full(width - 1, lowest[0]), lowest, np.full(width - 1, lowest[-1])])
    reach = 1
    while reach < width:  # the highest of the minima of all windows over a place: its own key, if it is one of them
        step = min(reach, width - reach)
        cover, reach = np.maximum(cover[:-step], cover[step:]), reach + step
    best = cover[: len(keys)]
    nodes = np.flatnonzero(keys == best).tolist()
    values = keys[nodes].tolist()
    first, last, stack = [0] * len(nodes), [len(keys) - 1] * len(nodes), []
    for i, value in enumerate(values):
        while stack and values[stack[-1]] > value:
            last[stack.pop()] = nodes[i] - 1
        first[i] = nodes[stack[-1]] + 1 if stack else 0
        stack.append(i)
    return [(a, c, b) for a, c, b in zip(first, nodes, last) if b - a + 1 >= width]


def common_words(width: int, size: int, threshold: float) -> int:
    """Words that two passages have in a row at least, if ``threshold`` of the ``size``-word runs of one, ``width`` or more, are in the other.

    Every place where words were changed, added or removed costs ``size`` - 1 runs or more.
    Only passages that mostly repeat a single word can have fewer: one run of the other text then counts for many (see :func:`_echoes`).
    """
    lengths = np.arange(width, 3 * width + 1000)
    missing = np.floor((1 - threshold) * lengths + 1e-9).astype(np.int64)
    stretches = missing // max(size - 1, 1) + 1
    return int((-(-(lengths - missing) // stretches)).min()) + size - 1


def _echoes(words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a word begins to stand ``size`` times in a row or more, and the hash of that run."""
    changes = np.concatenate([[0], np.flatnonzero(words[1:] != words[:-1]) + 1, [len(words)]])
    start = changes[:-1][np.diff(changes) >= size]
    return start, shingles(np.repeat(words[start], size).astype(np.uint64), size * np.arange(len(start) + 1), size)[0]


def _cut(words: Column, places: Column, reach: int) -> Column:
    """The part of a text's ``words`` (two bytes each) up to ``reach`` words around all ``places``, and its first word."""
    first = F.greatest(F.array_min(places) - reach, F.lit(0))
    part = F.substring(words, 2 * first + 1, 2 * (F.array_max(places) + reach - first))
    return F.struct(first.alias("first"), part.alias("words"))


def _passage(same: np.ndarray, centre: int, share: float) -> tuple[int, int]:
    """The longest range around ``centre`` in which at least ``share`` of the values are true, without false ones at its ends."""
    sums = np.concatenate([[0], np.cumsum(same - share)]) + 1e-9 * np.arange(len(same) + 1)
    # For every start, the last end at which the sum is as high again: ends by the highest sum from there on.
    highest = np.maximum.accumulate(sums[centre + 1 :][::-1])
    start = np.arange(centre + 1)
    end = len(same) - np.searchsorted(highest, sums[start], "left")
    best = int(np.argmax(np.where(end > centre, end - start, 0)))
    inside = np.flatnonzero(same[best : end[best]])
    return (best + int(inside[0]), best + int(inside[-1]) + 1) if len(inside) else (centre, centre)


def _passages(same: np.ndarray, places: list[int], width: int, share: float) -> list[tuple[int, int, float]]:
    """(start, end, share) of the longest ranges around ``places`` with at least ``width`` values, ``share`` of them true."""
    if same.sum() < share * width:
        return []
    # Places outside all such ranges are left out first: a range from some start ends last where the sum is as high again.
    sums = np.concatenate([[0], np.cumsum(same - share)]) + 1e-9 * np.arange(len(same) + 1)
    last = len(same) - np.searchsorted(np.maximum.accumulate(sums[::-1]), sums[:-1], "left")
    reached = np.maximum.accumulate(np.where(last - np.arange(len(same)) >= width, last, 0))
    found, end = [], -1
    for centre in sorted({p for p in places if p < len(same) and reached[p] > p}):
        if centre >= end:
            start, stop = _passage(same, centre, share)
            if stop - start >= width and same[start:stop].mean() >= share:
                end = stop
                found.append((start, stop, float(same[start:stop].mean())))
    return found


def _surroundings(near: DataFrame, texts: DataFrame, size: int, reach: int) -> DataFrame:
    """Every run of ``size`` words around the places of ``near``: its hash, the text's id and all places (at)."""

    def split(words: pa.Array, first: pa.Array) -> list[pa.Array]:
        found = []
        for w, shift in zip(words.to_pylist(), first.to_pylist()):
            runs = shingles(np.frombuffer(w, "<u2").astype(np.uint64), np.array([0, len(w) // 2]), size)[0].view(np.int64)
            found.append([{"hash": r, "at": p} for p, r in enumerate(runs.tolist(), shift)])
        return [pa.array(found, pa.list_(pa.struct([("hash", pa.int64()), ("at", pa.int32())])))]

    parts = near.select("id", F.explode("at").alias("at")).groupBy("id").agg(F.collect_set("at").alias("at")).join(texts, "id")
    parts = parts.select("id", _cut(F.col("words"), F.col("at"), reach).alias("part"))
    runs = map_texts(parts, ["id"], "runs array<struct<hash: long, at: int>>", split, F.col("part.words"), also=[F.col("part.first")])
    return runs.select("id", F.inline("runs")).groupBy("hash", "id").agg(F.collect_list("at").alias("at"))


def _possible(left: DataFrame, runs: DataFrame, width: int, threshold: float) -> DataFrame:
    """The rows of ``left`` (hash, id, at) with enough of the text's ``runs`` around them for a passage."""

    def possible(places: pa.Array, runs: pa.Array) -> list[pa.Array]:
        found = []
        for at, also in zip(places.to_pylist(), runs.to_pylist()):
            same = np.zeros(max(*at, *also) + 1, bool)
            same[also] = True
            found.append(bool(_passages(same, at, width, threshold)))
        return [pa.array(found, pa.bool_())]

    rows = left.join(runs.groupBy("id").agg(F.flatten(F.collect_list("at")).alias("runs")), "id")
    return map_texts(rows, ["hash", "id", "at"], "possible boolean", possible, F.col("at"), also=[F.col("runs")]).where("possible").drop("possible")


def _telling(runs: DataFrame, width: int, threshold: float) -> DataFrame:
    """Those of the ``runs`` (hash, id, at, run, places, n) of which any text with a passage there must have one.

    ``n`` tells in how many texts a run is. The runs in more texts than some
    number are left out as long as they alone would not make a passage: what
    then remains are the rarest that suffice.
    """

    def choose(at: pa.Array, runs: pa.Array) -> list[pa.Array]:
        found = []
        for own, near in zip(at.to_pylist(), runs.to_pylist()):
            n = np.zeros(max(*own, *(p for r in near for p in r["places"])) + 1, np.int64)
            for run in near:
                n[run["places"]] = run["n"]
            levels = np.unique(np.append(n, 0))
            low, high = 0, len(levels) - 1  # no run is in more texts than the last level tells
            while low < high:
                middle = (low + high) // 2
                low, high = (middle + 1, high) if _passages(n > levels[middle], own, width, threshold) else (low, middle)
            found.append([r["run"] for r in near if r["n"] <= levels[low]])
        return [pa.array(found, pa.list_(pa.int64()))]

    rows = runs.where("n > 1").groupBy("hash", "id").agg(F.first("at").alias("at"), F.collect_list(F.struct("run", "places", "n")).alias("runs"))
    made = map_texts(rows, ["hash", "id", "at"], "telling array<long>", choose, F.col("at"), also=[F.col("runs")])
    return made.select("hash", "id", "at", F.explode("telling").alias("run"))


def near_duplicate_passages(docs: DataFrame, key: str = "doc_id", size: int = 5, threshold: float = 0.8, words: int = 50, few: int = 10, many: int = 20) -> DataFrame:
    """Passages of at least ``words`` words that another text has too, or nearly so: one row per document with any.

    ``passages`` lists the first and the exclusive last word of each, a document
    that has it (``like``: the smallest ``key`` found), and the ``share`` of its
    ``size``-word runs found there, at least ``threshold``; it begins and ends
    with such runs. That document gets a row too.

    Texts that share a string are all compared with each other if they are up to
    ``few``. Of more, all are compared with the smallest, and those that have no
    passage there yet with all others, if these are up to ``many``, or else with
    those that also have one of the rarest runs around it, without which there
    can be no passage. So every place is found that any text shares, but not
    every text that shares it is named.

    Documents with equal texts get the same passages, and a row also where only
    equal texts share theirs (null ``passages``); ``n_copies`` counts them. Null
    and short texts have no passages; very long ones are searched whole.
    """
    width, reach = words - size + 1, 2 * words
    common = common_words(width, size, threshold)
    length = (common + 1) // 2  # of the strings at which texts meet
    keyed = docs.where(F.col("text").isNotNull()).select(F.col(key).alias("id"), F.md5("text").alias("digest"), "text")

    def find(column: pa.Array) -> list[pa.Array]:
        texts, hashes, places = [], [], []
        for _, data, offsets in text_blocks(column):
            found = Words(data, offsets)
            short = (found.hashes() >> np.uint64(48)).astype("<u2")
            strings, at = shingles(short.astype(np.uint64), found.rows, length)
            texts += [short[a:b].tobytes() for a, b in zip(found.rows[:-1], found.rows[1:])]
            echoes, keys = _echoes(short, size)
            row = np.searchsorted(echoes, found.rows)
            for i, (a, b) in enumerate(zip(at[:-1], at[1:])):
                chosen = np.array([c for _, c, _ in compact_windows(strings[a:b], common - length + 1)], np.int64)
                own = slice(row[i], row[i + 1])
                inside = echoes[own] + size <= found.rows[i + 1]
                places.append(np.concatenate([chosen, echoes[own][inside] - found.rows[i]]).astype(np.int32))
                hashes.append(np.concatenate([strings[a:b][chosen], keys[own][inside]]).view(np.int64))
        ends = pa.array(np.cumsum([0, *map(len, places)]), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, kind), *x])) for x, kind in ((hashes, np.int64), (places, np.int32))]
        return [pa.array(texts, pa.binary()), *lists]

    # Texts are read once: from here on two bytes stand for a word, and one row for all copies of a text.
    members = map_texts(keyed, ["id", "digest"], "words binary, hash array<long>, at array<int>", find, rows_at_once=100)
    copies = members.groupBy("digest").agg(F.min("id").alias("text_id"), F.count("*").alias("n_copies"), *[F.first(c).alias(c) for c in ("words", "hash", "at")])
    copies = stored(copies, "compact_windows_texts")
    texts = copies.select(F.col("text_id").alias("id"), "words")
    # Most strings occur once. They are counted alone, before anything else is moved.
    shared = stored(copies.select(F.explode("hash").alias("hash")).groupBy("hash").count().where("count > 1").select("hash"), "compact_windows_hashes")
    holders = copies.select(F.col("text_id").alias("id"), F.inline(F.arrays_zip("hash", "at"))).join(shared, "hash")
    holders = stored(holders.groupBy("hash", "id").agg(F.collect_list("at").alias("at")), "compact_windows_holders")
    groups = holders.groupBy("hash").agg(F.min("id").alias("low"), F.count("*").alias("n")).where("n > 1")
    holders = stored(holders.join(groups, "hash"), "compact_windows_groups")

    def verify(own: pa.Array, first: pa.Array, other: pa.Array, other_first: pa.Array, ids: pa.Array, likes: pa.Array, at: pa.Array, there: pa.Array) -> list[pa.Array]:
        found = []
        for x, x_first, y, y_first, a, b, mine, its in zip(*(c.to_pylist() for c in (own, first, other, other_first, ids, likes, at, there))):
            one, two = (shingles(np.frombuffer(w, "<u2").astype(np.uint64), np.array([0, len(w) // 2]), size)[0] for w in (x, y))
            rows = set()
            for runs, others, me, like, places, shift in ((one, two, a, b, mine, x_first), (two, one, b, a, its, y_first)):
                for start, end, share in _passages(np.isin(runs, others), [p - shift for p in places], width, threshold):
                    rows.add((me, start + shift, end + size - 1 + shift, like, share))
            found.append([dict(zip(("id", "first", "last", "like", "share"), r)) for r in sorted(rows)])
        kind = pa.struct([("id", pa.int64()), ("first", pa.int64()), ("last", pa.int64()), ("like", pa.int64()), ("share", pa.float64())])
        return [pa.array(found, pa.list_(kind))]

    def compared(pairs: DataFrame) -> DataFrame:
        """Passages of all ``pairs`` (id, like), which share strings at the places ``at`` and ``there``; of both texts, only the parts around them move."""
        pairs = pairs.groupBy("id", "like").agg(*[F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("at", "there")])
        one = pairs.join(texts, "id").select("id", "like", "at", "there", _cut(F.col("words"), F.col("at"), reach).alias("own"))
        both = one.join(texts.withColumnRenamed("id", "like"), "like").withColumn("other", _cut(F.col("words"), F.col("there"), reach))
        made = "found array<struct<id: long, first: long, last: long, like: long, share: double>>"
        also = [F.col(c) for c in ("own.first", "other.words", "other.first", "id", "like", "at", "there")]
        found = map_texts(both, [], made, verify, F.col("own.words"), also=also).select(F.inline("found"))
        # A text that many others are compared with keeps one row for each passage of its own.
        found = found.groupBy("id", "first", "last").agg(F.min(F.struct("like", "share")).alias("best"))
        return stored(found, "compact_windows_passages")

    others = holders.select("hash", F.col("id").alias("like"), F.col("at").alias("there"), "n", "low")
    found = compared(holders.select("hash", "id", "at").join(others.where((F.col("n") <= few) | (F.col("like") == F.col("low"))), "hash").where("like < id"))
    left = holders.where((F.col("n") > few) & (F.col("id") != F.col("low"))).select("hash", "id", F.explode("at").alias("at"))
    covered = found.select(F.col("id").alias("text_id"), "first", "last")
    left = left.join(covered, (F.col("id") == F.col("text_id")) & F.col("at").between(F.col("first"), F.col("last") - 1), "left_anti")
    left = stored(left.groupBy("hash", "id").agg(F.collect_list("at").alias("at")), "compact_windows_left")
    near = holders.join(left.select("hash").distinct(), "hash", "left_semi")
    # A common phrase amid words of one text only ends here, however many texts have it.
    runs = stored(_surroundings(near, texts, size, reach), "compact_windows_runs")
    counts = runs.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
    own = stored(runs.join(left.select("id").distinct(), "id", "left_semi").join(counts, "hash"), "compact_windows_own_runs")
    left = stored(_possible(left, own, width, threshold), "compact_windows_possible")
    # A text with a passage there has the string, and near it one of the rarest runs of the passage at least.
    own = left.join(own.select("id", F.col("hash").alias("run"), F.col("at").alias("places"), "n"), "id")
    own = own.withColumn("places", F.filter("places", lambda p: F.exists("at", lambda a: F.abs(p - a) <= reach))).where(F.size("places") > 0)
    own = stored(own, "compact_windows_wanted")
    wanted = stored(_telling(own, width, threshold).select("hash", "run").distinct(), "compact_windows_telling")
    beside = runs.select(F.col("id").alias("like"), F.col("hash").alias("run")).join(wanted, "run")
    beside = stored(beside.join(near.select("hash", F.col("id").alias("like"), F.col("at").alias("there")), ["hash", "like"]), "compact_windows_beside")
    # Of these runs it is known now how many texts have them with the string; those of one text only tell nothing.
    counts = beside.groupBy("hash", "run").agg(F.count("*").alias("beside"))
    own = own.join(counts, ["hash", "run"], "left").withColumn("n", F.coalesce("beside", F.col("n") + (1 << 40)))
    pairs = _telling(own, width, threshold).join(beside, ["hash", "run"]).dropDuplicates(["hash", "id", "like"]).drop("run")
    pairs = pairs.unionByName(left.join(near.where(F.col("n") <= many).select("hash", F.col("id").alias("like"), F.col("at").alias("there")), "hash"))
    found = found.unionByName(compared(pairs.where("like != id")))

    found = found.groupBy("id", "first", "last").agg(F.min("best").alias("best"))
    passage = F.struct("first", "last", "best.like", "best.share")
    known = found.groupBy("id").agg(F.array_sort(F.collect_list(passage)).alias("passages")).withColumnRenamed("id", "text_id")
    copied = (F.col("n_copies") > 1) & (F.length("words") >= 2 * words)
    held = copies.select("digest", "text_id", "n_copies", copied.alias("copied")).join(known, "text_id", "left")
    held = held.where(F.col("passages").isNotNull() | F.col("copied")).drop("copied")
    return keyed.select("id", "digest").join(held, "digest").select(F.col("id").alias(key), "text_id", "n_copies", "passages")
