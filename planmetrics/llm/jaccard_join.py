"""Near-duplicate documents by a min-hash banded join on word n-grams.

Equal texts are one class from the start. Each class gets a min-hash signature
cut into bands, whose number and rows follow from the recall wanted at the
threshold. Classes meet through a shuffle on their band hashes: a group is the
first text of a band and all that share a band with it, so any two texts with a
common band meet, and chains of bands make no group larger. Within a group the
pairs are verified on the full n-gram sets, each pair in its first common group
only. Large groups are verified in blocks, each a task of its own, which return
counts and a spanning forest, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planmetrics.llm.components import connected_components
from planmetrics.llm.mapping import map_texts
from planmetrics.llm.text_arrays import Words, mix, row_sums, shingles, text_blocks
from planmetrics.sources.workspace import checkpoint_root

BLOCK_ROWS = 1024
_NONE = np.uint64(2**64 - 1)


def bands_for(threshold: float, recall: float, rows: int = 8) -> int:
    """Bands of ``rows`` min-hashes with which a pair at the threshold shares one with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))


def _text_shingles(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for first, data, offsets in text_blocks(texts):
        words = Words(data, offsets)
        yield first, *shingles(words.hashes(), words.rows, size)


def band_hashes(texts: pa.Array, size: int, bands: int, rows: int) -> pa.Array:
    """Every text's band hashes; none for a text without words."""
    rng = np.random.default_rng(11)
    factors = rng.integers(1, 1 << 31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 1 << 32, bands * rows, dtype=np.uint32)
    found = []
    for _, grams, at in _text_shingles(texts, size):
        low = (grams >> np.uint64(32)).astype(np.uint32)
        signature = np.stack([row_sums(low * a ^ b, at, np.minimum) for a, b in zip(factors, shifts)], 1).astype(np.uint64)
        keys = np.zeros((len(at) - 1, bands), np.uint64)
        for i in range(rows):
            keys = mix(keys * np.uint64(31) + signature[:, i::rows][:, :bands] + np.uint64(1))
        keys += np.arange(bands, dtype=np.uint64)
        found += [k if b > a else [] for k, a, b in zip(keys.view(np.int64), at[:-1], at[1:])]
    return pa.array(found, pa.list_(pa.int64()))


def gram_sets(texts: pa.Array, size: int) -> pa.Array:
    """Every text's distinct n-gram hashes, sorted, as the bytes of unsigned 64-bit integers."""
    found = []
    for _, grams, at in _text_shingles(texts, size):
        found += [np.unique(grams[a:b]).tobytes() for a, b in zip(at[:-1], at[1:])]
    return pa.array(found, pa.binary())


def _common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Numbers of shared n-grams of every pair of a left and a right set."""
    ids, place = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    row = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in (*left, *right)])
    uses = np.bincount(place, minlength=len(ids))
    shared = np.cumsum(uses > 1) - 1
    out = np.zeros((len(left), len(right)), np.float32)
    kept = uses[place] > 1
    row, column = row[kept], shared[place[kept]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):  # bounds the dense part
        a, b = np.searchsorted(column, [first, first + 4096])
        dense = np.zeros((len(left) + len(right), 4096), np.float32)
        dense[row[a:b], column[a:b] - first] = 1
        out += dense[: len(left)] @ dense[len(left) :].T
    return out


def _verify(threshold: float):
    def verify(pairs: pd.DataFrame) -> pd.DataFrame:
        """Links of one pair of blocks: how many each class has, and enough of them to connect what is linked."""
        pairs = pairs.sort_values("id")
        one, two = pairs[pairs.side != 1], pairs[pairs.side != 0]
        sets = lambda part: [np.frombuffer(g, np.uint64) for g in part.grams]
        left, right = sets(one), sets(two)
        common = _common(left, right)
        union = np.array([len(x) for x in left])[:, None] + np.array([len(x) for x in right])[None] - common
        linked = common >= threshold * union - 1e-6
        linked &= _common(list(one.earlier), list(two.earlier)) == 0  # else counted in an earlier group
        same = bool((pairs.side == 2).all())
        if same:
            np.fill_diagonal(linked, False)
        ids, others = one.id.to_numpy(), two.id.to_numpy()
        out = [pd.DataFrame({"id": ids, "links": (linked * two.copies.to_numpy()).sum(1), "texts": linked.sum(1), "near": -1})]
        if not same:
            out.append(pd.DataFrame({"id": others, "links": (linked.T * one.copies.to_numpy()).sum(1), "texts": linked.sum(0), "near": -1}))
        # A spanning forest: breadth first over the links.
        side = [np.ones(len(ids), bool), np.ones(len(others), bool)]
        edges = []
        for start in range(len(ids)):
            if not side[0][start]:
                continue
            side[0][start], todo = False, [(0, start)]
            while todo:
                which, i = todo.pop()
                new = np.flatnonzero((linked[:, i] if which else linked[i]) & side[1 - which])
                side[1 - which][new] = False
                here, there = (others, ids) if which else (ids, others)
                edges += [(here[i], there[j]) for j in new if here[i] != there[j]]
                todo += [(1 - which, j) for j in new]
        a, b = zip(*edges) if edges else ((), ())
        out.append(pd.DataFrame({"id": list(a), "links": 0, "texts": 0, "near": list(b)}))
        out = pd.concat(out)
        return out[(out.links > 0) | (out.near >= 0)].astype("int64")

    return verify


def meeting_groups(held: DataFrame) -> DataFrame:
    """Groups in which any two nodes that hold the same band meet: ``node``, ``head`` and ``earlier``, its heads before that one.

    ``held`` has a row per ``node`` and ``band``. A node is in the group of the
    smallest node of each of its bands. Groups whose members are all together
    in the group of their head's own smallest head too are left out.
    """
    shared = held.groupBy("band").agg(F.min("node").alias("head"), F.count("*").alias("n")).where("n > 1")
    nodes = held.join(shared, "band").groupBy("node").agg(F.collect_set("head").alias("heads")).checkpoint()
    members = nodes.select("node", "heads", F.explode("heads").alias("head"))
    above = nodes.select(F.col("node").alias("head"), F.array_min("heads").alias("above"))
    covered = F.bool_and((F.col("above") < F.col("head")) & F.array_contains("heads", F.col("above")))
    needless = members.join(above, "head").groupBy("head").agg(covered.alias("covered")).where("covered")
    left = members.join(needless, "head", "left_anti").groupBy("node").agg(F.collect_set("head").alias("heads")).checkpoint()
    members = left.select("node", "heads", F.explode("heads").alias("head"))
    return members.select("node", "head", F.filter("heads", lambda h: h < F.col("head")).alias("earlier"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", size: int = 5, threshold: float = 0.8, recall: float = 0.99, rows: int = 8) -> DataFrame:
    """Per row of ``docs`` (integer ``key``, ``text``): ``class_id``, ``text_id``, ``n_copies`` and ``n_links``.

    ``class_id`` is the smallest key of all documents connected through pairs
    of at least ``threshold`` Jaccard similarity of ``size``-word n-grams,
    ``text_id`` the smallest key with an equal text, ``n_copies`` the number of
    rows with it, and ``n_links`` the number of documents with another text at
    least that similar. Null texts are in a class of their own each; empty
    texts are equal texts; rows that repeat a key give a row each, by its own text.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    bands = bands_for(threshold, recall, rows)
    digest = F.when(F.col("text").isNull(), F.concat_ws(" ", F.lit("null"), F.col(key))).otherwise(F.md5("text"))
    keyed = docs.select(F.col(key).alias("id"), digest.alias("digest"), "text")
    members = map_texts(keyed, ["id", "digest"], "bands array<long>", lambda t: [band_hashes(t, size, bands, rows)]).checkpoint()
    texts = members.groupBy("digest").agg(F.min("id").alias("text_id"), F.count("*").alias("copies"), F.min("bands").alias("bands"))
    texts = texts.withColumn("node", F.monotonically_increasing_id()).checkpoint()
    groups = meeting_groups(texts.select("node", F.explode("bands").alias("band"))).join(texts.select("node", "digest", "text_id", "copies"), "node")
    # Blocks of a group: a row number spread by hash, and for each pair of blocks both sides in one task.
    sizes = groups.groupBy("head").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    wanted = groups.join(sizes, "head").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    first_rows = groups.select(F.col("digest").alias("wanted"), "text_id").distinct()
    sets = keyed.join(first_rows, (F.col("digest") == F.col("wanted")) & F.col("id").eqNullSafe(F.col("text_id")), "left_semi").dropDuplicates(["digest"])
    sets = map_texts(sets, ["digest"], "grams binary", lambda t: [gram_sets(t, size)])
    rows_ = sets.join(wanted, "digest").select(
        F.col("node").alias("id"), "head", "earlier", "copies", "grams", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    rows_ = rows_.select(
        "id", "head", "earlier", "copies", "grams", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
        F.when(F.col("block") == F.col("other"), 2).when(F.col("block") < F.col("other"), 0).otherwise(1).alias("side"))
    found = rows_.groupBy("head", "first", "second").applyInPandas(_verify(threshold), "id long, links long, texts long, near long").checkpoint()
    classes = connected_components(found.where("near >= 0").select(F.col("id").alias("a"), F.col("near").alias("b")))
    classes = classes.join(texts.select("node", "text_id"), "node")
    classes = classes.join(classes.groupBy("component").agg(F.min("text_id").alias("class_id")), "component").select("node", "class_id")
    links = found.groupBy(F.col("id").alias("node")).agg(F.sum("links").alias("n_links"))
    known = texts.join(classes, "node", "left").join(links, "node", "left")
    known = known.select("digest", F.coalesce("class_id", "text_id").alias("class_id"), "text_id", F.col("copies").alias("n_copies"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return members.select("id", "digest").join(known, "digest").select(F.col("id").alias(key), "class_id", "text_id", "n_copies", "n_links")
