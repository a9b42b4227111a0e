"""Removal of long byte strings that occur more than once, by the common-prefix intervals of a suffix array.

Every window of the given length has one anchor: its short string with the
lowest hash. Equal windows have equal anchors, so the suffixes that begin at
anchors are enough to find every repeat. They are shuffled by anchor with the
bytes around them, equal ones counted before. A task sorts the suffixes of an
anchor and scans their common prefixes with a stack, which gives all intervals
of suffixes that begin alike. Within an interval the bytes to the left are
scanned in the same way, up to where they differ. Each result is a maximal
repeat: a string that can be extended to neither side, with all its occurrences.

Anchors of very many different surroundings, such as common lines, are not
gathered: there, the windows around them are counted by hash.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planmetrics.llm.mapping import map_texts, stored
from planmetrics.llm.text_arrays import ByteHashes, mix, text_blocks

PIECES_PER_TASK = 8_000
PIECES_PER_ANCHOR = 2_000  # more are counted by window instead
_PLACE = np.uint64((1 << 24) - 1)
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("repeat", pa.int64())]))


def anchors(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all windows that lie within a text of the block."""
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    keys = ByteHashes(data)(slice(0, len(data) - gram + 1), slice(gram, None))
    lowest, width, span = keys & ~_PLACE | np.arange(len(keys), dtype=np.uint64) & _PLACE, 1, length - gram + 1
    while 2 * width <= span:
        lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
    if width < span:
        lowest = np.minimum(lowest[: width - span], lowest[span - width :])
    inside = np.zeros(len(lowest) + 1, np.int64)
    long = np.diff(offsets) >= length
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - length + 1, -1)
    window = np.flatnonzero(np.cumsum(inside[:-1]))
    at = np.unique(window + ((lowest[window] - window.astype(np.uint64)) & _PLACE).astype(np.int64))
    return at, keys[at]


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
    return low


def prefix_intervals(texts: list[bytes], chosen: list[int], least: int) -> Iterator[tuple[int, list[int]]]:
    """Every group of two or more ``chosen`` texts that is all those with some common prefix of at least ``least``, and its length.

    Sorted texts and the common prefixes of neighbours are scanned with a stack:
    an interval is closed where the common prefix gets shorter.
    """
    order = sorted(chosen, key=texts.__getitem__)
    stack: list[tuple[int, int]] = []  # common prefix, first place
    for place in range(1, len(order) + 1):
        shared = _common(texts[order[place - 1]], texts[order[place]]) if place < len(order) else -1
        first = place - 1
        while stack and stack[-1][0] > shared:
            size, first = stack.pop()
            yield size, order[first:place]
        if shared >= least and (not stack or stack[-1][0] < shared):
            stack.append((shared, first))


def maximal_repeats(pieces: list[bytes], leads: list[int], length: int) -> Iterator[tuple[int, int, list[int]]]:
    """All strings of at least ``length`` around the anchor that two or more pieces share and that extend to neither side.

    For each: its bytes before the anchor and from there on, and all pieces that
    have it. ``leads`` gives each piece's anchor.
    """
    right = [piece[lead:] for piece, lead in zip(pieces, leads)]
    left = [piece[:lead][::-1] for piece, lead in zip(pieces, leads)]
    for after, members in prefix_intervals(right, list(range(len(pieces))), 1):
        rank = {member: i for i, member in enumerate(members)}
        for before, same in prefix_intervals(left, members, max(0, length - after)):
            # If these alone share more on the right, a narrower interval has them.
            first, last = min(same, key=rank.__getitem__), max(same, key=rank.__getitem__)
            if _common(right[first], right[last]) == after:
                yield before, after, same


def window_hashes(pieces: list[bytes], leads: np.ndarray, anchors: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Piece, start and hash of every string of ``length`` bytes around the anchors; the hash also tells the anchor and its place."""
    sizes = np.array([len(p) for p in pieces])
    begins = np.cumsum(sizes) - sizes
    hashes = ByteHashes(np.frombuffer(b"".join(pieces), np.uint8))
    first = np.maximum(0, leads + gram - length)
    counts = np.maximum(0, np.minimum(leads, sizes - length) - first + 1)
    piece = np.repeat(np.arange(len(pieces)), counts)
    start = first[piece] + np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = begins[piece] + start
    return piece, start, mix(hashes(at, at + length) + mix(anchors[piece].astype(np.uint64) + (leads[piece] - start).astype(np.uint64)))


def _joined(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """The union of ranges as separate maximal ranges."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order]) if len(ends) else ends
    first = np.flatnonzero(np.concatenate([[True], starts[1:] > ends[:-1]])) if len(starts) else np.zeros(0, int)
    return list(zip(starts[first].tolist(), ends[np.append(first[1:], len(ends)) - 1].tolist())) if len(starts) else []


def _repeats_around(pieces: DataFrame, length: int, gram: int, listed: bool) -> DataFrame:
    """``anchor``, ``name`` and ``spans`` (start, end, repeat) of all ``pieces`` with a string that another piece of their anchor has.

    All such strings if ``listed``; else the one range they cover, as all of them hold the anchor.
    """
    sizes = pieces.groupBy("anchor").count()
    crowded = stored(sizes.where(F.col("count") > PIECES_PER_ANCHOR).select("anchor", F.lit(True).alias("crowded")), "repeated_strings_crowded")
    marked = pieces.join(crowded, "anchor", "left")
    tasks = max(1, math.ceil(pieces.count() / PIECES_PER_TASK))
    kind = "anchor long, name long, spans array<struct<start: long, end: long, repeat: long>>"

    def scan(part: pa.Table) -> pa.Table:
        part = part.sort_by("anchor")
        anchor, pieces, leads = (part[c].to_pylist() for c in ("anchor", "piece", "lead"))
        spans: list[list[dict]] = [[] for _ in anchor]
        ends = [i for i in range(1, len(anchor) + 1) if i == len(anchor) or anchor[i] != anchor[i - 1]]
        for first, last in zip([0, *ends], ends):
            if last - first > 1:
                for before, after, members in maximal_repeats(pieces[first:last], leads[first:last], length):
                    lead, piece = leads[first + members[0]], pieces[first + members[0]]
                    name = int.from_bytes(hashlib.blake2b(piece[lead - before : lead + after], digest_size=8).digest(), "little", signed=True) if listed else 0
                    for i in (first + m for m in members):
                        spans[i].append({"start": leads[i] - before, "end": leads[i] + after, "repeat": name})
        if not listed:
            spans = [[{"start": min(s["start"] for s in found), "end": max(s["end"] for s in found), "repeat": 0}] if found else [] for found in spans]
        return pa.table([part["anchor"], part["name"], pa.array(spans, _SPANS)], ["anchor", "name", "spans"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchor, name, lead = (batch.column(i).to_numpy() for i in range(3))
            piece, start, found = window_hashes(batch.column(3).to_pylist(), lead, anchor, length, gram)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchor[piece], name[piece], start, found.view(np.int64))], ["anchor", "name", "start", "repeat"])

    few = marked.where("crowded is null").groupBy(F.pmod("anchor", F.lit(tasks)).alias("task"))
    scanned = few.applyInArrow(scan, kind).where(F.size("spans") > 0)
    many = marked.where("crowded").select("anchor", "name", "lead", "piece").mapInArrow(windows, "anchor long, name long, start long, repeat long")
    often = stored(many.groupBy("repeat").count().where("count > 1").select("repeat"), "repeated_strings_often")
    again = many.join(often, "repeat").withColumn("end", F.col("start") + length).groupBy("anchor", "name")
    span = F.struct(F.min("start").alias("start"), F.max("end").alias("end"), F.lit(0).cast("long").alias("repeat"))
    return scanned.unionByName(again.agg(F.collect_list(F.struct("start", "end", "repeat")).alias("spans") if listed else F.array(span).alias("spans")))


def _keyed(docs: DataFrame, key: str) -> DataFrame:
    return docs.select(F.col(key).alias("id"), F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.md5("text"))


def _found(keyed: DataFrame, length: int, gram: int, listed: bool) -> tuple[DataFrame, DataFrame]:
    """The different texts of ``keyed`` (id, text, digest) with their copies, and the repeats in each: ``text_id`` and ``spans``."""

    def find(texts: pa.Array) -> list[pa.Array]:
        found = []
        for _, data, offsets in text_blocks(texts):
            at, keys = anchors(data, offsets, length, gram)
            cuts = np.searchsorted(at, offsets)
            found += [np.stack([at[a:b] - o, keys[a:b].view(np.int64)], 1).ravel() for a, b, o in zip(cuts[:-1], cuts[1:], offsets)]
        return [pa.array(found, pa.list_(pa.int64()))]

    members = map_texts(keyed, ["id", "digest"], "anchors array<long>", find)
    texts = members.groupBy("digest").agg(F.min("id").alias("text_id"), F.count("*").alias("copies"), F.first("anchors").alias("anchors"))
    texts = stored(texts, "repeated_strings_texts")
    pairs = F.transform(F.sequence(F.lit(0), (F.size("anchors") / 2 - 1).cast("int")), lambda i: F.struct(F.get("anchors", 2 * i).alias("at"), F.get("anchors", 2 * i + 1).alias("key")))
    held = texts.where(F.size("anchors") > 0).select("text_id", F.inline(pairs))
    often = stored(held.groupBy("key").count().where("count > 1").select("key"), "repeated_strings_anchors")
    places = held.join(often, "key").groupBy("text_id").agg(F.collect_list("at").alias("places"))
    before = length - gram

    def cut(column: pa.Array, places: pa.Array) -> list[pa.Array]:
        out = []
        for text, at in zip(column, places):
            data = text.as_py().encode()
            out.append([{"at": max(0, a - before), "lead": a - max(0, a - before), "piece": data[max(0, a - before) : a + length]} for a in at.as_py()])
        return [pa.array(out, pa.list_(pa.struct([("at", pa.int64()), ("lead", pa.int64()), ("piece", pa.binary())])))]

    # One row stands for a text; where that row is repeated, its pieces come twice from the same place.
    chosen = keyed.select("id", "text").join(places.withColumnRenamed("text_id", "id"), "id")
    cuts = map_texts(chosen, [F.col("id").alias("text_id")], "cuts array<struct<at: long, lead: long, piece: binary>>", cut, also=[F.col("places")], rows_at_once=100)
    cuts = cuts.select("text_id", F.inline("cuts"))
    anchor = F.xxhash64(F.expr(f"substring(piece, cast(lead as int) + 1, {gram})"))
    cuts = cuts.select("text_id", "at", "lead", "piece", anchor.alias("anchor"), F.xxhash64("piece", "lead").alias("name"))
    cuts = stored(cuts, "repeated_strings_cuts")
    elsewhere = (F.min("text_id") < F.max("text_id")) | (F.min("at") < F.max("at"))
    pieces = cuts.groupBy("anchor", "name").agg(elsewhere.alias("again"), F.first("piece").alias("piece"), F.first("lead").alias("lead"))
    pieces = stored(pieces, "repeated_strings_pieces")
    # A piece that occurs more than once is a repeat as a whole.
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.octet_length("piece").cast("long").alias("end"), F.col("name").alias("repeat")))
    itself = pieces.where(F.col("again") & (F.octet_length("piece") >= length)).select("anchor", "name", whole.alias("spans"))
    scanned = _repeats_around(pieces, length, gram, listed).unionByName(itself)
    spans = cuts.select("text_id", "at", "anchor", "name").join(scanned, ["anchor", "name"])
    spans = spans.select("text_id", F.transform("spans", lambda s: F.struct((s["start"] + F.col("at")).alias("start"), (s["end"] + F.col("at")).alias("end"), s["repeat"].alias("repeat"))).alias("spans"))
    return texts, spans


def repeats(docs: DataFrame, key: str = "doc_id", length: int = 200, gram: int = 48) -> DataFrame:
    """All occurrences of repeated strings of at least ``length`` bytes: ``key``, ``start``, ``end`` (in bytes) and ``repeat``.

    ``repeat`` is the same for all occurrences of one string. Strings are listed
    up to some hundred bytes around an anchor; longer ones come in parts that
    overlap. Of equal texts the one with the smallest key stands for all.
    """
    _, spans = _found(_keyed(docs, key), length, gram, listed=True)
    return spans.select(F.col("text_id").alias(key), F.inline("spans")).distinct()


def without_repeats(docs: DataFrame, key: str = "doc_id", length: int = 200, gram: int = 48) -> DataFrame:
    """Per row of ``docs``: ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Every byte of the UTF-8 text covered by a string of ``length`` bytes that
    also starts anywhere else in the collection, in the same text too, is left
    out of ``kept``. Strings are judged on the input, and overlapping
    occurrences count. Null texts count as empty, very long ones are searched
    whole. Rows that repeat an id are texts of their own.
    """
    keyed = _keyed(docs, key)
    texts, spans = _found(keyed, length, gram, listed=False)
    covered = spans.groupBy("text_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    # Texts that occur twice are repeated as a whole; the others get their spans. Both are keyed by row again.
    known = texts.select("digest", "text_id", (F.col("copies") > 1).alias("whole")).join(covered, "text_id", "left")
    once = known.where("not whole and spans is not null").select("digest", F.col("text_id").alias("id"), "spans")
    copied = keyed.select("id", "digest").join(known.where("whole").select("digest"), "digest").distinct().select("digest", "id", F.lit(True).alias("whole"))
    marks = once.withColumn("whole", F.lit(False)).unionByName(copied, allowMissingColumns=True)

    def keep(column: pa.Array, whole: pa.Array, spans: pa.Array) -> list[pa.Array]:
        kept, sizes, removed, counts = [], [], [], []
        for text, all_of_it, found in zip(column, whole, spans):
            data = text.as_py().encode()
            ranges = [(0, len(data))] if all_of_it.as_py() and len(data) >= length else []
            if found.is_valid:
                ranges = _joined(np.array([s["start"] for s in found.as_py()]), np.array([s["end"] for s in found.as_py()]))
            edges = [0, *[x for r in ranges for x in r], len(data)]
            left = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            kept.append(left)
            sizes.append(len(data))
            removed.append(len(data) - len(left))
            counts.append(len(ranges))
        return [pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (sizes, removed, counts))]

    rows = keyed.join(marks, ["id", "digest"], "left")
    made = "kept binary, n_bytes long, n_removed long, n_spans long"
    return map_texts(rows, [F.col("id").alias(key)], made, keep, also=[F.coalesce("whole", F.lit(False)), F.col("spans")])
