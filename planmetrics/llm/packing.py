"""Documents packed into token sequences of bounded length: shortest pack first over the length histogram.

Only the number of pieces of every length matters for packing. Lengths are
placed from the longest to the shortest, each into the emptiest packs that have
room for it; packs with the same contents are one pattern with a count. The
pieces then find their places by their rank among those of equal length.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from planmetrics.llm.mapping import map_texts, stored

ROOM = 2048
# Characters of cached words, which bounds a worker's memory (about 100 MB of cache).
CACHED_CHARACTERS = 1 << 22
_RANK_BITS = 44


# Words of these characters are already normalised but for their case.
_PLAIN = regex.compile(r"[!-~\u00a1-\u024f]*")


class WordIds:
    """Token ids of texts, by a table of the ids of words met before.

    For tokenizer files that drop white space, lower-case, and merge the bytes of
    each match of a pattern, the last one marked as a word's end. New words of
    Latin letters take a shorter way with the same merges, several times as fast
    as the general one, which all other words take.
    """

    def __init__(self, file: str):
        self._tokenizer = Tokenizer.from_file(file)
        self._tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        with open(file, encoding="utf-8") as held:
            rules = json.load(held)
        self._pieces = regex.compile(rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        # The file writes each byte as a printable character. A line feed, which no word holds, stands for a word's end.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(byte[c] for c in token.removesuffix("</w>")) + b"\n" * token.endswith("</w>"): i for token, i in rules["model"]["vocab"].items()}
        self._merged = tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})
        self._known: dict[str, bytes] = {}
        self._size = 0

    def _encode_word(self, word: str) -> bytes:
        if not word:
            return b""
        if _PLAIN.fullmatch(word):
            ids = self._merged.encode_ordinary("\n".join(self._pieces.findall(word.lower())) + "\n")
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        words = re.split("[ \n\r\t]+", text)
        if self._size > CACHED_CHARACTERS:
            self._known, self._size = {}, 0
        for word in set(words).difference(self._known):
            self._known[word] = self._encode_word(word)
            self._size += len(word)
        return b"".join(map(self._known.__getitem__, words))


_encoders: dict[str, WordIds] = {}


def _encoder(name: str) -> WordIds:
    """This worker's encoder of a tokenizer file that Spark has sent to every executor."""
    if name not in _encoders:
        _encoders[name] = WordIds(SparkFiles.get(name))
    return _encoders[name]


def token_pieces(docs: DataFrame, tokenizer_file: str, keep: list[str | Column], room: int = ROOM, end_id: int = 1) -> DataFrame:
    """The columns ``keep`` with each document's ids in pieces of at most ``room``: one row per piece.

    Adds ``doc_tokens`` (ids of the document, the closing ``end_id`` included),
    ``start`` (ids before the piece), ``length`` and ``ids`` (binary, little-endian
    unsigned 32-bit). Only documents longer than ``room`` are cut, into full
    pieces and a rest. Null and empty texts are the ``end_id`` alone; very long
    ones are encoded whole. New columns replace kept ones of the same name.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name, end = os.path.basename(tokenizer_file), np.array([end_id], "<u4").tobytes()

    def encode(texts: pa.Array) -> list[pa.Array]:
        encoder = _encoder(name)
        return [pa.array([encoder.encode(text.as_py() or "") + end for text in texts], pa.binary())]

    whole = map_texts(docs, keep, "_ids binary", encode, rows_at_once=50)
    n = (F.octet_length("_ids") / 4).cast("long")
    pieces = whole.withColumns({"doc_tokens": n, "start": F.explode(F.sequence(F.lit(0).cast("long"), n - 1, F.lit(room).cast("long")))})
    ids = F.substr("_ids", (4 * F.col("start") + 1).cast("int"), F.lit(4 * room))
    return pieces.withColumns({"length": F.least(F.col("doc_tokens") - F.col("start"), F.lit(room)).cast("long"), "ids": ids}).drop("_ids")


def pack_patterns(histogram: dict[int, int], room: int = ROOM) -> list[tuple[int, list[tuple[int, int]]]]:
    """Packs for ``histogram`` (length: number of pieces): each pattern's count and its lengths with their times.

    The number of patterns is bounded by ``room``, not by the number of pieces.
    """
    packs: list[list[tuple[int, list[tuple[int, int]]]]] = [[] for _ in range(room + 1)]  # by the room left in them
    for length in sorted(histogram, reverse=True):
        left, free = histogram[length], room - 1
        while left:
            while free >= length and not packs[free]:
                free -= 1
            if free < length:  # nothing has room: new packs, filled with this length
                fit = room // length
                for count, times in ((left // fit, fit), (1, left % fit)):
                    if count and times:
                        packs[room - times * length].append((count, [(length, times)]))
                break
            count, held = packs[free].pop()
            filled = min(count, left)
            if filled < count:
                packs[free].append((count - filled, held))
            last, times = held[-1]
            more = [*held[:-1], (length, times + 1)] if last == length else [*held, (length, 1)]
            packs[free - length].append((filled, more))
            left -= filled
    return [pattern for same in packs for pattern in same]


def _places(patterns: list[tuple[int, list[tuple[int, int]]]]) -> np.ndarray:
    """Where pieces go: rows of (length and first rank as one key, times in a pack, first sequence, offset), by key."""
    rows, next_rank, sequence = [], {}, 0
    for count, held in patterns:
        offset = 0
        for length, times in held:
            rank = next_rank.get(length, 0)
            rows.append((length << _RANK_BITS | rank, times, sequence, offset))
            next_rank[length] = rank + count * times
            offset += length * times
        sequence += count
    return np.array(sorted(rows), np.int64).reshape(-1, 4).T


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with their task and their place among its rows of equal ``length``."""
    schema = StructType([*rows.schema.fields, *StructType.fromDDL("_task long, _place long").fields])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, task = np.zeros(1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            length = batch.column("length").to_numpy()
            counts = np.bincount(length, minlength=len(seen))
            seen = np.pad(seen, (0, len(counts) - len(seen)))
            order = np.argsort(length, kind="stable")
            place = np.empty(len(length), np.int64)
            place[order] = np.arange(len(length)) - (np.cumsum(counts) - counts)[length[order]]
            place += seen[length]
            seen += counts
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(length), task)), pa.array(place)], schema.names)

    return rows.mapInArrow(number, schema)


def packed(pieces: DataFrame, room: int = ROOM) -> DataFrame:
    """``pieces`` (with ``length``, 1 to ``room``) with the ``sequence_id`` of each and its ``offset`` there.

    Sequences hold at most ``room`` and have no gap between pieces. The rows are
    stored once under the checkpoint folder, so leave out of them what is not
    needed. The driver gets the histogram only: a row per length.
    """
    rows = stored(_numbered(pieces), "packing")
    held = rows.groupBy("length", "_task").count()
    histogram = {r.length: r.n for r in held.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = rows.sparkSession.sparkContext.broadcast(_places(pack_patterns(histogram, room)))
    before = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    first = held.select("length", "_task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    ranked = rows.join(first, ["length", "_task"]).select(*pieces.columns, (F.col("_first") + F.col("_place")).alias("_rank"))
    schema = StructType([*pieces.schema.fields, *StructType.fromDDL("sequence_id long, offset long").fields])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, times, sequence, offset = places.value
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            at = np.searchsorted(key, length << _RANK_BITS | rank, "right") - 1
            turn, slot = np.divmod((length << _RANK_BITS | rank) - key[at], times[at])
            made = [pa.array(sequence[at] + turn), pa.array(offset[at] + slot * length)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], schema.names)

    return ranked.mapInArrow(place, schema)


def sequences(pieces: DataFrame, room: int = ROOM, pad_id: int = 0) -> DataFrame:
    """The sequences themselves: ``sequence_id``, ``n_tokens`` without padding, and ``ids`` of packed pieces, padded to ``room``.

    A sequence whose length is a power of two is not padded.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    filled = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), joined.alias("ids"))
    full = F.when(F.bit_count("n_tokens") == 1, F.col("ids")).otherwise(F.rpad("ids", 4 * room, F.lit(np.array([pad_id], "<u4").tobytes())))
    return filled.withColumn("ids", full)
