"""Byte-level BPE by prefix dynamic programming.

For every prefix of a piece of text exactly one token can end its encoding. The
table of these last tokens is filled from left to right: a token that ends the
prefix is the right one if it may follow the last token of the prefix before
it, that is, if the two tokens' joined bytes encode to just these two. Walking
the table back gives the whole encoding. An append only adds entries, and an
edit leaves all entries before it valid.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame

from planmetrics.llm.mapping import map_texts

# Pieces of text that are encoded separately, as the published rank files expect.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
UNRANKED = 1 << 62
LONG_PIECE = 64
# Entries a worker keeps at most; a full cache starts anew.
CACHED_PIECES = 400_000
CACHED_PREFIXES = 600_000
CACHED_PAIRS = 400_000


def read_ranks(text: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: one base64 token and its id per line."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in text.splitlines() if line)}


class PrefixEncoder:
    """Encodes and decodes single texts; bounded caches make repeated pieces and prefixes cheap.

    ``ranks`` must come from BPE training: a token's parts have lower ranks than the token.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.longest = max(map(len, ranks), default=1)
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._ids = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self._split = regex.compile(pattern).findall
        self._pieces: dict[str, bytes] = {}
        self._last: dict[bytes, bytes] = {}
        self._pairs: dict[tuple[bytes, bytes], bool] = {}
        self._edges: dict[bytes, tuple[list, list]] = {}

    def _grown(self, token: bytes) -> tuple[list, list]:
        """The parts at the token's left and right edge while its bytes merge, each with the rank that ends it."""
        if token not in self._edges:
            parts = [token[i : i + 1] for i in range(len(token))]
            left, right = [], []
            while len(parts) > 1:
                rank, at = min((self.ranks.get(a + b, UNRANKED), i) for i, (a, b) in enumerate(itertools.pairwise(parts)))
                if rank == UNRANKED:
                    break
                if at == 0:
                    left.append((parts[0], rank))
                if at == len(parts) - 2:
                    right.append((parts[-1], rank))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            whole = len(parts) == 1
            self._edges[token] = ([*left, (token, UNRANKED)], [*right, (token, UNRANKED)]) if whole else ([], [])
        return self._edges[token]

    def may_follow(self, left: bytes, right: bytes) -> bool:
        """Whether ``right`` can stand after ``left`` in an encoding (empty ``left``: at its start).

        It can unless a part at the end of ``left`` and one at the start of
        ``right`` merge with each other before either merges into its own token.
        """
        known = self._pairs.get((left, right))
        if known is None:
            if len(self._pairs) >= CACHED_PAIRS:
                self._pairs.clear()
            known = self._pairs[left, right] = self._apart(left, right)
        return known

    def _apart(self, left: bytes, right: bytes) -> bool:
        starts = self._grown(right)[0]
        if not left or not starts:
            return bool(starts)
        ends, i, j = self._grown(left)[1], 0, 0
        while True:
            (a, a_rank), (b, b_rank) = ends[i], starts[j]
            joined = self.ranks.get(a + b, UNRANKED)
            if joined < a_rank and joined <= b_rank and joined != UNRANKED:
                return False
            if a_rank == b_rank == UNRANKED:
                return True
            if a_rank <= b_rank:
                i += 1
            else:
                j += 1

    def last_token(self, prefix: bytes) -> bytes:
        """The one token that ends the encoding of ``prefix``.

        Shorter prefixes are looked up or filled in first, and stay valid for
        every text that begins with them: an append or an edit further on only
        needs the prefixes that reach it.
        """
        known = self._last.get(prefix)
        if known is None:
            for start in range(max(0, len(prefix) - self.longest), len(prefix)):
                token = prefix[start:]
                if token in self.ranks and self.may_follow(self.last_token(prefix[:start]) if start else b"", token):
                    known = self._last[prefix] = token
                    break
            else:
                raise ValueError(f"no token for byte {prefix[-1]}")
        return known

    def _encode_piece(self, piece: bytes) -> bytes:
        """Ids of one piece as bytes. A piece that is itself a token is that token."""
        if piece in self.ranks:
            return self._ids[piece]
        if len(self._last) >= CACHED_PREFIXES:
            self._last.clear()
        if len(piece) > LONG_PIECE:
            return self._encode_long(piece)
        ids = []
        while piece:
            token = self.last_token(piece)
            ids.append(self._ids[token])
            piece = piece[: -len(token)]
        return b"".join(reversed(ids))

    def _encode_long(self, piece: bytes) -> bytes:
        """The same table kept by position, so that long pieces take linear memory."""
        last: list[bytes] = []
        for end in range(1, len(piece) + 1):
            for start in range(max(0, end - self.longest), end):
                token = piece[start:end]
                if token in self.ranks and self.may_follow(last[start - 1] if start else b"", token):
                    last.append(token)
                    break
            else:
                raise ValueError(f"no token for byte {piece[end - 1]}")
        ids, end = [], len(piece)
        while end:
            ids.append(self._ids[last[end - 1]])
            end -= len(last[end - 1])
        return b"".join(reversed(ids))

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text as unsigned 32-bit integers."""
        pieces, split = self._pieces, self._split(text)
        ids = list(map(pieces.get, split))
        if None in ids:
            if len(pieces) >= CACHED_PIECES:
                pieces.clear()
            for i, known in enumerate(ids):
                if known is None:
                    ids[i] = pieces[split[i]] = pieces.get(split[i]) or self._encode_piece(split[i].encode())
        return np.frombuffer(b"".join(ids), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of a sequence of ids."""
        return b"".join(map(self._tokens.__getitem__, ids.tolist()))


_encoders: dict[str, PrefixEncoder] = {}


def _encoder(name: str) -> PrefixEncoder:
    """This worker's encoder of a rank file that Spark has sent to every executor."""
    if name not in _encoders:
        with open(SparkFiles.get(name), "rb") as file:
            _encoders[name] = PrefixEncoder(read_ranks(file.read()))
    return _encoders[name]


def encode_documents(docs: DataFrame, rank_file: str, keep: list[str | Column], with_ids: bool = True) -> DataFrame:
    """The columns ``keep`` with each whole text's encoding and its decoding.

    Adds ``ids`` (binary, little-endian unsigned 32-bit; only ``with_ids``),
    ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` (hex digests of the ids
    and of the decoded bytes). A null text counts as empty: no tokens.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(rank_file)
    name = os.path.basename(rank_file)

    def encode(texts: pa.Array) -> list[pa.Array]:
        encoder = _encoder(name)
        ids, counts, digests, decoded = [], [], [], []
        for text in texts:
            found = encoder.encode(text.as_py() or "")
            counts.append(len(found))
            digests.append(hashlib.sha256(found).hexdigest())
            decoded.append(hashlib.sha256(encoder.decode(found)).hexdigest())
            if with_ids:
                ids.append(found.tobytes())
        more = [pa.array(counts, pa.int64()), pa.array(digests, pa.string()), pa.array(decoded, pa.string())]
        return [pa.array(ids, pa.binary()), *more] if with_ids else more

    made = "ids binary, " * with_ids + "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_texts(docs, keep, made, encode, rows_at_once=250)
