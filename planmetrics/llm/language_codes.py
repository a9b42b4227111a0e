"""Language identification by error-correcting output codes over byte n-grams.

Every language has a binary codeword. One linear classifier per bit reads the
relative frequencies of a text's hashed three-byte n-grams; decoding takes the
language whose codeword loses least against all predicted bits, each bit
weighted by how well it was learned. A single wrong bit does not change the
answer, and a small lead over the runner-up marks the text as ambiguous.
"""

from __future__ import annotations

import itertools
import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planmetrics.llm.mapping import map_texts
from planmetrics.llm.sampling import sample_per_class
from planmetrics.llm.text_arrays import lower_bytes, row_sums, text_blocks

UNDETERMINED = "und"
BUCKETS = 1 << 12
EXCERPT = 25

_LETTER = np.full(256, 32, np.uint8)
_LETTER[128:] = np.arange(128, 256)
_LETTER[97:123] = np.arange(97, 123)


@dataclass
class LanguageModel:
    """Languages, their codewords (languages x bits, -1/1), bit weights and the bits' classifiers."""

    languages: list[str]
    code: np.ndarray
    trust: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def codewords(n: int) -> np.ndarray:
    """An n-row code of -1/1: every split of the languages if those are few, else random splits far apart."""
    wanted = math.ceil(10 * math.log2(max(n, 2)))
    if 2 ** (n - 1) - 1 <= wanted:
        splits = [(1, *rest) for rest in itertools.product((1, -1), repeat=n - 1) if -1 in rest]
        return np.array(splits, float).reshape(-1, n).T
    rng = np.random.default_rng(1)

    def distance(code: np.ndarray) -> float:
        return -np.max(code @ code.T - np.eye(n) * 2 * wanted)

    return max((rng.choice([-1.0, 1.0], (n, wanted)) for _ in range(200)), key=distance)


def _ngrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bucket of the three bytes at every position; blanks follow a text's end. BUCKETS: only blanks."""
    letters = _LETTER[lower_bytes(data)].astype(np.uint32)
    code = letters.copy()
    for ahead in (1, 2):
        later = np.full_like(letters, 32)
        later[:-ahead] = letters[ahead:]
        for back in range(1, ahead + 1):
            ends = offsets[1:] - back
            later[ends[ends >= offsets[:-1]]] = 32
        code = code << np.uint32(8) | later
    bucket = (code * np.uint32(2654435761)) >> np.uint32(20)
    return np.where(code == 0x202020, BUCKETS, bucket)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram frequencies of every training text and of a short excerpt from its middle, as short texts have."""
    for batch in batches:
        found, langs = [], np.repeat(batch.column("lang").to_numpy(zero_copy_only=False), 2)
        for _, data, offsets in text_blocks(batch.column("text")):
            grams = _ngrams(data, offsets)
            for start, end in itertools.pairwise(offsets):
                middle = (start + end) // 2
                for a, b in (start, end), (max(start, middle - EXCERPT), min(end, middle + EXCERPT)):
                    counts = np.bincount(grams[a:b], minlength=BUCKETS + 1)[:BUCKETS]
                    found.append((counts / max(counts.sum(), 1)).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(found, pa.binary())], ["lang", "grams"])


def _fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pickled model of all frequencies given."""
    parts = [(lang, grams) for batch in batches for lang, grams in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
    parts.sort()
    languages = sorted({lang for lang, _ in parts})
    code = codewords(len(languages)) if languages else np.zeros((0, 0))
    model = LanguageModel(languages, code, np.zeros(0), np.zeros((BUCKETS + 1, 0), np.float32), np.zeros(0))
    if code.size:
        which = np.searchsorted(languages, [lang for lang, _ in parts])
        z = np.empty((len(parts), BUCKETS), np.float32)
        while parts:
            z[len(parts) - 1] = np.frombuffer(parts.pop()[1], np.float32)
        y = code[which]
        # Ridge regression of the bits, every language weighing the same.
        weight = 1 / np.bincount(which)[which]
        weight = (weight / weight.sum()).astype(np.float32)
        mean, centre = weight @ z, weight @ y
        z -= mean
        scale = np.sqrt(weight @ z**2) + 1e-4
        z /= scale
        z *= np.sqrt(weight)[:, None]
        gram = z @ z.T
        gram[np.diag_indices_from(gram)] += 0.01 * np.trace(gram) / len(gram) + 1e-9
        told = z.T @ np.linalg.solve(gram, (y - centre) * np.sqrt(weight)[:, None])
        error = weight @ ((z @ told / np.sqrt(weight)[:, None] + centre) * y < 0)
        w = told / scale[:, None]
        model.weights = np.vstack([w, np.zeros((1, w.shape[1]))]).astype(np.float32)
        model.bias = centre - mean @ w
        model.trust = np.maximum(np.log((1 - error + 0.01) / (error + 0.01)), 0.01)
    yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])


def fit(labelled: DataFrame, key: str = "doc_id", sample_per_language: int = 300) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of the rows given.

    The classifiers are fitted on about ``sample_per_language`` rows of each
    language (two 16 kB frequency vectors each) by one task; the driver gets the
    model only. Rows without text or language are left out; without any row the
    model knows no language.
    """
    rows = labelled.select(F.col(key).alias("key"), "text", "lang").where("text is not null and lang is not null")
    sample = sample_per_class(rows, "key", "lang", sample_per_language).select("lang", "text")
    found = sample.mapInArrow(_frequencies, "lang string, grams binary").repartition(1)
    return pickle.loads(found.mapInArrow(_fitted, "model binary").first()[0])


def predict(docs: DataFrame, model: LanguageModel, keep: list[str | Column], ambiguous_below: float = 0.2) -> DataFrame:
    """The columns ``keep`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` of every whole text.

    Null texts and texts without a letter give ``und`` with score 0. ``ambiguous``
    is true where the best language leads the next by less than ``ambiguous_below``.
    Very long texts are read whole; new columns replace kept ones of the same name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(text: pa.Array) -> list[pa.Array]:
        m = shared.value
        best, chance, lead = np.full(len(text), -1), np.zeros(len(text)), np.zeros(len(text))
        for first, data, offsets in text_blocks(text) if m.languages else ():
            n = len(offsets) - 1
            if len(m.languages) == 1:
                shares = np.ones((n, 1))
            else:
                grams = _ngrams(data, offsets)
                counts = row_sums((grams != BUCKETS).astype(np.int64), offsets)
                bits = row_sums(m.weights[grams], offsets) / np.maximum(counts, 1)[:, None] + m.bias
                loss = np.maximum(0, 1 - bits[:, None, :] * m.code[None]) ** 2 @ (m.trust / m.trust.sum())
                shares = np.exp(-4 * (loss - loss.min(1, keepdims=True)))
                shares /= shares.sum(1, keepdims=True)
            order = np.sort(shares, 1)
            at = slice(first, first + n)
            best[at], chance[at] = shares.argmax(1), order[:, -1]
            lead[at] = order[:, -1] - (order[:, -2] if shares.shape[1] > 1 else 0)
        best[text.is_null().to_numpy(zero_copy_only=False)] = -1
        known = best >= 0
        names = np.array([*m.languages, UNDETERMINED], object)[best]
        return [pa.array(names, pa.string()), pa.array(np.where(known, chance, 0.0)), pa.array(~known | (lead < ambiguous_below))]

    with_letters = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    return map_texts(docs, keep, "lang_pred string, score double, ambiguous boolean", score, with_letters)
