"""Toxic spans by a linear-chain conditional random field.

Documents are labelled as a whole, so tokens are labelled first: words and word
beginnings that stand in many toxic and hardly any clean documents of the
training sample mark the toxic tokens. A two-state chain (other, toxic) over
the words of each sentence is then fitted to these tokens. Forward-backward
gives every word's marginal probability; a document's score combines the
highest marginal and their sum, and neighbouring words above one half make the
offending spans.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planmetrics.llm.mapping import map_texts
from planmetrics.llm.sampling import sample_per_class
from planmetrics.llm.text_arrays import Words, code_points, mix, row_sums, shingles, text_blocks

BUCKETS = 1 << 20
# Features in fewer sampled documents say nothing about new ones and keep no weight.
FEWEST_DOCUMENTS = 5
PREFIXES = (None, 6, 5, 4)


@dataclass
class ToxicityModel:
    """Evidence of each word feature and of any word for the toxic state, transitions, and the score's weights."""

    evidence: np.ndarray
    base: float
    moves: np.ndarray
    score: np.ndarray


def _features(words: Words) -> np.ndarray:
    """Buckets of every word and of its beginnings (words x features)."""
    shift = np.uint64(65 - BUCKETS.bit_length())
    spread = [words.hashes(p) * np.uint64(0x9E3779B97F4A7C15 * (2 * i + 1) % 2**64) for i, p in enumerate(PREFIXES)]
    return np.stack([(h >> shift).astype(np.int64) for h in spread], 1)


def _chains(data: np.ndarray, words: Words) -> np.ndarray:
    """First words of the chains: whole sentences, ended by . ! ? or a new line."""
    if not len(words.start):
        return np.zeros(0, np.int64)
    stops = np.concatenate([[0], np.cumsum(np.isin(data, np.frombuffer(b".!?\n", np.uint8)))])
    opens = np.zeros(len(words.start), bool)
    opens[1:] = stops[words.start[1:]] > stops[words.end[:-1]]
    opens[words.rows[:-1][words.rows[:-1] < words.rows[1:]]] = True
    return np.flatnonzero(opens)


def marginals(evidence: np.ndarray, chains: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Each word's probability of the toxic state, by forward-backward over all chains at once.

    ``evidence``: log potential of the toxic against the other state; ``moves``:
    log potentials from state to state. Messages are log ratios of the two states.
    """
    lengths = np.diff([*chains, len(evidence)])
    order = np.argsort(-lengths, kind="stable")
    first, lengths = chains[order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
    (oo, ot), (to, tt) = moves
    forward, backward = evidence.copy(), np.zeros_like(evidence)
    for t in range(1, len(active)):
        at = first[: active[t]] + t
        x = forward[at - 1]
        forward[at] += np.logaddexp(ot, tt + x) - np.logaddexp(oo, to + x)
    for t in range(len(active) - 1, 0, -1):
        at = first[: active[t]] + t
        x = backward[at] + evidence[at]
        backward[at - 1] = np.logaddexp(to, tt + x) - np.logaddexp(oo, ot + x)
    return 1 / (1 + np.exp(-np.clip(forward + backward, -30, 30)))


def _summary(p: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """What a document's score is made from: one, its highest marginal's log odds, and the log of their sum."""
    top = np.clip(row_sums(p, rows, np.maximum), 1e-6, 1 - 1e-6)
    return np.stack([np.ones(len(top)), np.log(top / (1 - top)), np.log(row_sums(p, rows) + 1e-3)], 1)


def _first_of_copies(texts: pa.ChunkedArray) -> np.ndarray:
    """False for texts that share one of four min-hashes of word runs with an earlier text.

    A copied document would otherwise make all its words look toxic.
    """
    first, seen = np.ones(len(texts), bool), set()
    for row, data, offsets in text_blocks(pa.array(texts.to_pylist(), pa.large_string())):
        words = Words(data, offsets)
        runs, rows = shingles(words.hashes(), words.rows, 5)
        lowest = np.stack([row_sums(mix(runs + np.uint64(i)), rows, np.minimum) for i in range(4)], 1)
        for i, found in enumerate(lowest.tolist()):
            first[row + i] = seen.isdisjoint(found)
            seen.update(found)
    return first


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", sample_per_label: int = 1200, steps: int = 30) -> ToxicityModel:
    """Learn from the ``text`` of ``docs`` and the ``toxic`` mark (0/1) that ``labels`` gives their ``key``.

    Fitted on about ``sample_per_label`` whole texts of each label, gathered on
    the driver: keys are chosen among the labels first, so no other text moves.
    Nulls are left out, repeated keys count once, as toxic if any of their labels
    says so. Without toxic rows every score is low.
    """
    marks = labels.select(F.col(key).alias("key"), F.col("toxic").cast("int").alias("toxic")).where("key is not null and toxic in (0, 1)")
    prior = marks.agg(F.avg("toxic")).first()[0]
    chosen = sample_per_class(marks, "key", "toxic", sample_per_label).groupBy("key").agg(F.max("toxic").alias("toxic"))
    texts = docs.select(F.col(key).alias("key"), "text").where("text is not null")
    sample = texts.join(F.broadcast(chosen), "key").groupBy("key", "toxic").agg(F.min("text").alias("text"))
    table = sample.toArrow().sort_by("key")
    table = table.filter(pa.array(_first_of_copies(table.column("text")), pa.bool_()))
    labels = table.column("toxic").to_numpy().astype(bool)
    features, chains, in_row, doc_rows, seen = [], [], [], [0], 0
    hits = np.zeros((2, BUCKETS))
    texts = pa.array(table.column("text").to_pylist(), pa.large_string())
    for first, data, offsets in text_blocks(texts):
        words = Words(data, offsets)
        found = _features(words)
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(words.rows))
        once = np.unique(row[:, None] * BUCKETS + found)
        np.add.at(hits, (labels[first + once // BUCKETS].astype(int), once % BUCKETS), 1)
        features.append(found)
        chains.append(_chains(data, words) + seen)
        in_row.append(row + first)
        doc_rows.extend((words.rows[1:] + seen).tolist())
        seen += len(found)
    if not labels.any() or not seen:
        return ToxicityModel(np.zeros(BUCKETS), -10.0, np.zeros((2, 2)), np.array([-5.0, 0, 0]))
    features, chains, in_row, doc_rows = np.concatenate(features), np.concatenate(chains), np.concatenate(in_row), np.array(doc_rows)
    toxic_docs, clean_docs = labels.sum(), (~labels).sum()
    odds = np.log((hits[1] + 0.1) / (toxic_docs + 0.2)) - np.log((hits[0] + 0.1) / (clean_docs + 0.2))
    marks = (odds > 3) & (hits[1] >= max(3, 0.01 * toxic_docs))
    target = (marks[features].any(1) & labels[in_row]).astype(float)
    # Sentences with a marked word, and as many others of each label, carry the fit.
    chain_of = np.repeat(np.arange(len(chains)), np.diff([*chains, seen]))
    marked = np.bincount(chain_of, target, len(chains)) > 0
    others = np.flatnonzero(~marked)
    chosen = marked.copy()
    chosen[np.random.default_rng(3).permutation(others)[: 4 * marked.sum() + 100]] = True
    use = chosen[chain_of]
    x, y = features[use], target[use]
    starts = np.searchsorted(np.flatnonzero(use), chains[chosen])
    # Gradient steps on the conditional likelihood; transitions come from the token labels' counts.
    inner = np.ones(len(y), bool)
    inner[starts] = False
    pairs = np.bincount((2 * y[np.flatnonzero(inner) - 1] + y[inner]).astype(int), minlength=4).reshape(2, 2) + 1.0
    base = np.log(max(y.mean(), 1e-6))
    moves = np.log(pairs / pairs.sum(1, keepdims=True))
    moves[:, 1] -= base
    kept = np.flatnonzero(hits.sum(0) >= FEWEST_DOCUMENTS)
    place = np.zeros(BUCKETS, np.int64)
    place[kept] = np.arange(1, len(kept) + 1)  # 0: all features without a weight
    x = place[x]
    fitted, size = np.zeros(len(kept) + 1), np.full(len(kept) + 1, 1e-3)
    for _ in range(steps):
        wrong = y - marginals(fitted[x].sum(1) + base, starts, moves)
        slope = sum(np.bincount(f, wrong, len(fitted)) for f in x.T) - 0.02 * fitted
        size += slope**2
        fitted += slope / np.sqrt(size)
        fitted[0] = 0
    weight = np.zeros(BUCKETS)
    weight[kept] = fitted[1:]
    model = ToxicityModel(weight, base, moves, np.zeros(3))
    z = _summary(marginals(weight[features].sum(1) + base, chains, moves), doc_rows)
    # Both labels weigh as in all labelled rows, not as in the sample.
    share = np.where(labels, prior / toxic_docs, (1 - prior) / max(clean_docs, 1)) * len(labels)
    for _ in range(30):  # Newton steps of a small logistic regression
        p = 1 / (1 + np.exp(-np.clip(z @ model.score, -30, 30)))
        curve = (z * (share * p * (1 - p))[:, None]).T @ z + np.eye(3)
        model.score = model.score + np.linalg.solve(curve, z.T @ (share * (labels - p)) - model.score)
    return model


def score(docs: DataFrame, model: ToxicityModel, keep: list[str | Column]) -> DataFrame:
    """The columns ``keep`` with ``score`` (0 to 1), ``predicted`` (1 from 0.5 on) and ``spans`` of every whole text.

    ``spans`` holds the offending code point ranges (``start``, exclusive ``end``).
    Null texts and texts without words get the score of a text without any toxic word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def tag(texts: pa.Array) -> list[pa.Array]:
        m = shared.value
        scores, spans = np.zeros(len(texts)), [[] for _ in range(len(texts))]
        for first, data, offsets in text_blocks(texts):
            words = Words(data, offsets)
            evidence = sum(m.evidence[f] for f in _features(words).T) + m.base
            p = marginals(evidence, _chains(data, words), m.moves)
            scores[first : first + len(offsets) - 1] = 1 / (1 + np.exp(-np.clip(_summary(p, words.rows) @ m.score, -30, 30)))
            toxic = np.flatnonzero(p >= 0.5)
            row = np.searchsorted(words.rows, toxic, "right") - 1
            place = code_points(data, offsets) if len(toxic) else None
            begins = np.flatnonzero((np.diff(toxic, prepend=-2) > 1) | (np.diff(row, prepend=-1) > 0))
            for a, b in itertools.pairwise([*begins, len(toxic)]):
                start, end = words.start[toxic[a]], words.end[toxic[b - 1]]
                text_start = place[offsets[row[a]]]
                spans[first + row[a]].append({"start": place[start] - text_start, "end": place[end] - text_start})
        return [pa.array(scores), pa.array((scores >= 0.5).astype(np.int32)), pa.array(spans, span)]

    return map_texts(docs, keep, "score double, predicted int, spans array<struct<start: long, end: long>>", tag)
