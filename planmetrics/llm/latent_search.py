"""Benchmark passages in documents, also reworded ones, by latent semantic retrieval.

Passages are TF-IDF vectors of hashed words. A randomised singular value
decomposition, computed by tasks over all passages and the benchmark items,
gives a small latent space. Every item is compared there by cosine with
all passages of about its own length, so that the words around a short one do
not outweigh it. Passages that share a run of words with an item are candidates
too, so that none held word for word is ever missed. Candidates are then checked
on their words: the longest common subsequence with the item, and with its last
sentence, which holds the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planmetrics.llm.mapping import map_texts, stored
from planmetrics.llm.text_arrays import Words, mix, row_sums, shingles, text_blocks

BUCKETS = 1 << 14
DIMENSIONS = 128
STEP = 25  # words of the passages that the space is fitted on
PASSAGES_AT_ONCE = 40_000  # bounds the latent vectors held at a time
PARTS = 16  # ranges of buckets that are added up apart
ITEMS_AT_ONCE = 1000  # bounds the cosines held at a time
RUN = 5  # words that a passage and an item have in a row to be compared in any case
RUNS_PER_ITEM = 8
MATCH = "array<struct<item_id: long, cosine: double, overlap: double, answer: boolean>>"


@dataclass
class LatentSpace:
    """Vectors of the word buckets in the latent space, their inverse document frequency included."""

    vectors: np.ndarray


def _buckets(words: Words) -> np.ndarray:
    return (words.hashes() >> np.uint64(50)).astype(np.int64)


def _passages(rows: np.ndarray, step: int = STEP) -> tuple[np.ndarray, np.ndarray]:
    """First places of all steps, and each text's range of steps."""
    steps = -(-np.diff(rows) // step)
    at = np.concatenate([[0], np.cumsum(steps)])
    return np.repeat(rows[:-1], steps) + step * (np.arange(at[-1]) - np.repeat(at[:-1], steps)), at


def _length_class(words: int) -> tuple[int, int]:
    """Words from one passage to the next, and steps in a passage, for an item of so many words: three to six steps."""
    step = 1 << max(0, (words // 3).bit_length() - 1)
    return step, max(1, round(words / step))


def _word_buckets(docs: DataFrame, text: str = "text") -> DataFrame:
    """The buckets of every text's words, two bytes each, stored so that texts are split into words once."""

    def split(column: pa.Array) -> list[pa.Array]:
        found = []
        for _, data, offsets in text_blocks(column):
            words = Words(data, offsets)
            buckets = _buckets(words).astype("<u2")
            found += [buckets[a:b].tobytes() for a, b in zip(words.rows[:-1], words.rows[1:])]
        return [pa.array(found, pa.binary())]

    return stored(map_texts(docs, [], "words binary", split, text), "latent_search_words")


def _stored_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words of a column made by :func:`_word_buckets`, and each text's range of them."""
    _, ends, data = column.buffers()
    rows = np.frombuffer(ends, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64) // 2
    words = np.frombuffer(data, "<u2", rows[-1]) if data is not None else np.zeros(0, "<u2")
    return words[rows[0] :], rows - rows[0]


def document_frequencies(words: DataFrame) -> np.ndarray:
    """In how many texts each bucket's words occur, over all texts, and their number (last)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            flat, rows = _stored_words(batch.column(0))
            seen[-1] += len(batch)
            for first in range(0, len(batch), 255):  # as many as a byte can count
                ends = rows[first : first + 256]
                held = np.zeros((len(ends) - 1, BUCKETS), np.uint8)
                held[np.repeat(np.arange(len(ends) - 1), np.diff(ends)), flat[ends[0] : ends[-1]]] = 1
                seen[:-1] += held.sum(0, dtype=np.uint8)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["bucket", "n"])

    total = np.zeros(BUCKETS + 1)
    for bucket, n in words.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def _weighted_sums(values: np.ndarray, at: np.ndarray, weights: np.ndarray, rows: np.ndarray, width: int = 16) -> np.ndarray:
    """Over each range of ``rows``, the sum of ``values[at]`` by ``weights``: ``width`` of them at a time, then the sums of these."""
    first, parts = _passages(rows, width)
    ends, sums = np.repeat(rows[1:], np.diff(parts)), np.empty((len(first), values.shape[1]), np.float32)
    taken = np.empty((128, width, values.shape[1]), np.float32)
    for some in range(0, len(first), len(taken)):
        place = first[some : some + len(taken), None] + np.arange(width)
        inside = place < ends[some : some + len(taken), None]
        place = np.minimum(place, len(at) - 1)
        part = np.take(values, at[place], axis=0, out=taken[: len(place)], mode="clip")
        np.matmul((weights[place] * inside)[:, None], part, out=sums[some : some + len(taken), None])
    if (np.diff(parts) > 1).any():
        return _weighted_sums(sums, np.arange(len(sums)), np.ones(len(sums), np.float32), parts, width)
    total = np.zeros((len(rows) - 1, values.shape[1]), np.float32)
    total[np.diff(parts) > 0] = sums
    return total


def _product(words: np.ndarray, rows: np.ndarray, basis: np.ndarray | None, columns: int, idf: np.ndarray) -> np.ndarray:
    """The passages' A'(A basis), A being their normalised TF-IDF vectors.

    Without a ``basis``, every bucket stands for one of ``columns`` random directions, with a random sign.
    """
    out, every = np.zeros((BUCKETS, columns), np.float32), np.append(_passages(rows)[0], len(words))
    draw = np.random.default_rng(5)
    column, sign = draw.integers(columns, size=BUCKETS), draw.choice([-1.0, 1.0], BUCKETS)
    for some in range(0, len(every) - 1, PASSAGES_AT_ONCE):
        edges = every[some : some + PASSAGES_AT_ONCE + 1]
        bucket, edges = words[edges[0] : edges[-1]], edges - edges[0]
        passage = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
        weight = idf[bucket]
        weight = (weight / np.sqrt(np.bincount(passage, weight**2) + 1e-9)[passage]).astype(np.float32)
        if basis is None:
            latent = np.bincount(passage * columns + column[bucket], weight * sign[bucket], (len(edges) - 1) * columns)
            latent = latent.astype(np.float32).reshape(-1, columns)
        else:
            latent = _weighted_sums(basis, bucket, weight, edges, STEP)
        order = np.argsort(bucket, kind="stable")
        places = np.concatenate([[0], np.cumsum(np.bincount(bucket, minlength=BUCKETS))])
        out += _weighted_sums(latent, passage[order], weight[order], places)
    return out


def _directions(basis: np.ndarray, product: np.ndarray) -> np.ndarray:
    """Singular directions of the passages within their ``product`` with an orthonormal ``basis``, each scaled to the same spread.

    The product with these directions is not needed: it follows from the one there is (Nystrom's method).
    """
    better, upper = np.linalg.qr(product.astype(np.float64))
    inner = basis.T.astype(np.float64) @ product
    strength, turn = np.linalg.eigh((inner + inner.T) / 2)
    half = upper @ (turn / np.sqrt(np.maximum(strength, 1e-6 * strength.max() + 1e-12)))
    strength, turn = np.linalg.eigh(half @ half.T)
    # What all passages share says little.
    return better @ (turn / np.sqrt(np.maximum(strength, 1e-3 * strength.max() + 1e-9)))


def fit(docs: DataFrame, items: list[str], steps: int = 2) -> LatentSpace:
    """The latent space of the passages of all documents and of the items.

    It has no more dimensions than there are documents and items. Each of the
    ``steps`` multiplies the basis with all passages, adds up the products in
    PARTS ranges of buckets and orthogonalises the sum in one task, so that the
    driver only passes on a matrix of BUCKETS x DIMENSIONS half-precision
    numbers (4 MB).
    """
    words = _word_buckets(docs)
    frequency = document_frequencies(words)
    idf = np.log((1 + frequency[-1]) / (1 + frequency[:-1]))
    shape = BUCKETS, int(max(1, min(DIMENSIONS, frequency[-1] + len(items))))
    own = [(_buckets(w), w.rows) for w in (Words(data, offsets) for _, data, offsets in text_blocks(pa.array(items, pa.string())))]

    def step(before: np.ndarray | None, last: bool) -> np.ndarray:
        def basis() -> np.ndarray | None:
            return None if before is None else before.astype(np.float32)

        def added(batches: Iterator[pa.RecordBatch]) -> dict[int, np.ndarray]:
            total: dict[int, np.ndarray] = {}
            for batch in batches:
                for part, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                    total[part] = total.get(part, 0) + np.frombuffer(value.as_buffer(), np.float32)
            return total

        def rows(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array([x.tobytes() for x in parts.values()], pa.binary())], ["part", "matrix"])

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own_basis, total = basis(), np.zeros(shape, np.float32)
            for batch in batches:
                total += _product(*_stored_words(batch.column(0)), own_basis, shape[1], idf)
            yield rows(dict(enumerate(np.split(total, PARTS))))

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield rows(added(batches))

        def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts, none = added(batches), np.zeros(BUCKETS // PARTS * shape[1], np.float32)
            total = np.concatenate([parts.get(i, none) for i in range(PARTS)]).reshape(shape)
            # The few items weigh as much as all passages, so that the space tells them apart.
            asked = sum((_product(*w, basis(), shape[1], idf) for w in own), np.zeros(shape, np.float32))
            total += asked * (max(np.linalg.norm(total), 1) / max(np.linalg.norm(asked), 1e-9))
            if last:
                made = _directions(basis(), total) * idf[:, None]
                made *= 1000 / max(np.abs(made).max(), 1e-9)  # within the range of half precision
            else:
                made = np.linalg.qr(total)[0]
            yield pa.RecordBatch.from_arrays([pa.array([made.astype(np.float16).tobytes()], pa.binary())], ["matrix"])

        kind = "part int, matrix binary"
        sums = words.mapInArrow(multiply, kind).repartition(PARTS, "part").mapInArrow(add, kind)
        return np.frombuffer(sums.repartition(1).mapInArrow(combine, "matrix binary").first()[0], np.float16).reshape(shape)

    basis = None
    for i in range(steps):
        basis = step(basis, i == steps - 1)
    return LatentSpace(basis)


def common_subsequence(left: np.ndarray, right: np.ndarray) -> int:
    """Length of the longest common subsequence of two word sequences, by bits of one integer."""
    places: dict[int, int] = {}
    for i, word in enumerate(left.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    row = every = (1 << len(left)) - 1
    for word in right.tolist():
        shared = row & places.get(word, 0)
        row = (row + shared | row - shared) & every
    return len(left) - row.bit_count()


def _item_runs(asked: list[np.ndarray]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """By their number of words: sorted hashes of the items' runs, the items, and the runs' places in them.

    Of every item, the runs that the fewest other items share; items of fewer words than RUN are a run.
    """
    found: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
    lengths = np.array([len(words) for words in asked], np.int64)
    for size in sorted({min(n, RUN) for n in lengths.tolist() if n}):
        items = np.flatnonzero(np.minimum(lengths, RUN) == size)
        rows = np.concatenate([[0], np.cumsum(lengths[items])])
        runs, at = shingles(np.concatenate([asked[i] for i in items]), rows, size)
        item = np.repeat(items, np.diff(at))
        place = np.arange(len(runs)) - np.repeat(at[:-1], np.diff(at))
        _, which, uses = np.unique(runs, return_inverse=True, return_counts=True)
        order = np.lexsort((mix(runs), uses[which], item))
        first = np.searchsorted(item[order], item[order])
        order = order[np.arange(len(order)) - first < RUNS_PER_ITEM]
        order = order[np.argsort(runs[order], kind="stable")]
        found[size] = runs[order], item[order], place[order]
    return found


def _shared_runs(hashes: np.ndarray, rows: np.ndarray, runs: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[tuple[int, int, int]]:
    """(item, text, word) wherever a text has a run of an item: the word at which the item would begin."""
    for size, (keys, items, places) in runs.items():
        grams, at = shingles(hashes, rows, size)
        first = np.searchsorted(keys, grams)
        hits = np.flatnonzero(keys[np.minimum(first, len(keys) - 1)] == grams)
        first, last = first[hits], np.searchsorted(keys, grams[hits], "right")
        n = last - first
        entry = np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())
        gram = np.repeat(hits, n)
        row = np.searchsorted(at, gram, "right") - 1
        yield from zip(items[entry].tolist(), row.tolist(), (rows[row] + gram - at[row] - places[entry]).tolist())


def _unit(x: np.ndarray) -> np.ndarray:
    return x / (np.linalg.norm(x, axis=1, keepdims=True) + 1e-9)


def matches(
    docs: DataFrame, items: list[tuple[int, str]], space: LatentSpace, keep: list[str | Column], text: str = "text",
    least_cosine: float = 0.65, least_overlap: float = 0.7, with_answer: float = 0.55,
) -> DataFrame:
    """The columns ``keep`` with ``matches``: the benchmark ``items`` (id, text) found in each whole text.

    An item is found where a passage near it in the latent space, or one with a
    run of its words, shares in order at least ``least_overlap`` of its words, or
    ``with_answer`` of them and as much of its last sentence. ``cosine`` is 0
    where only the run led there. Null and wordless texts match nothing, very
    long ones are searched whole. A kept column named ``matches`` is replaced.
    """
    ids, texts = [i for i, _ in items], pa.array([t for _, t in items], pa.string())
    asked, vectors, answers = [], [], []
    for _, data, offsets in text_blocks(texts):
        words = Words(data, offsets)
        hashes = words.hashes()
        vectors.append(row_sums(space.vectors[_buckets(words)].astype(np.float32), words.rows))
        stops = np.flatnonzero(np.isin(data, np.frombuffer(b".!?\n", np.uint8)))
        for a, b in zip(words.rows[:-1], words.rows[1:]):
            asked.append(hashes[a:b])
            before = stops[stops < words.start[b - 1]] if b > a else stops[:0]
            answers.append(hashes[max(a, np.searchsorted(words.start, before[-1])) : b] if len(before) else hashes[a:b])
    near = _unit(np.concatenate(vectors)) if vectors else None
    classes: dict[int, dict[int, list[int]]] = {}
    for i, item in enumerate(asked):
        if len(item):
            step, steps = _length_class(len(item))
            classes.setdefault(step, {}).setdefault(steps, []).append(i)
    shared = docs.sparkSession.sparkContext.broadcast((ids, asked, answers, near, classes, _item_runs(asked), space.vectors))

    def search(column: pa.Array) -> list[pa.Array]:
        ids, asked, answers, near, classes, runs, vectors = shared.value
        space = np.pad(vectors.astype(np.float32), ((0, 1), (0, 0)))
        found: list[list[dict]] = [[] for _ in range(len(column))]
        for first, data, offsets in text_blocks(column) if classes else ():
            words = Words(data, offsets)
            if not len(words.start):
                continue
            hashes, rows = words.hashes(), words.rows
            best: dict[tuple[int, int], tuple] = {}

            def compare(i: int, r: int, start: int, end: int, close: float) -> None:
                """Note item ``i`` for text ``r`` if the words around this range hold it."""
                n = len(asked[i])
                region = hashes[max(start - n, rows[r]) : min(end + n, rows[r + 1])]
                overlap = common_subsequence(asked[i], region) / n
                if overlap >= with_answer:
                    answer = common_subsequence(answers[i], region) >= with_answer * len(answers[i])
                    if overlap >= least_overlap or answer:
                        best[r, i] = max(best.get((r, i), ()), (overlap, close, answer))

            # Runs that put an item at about the same place are one candidate.
            for i, r, part in sorted({(i, r, start // len(asked[i])) for i, r, start in _shared_runs(hashes, rows, runs)}):
                compare(i, r, part * len(asked[i]), (part + 2) * len(asked[i]), 0.0)
            # The sums of each step are made of those of the step before; places beyond a text's end take the last row, of zeros.
            values, which, at, size = space, np.append(_buckets(words), BUCKETS), rows, 1
            for step in sorted(classes):
                starts, new = _passages(at, step // size)
                ends = np.repeat(at[1:], np.diff(new))
                padded = np.zeros((len(starts) + 1, space.shape[1]), np.float32)
                for place in (starts + ahead for ahead in range(step // size)):
                    padded[:-1] += values[which[np.where(place < ends, place, -1)]]
                values, which, at, size = padded, np.arange(len(padded)), new, step
                sums, ends = padded[:-1], np.repeat(at[1:], np.diff(at))
                passages, added = sums.copy(), 1
                for steps in sorted(classes[step]):
                    for ahead in range(added, min(steps, len(sums))):
                        passages[:-ahead] += sums[ahead:]
                        beyond = np.flatnonzero(np.arange(ahead, len(sums)) >= ends[:-ahead])
                        passages[beyond] -= sums[beyond + ahead]
                    added, chosen = steps, np.array(classes[step][steps])
                    norm = np.sqrt(np.einsum("ij,ij->i", passages, passages)) + 1e-9
                    for some in np.split(chosen, range(ITEMS_AT_ONCE, len(chosen), ITEMS_AT_ONCE)):
                        cosine = passages @ near[some].T
                        passage, item = np.divmod(np.flatnonzero(cosine >= least_cosine * norm[:, None]), len(some))
                        row = np.searchsorted(at, passage, "right") - 1
                        start = rows[row] + (passage - at[row]) * step
                        close = cosine[passage, item] / norm[passage]
                        for i, r, a, c in zip(some[item].tolist(), row.tolist(), start.tolist(), close.tolist()):
                            compare(i, r, a, a + steps * step, c)
            for (r, i), (overlap, close, answer) in sorted(best.items()):
                found[first + r].append({"item_id": ids[i], "cosine": close, "overlap": overlap, "answer": answer})
        kind = pa.struct([("item_id", pa.int64()), ("cosine", pa.float64()), ("overlap", pa.float64()), ("answer", pa.bool_())])
        return [pa.array(found, pa.list_(kind))]

    return map_texts(docs, keep, f"matches {MATCH}", search, text)
