"""Ranked lexical search, reversed: documents stream through an index of the queries.

There are few queries and many documents, so the inverted index is built over
the queries' terms and every task holds it. Each document's term counts are
looked up there, which gives its scores for all queries that share a term with
it. A task keeps a bounded heap of the best documents per query, and the tasks'
heaps are merged.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# How far the length of a document counts, in hundredths.
LENGTH_SHARE = 75
DOCUMENTS_AT_ONCE = 64

# Terms are runs of ASCII letters and digits and of all other characters; only A-Z are lower-cased.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """All terms of a whole text in their order; none for a null text."""
    return (text or "").encode().translate(_TERM_BYTES).split()


class QueryIndex:
    """Inverted index of queries: for every term, the queries that hold it and how often."""

    def __init__(self, texts: list[str]):
        held = [Counter(terms(text)) for text in texts]
        self.numbers = {term: i for i, term in enumerate(sorted(set().union(*held)))}
        postings = sorted((self.numbers[term], query, times) for query, counts in enumerate(held) for term, times in counts.items())
        number, self.query, self.times = np.array(postings, np.int64).reshape(-1, 3).T
        self.first = np.searchsorted(number, np.arange(len(self.numbers) + 1))
        self.queries = len(texts)


def collection_statistics(docs: DataFrame, index: QueryIndex, text: str = "text") -> tuple[int, int, np.ndarray]:
    """Documents with any term, all their terms, and for each term of ``index`` the documents that hold it."""
    shared = docs.sparkSession.sparkContext.broadcast(index.numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, seen, documents, length = shared.value, Counter(), 0, 0
        known = frozenset(numbers)
        for batch in batches:
            for value in batch.column(0):
                found = terms(value.as_py())
                seen.update(known.intersection(found))
                documents += bool(found)
                length += len(found)
        ids = [-2, -1, *(numbers[term] for term in seen)]
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array([documents, length, *seen.values()], pa.int64())], ["term", "n"])

    totals = dict(map(tuple, docs.select(text).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect()))
    return totals.get(-2, 0), totals.get(-1, 0), np.array([totals.get(i, 0) for i in range(len(index.numbers))], np.int64)


def search(docs: DataFrame, queries: list[tuple[int, str]], key: str = "doc_id", text: str = "text", best: int = 10) -> DataFrame:
    """The ``best`` documents of each query (id, text): ``item_id``, ``rank`` from 1, ``key`` and ``score``.

    A score sums, over the query's terms with repeats, the rarity of the term
    times its saturating frequency in the document, relative to the document's
    length; only scores above 0 count. Equal scores rank by ascending ``key``,
    nulls last; repeated rows rank one after the other, and so do queries that
    share an id. Null and empty texts score nothing; very long ones are read whole.

    Every task holds the queries, so pass at most some ten thousand at a time.
    The driver gets one count per term of theirs.
    """
    index = QueryIndex([query for _, query in queries])
    documents, length, held = collection_statistics(docs, index, text)
    rarity = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((index, rarity))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, rarity = shared.value
        heaps: list[list[tuple[int, int]]] = [[] for _ in range(index.queries)]
        least = np.ones(index.queries, np.int64)  # score that a document needs to enter the heap
        for batch in batches:
            for first in range(0, len(batch), DOCUMENTS_AT_ONCE):
                part = batch.slice(first, DOCUMENTS_AT_ONCE)
                term, times, norm, counts = [], [], [], []
                for value in part.column(1):
                    words = terms(value.as_py())
                    found = Counter(map(index.numbers.get, words))
                    found.pop(None, None)
                    term += found.keys()
                    times += found.values()
                    counts.append(len(found))
                    norm.append(100 - LENGTH_SHARE + LENGTH_SHARE * len(words) * documents // length if words else 1)
                if not term:
                    continue
                term, times = np.array(term), np.array(times)
                weight = rarity[term] * (1_000_000_000 * times // (1000 * times + 8 * np.repeat(norm, counts)))
                # Every term's postings, one after the other.
                spread = index.first[term + 1] - index.first[term]
                at = np.arange(spread.sum()) + np.repeat(index.first[term] - (np.cumsum(spread) - spread), spread)
                row = np.repeat(np.repeat(np.arange(len(part)), counts), spread)
                scores = np.zeros(len(part) * index.queries, np.int64)
                np.add.at(scores, row * index.queries + index.query[at], np.repeat(weight, spread) * index.times[at])
                scores = scores.reshape(len(part), -1)
                ids = part.column(0).to_pylist()
                for row, query in zip(*(x.tolist() for x in np.nonzero(scores >= least))):
                    # Of equal scores the smaller key is better, and a null key the worst.
                    entry, heap = (int(scores[row, query]), -(1 << 63) if ids[row] is None else -ids[row]), heaps[query]
                    if len(heap) < best:
                        heapq.heappush(heap, entry)
                    else:
                        heapq.heappushpop(heap, entry)
                    if len(heap) == best:
                        least[query] = heap[0][0]
        found = [(query, None if name == -(1 << 63) else -name, score) for query, heap in enumerate(heaps) for score, name in heap]
        columns = [pa.array(column, pa.int64()) for column in zip(*found)] or [pa.array([], pa.int64())] * 3
        yield pa.RecordBatch.from_arrays(columns, ["query", "doc", "score"])

    found = docs.select(F.col(key).cast("long"), text).mapInArrow(rank, "query long, doc long, score long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc")))
    merged = found.withColumn("rank", place).where(F.col("rank") <= best)
    names = docs.sparkSession.createDataFrame([(i, name) for i, (name, _) in enumerate(queries)], "query long, item_id long")
    return merged.join(F.broadcast(names), "query").select("item_id", "rank", F.col("doc").alias(key), "score")
