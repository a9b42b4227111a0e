"""Packing, manifest and ranked search on small made-up documents, against plain Python versions."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from planmetrics.llm import jobs, lexical_search, merkle_manifest, packing
from tests.llm.test_text_operators import words

WORD_TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), jobs.WORD_TOKENIZER_FILE)
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"

# Made-up documents: long and short, copies, ties, and odd rows.
TEXTS = [
    words(9000, 1), words(90, 2), "Ärger Öl ärger AbC abc", "", None, " \n\t", "a'b's <|endoftext|> \x1c x y 漢字 \U0001f600",
    "tie one", "tie two", "tie one", *[words(5 + i % 40, 100 + i).capitalize() for i in range(90)],
]
ROWS = [(i, t, ("bb", None, "aa")[i % 3] if i else "lone", None if i % 7 == 0 else "s", len(t or "")) for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(ROWS, COLUMNS).repartition(4).write.parquet(f"{folder}/documents.parquet")
    items = [(1, "TIE one"), (2, "abc ABC ärger"), (3, "?!"), (4, " ".join(words(9000, 1).split()[:40])), (5, None), (6, "nowhere")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lowered(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.mark.skipif(not os.path.exists(WORD_TOKENIZER), reason="needs a tokenizer file")
def test_every_id_is_packed_once(spark, tables):
    tokenizer = Tokenizer.from_file(WORD_TOKENIZER)
    tokenizer.encode_special_tokens = True
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(TEXTS)}
    documents, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in jobs.packed_documents(spark, tables).collect():
        assert r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes())
        documents[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    lengths = {}
    for name, parts in [*documents.items(), *((("sequence", k), v) for k, v in sequences.items())]:
        ends = [0, *np.cumsum([length for _, length in sorted(parts)]).tolist()]
        assert [start for start, _ in sorted(parts)] == ends[:-1]
        lengths[name] = ends[-1]
    assert all(lengths[i] == len(x) for i, x in ids.items())
    assert all(lengths["sequence", k] <= 2048 for k in sequences) and set(sequences) == set(range(len(sequences)))
    assert len(sequences) == math.ceil(sum(map(len, ids.values())) / 2048)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    # A kept column named like a new one gives way to it.
    pieces = packing.token_pieces(docs.withColumnRenamed("source", "start"), WORD_TOKENIZER, ["doc_id", "start"], room=64)
    whole = packing.sequences(packing.packed(pieces, 64), 64).collect()
    assert all(len(r.ids) == 4 * (r.n_tokens if r.n_tokens.bit_count() == 1 else 64) for r in whole)
    held = collections.Counter(x for r in whole for x in np.frombuffer(r.ids, "<u4")[: r.n_tokens].tolist())
    assert held == collections.Counter(x for i in ids.values() for x in i)
    assert packing.packed(pieces.limit(0), 64).count() == 0


def test_patterns_hold_all_lengths_with_little_padding():
    rng = np.random.default_rng(1)
    for histogram in ({5: 1_000_000_000_007}, {1: 3}, {}, dict(enumerate(rng.integers(0, 1000, 64).tolist(), 1)), {64: 7, 33: 5, 31: 9}):
        patterns = packing.pack_patterns(histogram, 64)
        held = collections.Counter()
        for count, parts in patterns:
            assert count > 0 and sum(length * times for length, times in parts) <= 64
            held.update({length: count * times for length, times in parts})
        assert held == collections.Counter({k: v for k, v in histogram.items() if v})
    total = sum(k * v for k, v in histogram.items())
    assert sum(count for count, _ in patterns) == math.ceil(total / 64)


def plain_manifest(rows: list[tuple]) -> set[tuple]:
    def field(x) -> str:
        return "-" if x is None else f"{len(str(x).encode())}:{x}"

    def leaf(row: tuple, text: str | None) -> str:
        i, _, lang, source, n = row
        return sha("".join(map(field, (i, source, lang, n, text))))

    def climb(nodes: list[str]) -> list[list[str]]:
        levels = [nodes]
        while len(levels[-1]) > 1:
            levels.append([sha("".join(levels[-1][i : i + 8])) for i in range(0, len(levels[-1]), 8)])
        return levels

    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, x))
    held = {lang: sorted(r for r in rows if r[2] == lang) for lang in langs}
    trees = {lang: climb([leaf(r, r[1]) for r in held[lang]]) for lang in langs}
    top, found = climb([trees[lang][-1][0] for lang in langs]), set()
    for lang in langs:
        for i, row in enumerate(held[lang]):
            tampered = zlib.crc32(str(row[0]).encode()) % 3 == 0 and row[1] is not None
            node, beside = leaf(row, lowered(row[1]) if tampered else row[1]), ""
            for levels, place in ((trees[lang], i), (top, langs.index(lang))):
                for level in levels[:-1]:
                    first = place - place % 8
                    left, right = "".join(level[first:place]), "".join(level[place + 1 : first + 8])
                    beside, node, place = beside + left + right, sha(left + node + right), place // 8
            found.add((row[0], trees[lang][0][i], trees[lang][-1][0], top[-1][0], sha(beside), node, node == top[-1][0]))
    return found


def test_manifest_equals_trees_built_whole(spark, tables):
    wanted = plain_manifest(ROWS)
    assert {tuple(r) for r in jobs.dataset_manifest(spark, tables).collect()} == wanted
    assert {r[-1] for r in wanted} == {True, False}


def test_manifests_of_many_blocks_copies_and_nothing(spark):
    rows = spark.range(5000).selectExpr("cast(id div 10 as long) k", "cast(null as string) g", "sha2(cast(id div 20 as string), 256) leaf", "'x' root")
    found = merkle_manifest.manifest(rows.drop("root"), "g", "k").collect()
    assert len(found) == 5000 and len({r.root for r in found}) == 1
    leaves = [sha(str(i // 20)) for i in range(5000)]
    while len(leaves) > 1:
        leaves = [sha("".join(leaves[i : i + 8])) for i in range(0, len(leaves), 8)]
    assert found[0].root == found[0].subroot == leaves[0]
    assert merkle_manifest.manifest(rows.limit(0), "g", "k").count() == 0


def plain_ranks(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    found = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered(text or ""))
    counts = {r[0]: collections.Counter(found(r[1])) for r in rows}
    held = collections.Counter(term for c in counts.values() for term in c)
    n, total, out = sum(map(bool, counts.values())), sum(c.total() for c in counts.values()), []
    for item, text in items:
        scores = []
        for doc, c in counts.items():
            norm = 25 + 75 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * norm)) for t in found(text) if c[t])
            scores += [(-score, doc)] if score else []
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:10], 1)]
    return out


def test_ranked_search_equals_scoring_every_document(spark, tables):
    items = [tuple(r) for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect()]
    wanted = plain_ranks(ROWS, items)
    assert [r[2] for r in wanted if r[0] == 1] == [7, 9, 8]  # equal scores by document
    assert sorted(map(tuple, jobs.ranked_documents(spark, tables).collect())) == sorted(wanted)
    assert sorted(map(tuple, jobs.ranked_documents(spark, tables, at_once=2).collect())) == sorted(wanted)


def test_ranked_search_of_odd_rows(spark):
    docs = spark.createDataFrame([(None, "x y", 1), (5, "x y", 1), (5, "x y", 1), (6, None, 1)], "doc_id long, text string, score int")
    found = sorted(map(tuple, lexical_search.search(docs, [(1, "x"), (1, "X")]).collect()))
    assert [r[1:3] for r in found] == [(1, 5), (1, 5), (2, 5), (2, 5), (3, None), (3, None)]
    assert lexical_search.search(docs.limit(0), [(1, "x")]).count() == 0
    assert lexical_search.search(docs, []).count() == 0
