"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from planmetrics.llm import jobs
from tests.llm.test_text_operators import RANKS, words

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_documents_without_any_known_language_stay(spark):
    texts = [words(30, 1), words(30, 2), None, "12 !", ""]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], COLUMNS)
    kept = corpus_pipeline.known_language(spark, docs, "").collect()
    assert sorted((r.doc_id, r.lang) for r in kept) == [(0, "und"), (1, "und")]


def test_documents_without_an_id_stay_once(spark):
    same, named, other = words(60, 3), words(60, 4), words(60, 5)
    rows = [(None, same), (None, same), (None, other), (None, named), (7, named), (8, named + " more")]
    docs = spark.createDataFrame([(i, t, "aa", None, None) for i, t in rows], COLUMNS)
    kept = corpus_pipeline.one_of_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(0, same), (0, other), (7, named)])


def test_benchmarks_of_any_size_are_searched_in_blocks(spark, scratch, monkeypatch):
    # Made-up items, each in one document.
    items = [(i, words(30, 100 + i)) for i in range(9)]
    rows = [(i, text + " " + words(40, 200 + i), "aa", None, None) for i, text in items] + [(i, words(100, 300 + i), "aa", None, None) for i in range(9, 60)]
    docs = spark.createDataFrame(rows, COLUMNS)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    blocks = list(jobs.benchmark_items(spark, scratch, 4))
    assert len(blocks) == 3 and sorted(sum(blocks, [])) == items
    assert sorted((r.doc_id, r.item_id) for r in jobs.benchmark_leaks(spark, scratch, 4).collect()) == [(i, i) for i in range(9)]
    monkeypatch.setattr(jobs, "benchmark_items", lambda *_: iter(blocks))
    assert sorted(r.doc_id for r in corpus_pipeline.without_benchmark(spark, docs, scratch).collect()) == list(range(9, 60))


@pytest.mark.skipif(not os.path.exists(RANKS), reason="needs a rank file")
def test_whole_run_keeps_clean_documents_beside_columns_of_any_name(spark, scratch):
    # Made-up documents: clean ones, near copies, one with a benchmark item, one with a credential, and odd rows.
    item = words(30, 100)
    texts = [words(60, i) for i in range(20)]
    texts += [texts[0] + " more", item + " " + words(40, 200), words(40, 201) + " token=abcdef12", None, "", "12 !"]
    extra = "score int, matches string, known string, kept int, id int, lang_pred string, masked string, random int"
    rows = [(i, t, "aa", "s", len(t or ""), 1, "m", "k", 2, 3, "l", "x", 4) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, f"{COLUMNS}, {extra}")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, scratch)
        assert left.schema.simpleString() == docs.schema.simpleString(), name
    found = {r.doc_id: r for r in left.collect()}
    assert set(found) == {*range(20), 22}
    assert found[22].text == words(40, 201) + " [secret]"
    assert found[22].n_chars == len(found[22].text) and tuple(found[22])[5:] == rows[22][5:] and found[3] == docs.where("doc_id = 3").first()
    for folder, given in (("all", docs), ("none", docs.limit(0))):
        given.write.parquet(f"{scratch}/{folder}/documents.parquet")
        spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/{folder}/benchmark.parquet")
        assert {r.doc_id for r in corpus_pipeline.run(spark, f"{scratch}/{folder}").collect()} == (set(found) if folder == "all" else set())
