"""Passages held by texts and classes of near-duplicates, against plain Python and the SQL beside the jobs."""

from __future__ import annotations

import collections
import random
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from planmetrics.llm import held_passages, jobs
from tests.conftest import assert_same_rows, tables_dir


def share_held(text: str | None, passage: str) -> float:
    """Tries every stretch of the text."""
    found, wanted = re.findall(r"[^\W_]+", (text or "").lower()), passage.lower().split()
    stretches = [found[i : i + len(wanted)] for i in range(max(1, len(found) - len(wanted) + 1))]
    most = max((collections.Counter(s) & collections.Counter(wanted)).total() for s in stretches)
    return most / len(wanted)


@pytest.mark.parametrize("share", [0.8, 0.5, 1.0])
def test_held_passages_match_trying_every_stretch(spark, share):
    rng = random.Random(4)
    some = lambda n: [rng.choice("abcdefghijé") for _ in range(n)]
    passages = [(i, " ".join(some(rng.randrange(1, 12)))) for i in range(40)] + [(40, "")]
    texts = [" ".join(some(rng.randrange(0, 30))).replace("a ", rng.choice(["A, ", "a\n", "a  "])) for _ in range(150)]
    texts += [None, "", " .\n", passages[0][1], passages[0][1], " ".join(some(40_000))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id long, text string, held string").repartition(3)
    found = held_passages.held_passages(docs, passages, ["id", "held"], share=share).select("id", F.inline("held")).collect()
    few = texts[:-1]
    wanted = {(r, p): s for r, t in enumerate(few) for p, words in passages[:-1] if (s := share_held(t, words)) >= share}
    assert {(r.id, r.passage_id): r.word_share for r in found if r.id < len(few)} == wanted
    assert len(found) == len({(r.id, r.passage_id) for r in found})
    assert held_passages.held_passages(docs, [], ["id"]).where(F.size("held") > 0).count() == 0
    assert held_passages.held_passages(docs.limit(0), passages, ["id"]).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["articles_with_exam_passages", "near_duplicate_classes"])
def test_jobs_match_sql(spark, name, folder):
    con = duckdb.connect()
    for table in ("articles", "exam_passages", "documents"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{tables_dir(folder)}/{table}.parquet')")
    wanted = con.execute(jobs.reference_sql(name)).fetchall()
    assert wanted
    assert_same_rows([tuple(r) for r in getattr(jobs, name)(spark, tables_dir(folder)).collect()], wanted)
