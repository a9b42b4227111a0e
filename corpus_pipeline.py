"""Cleaning a document collection for training, stage by stage.

Every stage takes all documents that the one before it kept, and its result is
written as Parquet and read again, so a lost executor or a restart never costs
more than one stage. All stages but the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planmetrics.llm import jaccard_join, jobs, language_codes, latent_search, prefix_bpe, secret_scan
from planmetrics.llm.mapping import stored
from planmetrics.llm.sampling import fold
from planmetrics.sources.workspace import new_work_dir

SECRET_MARK = "[secret]"


def _whole_rows(docs: DataFrame) -> list[Column]:
    """All columns of ``docs`` in one, so that none clashes with those that an operator adds."""
    return [F.struct(*docs.columns).alias("kept")]


def _with(docs: DataFrame, **new: Column) -> list[Column]:
    """The columns of ``docs``, kept in ``kept``, some of them replaced."""
    return [new[c].alias(c) if c in new else F.col("kept")[c].alias(c) for c in docs.columns]


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with any letter; null texts go too. A missing ``lang`` is filled in, by ``und`` if no row tells of a language."""
    model = language_codes.fit(docs.where(fold("doc_id", 4) != 2).select("doc_id", "text", "lang"))
    told = language_codes.predict(docs.where(F.col("text").rlike(r"\p{L}")), model, _whole_rows(docs))
    return told.select(*_with(docs, lang=F.coalesce("kept.lang", "lang_pred")))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every class of near-duplicates.

    Documents without an id come after all others, ordered by a hash of their
    text; one row stays of those with equal texts.
    """
    unnamed = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    named = docs.select(*_whole_rows(docs), F.coalesce("doc_id", unnamed).alias("id"), "text")
    classes = jaccard_join.near_duplicates(named, "id")
    first = classes.where("id = class_id").select("id").distinct().checkpoint()
    kept = named.join(first, "id", "left_semi")
    without_id = kept.where("kept.doc_id is null").dropDuplicates(["id"])
    return kept.where("kept.doc_id is not null").unionByName(without_id).select("kept.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark; what is left after each block of its items is stored for the next."""
    left = docs
    for i, items in enumerate(jobs.benchmark_items(spark, sf_dir)):
        left = stored(left, "without_benchmark") if i else left
        space = latent_search.fit(docs, [text for _, text in items])
        left = latent_search.matches(left, items, space, _whole_rows(docs)).where(F.size("matches") == 0).select("kept.*")
    return left


def secrets_masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, every secret in their texts replaced by a mark; ``n_chars`` follows the text."""
    found = secret_scan.scan(docs, _whole_rows(docs))
    text, changed = F.col("kept.text"), F.size("known") + F.size("random") > 0
    masked = F.when(changed, secret_scan.masked(text, F.concat("known", "random"), SECRET_MARK)).otherwise(text)
    found = found.withColumn("masked", masked)
    n_chars = F.when(changed, F.length("masked").cast("long")).otherwise(F.col("kept.n_chars"))
    return found.select(*_with(docs, text=F.col("masked"), n_chars=n_chars))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the bytes they decode to."""
    return prefix_bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE), ["doc_id", "lang", "source"])


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_near_duplicates),
    ("benchmark", without_benchmark),
    ("secrets", secrets_masked),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the encoded documents that are left."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
