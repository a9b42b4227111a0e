"""The text operators applied to a folder of tables.

Each job takes a ``SparkSession`` and the folder holding ``documents``,
``labels``, ``benchmark``, ``articles`` and ``exam_passages`` as Parquet, and
returns one row per document unless it says otherwise.
"""

from __future__ import annotations

import functools
import math
import os
import string
from collections.abc import Iterator
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planmetrics.llm import compact_windows, held_passages, jaccard_join, language_codes, latent_search, lexical_search, merkle_manifest, multiset_hash, packing, prefix_bpe, pseudonyms, repeated_strings, secret_scan, toxic_spans
from planmetrics.llm.mapping import stored
from planmetrics.llm.sampling import fold
from planmetrics.llm.text_pieces import plain_words

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
KINDS = ("assign", "access", "hex", "random")


def reference_sql(name: str) -> str:
    """The SQL text stating what job ``name`` returns, for DuckDB over the raw tables."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score and offending spans of every document, learned on four of five folds."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    labels = _table(spark, tables, "labels").where(fold("doc_id", 5) != 0).select("doc_id", "toxic")
    model = toxic_spans.fit(docs, labels)
    held_out = (fold("doc_id", 5) == 0).alias("held_out")
    return toxic_spans.score(docs, model, ["doc_id", held_out]).select("doc_id", "held_out", "score", "predicted", "spans")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document, learned on three of four folds."""
    docs = _table(spark, tables, "documents")
    model = language_codes.fit(docs.where(fold("doc_id", 4) != 2).select("doc_id", "text", "lang"))
    return language_codes.predict(docs, model, ["doc_id", (fold("doc_id", 4) == 2).alias("held_out")])


def token_digests(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document.

    ``tokenizers``: the folder of the rank file; the environment's TOKENIZER_DIR if not given.
    """
    docs = _table(spark, tables, "documents")
    rank_file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return prefix_bpe.encode_documents(docs, rank_file, ["doc_id"], with_ids=False)


def secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document: counts of the known kinds, a digest of their spans, and all spans."""
    found = secret_scan.scan(_table(spark, tables, "documents"), ["doc_id"])
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    every = F.array_sort(F.transform(F.concat("known", "random"), lambda s: F.struct(s["start"], F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]), s["end"], s["kind"].alias("kind"))))
    return found.select(
        "doc_id",
        *[count(kind) for kind in KINDS[:3]],
        F.sha2(secret_scan.joined(F.col("known")), 256).alias("base_sha256"),
        F.array_join(F.transform(every, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",").alias("spans"),
    )


def fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited version and to the next document.

    The edited text has its last half of code points replaced by the beginning
    of the next document by descending id; the first follows the last.
    """
    docs = _table(spark, tables, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    own = docs.withColumn("print", multiset_hash.vector(multiset_hash.paragraph_hashes(F.col("text"))))
    rows = multiset_hash.with_next(own, "doc_id", ["text", "print"])
    half = F.floor(F.length("text") / 2)
    edited = F.concat(F.substr("text", F.lit(1), (F.length("text") - half).cast("int")), F.substr("next.text", F.lit(1), half.cast("int")))
    rows = rows.select("doc_id", F.length("text").cast("long").alias("n_chars"), "print", F.col("next.print").alias("next_print"), edited.alias("edited"))
    rows = rows.withColumn("edited_print", multiset_hash.vector(multiset_hash.paragraph_hashes(F.col("edited"))))
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        multiset_hash.as_text(F.col("print")).alias("fingerprint"),
        multiset_hash.as_text(F.col("edited_print")).alias("edited_fingerprint"),
        multiset_hash.likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        multiset_hash.likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )


def pseudonymised_documents(spark: SparkSession, tables: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms under the secret ``key``.

    Without one, a new random key links equal values within this result only, and nobody can turn them back.
    """
    return pseudonyms.pseudonymised(_table(spark, tables, "documents"), key or os.urandom(32).hex(), ["doc_id"])


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Class of near-duplicates of every document, its copies, and its links to other texts."""
    return jaccard_join.near_duplicates(_table(spark, tables, "documents"))


def near_duplicate_classes(spark: SparkSession, tables: str, size: int = 3, threshold: float = 0.7) -> DataFrame:
    """Class of every document that is nearly the same text as others, the documents in it, and its direct links.

    Two documents are linked if they share at least ``threshold`` of the distinct
    runs of ``size`` words of both. Case, punctuation and line breaks do not
    matter; documents without words link to nothing. A pair at the threshold is
    missed with a probability of one in a million, more similar ones less often.
    """
    words = plain_words(F.col("text"))
    docs = _table(spark, tables, "documents").select("doc_id", F.when(words != "", words).alias("text"))
    found = stored(jaccard_join.near_duplicates(docs, size=size, threshold=threshold, recall=1 - 1e-6, rows=4), "near_duplicate_classes")
    sizes = found.groupBy("class_id").agg(F.count("*").alias("class_size"))
    return found.join(sizes, "class_id").select("doc_id", "class_id", "class_size", (F.col("n_links") + F.col("n_copies") - 1).alias("links"))


def _item_blocks(items: DataFrame, at_once: int) -> Iterator[list[tuple[int, str]]]:
    """All ``items`` (item_id, text) in blocks of about ``at_once``, as every task holds a block; a single block if there are none."""
    items = items.where("item_id is not null and text is not null").distinct()
    blocks = max(1, math.ceil(items.count() / at_once))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield [tuple(r) for r in part.orderBy("item_id", "text").collect()]


def benchmark_items(spark: SparkSession, tables: str, at_once: int = 10_000) -> Iterator[list[tuple[int, str]]]:
    """All items of the benchmark, in blocks of about ``at_once``."""
    return _item_blocks(_table(spark, tables, "benchmark").select("item_id", "text"), at_once)


def articles_with_exam_passages(spark: SparkSession, tables: str, share: float = 0.8, at_once: int = 10_000) -> DataFrame:
    """Every article that holds an exam passage, word for word or reworded: one row per article and passage, with the share of its words held.

    All articles are searched for ``at_once`` passages at a time.
    """
    articles, found = _table(spark, tables, "articles"), []
    passages = _table(spark, tables, "exam_passages").select(F.col("passage_id").alias("item_id"), plain_words(F.col("text")).alias("text"))
    for block in _item_blocks(passages, at_once):
        found.append(held_passages.held_passages(articles, block, ["article_id"], share=share).select("article_id", F.inline("held")))
    return functools.reduce(DataFrame.unionByName, found)


def benchmark_leaks(spark: SparkSession, tables: str, at_once: int = 10_000) -> DataFrame:
    """Every document that holds a benchmark passage, with each item found: one row per pair.

    All documents are searched for ``at_once`` items at a time.
    """
    docs, found = _table(spark, tables, "documents"), []
    for items in benchmark_items(spark, tables, at_once):
        space = latent_search.fit(docs, [text for _, text in items])
        pairs = latent_search.matches(docs, items, space, ["doc_id"]).select("doc_id", F.inline("matches"))
        found.append(stored(pairs, "benchmark_leaks"))
    return functools.reduce(DataFrame.unionByName, found)


def repeated_substrings(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur elsewhere."""
    kept = repeated_strings.without_repeats(_table(spark, tables, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Documents with passages of 50 words or more that other documents have too, or nearly so."""
    return compact_windows.near_duplicate_passages(_table(spark, tables, "documents"))


def packed_documents(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens: one row per piece, with a checksum of its ids."""
    tokenizer_file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER_FILE)
    pieces = packing.token_pieces(_table(spark, tables, "documents"), tokenizer_file, ["doc_id"])
    return packing.packed(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))


def dataset_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Manifest of all documents, and whether each still matches it.

    To show that changes are found, the texts of a third of the documents, chosen
    by a checksum of their id, are compared with their capitals A-Z lower-cased.
    """
    docs = _table(spark, tables, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.when(fold("doc_id", 3) == 0, merkle_manifest.record_hash([*fields[:-1], lowered]))
    leaves = docs.select("doc_id", "lang", merkle_manifest.record_hash(fields).alias("leaf"), changed.alias("changed"))
    known = merkle_manifest.manifest(leaves, "lang", "doc_id")
    own = merkle_manifest.version(F.coalesce("changed", "leaf"), F.col("before"), F.col("after"))
    known = known.withColumn("folded_root", F.element_at(own, -1))
    proof = F.sha2(merkle_manifest.proof(F.col("before"), F.col("after")), 256).alias("proof_sha256")
    return known.select("doc_id", "leaf", "subroot", "root", proof, "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def ranked_documents(spark: SparkSession, tables: str, at_once: int = 10_000) -> DataFrame:
    """The ten best documents for every benchmark item by its terms; all documents are searched for ``at_once`` items at a time."""
    docs = _table(spark, tables, "documents")
    return functools.reduce(DataFrame.unionByName, (lexical_search.search(docs, items) for items in benchmark_items(spark, tables, at_once)))
