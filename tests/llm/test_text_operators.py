"""Text operators on small made-up documents, against plain Python versions where there is one."""

from __future__ import annotations

import collections
import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from planmetrics.llm import (
    compact_windows, jaccard_join, language_codes, latent_search, multiset_hash, prefix_bpe, pseudonyms, repeated_strings, secret_scan, toxic_spans,
)

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")


def words(n: int, seed: int, letters: str = "abcdefghij") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))


# Made-up texts: long and short ones, copies, near copies, and odd rows.
BASE = words(120, 1)
TEXTS = [
    BASE, BASE, BASE.replace(BASE.split()[60], "changed"), words(120, 2), words(90, 3) + " " + " ".join(BASE.split()[:70]),
    None, "", " \n\n", "7", "é ß 漢字 \U0001f600", "same", "same", "a" * 900, words(4, 9),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)]
    # Columns that operators use inside themselves must not clash.
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, score int").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def by_id(frame) -> dict:
    return {r["doc_id"]: r for r in frame.collect()}


def grams(text: str | None) -> frozenset:
    found = re.findall(r"[^\W_]+", (text or "").lower())
    return frozenset(zip(*[found[i:] for i in range(5)])) if len(found) >= 5 else frozenset([tuple(found)] if found else [])


def test_near_duplicates_match_all_pairs(docs, nothing):
    found = by_id(jaccard_join.near_duplicates(docs))
    assert len(found) == len(TEXTS)
    sets = [grams(t) for t in TEXTS]
    links = collections.Counter()
    for a, b in itertools.combinations(range(len(TEXTS)), 2):
        near = bool(sets[a]) and bool(sets[b]) and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
        assert (found[a].class_id == found[b].class_id) == (near or (TEXTS[a] == TEXTS[b] and TEXTS[a] is not None))
        if near and TEXTS[a] != TEXTS[b]:
            links.update([a, b])
    assert {i: r.n_links for i, r in found.items()} == {i: links[i] for i in found}
    assert jaccard_join.near_duplicates(nothing).count() == 0


def test_near_duplicates_of_edited_copies_match_all_pairs_in_blocks(spark, monkeypatch):
    # Made-up copies edited again and again, so that chains of similar texts form; keys repeat with other texts.
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", 16)
    rng, texts = random.Random(5), [words(80, 11), words(80, 12)]
    while len(texts) < 90:
        copy = rng.choice(texts).split()
        copy[rng.randrange(80)] = words(1, len(texts))
        texts.append(" ".join(copy))
    rows = [(i // 2 if i > 80 else i + 100, t) for i, t in enumerate(texts)]
    found = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), recall=0.999999, rows=3).collect()
    sets, group = [grams(t) for t in texts], list(range(90))
    links = [sum(a is not b and len(a & b) >= 0.8 * len(a | b) for b in sets) for a in sets]
    for a, b in itertools.combinations(range(90), 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    first = {g: min(r[0] for r, h in zip(rows, group) if h == g) for g in group}
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in found) == sorted((r[0], first[g], n) for r, g, n in zip(rows, group, links))


def test_repeated_strings_match_counted_windows(docs, nothing):
    found = by_id(repeated_strings.without_repeats(docs))
    data = [(t or "").encode() for t in TEXTS]
    seen = collections.Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    for i, d in enumerate(data):
        covered = np.zeros(len(d), bool)
        for s in range(len(d) - 199):
            if seen[d[s : s + 200]] > 1:
                covered[s : s + 200] = True
        assert bytes(found[i].kept) == bytes(np.frombuffer(d, np.uint8)[~covered])
        assert found[i].n_removed == covered.sum()
    assert repeated_strings.without_repeats(nothing).count() == 0


def test_compact_windows_are_the_wide_tree_nodes():
    rng = np.random.default_rng(0)
    for _ in range(100):
        keys, width = rng.integers(0, 50, rng.integers(1, 40)).astype(np.uint64), int(rng.integers(1, 8))
        wanted = set()
        for c in range(len(keys)):
            first = max((i + 1 for i in range(c) if keys[i] <= keys[c]), default=0)
            last = min((i - 1 for i in range(c + 1, len(keys)) if keys[i] < keys[c]), default=len(keys) - 1)
            if last - first + 1 >= width:
                wanted.add((first, c, last))
        assert set(compact_windows.compact_windows(keys, width)) == wanted


def test_shared_passages_are_found(docs, nothing):
    found = by_id(compact_windows.near_duplicate_passages(docs))
    assert {0, 1, 2, 4} <= set(found) and not {3, 5, 6, 7, 13} & set(found)
    passage = found[4].passages[0]
    assert abs(passage["first"] - 90) <= 20 and passage["last"] == 160 and passage["like"] == 0
    assert compact_windows.near_duplicate_passages(nothing).count() == 0


def test_passages_are_found_beside_common_phrases(spark):
    # Made-up texts: the lowest run of a shared passage also stands, in other company, in the first document.
    shared = words(50, 70)
    runs = [" ".join(shared.split()[i : i + 5]) for i in range(46)]
    texts = [" ".join(words(60, 500 + i) + " " + run for i, run in enumerate(runs))]
    texts += [words(60, 80 + i) + " " + shared + " " + words(60, 90 + i) for i in range(2)]
    found = by_id(compact_windows.near_duplicate_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert set(found) == {1, 2}
    assert all(abs(p["first"] - 60) <= 15 and abs(p["last"] - 110) <= 15 for r in found.values() for p in r.passages)


@pytest.mark.skipif(not os.path.exists(RANKS), reason="needs a rank file")
def test_bpe_equals_the_reference_encoder_and_decodes(docs, nothing):
    with open(RANKS, "rb") as file:
        ranks = prefix_bpe.read_ranks(file.read())
    encoding = tiktoken.Encoding("own", pat_str=prefix_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = by_id(prefix_bpe.encode_documents(docs, RANKS, ["doc_id"]))
    for i, text in enumerate(TEXTS):
        assert np.frombuffer(found[i].ids, "<u4").tolist() == encoding.encode_ordinary(text or "")
        assert found[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert prefix_bpe.encode_documents(nothing, RANKS, ["doc_id"]).count() == 0


def test_secrets_keep_known_forms_and_add_random_strings(spark, nothing):
    # Made-up credentials.
    texts = {
        1: "Ä secret: 'abc' token=abcdef12 AKIA" + "Q2" * 8, 2: "x" + "0123456789abcdef" * 2, 3: "key " + "q8Zr3Lw9Xb2Vn7Tk5Jd1Hs6Pf4Gm0Cy", 4: None,
        5: "plainwordswithoutanydigitsatall",
    }
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = by_id(secret_scan.scan(rows, ["doc_id"]))
    cut = {i: [(s["kind"], texts[i][s["start"] : s["end"]]) for s in (*r.known, *r.random)] for i, r in found.items()}
    assert cut[1] == [("assign", "token=abcdef12"), ("access", "AKIA" + "Q2" * 8)]
    assert cut[2] == [("hex", "0123456789abcdef" * 2)]
    assert cut[3] == [("random", texts[3][4:])]
    assert cut[4] == cut[5] == []
    assert secret_scan.scan(nothing, ["doc_id"]).count() == 0


def test_fingerprints_ignore_order_and_support_edits(spark):
    a, b, c = words(9, 1), words(9, 2), words(9, 3)
    rows = spark.createDataFrame([(f"{a}\n{b}\n{c}", f"{c}\n{a}\n{b}", f"{a}\n{b}", c)], "x string, y string, z string, part string")
    print_of = lambda name: multiset_hash.vector(multiset_hash.paragraph_hashes(rows[name]))
    x, y, z, part = map(print_of, rows.columns)
    row = rows.select((x == y).alias("same"), (x == z).alias("other"), (multiset_hash.combined(z, part) == x).alias("added"),
                      (multiset_hash.combined(x, part, -1) == z).alias("removed"), multiset_hash.likeness(x, z).alias("near")).first()
    assert (row.same, row.other, row.added, row.removed) == (True, False, True, True) and 0.4 < row.near < 1


def test_likeness_holds_for_very_long_texts(spark):
    # Far more paragraphs than a counter has bits for.
    numbers = lambda n: F.transform(F.sequence(F.lit(1), F.lit(n)), lambda i: F.xxhash64(i))
    rows = spark.range(1).select(*[multiset_hash.vector(numbers(n)).alias(f"n{n}") for n in (140_000, 120_000, 20_000)])
    near = lambda a, b: multiset_hash.likeness(F.col(f"n{a}"), F.col(f"n{b}"))
    found = rows.select(near(140_000, 120_000), near(120_000, 140_000), near(140_000, 20_000)).first()
    for got, shared in zip(found, (240 / 260, 240 / 260, 40 / 160)):
        assert abs(got - shared) < 0.15


def test_marginals_equal_the_sum_over_all_labelings():
    rng = np.random.default_rng(3)
    evidence, moves = rng.normal(size=9), rng.normal(size=(2, 2))
    chains = np.array([0, 6, 7])
    wanted = []
    for a, b in itertools.pairwise([*chains, 9]):
        weights = {
            labels: np.exp(evidence[a:b] @ np.array(labels) + sum(moves[x, y] for x, y in itertools.pairwise(labels)))
            for labels in itertools.product((0, 1), repeat=b - a)
        }
        total = sum(weights.values())
        wanted += [sum(w for labels, w in weights.items() if labels[i]) / total for i in range(b - a)]
    assert np.allclose(toxic_spans.marginals(evidence, chains, moves), wanted)


def test_next_document_wraps_around(docs, nothing):
    rows = multiset_hash.with_next(docs.select("doc_id", "text"), "doc_id", ["text"]).collect()
    assert {r.doc_id: r.next.text if r.next else None for r in rows} == {i: TEXTS[i - 1] for i in range(len(TEXTS))}
    assert multiset_hash.with_next(nothing.select("doc_id", "text"), "doc_id", ["text"]).count() == 0


def test_pseudonyms_keep_formats_link_values_and_turn_back(spark, nothing):
    # Made-up personal data.
    texts = ["call +1 (743) 555-3824 or ann.b7@mail.example, 227.5.221.1", "4111111111111111 on 2024-02-29, 227.5.221.1", "999.1.1.1 2024-13-45 4111111111111112", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    made = pseudonyms.pseudonymised(rows, "k", ["doc_id"])
    new = {i: r.text for i, r in by_id(made).items()}
    assert new[2] == texts[2] and new[3] is None and new[4] == ""
    assert new[0].split(", ")[1] == new[1].split(", ")[1] != "227.5.221.1"
    assert re.fullmatch(r"call \+1 \([2-9]\d\d\) [2-9]\d\d-\d{4} or [a-z]{3}\.[a-z]\d@mail\.example, [\d.]+", new[0])
    back = by_id(pseudonyms.pseudonymised(made, "k", ["doc_id"], back=True))
    assert [back[i].text for i in range(5)] == texts
    assert pseudonyms.pseudonymised(nothing, "k", ["doc_id"]).count() == 0


def test_phone_numbers_of_any_area_are_replaced(spark):
    # Made-up phone numbers.
    texts = ["+1 (017) 555-7713", "+1 (132) 555-1352", "073-155-8658", "(743) 055-3824"]
    made = pseudonyms.pseudonymised(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k", ["doc_id"])
    new = by_id(made)
    for i, text in enumerate(texts):
        assert new[i].n_personal == 1 and new[i].text != text
        form = lambda t: re.sub(r"\d", "d", re.sub(r"(?<!\d)[01](?=\d\d\D)", "low", t))
        assert form(new[i].text) == form(text)
    assert [r.text for _, r in sorted(by_id(pseudonyms.pseudonymised(made, "k", ["doc_id"], back=True)).items())] == texts


def test_addresses_with_leading_zeros_turn_back(spark):
    # Made-up addresses.
    texts = ["010.1.1.1", "00.001.255.0", "192.168.010.07", "10.1.1.1", "1.2.3.0999"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    made = pseudonyms.pseudonymised(docs, "k", ["doc_id", "text"])
    new = [r.text for _, r in sorted(by_id(made).items())]
    shape = lambda t: [len(o) if o.startswith("0") and len(o) > 1 else 0 for o in t.split(".")]
    assert all(shape(a) == shape(b) and all(int(o) < 256 for o in b.split(".")) for a, b in zip(texts[:4], new))
    assert all(a != b for a, b in zip(texts[:4], new)) and new[4] == texts[4]
    assert [r.text for _, r in sorted(by_id(pseudonyms.pseudonymised(made, "k", ["doc_id"], back=True)).items())] == texts


def test_languages_are_told_apart_on_new_texts(spark, docs, nothing):
    alphabets = {"aa": "abcde", "bb": "fghij", "cc": "klmno"}
    rows = [(i, words(30, i, alphabets[k]), k) for i, k in enumerate(list(alphabets) * 20)]
    model = language_codes.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [(i, words(20, 1000 + i, alphabets[k]), k) for i, k in enumerate(list(alphabets) * 5)] + [(99, None, "und"), (98, "12 !", "und"), (97, "", "und")]
    found = language_codes.predict(spark.createDataFrame(new, "doc_id long, text string, lang string"), model, ["doc_id", "lang"]).collect()
    assert all(r.lang == r.lang_pred for r in found)
    empty = language_codes.fit(nothing.withColumnRenamed("digest", "lang"))
    assert {r.lang_pred for r in language_codes.predict(docs, empty, ["doc_id"]).collect()} == {"und"}


def test_toxic_words_are_tagged_on_new_texts(spark, nothing):
    rng = random.Random(4)
    def text(i: int, toxic: bool) -> str:
        found = words(40, i).split()
        if toxic:
            found[rng.randrange(40)] = rng.choice(["zzgrob", "zzfies"])
        return " ".join(found)
    rows = [(i, text(i, i % 2 == 1), i % 2) for i in range(300)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxic_spans.fit(labelled.drop("toxic"), labelled.drop("text"))
    new = [(i, text(5000 + i, i % 2 == 1)) for i in range(40)] + [(40, None), (42, "")]
    found = by_id(toxic_spans.score(spark.createDataFrame(new, "doc_id long, text string"), model, ["doc_id"]))
    assert all(r.predicted == i % 2 for i, r in found.items())
    assert all(dict(new)[i][r.spans[0]["start"] : r.spans[0]["end"]].startswith("zz") for i, r in found.items() if i % 2)
    none = toxic_spans.fit(nothing, nothing.withColumn("toxic", nothing.score))
    assert toxic_spans.score(nothing, none, ["doc_id"]).count() == 0


def test_benchmark_passages_are_found_also_reworded(spark, docs, nothing):
    items = [(i, words(36, 100 + i)) for i in range(8)]
    reworded = items[3][1].split()
    reworded[5], reworded[20] = "other", "words"
    rows = [(0, words(80, 7) + " " + items[2][1] + " " + words(50, 8)), (1, " ".join(reworded)), (2, words(200, 9)), (3, None), (4, "")]
    rows = spark.createDataFrame(rows + [(10 + i, words(100, 300 + i)) for i in range(40)], "doc_id long, text string")
    space = latent_search.fit(rows, [t for _, t in items])
    found = {i: [m["item_id"] for m in r.matches] for i, r in by_id(latent_search.matches(rows, items, space, ["doc_id"])).items()}
    assert found.pop(0) == [2] and found.pop(1) == [3] and not any(found.values())
    assert latent_search.matches(nothing, items, latent_search.fit(nothing, [t for _, t in items]), ["doc_id"]).count() == 0


def test_short_benchmark_items_are_found_among_many(spark):
    # Made-up items, short ones word for word amid other words.
    items = [(i, words(15 if i < 40 else 45, 5000 + i)) for i in range(2000)]
    rows = [(i, words(60, 100 + i) + " " + items[i][1] + " " + words(60, 200 + i)) for i in range(40)]
    rows = spark.createDataFrame(rows, "doc_id long, text string")
    space = latent_search.fit(rows, [t for _, t in items])
    found = by_id(latent_search.matches(rows, items, space, ["doc_id"]))
    assert {i: [m["item_id"] for m in r.matches] for i, r in found.items()} == {i: [i] for i in range(40)}
