"""Secrets in texts: known forms, and other strings that pass a battery of randomness tests.

Known forms are assignments to names such as ``password``, access key ids and
long hexadecimal strings. Other long mixed strings are candidates: each one's
encoding is inferred from its characters, and three tests ask how far it is
from a structured string of that length: chi-squared uniformity over the
encoding's alphabet, runs of letters and digits, and serial correlation. Their
joint p-values pass a false-discovery rate control within bands of length.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planmetrics.llm.mapping import kept_beside
from planmetrics.llm.text_pieces import placed_matches
from planmetrics.sources.workspace import checkpoint_root

# Kind, pattern, group that holds the secret, and its least length.
KNOWN = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}+", 0, 24),
)
# Long runs with a letter and a digit.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}+={0,2}"
# Structured strings: share of equal symbol pairs, class changes a step, serial correlation.
SAME_PAIRS, CHANGES, CORRELATION = 0.09, 0.2, 0.3
BINS_PER_TENTH, MOST_BINS = 4, 80


def _evidence(token: Column) -> Column:
    """p-value of a candidate against a structured string of its length and encoding."""
    alphabet = (
        F.when(token.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16)
        .when(token.rlike("^[A-Z2-7]+=*$"), 32)
        .when(token.rlike("^([0-9a-z]+|[0-9A-Z]+)$"), 36)
        .otherwise(64)
    )
    n = F.length(token).cast("double")
    symbols = F.split(token, "")
    counts = F.transform(F.array_distinct(symbols), lambda s: n - F.length(F.replace(token, s, F.lit(""))))
    squares = F.aggregate(counts, F.lit(0.0), lambda a, c: a + c * c)
    chi_squared = squares * alphabet / n - n
    pairs = F.greatest(F.lit(SAME_PAIRS), 1.5 / alphabet)
    expected = alphabet * (1 + (n - 1) * pairs) - n
    uniformity = (expected - chi_squared) / (alphabet * F.sqrt(2 * pairs * (1 - pairs)))
    changes = F.length(F.regexp_replace(token, r"(?<=[0-9])(?=[^0-9])|(?<=[^0-9])(?=[0-9])", " ")) - n
    runs = (changes - CHANGES * (n - 1)) / F.sqrt(CHANGES * (1 - CHANGES) * (n - 1))
    codes = F.transform(symbols, lambda s: F.ascii(s).cast("double"))
    mean = F.aggregate(codes, F.lit(0.0), lambda a, c: a + c) / n
    apart = F.transform(codes, lambda c: c - mean)
    variance = F.aggregate(apart, F.lit(0.0), lambda a, c: a + c * c)
    following = F.zip_with(apart, F.slice(apart, 2, F.size(apart)), lambda a, b: a * F.coalesce(b, F.lit(0.0)))
    serial = (CORRELATION - F.aggregate(following, F.lit(0.0), lambda a, c: a + c) / (variance + 1e-9)) * F.sqrt(n)
    z = (uniformity + runs + serial) / math.sqrt(3)
    z = F.least(F.greatest(z, F.lit(-8.0)), F.lit(8.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))  # normal tail


def _band(length: Column) -> Column:
    return F.when(length < 32, 0).when(length < 64, 1).otherwise(2)


def _bin(p: Column) -> Column:
    return F.least(F.floor(-F.log10(p) * BINS_PER_TENTH), F.lit(MOST_BINS)).cast("int")


def _first_bins(found: DataFrame, rate: float) -> dict[int, int]:
    """Per band of length, the lowest p-value bin that keeps false discoveries under ``rate`` (Benjamini-Hochberg)."""
    counts: dict[int, dict[int, int]] = {0: {}, 1: {}, 2: {}}
    tokens = found.select(F.explode("candidates").alias("c"))
    for band, at, n in tokens.groupBy(_band(F.col("c.end") - F.col("c.start")), _bin(F.col("c.p"))).count().collect():
        counts[band][at] = n
    first = {}
    for band, bins in counts.items():
        total, above, first[band] = sum(bins.values()), 0, MOST_BINS + 1
        for at in sorted(bins, reverse=True):
            above += bins[at]
            if 10 ** (-at / BINS_PER_TENTH) <= rate * above / total:
                first[band] = at
    return first


def _known(text: Column, place: int, kind: str, pattern: str, group: int, least: int) -> Column:
    spans = F.filter(placed_matches(text, pattern, group), lambda m: F.length(m["value"]) >= least)
    return F.transform(spans, lambda m: F.struct(
        m["start"].alias("start"), F.lit(place).alias("place"), m["end"].alias("end"), F.lit(kind).alias("kind")))


def scan(docs: DataFrame, keep: list[str | Column], false_discovery_rate: float = 0.01) -> DataFrame:
    """The columns ``keep`` with ``known`` and ``random``: spans (kind, start, end) of every whole text.

    Offsets are code points, ends exclusive. ``known`` is ordered by start, then
    kind as listed in KNOWN; ``random`` holds further strings that pass the
    tests and overlap no known span. A null text counts as empty, a very long one
    is scanned whole, and a kept column named like a new one gives way to it. Only
    the counts of p-values per band and bin reach the driver.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    kinds = [_known(text, place, *form) for place, form in enumerate(KNOWN)]
    known = F.array_sort(F.concat(*kinds))
    candidates = F.transform(placed_matches(text, CANDIDATE), lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), _evidence(m["value"]).alias("p")))
    checkpoint_root(docs.sparkSession)
    keep = kept_beside(docs, keep, ["known", "random"])
    found = docs.select(F.struct(*keep).alias("_keep"), known.alias("known"), candidates.alias("candidates")).checkpoint()
    first = _first_bins(found, false_discovery_rate)
    least = F.create_map(*[F.lit(x) for item in first.items() for x in item])
    passed = F.filter("candidates", lambda c: (_bin(c["p"]) >= F.element_at(least, _band(c["end"] - c["start"])))
                      & ~F.exists("known", lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"])))
    span = lambda s, kind: F.struct(kind.alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    return found.select(
        "_keep.*",
        F.transform("known", lambda s: span(s, s["kind"])).alias("known"),
        F.transform(passed, lambda s: span(s, F.lit("random"))).alias("random"),
    )


def joined(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column, mark: str) -> Column:
    """``text`` with every span replaced by ``mark``; spans that overlap share one."""

    def cut(seen: Column, s: Column) -> Column:
        between = F.concat(F.substr(text, seen["at"] + 1, F.greatest(s["start"] - seen["at"], F.lit(0))), F.lit(mark))
        new = s["start"] >= seen["at"]
        return F.struct(F.greatest(seen["at"], s["end"]).alias("at"), F.when(new, F.concat(seen["out"], between)).otherwise(seen["out"]).alias("out"))

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(ordered, start, cut, lambda seen: F.concat(seen["out"], F.substr(text, seen["at"] + 1)))
