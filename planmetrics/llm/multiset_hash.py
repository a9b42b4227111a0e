"""Document fingerprints by a homomorphic multiset hash of paragraphs.

Every paragraph is hashed to a wide vector, and a document's fingerprint is the
sum of its paragraphs' vectors, each coordinate modulo a power of two. The
order of paragraphs does not matter, and adding or removing one only adds or
subtracts its vector. Eight coordinates of 32 bits decide equality. The others
sum single hash bits: the mean square of their differences between two
documents estimates how many paragraphs only one of them has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Paragraphs end at a new line or after a clause, so that texts on one line have several.
PARAGRAPH_END = r"\n+|(?<=[.!?,;:]) +"
EQUALITY_SEEDS = 4
COUNTER_WORDS = 21
# Three counters share a word, 16 bits apart. Beyond 65,535 one runs into the next, which _differences undoes.
COUNTER_BITS = (1 << 32) + (1 << 16) + 1


def paragraph_hashes(text: Column) -> Column:
    """The 64-bit hash of every paragraph; an empty or null text has none."""
    parts = F.filter(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END), lambda p: p != "")
    return F.transform(parts, lambda p: F.xxhash64(p))


def vector(hashes: Column) -> Column:
    """The fingerprint of a multiset of paragraphs: their number, 8 words for equality, then the packed counters."""
    # An array of one element binds the hashes, which are then computed once.
    return F.transform(F.array(hashes), _vector)[0]


def _vector(hashes: Column) -> Column:
    low, packed = F.lit(0xFFFFFFFF), F.lit(COUNTER_BITS)

    def total(seed: int, bit: int, mask: Column) -> Column:
        """The sum over all paragraphs of some bits of a hash."""
        return F.aggregate(hashes, F.lit(0).cast("long"), lambda a, h: a + F.shiftrightunsigned(F.xxhash64(h, F.lit(seed)) if seed else h, bit).bitwiseAND(mask))

    equality = [total(seed, bit, low).bitwiseAND(low) for seed in range(1, 1 + EQUALITY_SEEDS) for bit in (0, 32)]
    counters = [total(16 * (i // 16), i % 16, packed) for i in range(COUNTER_WORDS)]
    return F.array(F.size(hashes).cast("long"), *equality, *counters)


def combined(left: Column, right: Column, sign: int = 1) -> Column:
    """The fingerprint of two multisets together, or of ``left`` without ``right`` (``sign`` -1)."""
    words = 1 + 2 * EQUALITY_SEEDS
    return F.zip_with(
        F.zip_with(left, right, lambda a, b: a + sign * b),
        F.sequence(F.lit(0), F.size(left) - 1),
        lambda x, i: F.when((i > 0) & (i < words), x.bitwiseAND(F.lit(0xFFFFFFFF))).otherwise(x),
    )


def _differences(left: Column, right: Column, expected: Column) -> list[Column]:
    """By how much the three counters of two packed words differ, each within 32,768 of what is ``expected``."""
    rest, found = left - right, []
    for _ in range(2):
        found.append(F.pmod(rest - expected + F.lit(1 << 15), F.lit(1 << 16)) - F.lit(1 << 15) + expected)
        rest = F.shiftright(rest - found[-1], 16)
    return [*found, rest]


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of common paragraphs (0 to 1); exactly 1 for equal fingerprints, also of empty texts.

    Holds for texts of up to two thousand million paragraphs that differ in some hundred million.
    """
    words, difference = 1 + 2 * EQUALITY_SEEDS, left[0] - right[0]
    counters = lambda v: F.slice(v, words + 1, COUNTER_WORDS)

    def spread(a: Column, b: Column) -> Column:
        squares = F.lit(0.0)
        for apart in _differences(a, b, F.shiftright(difference, 1)):
            signed = 2 * apart - difference
            squares = squares + signed.cast("double") * signed
        return squares

    total = F.aggregate(F.zip_with(counters(left), counters(right), spread), F.lit(0.0), lambda a, x: a + x)
    share = 1 - total / (3 * COUNTER_WORDS) / F.greatest(left[0] + right[0], F.lit(1))
    return F.when(left == right, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(0.999), share)))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal numbers joined by dots."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.hex(x))), ".")


def with_next(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Every row with ``next``: the ``columns`` of the row after it by descending ``key``; the first row's after the last.

    Rows are grouped into ranges of the key, one per shuffle partition; each
    range also gets the first row of the range after it.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    points = [i / ranges for i in range(1, ranges)] or [0.5]
    cuts = sorted(set(docs.agg(F.percentile_approx(F.col(key), F.array(*map(F.lit, points)), 10_000)).first()[0] or []))
    bounds = F.array(*map(F.lit, cuts)) if cuts else F.expr("cast(array() as array<long>)")
    rows = docs.withColumn("_range", F.size(F.filter(bounds, lambda c: c < F.col(key))))
    tops = sorted((tuple(r) for r in rows.groupBy("_range").agg(F.max(key)).collect()), reverse=True)
    # The top row of a range follows the last row of the range above it.
    above = {top: tops[i - 1][0] for i, (_, top) in enumerate(tops)}
    if above:
        to = F.create_map(*[F.lit(x) for item in above.items() for x in item])
        heads = rows.where(F.col(key).isin(list(above))).withColumn("_range", F.element_at(to, F.col(key)))
        # One copy of each head, for keys that repeat.
        heads = heads.groupBy("_range").agg(F.max(F.struct(key, *columns)).alias("_head"))
        heads = heads.select(*[F.col("_range") if c == "_range" else F.col(f"_head.{c}") if c in (key, *columns) else F.lit(None).alias(c) for c in rows.columns], F.lit(1).alias("_extra"))
        rows = rows.withColumn("_extra", F.lit(0)).unionByName(heads)
    else:
        rows = rows.withColumn("_extra", F.lit(0))
    order = Window.partitionBy("_range").orderBy("_extra", F.col(key).desc(), *[F.col(c).desc() for c in columns])
    return rows.withColumn("next", F.lead(F.struct(*columns)).over(order)).where("_extra = 0").drop("_range", "_extra")
