"""Demographic breakdowns of the registry: by month, state, sex and age, plus rankings,
quantiles and trends.

All of them aggregate with partial (map-side) aggregation, so the shuffle
carries at most one row per group and task, and a hot operator or state does
not concentrate raw rows in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planmetrics.functions import columns as C
from planmetrics.operators.measures import age_measures, registry_keys

_BAND_COLUMNS = ("beneficiary_count", "young_count", "elderly_count", "working_age_count")


def _grouped_bands(ben: DataFrame, by: list[str], as_of, extra: list[str | Column]) -> DataFrame:
    keyed = registry_keys(ben, as_of, extra)
    return keyed.groupBy(*by).agg(*age_measures("age"))


def report_by_month(ben: DataFrame, as_of: _dt.date | str | None = C.DEFAULT_AS_OF) -> DataFrame:
    """Age measures and indicators per reference month and operator."""
    g = _grouped_bands(ben.where(C.operator_code().isNotNull()), ["ref_month", "operator_id"], as_of, ["ref_month"])
    return g.select(
        "ref_month",
        "operator_id",
        *_BAND_COLUMNS,
        C.percent("elderly_count", "beneficiary_count").alias("elderly_pct"),
        C.percent(F.col("young_count") + F.col("elderly_count"), F.col("working_age_count")).alias("dependency_ratio"),
        C.percent("elderly_count", "young_count").alias("ageing_index"),
        F.try_divide(F.col("age_sum"), F.col("age_count")).cast("double").alias("mean_age"),
    )


def operator_state_report(ben: DataFrame, as_of: _dt.date | str | None = C.DEFAULT_AS_OF) -> DataFrame:
    """Age measures per operator and registry state."""
    rows = ben.where(C.operator_code().isNotNull() & F.col("sg_uf").isNotNull())
    g = _grouped_bands(rows, ["operator_id", "sg_uf"], as_of, ["sg_uf"])
    return g.select(
        "operator_id",
        "sg_uf",
        *_BAND_COLUMNS,
        C.percent("elderly_count", "beneficiary_count").alias("elderly_pct"),
        C.percent(F.col("young_count") + F.col("elderly_count"), F.col("working_age_count")).alias("dependency_ratio"),
    )


def state_indicators(ben: DataFrame, as_of: _dt.date | str | None = C.DEFAULT_AS_OF) -> DataFrame:
    """Market-level age indicators per state, all operator codes included."""
    keyed = registry_keys(ben.where(F.col("sg_uf").isNotNull()), as_of, ["sg_uf"])
    g = keyed.groupBy("sg_uf").agg(*age_measures("age"), F.count_distinct("operator_id").alias("operator_count"))
    return g.select(
        "sg_uf",
        *_BAND_COLUMNS,
        C.percent("elderly_count", "beneficiary_count").alias("elderly_pct"),
        C.percent(F.col("young_count") + F.col("elderly_count"), F.col("working_age_count")).alias("dependency_ratio"),
        C.percent("elderly_count", "young_count").alias("ageing_index"),
        F.try_divide(F.col("age_sum"), F.col("age_count")).cast("double").alias("mean_age"),
        "operator_count",
    )


def report_rollup(ben: DataFrame, as_of: _dt.date | str | None = C.DEFAULT_AS_OF) -> DataFrame:
    """Band counts per (operator, state), per operator and for the whole market.

    The registry is aggregated once to (operator, state); the two higher levels
    are a rollup of that small result, so raw rows are never expanded.
    """
    rows = ben.where(C.operator_code().isNotNull() & F.col("sg_uf").isNotNull())
    base = _grouped_bands(rows, ["operator_id", "sg_uf"], as_of, ["sg_uf"])
    rolled = base.rollup("operator_id", "sg_uf").agg(
        *[F.sum(c).cast("long").alias(c) for c in _BAND_COLUMNS], F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, "operator_state").when(F.col("_gid") == 1, "operator").otherwise("total")
    return rolled.select(level.alias("level"), "operator_id", "sg_uf", *_BAND_COLUMNS)


def age_sex_pyramid(ben: DataFrame, as_of: _dt.date | str | None = C.DEFAULT_AS_OF) -> DataFrame:
    """Rows per operator, sex and five-year age group (100 and over grouped at 100)."""
    keyed = registry_keys(ben, as_of, [F.coalesce(C.clean_sex("tp_sexo"), F.lit("unknown")).alias("sex")])
    keyed = keyed.where(F.col("operator_id").isNotNull() & F.col("age").isNotNull())
    group = F.least((F.floor(F.col("age") / 5) * 5).cast("int"), F.lit(100))
    return (
        keyed.groupBy("operator_id", "sex", group.alias("age_group_start"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def age_histogram(ben: DataFrame, as_of: _dt.date | str | None = C.DEFAULT_AS_OF) -> DataFrame:
    """Rows per operator and single year of age; unknown ages form their own row."""
    keyed = registry_keys(ben, as_of).where(F.col("operator_id").isNotNull())
    return keyed.groupBy("operator_id", "age").agg(F.count(F.lit(1)).alias("row_count"))


def top_operators_by_beneficiaries(ben: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` operators with the most registry rows, with their market share.

    The share's denominator counts every registry row, null codes included: it
    is the total of the per-operator aggregate (one row per code), attached
    with a window so the registry is scanned once. Ordering plus ``limit`` runs
    as a per-partition top-k, merged from k rows per partition.
    """
    counts = ben.select(C.operator_code().alias("operator_id")).groupBy("operator_id").agg(
        F.count(F.lit(1)).alias("beneficiary_count")
    )
    with_total = counts.withColumn("_total", F.sum("beneficiary_count").over(Window.partitionBy()))
    top = (
        with_total.where(F.col("operator_id").isNotNull())
        .orderBy(F.col("beneficiary_count").desc(), F.col("operator_id").asc())
        .limit(k)
    )
    rank = F.row_number().over(Window.orderBy(F.col("beneficiary_count").desc(), F.col("operator_id").asc()))
    return top.select(
        rank.cast("int").alias("rank"),
        "operator_id",
        "beneficiary_count",
        C.percent(F.col("beneficiary_count"), F.col("_total")).alias("market_share_pct"),
    )


def operator_indicator_ranks(report: DataFrame, min_beneficiaries: int = 1) -> DataFrame:
    """Dense ranks (1 = highest) of elderly share, dependency ratio and ageing index.

    Runs on the operator report, one row per operator code, so the global
    ordering windows see a small frame.
    """
    kept = report.where(F.col("beneficiary_count") >= min_beneficiaries)

    def rank_of(c: str) -> Column:
        r = F.dense_rank().over(Window.orderBy(F.col(c).desc_nulls_last()))
        return F.when(F.col(c).isNotNull(), r).cast("int")

    return kept.select(
        "operator_id",
        "elderly_pct",
        rank_of("elderly_pct").alias("elderly_rank"),
        "dependency_ratio",
        rank_of("dependency_ratio").alias("dependency_rank"),
        "ageing_index",
        rank_of("ageing_index").alias("ageing_rank"),
    )


def operator_age_quartiles(ben: DataFrame, as_of: _dt.date | str | None = C.DEFAULT_AS_OF) -> DataFrame:
    """Exact quartiles of age per operator, linearly interpolated.

    Spark's exact ``percentile`` keeps a count per distinct value, not the
    values themselves, so its buffer is bounded by the range of ages.
    """
    keyed = registry_keys(ben, as_of).where(F.col("operator_id").isNotNull() & F.col("age").isNotNull())
    q = keyed.groupBy("operator_id").agg(
        F.percentile(F.col("age"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"),
        F.count(F.lit(1)).alias("age_count"),
    )
    return q.select(
        "operator_id",
        F.col("q")[0].cast("double").alias("q1"),
        F.col("q")[1].cast("double").alias("median"),
        F.col("q")[2].cast("double").alias("q3"),
        "age_count",
    )


def approx_age_quantiles(
    ben: DataFrame, as_of: _dt.date | str | None = C.DEFAULT_AS_OF, accuracy: int = 1_000
) -> DataFrame:
    """Approximate age quartiles and 90th percentile per operator in one pass.

    ``percentile_approx`` returns ages that occur in the data with a rank error
    of at most ``1/accuracy`` of the group size (0.1% by default); its summary
    per group and task holds on the order of ``accuracy`` entries, merged
    across tasks like any partial aggregate.
    """
    keyed = registry_keys(ben, as_of).where(F.col("operator_id").isNotNull() & F.col("age").isNotNull())
    q = keyed.groupBy("operator_id").agg(
        F.percentile_approx("age", [0.25, 0.5, 0.75, 0.9], accuracy).alias("q"),
        F.count(F.lit(1)).alias("age_count"),
    )
    return q.select(
        "operator_id",
        *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(("p25", "p50", "p75", "p90"))],
        "age_count",
    )


def approx_distinct(col: str | Column, lg_config_k: int = 14) -> Column:
    """Distinct-count estimate from an HLL sketch (Apache DataSketches).

    Small groups stay in the sketch's coupon-list mode, whose count is exact
    short of 26-bit hash collisions, so a group of one gives 1 and small
    groups are not off by one; large groups have a relative standard error of
    about ``1.04 / sqrt(2**lg_config_k)`` (0.8% at the default). Sketches merge
    across tasks, so the aggregate is partial and map-side like a count.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k))


def approx_distinct_beneficiaries(ben: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct beneficiaries per month and operator, plus exact rows."""
    keyed = ben.select("ref_month", "bene_id", C.operator_code().alias("operator_id")).where(
        F.col("operator_id").isNotNull()
    )
    return keyed.groupBy("ref_month", "operator_id").agg(
        approx_distinct("bene_id", lg_config_k).alias("approx_beneficiaries"),
        F.count(F.lit(1)).alias("rows"),
    )


def month_index(ref_month: Column, base_month: int = 202301) -> Column:
    """Months since ``base_month`` for a ``YYYYMM`` column (the base month is 0)."""
    y, m = divmod(base_month, 100)
    return (F.floor(ref_month / 100) * 12 + ref_month % 100) - F.lit(y * 12 + m)


def elderly_share_trend(
    ben: DataFrame, as_of: _dt.date | str | None = C.DEFAULT_AS_OF, base_month: int = 202301
) -> DataFrame:
    """Least-squares line of each operator's monthly elderly share against the month index."""
    monthly = report_by_month(ben, as_of).select(
        "operator_id", month_index(F.col("ref_month"), base_month).cast("double").alias("x"), F.col("elderly_pct").alias("y")
    )
    fit = monthly.groupBy("operator_id").agg(
        F.count("y").cast("int").alias("months_used"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
    )
    enough = F.col("months_used") >= 2
    return fit.select(
        "operator_id",
        "months_used",
        F.when(enough, F.col("slope")).alias("slope"),
        F.when(enough, F.col("intercept")).alias("intercept"),
    )
