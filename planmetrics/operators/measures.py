"""Grouped measures: population counts, age bands, contract counts and means.

Each measure family is one conditional aggregate, so a single scan of a table
yields all of its measures for every group. Spark plans them as a partial
aggregate in every scan task and a final aggregate after the shuffle, so at
most one row per group and task crosses the network: an operator holding a
third of all rows causes no skew.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planmetrics.functions import columns as C
from planmetrics.operators.filters import contract_label_in

REGISTRY_COUNT_COLUMNS = ("beneficiary_count", "young_count", "elderly_count", "working_age_count")
CONTRACT_COUNT_COLUMNS = ("corporate_count", "individual_count", "affinity_count")


def registry_keys(
    ben: DataFrame,
    as_of: _dt.date | str | None = C.DEFAULT_AS_OF,
    extra: Sequence[str | Column] = (),
) -> DataFrame:
    """Registry projected to ``operator_id``, ``age`` and any extra columns."""
    return ben.select(
        C.operator_code("cd_operadora").alias("operator_id"),
        C.age("dt_nascimento", as_of).alias("age"),
        *extra,
    )


def age_measures(age: Column | str = "age", young_max: int = C.YOUNG_MAX_AGE) -> list[Column]:
    """Row count, the three overlapping age bands, and the sum and count of known ages."""
    a = F.col(age) if isinstance(age, str) else age
    return [
        F.count(F.lit(1)).alias("beneficiary_count"),
        F.count_if(C.young(a, young_max)).alias("young_count"),
        F.count_if(C.elderly(a)).alias("elderly_count"),
        F.count_if(C.working_age(a)).alias("working_age_count"),
        F.sum(a.cast("long")).alias("age_sum"),
        F.count(a).alias("age_count"),
    ]


def registry_profile(
    ben: DataFrame,
    by: Sequence[str] = ("operator_id",),
    as_of: _dt.date | str | None = C.DEFAULT_AS_OF,
    young_max: int = C.YOUNG_MAX_AGE,
    extra: Sequence[str | Column] = (),
) -> DataFrame:
    """Per-group age measures, including a group for rows whose key is null.

    ``by`` may name ``operator_id``, ``age`` or any registry column passed
    through ``extra``.
    """
    keyed = registry_keys(ben, as_of, extra)
    return keyed.groupBy(*by).agg(*age_measures("age", young_max))


def contract_type_measures(affinity_labels: Iterable[str] = C.AFFINITY_LABELS, c: str = "de_tipo_contratacao") -> list[Column]:
    """Rows of each of the three counted contract types (exact labels)."""
    return [
        F.count_if(contract_label_in([C.CORPORATE_LABEL], c)).alias("corporate_count"),
        F.count_if(contract_label_in([C.INDIVIDUAL_LABEL], c)).alias("individual_count"),
        F.count_if(contract_label_in(affinity_labels, c)).alias("affinity_count"),
    ]


def contract_measures(affinity_labels: Iterable[str] = C.AFFINITY_LABELS, c: str = "de_tipo_contratacao") -> list[Column]:
    """All rows and the rows of each of the three counted contract types."""
    return [F.count(F.lit(1)).alias("provider_rows"), *contract_type_measures(affinity_labels, c)]


def provider_profile(
    prov: DataFrame,
    by: Sequence[str] = ("operator_id",),
    affinity_labels: Iterable[str] = C.AFFINITY_LABELS,
) -> DataFrame:
    """Per-group contract-type row counts, including the null-operator group."""
    keyed = prov.select(C.operator_code("cd_operadora").alias("operator_id"), "de_tipo_contratacao",
                        *[c for c in by if c != "operator_id"])
    return keyed.groupBy(*by).agg(*contract_measures(affinity_labels))


def row_count(df: DataFrame) -> DataFrame:
    """One row with the table's row count."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def beneficiary_counts(ben: DataFrame) -> DataFrame:
    """Registry rows per non-null operator."""
    keyed = ben.select(C.operator_code("cd_operadora").alias("operator_id"))
    return keyed.where(F.col("operator_id").isNotNull()).groupBy("operator_id").agg(
        F.count(F.lit(1)).alias("beneficiary_count")
    )


def age_band_counts(ben: DataFrame, as_of: _dt.date | str | None = C.DEFAULT_AS_OF, young_max: int = C.YOUNG_MAX_AGE) -> DataFrame:
    """Young, elderly and working-age counts per non-null operator (overlapping at 15)."""
    prof = registry_profile(ben.where(C.operator_code("cd_operadora").isNotNull()), as_of=as_of, young_max=young_max)
    return prof.select("operator_id", "young_count", "elderly_count", "working_age_count")


def contract_type_counts(prov: DataFrame, affinity_labels: Iterable[str] = C.AFFINITY_LABELS) -> DataFrame:
    """Rows per non-null operator for each of the three contract types."""
    prof = provider_profile(prov.where(C.operator_code("cd_operadora").isNotNull()), affinity_labels=affinity_labels)
    return prof.select("operator_id", *CONTRACT_COUNT_COLUMNS)


def global_mean_age(ben: DataFrame, as_of: _dt.date | str | None = C.DEFAULT_AS_OF) -> DataFrame:
    """Mean of every non-null age in the registry, whatever the operator code."""
    a = C.age("dt_nascimento", as_of)
    return ben.select(a.alias("age")).agg(F.avg("age").alias("mean_age"), F.count("age").alias("age_count"))


def operator_mean_age(ben: DataFrame, as_of: _dt.date | str | None = C.DEFAULT_AS_OF) -> DataFrame:
    """Mean of the non-null ages of each non-null operator."""
    keyed = registry_keys(ben, as_of).where(F.col("operator_id").isNotNull())
    return keyed.groupBy("operator_id").agg(F.avg("age").alias("mean_age"), F.count("age").alias("age_count"))


def distinct_operators(ben: DataFrame) -> DataFrame:
    """Distinct non-null operator codes of a table; partial aggregation keeps the shuffle tiny."""
    keyed = ben.select(C.operator_code("cd_operadora").alias("operator_id"))
    return keyed.where(F.col("operator_id").isNotNull()).distinct()
