"""Row-level projections and filters over the registry and the plan-provider table.

All of them are narrow transformations: no shuffle, and a filter on a plain
stored column reaches the Parquet scan as a pushed filter.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planmetrics.functions import columns as C


def active_beneficiaries(ben: DataFrame) -> DataFrame:
    """Registry rows with no cancellation reason (null or empty field)."""
    return ben.where(C.is_active("cd_bene_motiv_cancelamento"))


def beneficiary_ages(ben: DataFrame, as_of: _dt.date | str | None = C.DEFAULT_AS_OF) -> DataFrame:
    """The age view: ``operator_id, sex, as_of_year, birth_year, age`` per registry row."""
    year = C.as_of_year(as_of)
    birth = C.birth_year("dt_nascimento")
    return ben.select(
        C.operator_code("cd_operadora").alias("operator_id"),
        F.col("tp_sexo").alias("sex"),
        year.alias("as_of_year"),
        birth.alias("birth_year"),
        C.age_in_years(birth, year).alias("age"),
    )


def plan_providers(prov: DataFrame) -> DataFrame:
    """Plan-provider rows with canonical names and an integer operator; repeats kept."""
    return prov.select(
        F.col("id_plano").alias("plan_id"),
        C.operator_code("cd_operadora").alias("operator_id"),
        F.col("contratacao").alias("contract_class"),
        F.col("de_tipo_contratacao").alias("contract_type"),
        F.col("sg_uf").alias("state"),
    )


def with_operator_id(df: DataFrame, raw: str = "cd_operadora") -> DataFrame:
    """Append ``operator_id`` parsed from the raw code column."""
    return df.withColumn("operator_id", C.operator_code(raw))


def for_operator(df: DataFrame, operator_id: int, code_col: str = "operator_id") -> DataFrame:
    """Rows of one operator; ``code_col`` must hold the parsed integer code."""
    return df.where(F.col(code_col) == F.lit(operator_id))


def for_operators(df: DataFrame, operators: DataFrame | Iterable[int], code_col: str = "operator_id") -> DataFrame:
    """Rows of a roster of operators.

    A Python list becomes an ``IN`` predicate. A roster ``DataFrame`` with an
    ``operator_id`` column becomes a left-semi join; Spark broadcasts the roster
    when its measured size is under the broadcast threshold and shuffles
    otherwise, so a large roster is still handled.
    """
    if isinstance(operators, DataFrame):
        roster = operators.select(F.col("operator_id").alias("__roster_id")).distinct()
        return df.join(roster, F.col(code_col) == F.col("__roster_id"), "left_semi")
    return df.where(F.col(code_col).isin(list(operators)))


def _aged(ben: DataFrame, as_of: _dt.date | str | None) -> DataFrame:
    return ben.select(
        "bene_id",
        C.operator_code("cd_operadora").alias("operator_id"),
        C.age("dt_nascimento", as_of).alias("age"),
    )


def young_beneficiaries(
    ben: DataFrame, as_of: _dt.date | str | None = C.DEFAULT_AS_OF, young_max: int = C.YOUNG_MAX_AGE
) -> DataFrame:
    """Rows aged ``young_max`` or under (15 by default, inclusive), no lower bound."""
    aged = _aged(ben, as_of)
    return aged.where(C.young(F.col("age"), young_max))


def elderly_beneficiaries(ben: DataFrame, as_of: _dt.date | str | None = C.DEFAULT_AS_OF) -> DataFrame:
    """Rows aged 60 or over, no upper bound."""
    aged = _aged(ben, as_of)
    return aged.where(C.elderly(F.col("age")))


def working_age_beneficiaries(ben: DataFrame, as_of: _dt.date | str | None = C.DEFAULT_AS_OF) -> DataFrame:
    """Rows aged 15 to 59, both inclusive; age 15 is also young."""
    aged = _aged(ben, as_of)
    return aged.where(C.working_age(F.col("age")))


def contract_label_in(labels: Iterable[str], c: str = "de_tipo_contratacao") -> Column:
    """Exact, case- and accent-sensitive label match; null never matches."""
    return F.coalesce(F.col(c).isin(list(labels)), F.lit(False))


def with_contract_type(prov: DataFrame, labels: Iterable[str] = C.AFFINITY_LABELS, c: str = "de_tipo_contratacao") -> DataFrame:
    """Plan-provider rows whose contract label equals one of ``labels`` exactly."""
    return prov.where(contract_label_in(labels, c))
