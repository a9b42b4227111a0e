"""Demographic and contract indicators as column expressions over a counts frame.

Each ratio divides first and multiplies by 100 afterwards, and is null when
its denominator is zero, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planmetrics.functions.columns import percent


def collective_count(counts: DataFrame | None = None) -> Column:
    """Employer-group plus affinity-group rows."""
    return F.col("corporate_count") + F.col("affinity_count")


def contract_total(counts: DataFrame | None = None) -> Column:
    """Rows of the three counted contract types; other and null labels are left out."""
    return F.col("corporate_count") + F.col("individual_count") + F.col("affinity_count")


def collective_pct(counts: DataFrame | None = None) -> Column:
    """Share of collective contracts among the three counted types."""
    return percent(collective_count(), contract_total())


def elderly_pct(counts: DataFrame | None = None) -> Column:
    """Share of beneficiaries aged 60 or over."""
    return percent(F.col("elderly_count"), F.col("beneficiary_count"))


def dependency_ratio(counts: DataFrame | None = None) -> Column:
    """Young plus elderly per hundred of working age; may exceed 100."""
    return percent(F.col("young_count") + F.col("elderly_count"), F.col("working_age_count"))


def ageing_index(counts: DataFrame | None = None) -> Column:
    """Elderly per hundred young; may exceed 100."""
    return percent(F.col("elderly_count"), F.col("young_count"))


def with_indicators(counts: DataFrame) -> DataFrame:
    """Append the six indicators to a frame holding the seven counts (one projection)."""
    return counts.select(
        "*",
        collective_count().alias("collective_count"),
        contract_total().alias("contract_total"),
        collective_pct().alias("collective_pct"),
        elderly_pct().alias("elderly_pct"),
        dependency_ratio().alias("dependency_ratio"),
        ageing_index().alias("ageing_index"),
    )
