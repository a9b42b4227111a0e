"""Jobs over plan hospital networks and beneficiaries seen through their plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from planmetrics.operators import hospital_choice as H
from planmetrics.operators import network as N
from planmetrics.sources import load_providers, load_registry


def plan_network_size(spark: SparkSession, tables: str) -> DataFrame:
    """Providers, states and rows per plan."""
    return N.plan_network_size(load_providers(spark, tables))


def operator_network_by_state(spark: SparkSession, tables: str) -> DataFrame:
    """Providers, plans and rows per operator and state."""
    return N.operator_network_by_state(load_providers(spark, tables))


def plans_per_operator_contract_type(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct plans and rows per operator and contract label."""
    return N.plans_per_operator_contract_type(load_providers(spark, tables))


def approx_distinct_hospitals(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct hospitals per operator."""
    return N.approx_distinct_hospitals(load_providers(spark, tables))


def hospital_operator_reach(spark: SparkSession, tables: str) -> DataFrame:
    """Hospitals ranked by the number of operators including them."""
    return N.hospital_operator_reach(load_providers(spark, tables))


def beneficiaries_by_plan_contract_type(spark: SparkSession, tables: str) -> DataFrame:
    """Beneficiaries per operator and the contract label of their plan."""
    return N.beneficiaries_by_plan_contract_type(load_registry(spark, tables), load_providers(spark, tables))


def beneficiaries_with_local_hospital(spark: SparkSession, tables: str) -> DataFrame:
    """Beneficiaries whose plan has a hospital in their own state, per operator and state."""
    return N.beneficiaries_with_local_hospital(load_registry(spark, tables), load_providers(spark, tables))


def operator_network_components(spark: SparkSession, tables: str) -> DataFrame:
    """Connected components of operators sharing hospital providers."""
    return N.operator_network_components(load_providers(spark, tables))


def hospital_network_density(spark: SparkSession, tables: str) -> DataFrame:
    """Hospitals of each operator's plans per 10,000 of its beneficiaries, by state."""
    return N.hospital_network_density(load_registry(spark, tables), load_providers(spark, tables))


def plan_churn_by_contract_type(spark: SparkSession, tables: str) -> DataFrame:
    """Cancellations per operator and contract type of each beneficiary's last plan."""
    return N.plan_churn_by_contract_type(load_registry(spark, tables), load_providers(spark, tables))


def hospital_loss_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Beneficiaries who would lose their last hospital in the state with each hospital."""
    return N.hospital_loss_impact(load_registry(spark, tables), load_providers(spark, tables))


def plan_substitutes(spark: SparkSession, tables: str) -> DataFrame:
    """For every plan, the plan of another operator that keeps most of its hospitals."""
    return H.plan_substitutes(load_providers(spark, tables))


def smallest_hospital_cover(spark: SparkSession, tables: str) -> DataFrame:
    """Hospitals that together serve all active beneficiaries, those that add the most people first."""
    return H.smallest_hospital_cover(load_registry(spark, tables), load_providers(spark, tables))
