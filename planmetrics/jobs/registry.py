"""Jobs over the registry alone: views, filters, counts and breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planmetrics.functions import columns as C
from planmetrics.operators import breakdowns as B
from planmetrics.operators import churn as H
from planmetrics.operators import filters as P
from planmetrics.operators import measures as M
from planmetrics.operators.sampling import audit_sample_per_operator as _sample
from planmetrics.plans.report import chosen_operator
from planmetrics.sources import load_operator_list, load_providers, load_registry

DEFAULT_OPERATOR_POSITION = 14
TOP_K = 10
AUDIT_SAMPLE_SIZE = 100
AUDIT_SEED = 42


def registry_row_count(spark: SparkSession, tables: str) -> DataFrame:
    """Number of registry rows."""
    return M.row_count(load_registry(spark, tables))


def provider_row_count(spark: SparkSession, tables: str) -> DataFrame:
    """Number of plan-provider rows, all operators included."""
    return M.row_count(load_providers(spark, tables))


def active_beneficiaries(spark: SparkSession, tables: str) -> DataFrame:
    """Registry rows with no cancellation reason."""
    ben = load_registry(spark, tables)
    return P.active_beneficiaries(ben).select("bene_id", "ref_month", "cd_operadora", "dt_nascimento")


def beneficiary_ages(spark: SparkSession, tables: str) -> DataFrame:
    """The age view of every registry row."""
    return P.beneficiary_ages(load_registry(spark, tables))


def operator_beneficiaries(spark: SparkSession, tables: str) -> DataFrame:
    """Registry rows of the operator at position 14 of the saved list."""
    ben = P.with_operator_id(load_registry(spark, tables))
    chosen = chosen_operator(load_operator_list(spark, tables), DEFAULT_OPERATOR_POSITION)
    return P.for_operators(ben, chosen).select("operator_id", "bene_id", "ref_month", "tp_sexo", "dt_nascimento")


def operator_plan_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Plan-provider rows of the operator at position 14 of the saved list."""
    prov = P.with_operator_id(load_providers(spark, tables))
    chosen = chosen_operator(load_operator_list(spark, tables), DEFAULT_OPERATOR_POSITION)
    return P.for_operators(prov, chosen).select("operator_id", "id_plano", "contratacao", "de_tipo_contratacao", "sg_uf")


def young_beneficiaries(spark: SparkSession, tables: str) -> DataFrame:
    """Registry rows aged 15 or under."""
    return P.young_beneficiaries(load_registry(spark, tables))


def elderly_beneficiaries(spark: SparkSession, tables: str) -> DataFrame:
    """Registry rows aged 60 or over."""
    return P.elderly_beneficiaries(load_registry(spark, tables))


def working_age_beneficiaries(spark: SparkSession, tables: str) -> DataFrame:
    """Registry rows aged 15 to 59."""
    return P.working_age_beneficiaries(load_registry(spark, tables))


def contract_type_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Plan-provider rows labelled with either spelling of the affinity-group contract."""
    prov = load_providers(spark, tables)
    return P.with_contract_type(prov, C.AFFINITY_LABELS).select("id_plano", "cd_operadora", "de_tipo_contratacao")


def beneficiary_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Registry rows per operator."""
    return M.beneficiary_counts(load_registry(spark, tables))


def age_band_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Young, elderly and working-age rows per operator."""
    return M.age_band_counts(load_registry(spark, tables))


def contract_type_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows of each counted contract type per operator."""
    return M.contract_type_counts(load_providers(spark, tables))


def global_mean_age(spark: SparkSession, tables: str) -> DataFrame:
    """Mean age of the whole registry."""
    return M.global_mean_age(load_registry(spark, tables))


def operator_mean_age(spark: SparkSession, tables: str) -> DataFrame:
    """Mean age per operator."""
    return M.operator_mean_age(load_registry(spark, tables))


def report_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Age measures and indicators per month and operator."""
    return B.report_by_month(load_registry(spark, tables))


def operator_state_report(spark: SparkSession, tables: str) -> DataFrame:
    """Age measures per operator and state."""
    return B.operator_state_report(load_registry(spark, tables))


def state_indicators(spark: SparkSession, tables: str) -> DataFrame:
    """Age indicators per state over all operators."""
    return B.state_indicators(load_registry(spark, tables))


def report_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Band counts per (operator, state), per operator and in total."""
    return B.report_rollup(load_registry(spark, tables))


def age_sex_pyramid(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per operator, sex and five-year age group."""
    return B.age_sex_pyramid(load_registry(spark, tables))


def age_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per operator and single year of age."""
    return B.age_histogram(load_registry(spark, tables))


def top_operators_by_beneficiaries(spark: SparkSession, tables: str) -> DataFrame:
    """The ten largest operators by registry rows, with market share."""
    return B.top_operators_by_beneficiaries(load_registry(spark, tables), TOP_K)


def operator_median_age(spark: SparkSession, tables: str) -> DataFrame:
    """Exact age quartiles per operator."""
    return B.operator_age_quartiles(load_registry(spark, tables))


def approx_age_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate age quartiles and 90th percentile per operator."""
    return B.approx_age_quantiles(load_registry(spark, tables))


def approx_distinct_beneficiaries(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct beneficiaries per month and operator."""
    return B.approx_distinct_beneficiaries(load_registry(spark, tables))


def elderly_share_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Least-squares trend of each operator's monthly elderly share."""
    return B.elderly_share_trend(load_registry(spark, tables))


def cancellation_reason_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Cancelled rows per operator and reason."""
    return H.cancellation_reason_counts(load_registry(spark, tables))


def monthly_cancellation_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Share of distinct records with a cancellation per month and operator."""
    return H.monthly_cancellation_rate(load_registry(spark, tables))


def monthly_entries_and_exits(spark: SparkSession, tables: str) -> DataFrame:
    """Beneficiaries entering and leaving each operator per month."""
    return H.monthly_entries_and_exits(load_registry(spark, tables))


def plan_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Plan moves between consecutive records, per operator."""
    return H.plan_changes(load_registry(spark, tables))


def late_correction_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Correction-file rows against regular rows per month and operator."""
    return H.late_correction_impact(load_registry(spark, tables))


def audit_sample_per_operator(spark: SparkSession, tables: str) -> DataFrame:
    """A seeded random sample of 100 distinct registry rows per operator."""
    return _sample(load_registry(spark, tables), AUDIT_SAMPLE_SIZE, AUDIT_SEED)


def distinct_operators(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct operator codes of the registry."""
    return M.distinct_operators(load_registry(spark, tables))


def as_of_year(spark: SparkSession, tables: str) -> DataFrame:
    """The reference year stamped on every registry row (one row per registry row)."""
    ben = load_registry(spark, tables)
    return ben.select("bene_id", C.as_of_date().cast("string").alias("as_of_date"), C.as_of_year().alias("as_of_year"))


def plan_providers(spark: SparkSession, tables: str) -> DataFrame:
    """Plan-provider projection with canonical names and an integer operator code."""
    return P.plan_providers(load_providers(spark, tables))


def elderly_share(spark: SparkSession, tables: str) -> DataFrame:
    """Elderly share per operator, showing the divide-then-multiply percentage."""
    bands = M.registry_profile(load_registry(spark, tables)).where(F.col("operator_id").isNotNull())
    return bands.select("operator_id", C.percent("elderly_count", "beneficiary_count").alias("elderly_pct"))


def registry_month_over_month(spark: SparkSession, tables: str) -> DataFrame:
    """Beneficiaries gained and lost by every operator between consecutive months."""
    return H.registry_month_over_month(load_registry(spark, tables))


def retention_by_entry_month(spark: SparkSession, tables: str) -> DataFrame:
    """Share of every operator's entrants of a month that it still insures in each later month."""
    return H.retention_by_entry_month(load_registry(spark, tables))
