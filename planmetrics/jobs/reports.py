"""Jobs built on the operator report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planmetrics.operators.breakdowns import operator_indicator_ranks as _ranks
from planmetrics.operators.models import operator_profile_clusters as _clusters
from planmetrics.plans import report as R
from planmetrics.plans.roster import first_operators
from planmetrics.sources import (
    load_operator_list,
    load_providers,
    load_registry,
    new_work_dir,
    read_csv,
    read_report_per_operator,
    write_report,
    write_report_per_operator,
)

# Position in the saved operator list of the operator that the single-operator
# jobs report by default.
DEFAULT_OPERATOR_POSITION = 14
# Reference month of the month-over-month indicator cards.
DEFAULT_CARD_MONTH = 202312
ROSTER_SIZE = 16


def _inputs(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    return load_registry(spark, tables), load_providers(spark, tables)


def _default_operator(spark: SparkSession, tables: str) -> DataFrame:
    return R.chosen_operator(load_operator_list(spark, tables), DEFAULT_OPERATOR_POSITION)


def all_operator_report(spark: SparkSession, tables: str) -> DataFrame:
    """Age profile, contract mix and indicators of every operator, one row each."""
    return R.all_operator_report(*_inputs(spark, tables))


def active_only_report(spark: SparkSession, tables: str) -> DataFrame:
    """The report over active registry rows only (cancelled records dropped first)."""
    return R.all_operator_report(*_inputs(spark, tables), active_only=True)


def disjoint_band_report(spark: SparkSession, tables: str) -> DataFrame:
    """The report with young meaning 14 or under, so the three bands are disjoint."""
    return R.all_operator_report(*_inputs(spark, tables), young_max=14)


def reference_exact_report(spark: SparkSession, tables: str) -> DataFrame:
    """The report counting only the unaccented spelling of the affinity label.

    Exports computed that way count no row with the accented spelling; this
    job reproduces them for reconciliation.
    """
    return R.all_operator_report(*_inputs(spark, tables), affinity_labels=["COLETIVO POR ADESAO"])


def operator_mean_age_report(spark: SparkSession, tables: str) -> DataFrame:
    """The report with each operator's own mean age instead of the registry-wide one."""
    return R.all_operator_report(*_inputs(spark, tables), mean_scope="operator")


def roster_report(spark: SparkSession, tables: str) -> DataFrame:
    """The report restricted to the first sixteen codes of the saved operator list."""
    roster = first_operators(load_operator_list(spark, tables), ROSTER_SIZE)
    return R.all_operator_report(*_inputs(spark, tables), operators=roster)


def operator_indicator_export(spark: SparkSession, tables: str) -> DataFrame:
    """The chosen operator's report row, written as a one-row CSV with a header.

    The report is keyed by operator, so the selection holds at most one row;
    it is fetched once, and the file is written only when the operator occurs
    in either table. The result is the written file read back.
    """
    ben, prov = _inputs(spark, tables)
    selected = R.operator_report(ben, prov, _default_operator(spark, tables))
    rows = selected.collect()
    if not rows:
        return selected
    out = new_work_dir(spark, "operator_indicator_export")
    write_report(_one_row_frame(spark, rows[0]), out)
    return read_csv(spark, out, R.REPORT_SCHEMA)


def _one_row_frame(spark: SparkSession, row) -> DataFrame:
    """A one-partition frame holding ``row`` as typed literals (no Python worker involved)."""
    return spark.range(0, 1, 1, 1).select(
        *[F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in R.REPORT_SCHEMA.fields]
    )


def operator_dashboard_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """The five dashboard cards of the chosen operator, each compared with itself."""
    ben, prov = _inputs(spark, tables)
    return R.kpi_cards(R.operator_report(ben, prov, _default_operator(spark, tables)))


def operator_dashboard_contract_pie(spark: SparkSession, tables: str) -> DataFrame:
    """The contract-type pie of the chosen operator: three labelled counts and shares."""
    return R.operator_contract_pie(load_providers(spark, tables), _default_operator(spark, tables))


def contract_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Three contract-type rows per operator of the report, with shares."""
    return R.contract_mix(R.all_operator_report(*_inputs(spark, tables)))


def kpi_cards_vs_previous_month(spark: SparkSession, tables: str) -> DataFrame:
    """Cards of every operator for the latest month, compared with the month before."""
    return R.kpi_cards_vs_previous_month(*_inputs(spark, tables), month=DEFAULT_CARD_MONTH)


def all_operator_report_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Write the report as a CSV folder with a header, and read it back."""
    out = new_work_dir(spark, "all_operator_report_csv")
    write_report(R.all_operator_report(*_inputs(spark, tables)), out)
    return read_csv(spark, out, R.REPORT_SCHEMA)


def per_operator_report_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write one CSV folder per operator (``operator_id=<code>``), and read them all back."""
    out = new_work_dir(spark, "per_operator_report_files")
    write_report_per_operator(R.all_operator_report(*_inputs(spark, tables)), out)
    return read_report_per_operator(spark, out, R.REPORT_SCHEMA)


def operator_indicator_ranks(spark: SparkSession, tables: str) -> DataFrame:
    """Dense ranks of every operator on elderly share, dependency ratio and ageing index."""
    return _ranks(R.all_operator_report(*_inputs(spark, tables)))


def operator_profile_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """K-means peer groups of operators on their four indicators; no group for those without registry rows."""
    return _clusters(R.all_operator_report(*_inputs(spark, tables)))


def kpi_cards(spark: SparkSession, tables: str) -> DataFrame:
    """The five cards of every operator, each compared with itself."""
    return R.kpi_cards(R.all_operator_report(*_inputs(spark, tables)))


def operator_report(spark: SparkSession, tables: str) -> DataFrame:
    """The report row of the chosen operator."""
    ben, prov = _inputs(spark, tables)
    return R.operator_report(ben, prov, _default_operator(spark, tables))

