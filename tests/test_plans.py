"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import pytest

from planmetrics.__main__ import available_jobs
from planmetrics.operators import current_state as CS
from planmetrics.operators import network as N
from planmetrics.operators.sampling import audit_sample_per_operator
from planmetrics.plans import report as R
from planmetrics.sources import load_providers, load_registry
from tests.conftest import tables_dir


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_filter_reaches_the_scan(spark):
    d = tables_dir("sf0.001")
    cards = R.kpi_cards_vs_previous_month(load_registry(spark, d), load_providers(spark, d), 202312)
    plan = cards._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(ref_month" in plan or "PushedFilters: [IsNotNull(ref_month), In(ref_month" in plan


def test_monthly_cards_scan_each_table_once(spark):
    d = tables_dir("sf0.001")
    plan = executed_plan(R.kpi_cards_vs_previous_month(load_registry(spark, d), load_providers(spark, d), 202312))
    assert plan.count("beneficiaries.parquet") == plan.count("plan_providers.parquet") == 1


def test_latest_record_and_sample_limit_before_the_shuffle(spark):
    ben = load_registry(spark, tables_dir("sf0.001"))
    for df in (CS.registry_current_state(ben), audit_sample_per_operator(ben, n=5)):
        plan = executed_plan(df)
        below_exchange = plan.split("Exchange hashpartitioning", 1)[1]
        assert "WindowGroupLimit" in below_exchange


def test_plan_label_join_scans_the_registry_once(spark):
    d = tables_dir("sf0.001")
    plan = executed_plan(N.beneficiaries_by_plan_contract_type(load_registry(spark, d), load_providers(spark, d)))
    assert plan.count("beneficiaries.parquet") == 1
    assert "EvalPython" not in plan


@pytest.mark.parametrize("name", sorted(available_jobs()))
def test_job_plans_stay_on_the_jvm(spark, name):
    df = available_jobs()[name](spark, tables_dir("sf0.001"))
    plan = executed_plan(df)
    assert "EvalPython" not in plan and "InPandas" not in plan and "PythonUDF" not in plan
