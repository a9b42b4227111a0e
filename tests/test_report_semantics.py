"""The operator report on a small hand-written table, on saved figures, and its invariants."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from planmetrics.functions import columns as C
from planmetrics.operators.indicators import with_indicators
from planmetrics.operators.measures import age_band_counts
from planmetrics.plans import report as R
from planmetrics.sources import PROVIDER_SCHEMA, REGISTRY_SCHEMA, load_providers, load_registry
from tests.conftest import tables_dir

LOAD = dt.datetime(2024, 1, 5, 12, 0, 0)

# Made-up registry rows for the test: operator 1 has ages -1, 14, 15, 59, 60
# (cancelled) and an unknown birth year, operator 2 one person aged 70, and the
# last row, aged 23, has no operator code.
REGISTRY_ROWS = [
    ("000001", "F", "2025", None),
    ("000001", "M", "2010", None),
    ("000001", "F", "2009", None),
    ("000001", "M", "1965", None),
    ("000001", "F", "1964", "41"),
    ("000001", "M", None, None),
    ("000002", "F", "1954", None),
    ("", "M", "2001", None),
]
PROVIDER_ROWS = [
    (10, "000001", "COLETIVO", "COLETIVO EMPRESARIAL", "SP"),
    (10, "000001", "COLETIVO", "COLETIVO EMPRESARIAL", "SP"),
    (11, "000001", "INDIVIDUAL", "INDIVIDUAL OU FAMILIAR", "RJ"),
    (12, "000001", "COLETIVO", "COLETIVO POR ADESAO", "MG"),
    (13, "000001", "COLETIVO", "COLETIVO POR ADESÃO", "MG"),
    (14, "000001", "COLETIVO", "OUTRO", "SP"),
    (15, "000003", "INDIVIDUAL", "INDIVIDUAL OU FAMILIAR", "SP"),
    (16, "N/D", "COLETIVO", "COLETIVO EMPRESARIAL", "SP"),
]


@pytest.fixture(scope="module")
def small(spark):
    ben = spark.createDataFrame(
        [
            (i, 202312, "ben202312_SP.csv", op, sex, birth, cancel, "SP", "355030", 100 + i, LOAD)
            for i, (op, sex, birth, cancel) in enumerate(REGISTRY_ROWS)
        ],
        REGISTRY_SCHEMA,
    )
    prov = spark.createDataFrame(
        [(plan, op, cls, label, uf, f"{plan:07d}", "Hospital", "355030") for plan, op, cls, label, uf in PROVIDER_ROWS],
        PROVIDER_SCHEMA,
    )
    return ben, prov


def rows_by_operator(df):
    return {r["operator_id"]: r.asDict() for r in df.collect()}


def test_boundary_report(small):
    rep = rows_by_operator(R.all_operator_report(*small))
    assert sorted(rep) == [1, 2, 3]
    one, two, three = rep[1], rep[2], rep[3]
    counts = [
        "beneficiary_count", "provider_rows", "young_count", "elderly_count", "working_age_count",
        "corporate_count", "individual_count", "affinity_count", "collective_count", "contract_total",
    ]
    assert [one[c] for c in counts] == [6, 8, 3, 1, 2, 2, 1, 2, 4, 5]
    assert [two[c] for c in counts] == [1, 8, 0, 1, 0, 0, 0, 0, 0, 0]
    assert [three[c] for c in counts] == [0, 8, 0, 0, 0, 0, 1, 0, 0, 1]
    assert one["collective_pct"] == pytest.approx(80.0)
    assert one["elderly_pct"] == pytest.approx(100 / 6)
    assert one["dependency_ratio"] == pytest.approx(200.0)
    assert one["ageing_index"] == pytest.approx(100 / 3)
    assert two["collective_pct"] is None and two["elderly_pct"] == 100.0
    assert two["dependency_ratio"] is None and two["ageing_index"] is None
    assert three["collective_pct"] == 0.0 and three["elderly_pct"] is None
    for r in rep.values():
        assert r["mean_age"] == pytest.approx(240 / 7)


def test_report_options(small):
    ben, prov = small
    active = rows_by_operator(R.all_operator_report(ben, prov, active_only=True))[1]
    assert (active["beneficiary_count"], active["elderly_count"], active["mean_age"]) == (5, 0, 30.0)
    disjoint = rows_by_operator(R.all_operator_report(ben, prov, young_max=14))[1]
    assert disjoint["young_count"] == 2 and disjoint["dependency_ratio"] == pytest.approx(150.0)
    own_mean = rows_by_operator(R.all_operator_report(ben, prov, mean_scope="operator"))[1]
    assert own_mean["mean_age"] == pytest.approx(29.4)
    one_spelling = rows_by_operator(R.all_operator_report(ben, prov, affinity_labels=["COLETIVO POR ADESAO"]))[1]
    assert one_spelling["affinity_count"] == 1 and one_spelling["collective_pct"] == pytest.approx(75.0)


def test_operator_roster_keeps_global_measures(small):
    ben, prov = small
    only_two = R.all_operator_report(ben, prov, operators=[2]).collect()
    assert [r["operator_id"] for r in only_two] == [2]
    assert only_two[0]["provider_rows"] == 8 and only_two[0]["mean_age"] == pytest.approx(240 / 7)
    assert R.operator_report(ben, prov, 99).count() == 0


def test_contract_pie_always_three_rows(small):
    _, prov = small
    pie = {r["contract_type"]: r for r in R.operator_contract_pie(prov, 2).collect()}
    assert set(pie) == {C.CORPORATE_LABEL, C.INDIVIDUAL_LABEL, C.AFFINITY_DISPLAY_LABEL}
    assert all(r["row_count"] == 0 and r["share_pct"] is None for r in pie.values())
    one = {r["contract_type"]: r["share_pct"] for r in R.operator_contract_pie(prov, 1).collect()}
    assert one[C.CORPORATE_LABEL] == pytest.approx(40.0)


def test_kpi_cards_against_baseline(small):
    ben, prov = small
    current = R.all_operator_report(ben, prov)
    baseline = R.all_operator_report(ben, prov, young_max=14)
    cards = {(r["operator_id"], r["indicator"]): r for r in R.kpi_cards(current, baseline).collect()}
    dep = cards[(1, "dependency_ratio")]
    assert dep["value"] == pytest.approx(200.0) and dep["reference"] == pytest.approx(150.0)
    assert dep["relative_delta"] == pytest.approx(1 / 3)
    assert cards[(1, "mean_age")]["unit"] == "years"
    self_cards = R.kpi_cards(current).collect()
    assert all(r["relative_delta"] in (0.0, None) for r in self_cards)


# Counts of five real operators and the exact ratios they give (beneficiaries,
# young, elderly, working age, corporate, individual; affinity is 0 in all).
SAVED_EXPORTS = [
    (3312526, 702840, 285620, 2361728, 916006, 79582, 92.00653282281425, 8.622422888152425, 41.85325321120806, 40.637983040236755),
    (589418, 87826, 179066, 328520, 13833, 0, 100.0, 30.380137695150133, 81.24071593814685, 203.88723157151642),
    (7515926, 1709144, 638455, 5250064, 73150, 36372, 66.79023392560399, 8.494695131378355, 44.71562632379339, 37.35524917736598),
    (567768, 10702, 443177, 114632, 2719, 5412, 33.439921288894354, 78.05600174719251, 395.9444134273153, 4141.067090263502),
    (632883, 99687, 176290, 362793, 181490, 992598, 15.457955451380133, 27.855069578421286, 76.07010058077196, 176.84352021828323),
]


def test_indicators_equal_saved_exports_exactly(spark):
    counts = spark.createDataFrame(
        [(i, b, y, e, w, c, ind, 0) for i, (b, y, e, w, c, ind, *_) in enumerate(SAVED_EXPORTS)],
        "k int, beneficiary_count long, young_count long, elderly_count long, working_age_count long, "
        "corporate_count long, individual_count long, affinity_count long",
    )
    got = {r["k"]: r for r in with_indicators(counts).collect()}
    for i, row in enumerate(SAVED_EXPORTS):
        r = got[i]
        assert (r["collective_pct"], r["elderly_pct"], r["dependency_ratio"], r["ageing_index"]) == row[6:]


def test_band_law_and_single_plan(spark):
    d = tables_dir("sf0.001")
    ben, prov = load_registry(spark, d), load_providers(spark, d)
    bands = age_band_counts(ben)
    aged = ben.select(C.operator_code().alias("operator_id"), C.age().alias("age")).where("operator_id IS NOT NULL")
    known = aged.groupBy("operator_id").agg(F.count("age").alias("known"), F.count_if(F.col("age") == 15).alias("at15"))
    bad = bands.join(known, "operator_id").where(
        F.col("young_count") + F.col("working_age_count") + F.col("elderly_count") != F.col("known") + F.col("at15")
    )
    assert bad.count() == 0
    plan = R.all_operator_report(ben, prov)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 2
    assert "EvalPython" not in plan


def test_report_does_not_depend_on_partitioning(spark):
    d = tables_dir("sf0.001")
    ben, prov = load_registry(spark, d), load_providers(spark, d)
    a = sorted(tuple(r) for r in R.all_operator_report(ben, prov).collect())
    b = sorted(tuple(r) for r in R.all_operator_report(ben.repartition(13), prov.repartition(5)).collect())
    assert a == b
    one = a[len(a) // 2]
    assert [tuple(r) for r in R.operator_report(ben, prov, one[0]).collect()] == [one]


def test_monthly_report_equals_report_per_month(spark):
    d = tables_dir("odd")
    ben, prov = load_registry(spark, d), load_providers(spark, d)
    both = R.monthly_operator_report(ben, prov, [202311, 202312])
    for month in (202311, 202312):
        one_pass = [tuple(r) for r in both.where(F.col("ref_month") == month).drop("ref_month").collect()]
        separate = [tuple(r) for r in R.all_operator_report(ben.where(F.col("ref_month") == month), prov).collect()]
        assert sorted(one_pass, key=repr) == sorted(separate, key=repr)
