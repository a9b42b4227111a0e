"""Jobs without a plain-SQL statement: checked against brute force, stated bounds or held-out data."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Window
from pyspark.sql import functions as F

from planmetrics.functions import columns as C
from planmetrics.operators import breakdowns as B
from planmetrics.operators import models as ML
from planmetrics.operators import network as N
from planmetrics.operators.churn import plan_changes
from planmetrics.operators.ranking import global_positions
from planmetrics.operators.sampling import audit_sample_per_operator
from planmetrics.plans.report import all_operator_report
from planmetrics.sources import PROVIDER_SCHEMA, REGISTRY_SCHEMA, load_providers, load_registry
from tests.conftest import tables_dir


def as_sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_approx_age_quantiles_within_one_percent_rank(spark):
    ben = load_registry(spark, tables_dir("odd"))
    approx = {r["operator_id"]: r for r in B.approx_age_quantiles(ben).collect()}
    ages = defaultdict(list)
    for r in ben.select(C.operator_code().alias("o"), C.age().alias("a")).where("o IS NOT NULL AND a IS NOT NULL").collect():
        ages[r["o"]].append(r["a"])
    assert set(approx) == set(ages)
    for op, values in ages.items():
        n = len(values)
        row = approx[op]
        assert row["age_count"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            v = row[col]
            assert v in values
            assert sum(a < v for a in values) <= q * n + 0.01 * n
            assert sum(a <= v for a in values) >= q * n - 0.01 * n


def test_approx_distinct_counts_within_five_percent(spark):
    d = tables_dir("sf0.01")
    ben, prov = load_registry(spark, d), load_providers(spark, d)
    est = B.approx_distinct_beneficiaries(ben)
    exact = ben.select("ref_month", "bene_id", C.operator_code().alias("operator_id")).where("operator_id IS NOT NULL").groupBy(
        "ref_month", "operator_id"
    ).agg(F.count_distinct("bene_id").alias("exact"))
    for r in est.join(exact, ["ref_month", "operator_id"], "full").collect():
        assert r["exact"] is not None and r["approx_beneficiaries"] is not None
        assert abs(r["approx_beneficiaries"] - r["exact"]) <= 0.05 * r["exact"]
        if r["exact"] == 1:
            assert r["approx_beneficiaries"] == 1
    hosp = N.approx_distinct_hospitals(prov)
    exact_h = prov.select(C.operator_code().alias("operator_id"), "cd_cnes").where("operator_id IS NOT NULL").groupBy(
        "operator_id"
    ).agg(F.count_distinct("cd_cnes").alias("exact"), F.count(F.lit(1)).alias("rows"))
    for r in hosp.join(exact_h, "operator_id", "full").collect():
        assert r["provider_rows"] == r["rows"]
        assert abs(r["approx_hospitals"] - r["exact"]) <= 0.05 * r["exact"]


def brute_force_components(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_hospital = defaultdict(list)
    for op, cnes in pairs:
        parent.setdefault(op, op)
        by_hospital[cnes].append(op)
    for ops in by_hospital.values():
        for o in ops[1:]:
            a, b = find(ops[0]), find(o)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for op in parent:
        groups[find(op)].append(op)
    return {op: (min(g), len(g)) for g in groups.values() for op in g}


def test_network_components_match_union_find(spark):
    prov = load_providers(spark, tables_dir("odd"))
    pairs = [
        (r["o"], r["cd_cnes"])
        for r in prov.select(C.operator_code().alias("o"), "cd_cnes").where("o IS NOT NULL AND cd_cnes IS NOT NULL").collect()
    ]
    expected = brute_force_components(pairs)
    got = {r["operator_id"]: (r["component_id"], r["component_size"]) for r in N.operator_network_components(prov).collect()}
    assert got == expected


def test_global_positions_match_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), (F.col("id") % 3).alias("g"))
    order = [F.col("g").desc(), F.col("k").asc()]
    got = {(r["g"], r["k"]): r["position"] for r in global_positions(df, order, partitions=7).collect()}
    expected = {
        (r["g"], r["k"]): r["rn"] for r in df.select("g", "k", F.row_number().over(Window.orderBy(*order)).alias("rn")).collect()
    }
    assert got == expected


def test_audit_sample_sizes_membership_and_seed(spark):
    ben = load_registry(spark, tables_dir("odd"))
    sample = audit_sample_per_operator(ben, n=5, seed=3)
    again = audit_sample_per_operator(ben, n=5, seed=3)
    assert as_sorted(sample) == as_sorted(again)
    distinct_rows = ben.distinct().withColumn("operator_id", C.operator_code()).where("operator_id IS NOT NULL")
    sizes = {r["operator_id"]: min(5, r["n"]) for r in distinct_rows.groupBy("operator_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r["operator_id"]: r["n"] for r in sample.groupBy("operator_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == sizes
    cols = ["bene_id", "ref_month", "source_file", "cd_operadora", "dt_nascimento", "cd_bene_motiv_cancelamento"]
    assert sample.select(*cols).subtract(ben.select(*cols)).count() == 0
    other = audit_sample_per_operator(ben, n=5, seed=4)
    assert as_sorted(other) != as_sorted(sample)


def test_profile_clusters_cover_every_operator_reproducibly(spark):
    d = tables_dir("sf0.01")
    report = all_operator_report(load_registry(spark, d), load_providers(spark, d)).where("beneficiary_count > 0")
    clusters = ML.operator_profile_clusters(report, k=4, seed=7)
    rows = clusters.collect()
    assert len(rows) == report.count()
    assert {r["cluster"] for r in rows} <= {0, 1, 2, 3}
    centre_of = defaultdict(list)
    for r in rows:
        centre_of[r["cluster"]].append(r["distance"])
    assert all(math.isfinite(x) and x >= 0 for xs in centre_of.values() for x in xs)
    again = ML.operator_profile_clusters(report, k=4, seed=7)
    assert as_sorted(again) == sorted((tuple(r) for r in rows), key=repr)


def test_operators_without_beneficiaries_get_no_cluster(spark):
    d = tables_dir("sf0.001")
    ben, prov = load_registry(spark, d), load_providers(spark, d)
    one = all_operator_report(ben, prov).where("beneficiary_count > 0").first()["operator_id"]
    report = all_operator_report(ben.where(~F.coalesce(F.trim("cd_operadora").try_cast("int") == one, F.lit(False))), prov)
    missing = {r["operator_id"] for r in report.where("coalesce(beneficiary_count, 0) = 0").collect()}
    clusters = ML.operator_profile_clusters(report).collect()
    assert len(clusters) == report.count()
    assert {r["operator_id"] for r in clusters if r["cluster"] is None} == missing
    assert ML.operator_profile_clusters(report.limit(0)).count() == 0


def held_out(features, seed=11):
    train, test = features.randomSplit([0.8, 0.2], seed=seed)
    model = ML.train_cancellation_risk(train)
    scored = model.transform(test).select("label", F.element_at(vector_to_array("probability"), 2).alias("p"))
    base = train.agg(F.avg("label")).first()[0]

    def log_loss(col):
        eps = 1e-12
        return scored.select(
            F.avg(-(F.col("label") * F.log(col + eps) + (1 - F.col("label")) * F.log(1 - col + eps)))
        ).first()[0]

    auc = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="label").evaluate(
        scored.withColumn("p", F.col("p").cast("double"))
    )
    return model, log_loss(F.col("p")), log_loss(F.lit(base)), auc


def test_cancellation_model_finds_a_planted_signal(spark):
    # Made-up registry for the test: operator 1 and people born before 1950
    # cancel far more often than the rest.
    rows = []
    for i in range(6000):
        op = 1 + i % 5
        birth = 1930 + (i * 7) % 90
        risky = op == 1 or birth < 1950
        cancel = "41" if (i * 37) % 100 < (70 if risky else 8) else None
        rows.append((i, 202312, "ben202312_SP.csv", f"{op:06d}", "F" if i % 2 else "M", str(birth), cancel, "SP",
                     "355030", 1000 + i % 40, dt.datetime(2024, 1, 5)))
    ben = spark.createDataFrame(rows, REGISTRY_SCHEMA)
    prov = spark.createDataFrame(
        [(1000 + p, f"{1 + p % 5:06d}", "COLETIVO", "COLETIVO EMPRESARIAL", "SP", "0000001", "H", "355030") for p in range(40)],
        PROVIDER_SCHEMA,
    )
    features = ML.beneficiary_features(ben, prov).checkpoint(eager=True)
    _, model_loss, base_loss, auc = held_out(features)
    assert auc > 0.8 and model_loss < base_loss


def test_cancellation_model_is_calibrated_on_the_tables(spark):
    d = tables_dir("sf0.01")
    features = ML.beneficiary_features(load_registry(spark, d), load_providers(spark, d)).checkpoint(eager=True)
    model, model_loss, base_loss, _ = held_out(features)
    assert model_loss <= base_loss * 1.02
    risk = ML.score_cancellation_risk(model, features)
    assert risk.where("cancel_probability < 0 OR cancel_probability > 1").count() == 0
    assert risk.count() == features.where("active").count()


def test_plan_changes_follow_one_order_across_days_and_months(spark):
    # Made-up records for the test: many of one beneficiary, several a day, with copies and missing plans.
    rows = []
    for i in range(400):
        load = dt.datetime(2024, 1 + i // 200, 1 + i % 7, i % 24)
        rows.append((1 + i % 2 * (i % 3), 202301 + i // 150, f"f{i % 5}.csv", f"{1 + i % 4:06d}", "F", "1990", None, "SP", "355030", None if i % 11 == 0 else i * i % 6, load))
    rows += rows[::3]
    order = lambda r: (r[1], r[10], r[2], r[9] is None, r[9] or 0, r[3])
    changes, people = defaultdict(int), defaultdict(set)
    for person in {r[0] for r in rows}:
        own = sorted({r for r in rows if r[0] == person}, key=order)
        for before, now in zip(own, own[1:]):
            if None not in (before[9], now[9]) and before[9] != now[9]:
                changes[int(now[3])] += 1
                people[int(now[3])].add(person)
    got = {r["operator_id"]: (r["changes"], r["beneficiaries"]) for r in plan_changes(spark.createDataFrame(rows, REGISTRY_SCHEMA)).collect()}
    assert got == {op: (n, len(people[op])) for op, n in changes.items()} and len(got) == 4


def test_approx_hospitals_zero_without_codes(spark):
    # Made-up provider rows for the test: operator 7 lists no hospital code at all.
    rows = [(1, "000007", "COLETIVO", "OUTRO", "SP", None, None, "355030")] * 3 + [
        (2, "000008", "COLETIVO", "OUTRO", "SP", "0000001", "H", "355030")
    ]
    got = {r["operator_id"]: r["approx_hospitals"] for r in N.approx_distinct_hospitals(spark.createDataFrame(rows, PROVIDER_SCHEMA)).collect()}
    assert got == {7: 0, 8: 1}
