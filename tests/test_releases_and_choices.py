"""Monthly releases, lapsed beneficiaries and choices of hospitals, on made-up records and the test tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from planmetrics.operators.hospital_choice import plan_substitutes, smallest_hospital_cover
from planmetrics.operators.history import lapsed_beneficiaries
from planmetrics.operators.current_state import read_latest_records
from planmetrics.operators.network import hospital_loss_impact
from planmetrics.plans.releases import monthly_indicators, publish_months, read_releases
from planmetrics.sources import PROVIDER_SCHEMA, REGISTRY_SCHEMA, load_providers, load_registry
from planmetrics.streaming import registry_stream, start_current_state
from tests.conftest import assert_same_rows, duckdb_rows, tables_dir
from tests.test_history import record

SERVED = """
    WITH latest AS (SELECT DISTINCT ON (bene_id) * FROM beneficiaries
        ORDER BY bene_id, ref_month DESC NULLS LAST, dt_carga DESC NULLS LAST, source_file NULLS LAST, cd_plano NULLS LAST, cd_operadora NULLS LAST,
                 dt_nascimento NULLS LAST, cd_bene_motiv_cancelamento NULLS LAST, tp_sexo NULLS LAST, sg_uf NULLS LAST, cd_municipio NULLS LAST)
    SELECT DISTINCT cd_cnes, bene_id FROM latest l JOIN plan_providers p ON p.id_plano = l.cd_plano AND p.sg_uf = l.sg_uf
    WHERE cd_cnes IS NOT NULL AND coalesce(cd_bene_motiv_cancelamento, '') = ''"""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("at_once", [2_000_000, 50])
def test_cover_equals_one_choice_after_another(spark, folder, at_once):
    serves: dict[str, set] = {}
    for code, bene in duckdb_rows(SERVED, tables_dir(folder)):
        serves.setdefault(code, set()).add(bene)
    everyone, served, wanted = set().union(*serves.values()), set(), []
    while served != everyone:
        code = min(serves, key=lambda c: (-len(serves[c] - served), c))
        new = len(serves[code] - served)
        served |= serves[code]
        wanted.append((len(wanted) + 1, code, new, len(served) / len(everyone) * 100))
    ben, prov = load_registry(spark, tables_dir(folder)), load_providers(spark, tables_dir(folder))
    found = [tuple(r) for r in smallest_hospital_cover(ben, prov, at_once).collect()]
    assert_same_rows(found, wanted)
    assert {r.cd_cnes for r in hospital_loss_impact(ben, prov).where("left_without > 0").collect()} <= {r[1] for r in found}
    assert smallest_hospital_cover(ben.limit(0), prov, at_once).count() == 0


def test_releases_month_by_month_end_like_one_release(spark, scratch):
    ben, prov = load_registry(spark, tables_dir("sf0.001")), load_providers(spark, tables_dir("sf0.001"))
    table = f"{scratch}/releases"
    first = ben.where("ref_month <= 202303 AND pmod(bene_id, 5) > 0")
    publish_months(spark, table, first, prov, "1")
    publish_months(spark, table, ben.where("ref_month <= 202303"), prov, "2", 202301)
    publish_months(spark, table, ben, prov, "3", 202304)
    publish_months(spark, table, first, prov, "3", 202304)  # the same release again
    assert_same_rows([tuple(r) for r in read_releases(spark, table).collect()], [tuple(r) for r in monthly_indicators(ben, prov).collect()])


def test_a_month_that_loses_its_people_is_renewed(spark, scratch):
    prov = load_providers(spark, tables_dir("sf0.001"))
    rows = [record(1, 202301, 1), record(2, 202302, 1, operator=None)]
    table = lambda r: spark.createDataFrame(r, REGISTRY_SCHEMA)
    publish_months(spark, scratch + "/r", table(rows), prov, "1")
    assert {(r.ref_month, r.operator_id, r.beneficiaries, r.mean_age) for r in read_releases(spark, scratch + "/r").collect()} == {(202301, 1, 1, 43.0), (202302, 1, 1, 43.0)}
    publish_months(spark, scratch + "/r", table([*rows, record(1, 202302, 9, gone="41")]), prov, "2", 202302)
    assert [r.ref_month for r in read_releases(spark, scratch + "/r").collect()] == [202301]


def test_lapsed_list_does_not_depend_on_arrival_or_restarts(spark, scratch):
    rows = [record(i, 202301 + i % 4, 1) for i in range(12)] + [record(3, 202308, 5), record(5, 202302, 9, gone="41"), record(0, 202303, 7, plan=8)]
    lists = []
    for run, seed in enumerate((1, 2)):
        random.Random(seed).shuffle(rows)
        source, out = f"{scratch}/in{run}", f"{scratch}/out{run}"
        for part in range(3):  # each delivery is read by a new start of the stream
            spark.createDataFrame(rows[part::3], REGISTRY_SCHEMA).repartition(2).write.mode("append").parquet(source)
            start_current_state(registry_stream(spark, source, 1 + run), out, f"{scratch}/progress{run}").awaitTermination()
        lists.append({tuple(r) for r in lapsed_beneficiaries(read_latest_records(spark, out)).collect()})
    assert lists[0] == lists[1]
    assert {(r[0], r[3], r[4]) for r in lists[0]} == {(0, 202303, 5), *((i, 202301 + i % 4, 7 - i % 4) for i in range(12) if i not in (0, 3, 5))}


def networks(spark, hospitals: dict[int, list[str]]):
    """Made-up plan-provider rows: the hospitals of every plan, all in one state; a plan's last digit is its operator."""
    return spark.createDataFrame([(p, str(p % 10), None, None, "SP", h, None, None) for p, all_ in hospitals.items() for h in all_], PROVIDER_SCHEMA)


@pytest.mark.parametrize("at_once", [400_000, 60])
def test_substitutes_are_found_without_a_row_for_every_pair_of_plans(spark, at_once):
    rng = random.Random(4)
    plans = {p: sorted({"common", *rng.choices("abcdefghij", k=rng.randrange(6))}) for p in range(100, 300)} | {1: ["alone"]}
    wanted = set()
    for p, own in plans.items():
        others = [(-len({*own} & {*held}), len(held), q) for q, held in plans.items() if q % 10 != p % 10 and {*own} & {*held}]
        if others:
            shared, _, q = min(others)
            wanted.add((p, p % 10, len(own), q, q % 10, -shared, -shared / len(own) * 100))
    found = plan_substitutes(networks(spark, plans), at_once)
    assert_same_rows([tuple(r) for r in found.collect()], list(wanted))
    assert "explode(hospitals" not in found._jdf.queryExecution().executedPlan().toString()


def test_cover_takes_few_rounds_where_each_hospital_shares_people_with_the_next(spark, monkeypatch):
    plans = {10 * i: [f"{i:02}", f"{i + 1:02}"] for i in range(1, 31)}
    rows = [record(1000 * i + k, 202301, 1, plan=10 * i) for i in range(1, 31) for k in range(60 - i)]
    ben, rounds = spark.createDataFrame(rows, REGISTRY_SCHEMA).withColumn("sg_uf", F.lit("SP")), []
    kind = type(ben)
    kept = kind.checkpoint
    monkeypatch.setattr(kind, "checkpoint", lambda self, *a, **k: rounds.append(1) or kept(self, *a, **k))
    found = smallest_hospital_cover(ben, networks(spark, plans), 20).orderBy("position").collect()
    everyone = smallest_hospital_cover(ben, networks(spark, plans)).orderBy("position").collect()
    assert found == everyone and sum(r.newly_served for r in found) == len(rows)
    assert len(rounds) < 18
