"""Deliveries without bad codes or without rows, and codes that only look like numbers."""

from __future__ import annotations

from planmetrics.functions.columns import parse_code
from planmetrics.plans import ingest
from planmetrics.sources import load_providers, load_registry
from tests.conftest import tables_dir


def test_loads_without_rejected_or_any_rows(spark, scratch):
    ben = load_registry(spark, tables_dir("sf0.001")).limit(50).where("cd_operadora rlike '^[0-9]+$'")
    accepted, rejected = ingest.ingest_registry(ben, f"{scratch}/clean")
    assert ingest.read_registry_quarantine(spark, rejected).count() == 0
    assert ingest.read_registry_table(spark, accepted).count() > 0
    accepted, rejected = ingest.ingest_providers(load_providers(spark, tables_dir("sf0.001")).limit(0), f"{scratch}/empty")
    assert ingest.read_provider_table(spark, accepted).count() == ingest.read_provider_quarantine(spark, rejected).count() == 0


def test_a_code_followed_by_a_new_line_is_no_number(spark):
    rows = spark.createDataFrame([("3695\n",), (" 3695 ",)], "code string")
    assert [r[0] for r in rows.select(parse_code("code")).collect()] == [None, 3695]
