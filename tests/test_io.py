"""Readers and writers: raw CSV deliveries in, reports and lists out."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from planmetrics.functions import columns as C
from planmetrics.operators.filters import beneficiary_ages
from planmetrics.operators.measures import contract_type_counts
from planmetrics.plans import ingest as I
from planmetrics.plans import report as R
from planmetrics.sources import (
    load_providers,
    load_registry,
    read_beneficiaries,
    read_csv,
    read_operator_list,
    read_plan_providers,
    read_report_per_operator,
    write_report,
    write_report_per_operator,
)
from tests.conftest import assert_same_rows, tables_dir

REGISTRY_HEADER = "CD_OPERADORA;TP_SEXO;DT_NASCIMENTO;CD_BENE_MOTIV_CANCELAMENTO"
FOUR = ["cd_operadora", "tp_sexo", "dt_nascimento", "cd_bene_motiv_cancelamento"]


def write_text(path: str, text: str, encoding: str = "utf-8") -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding) as f:
        f.write(text)


def test_registry_files_in_folder_with_spaces(spark, scratch):
    folder = os.path.join(scratch, "dados FTP", "SIB Ativos")
    write_text(os.path.join(folder, "a.csv"), f"{REGISTRY_HEADER}\n000001;F;2009;\n000002;M;1954;41\n")
    write_text(os.path.join(folder, "b.csv"), f"{REGISTRY_HEADER}\n 3695 ;F;1980-05-01;\n")
    ben = read_beneficiaries(spark, os.path.join(folder, "*.csv"), columns=FOUR)
    ages = {(r["operator_id"], r["age"]) for r in beneficiary_ages(ben).collect()}
    assert ages == {(1, 15), (2, 70), (3695, None)}


def test_extra_columns_are_selected_by_name(spark, scratch):
    path = os.path.join(scratch, "x.csv")
    write_text(path, "EXTRA;DT_NASCIMENTO;OTHER;CD_OPERADORA;TP_SEXO;CD_BENE_MOTIV_CANCELAMENTO\nz;1990;q;000007;M;\n")
    row = read_beneficiaries(spark, path, columns=FOUR).collect()[0]
    assert (row["cd_operadora"], row["dt_nascimento"], row["tp_sexo"]) == ("000007", "1990", "M")


def test_reordered_header_in_second_file_fails(spark, scratch):
    folder = os.path.join(scratch, "in")
    write_text(os.path.join(folder, "a.csv"), f"{REGISTRY_HEADER}\n000001;F;2009;\n")
    write_text(os.path.join(folder, "b.csv"), "TP_SEXO;CD_OPERADORA;DT_NASCIMENTO;CD_BENE_MOTIV_CANCELAMENTO\nF;000001;2009;\n")
    with pytest.raises(Exception):
        read_beneficiaries(spark, os.path.join(folder, "*.csv"), columns=FOUR).collect()


def test_cancellation_field_text(spark, scratch):
    path = os.path.join(scratch, "c.csv")
    write_text(path, f'{REGISTRY_HEADER}\n000001;F;2009;\n000001;F;2009;""\n000001;F;2009; \n000001;F;2009;41\n')
    flags = sorted(
        r["c"] for r in read_beneficiaries(spark, path, columns=FOUR).select(C.is_cancelled().alias("c")).collect()
    )
    assert flags == [False, False, True, True]


def test_latin1_provider_file(spark, scratch):
    path = os.path.join(scratch, "pp.csv")
    header = "ID_PLANO;CD_OPERADORA;CONTRATACAO;DE_TIPO_CONTRATACAO;SG_UF\n"
    write_text(path, header + "13;000001;COLETIVO;COLETIVO POR ADESÃO;MG\n", encoding="latin-1")
    cols = ["id_plano", "cd_operadora", "contratacao", "de_tipo_contratacao", "sg_uf"]
    as_latin1 = contract_type_counts(read_plan_providers(spark, path, encoding="ISO-8859-1", columns=cols)).collect()
    as_utf8 = contract_type_counts(read_plan_providers(spark, path, columns=cols)).collect()
    assert as_latin1[0]["affinity_count"] == 1
    assert as_utf8[0]["affinity_count"] == 0


def test_glob_matching_nothing(spark, scratch):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_beneficiaries(spark, os.path.join(scratch, "none", "*.csv"), columns=FOUR)


def test_operator_list_csv_with_unnamed_index(spark, scratch):
    path = os.path.join(scratch, "CD_OPERADORAS.csv")
    write_text(path, ";Operadoras\n0;701\n1;5711\n")
    rows = sorted(tuple(r) for r in read_operator_list(spark, path).collect())
    assert rows == [(0, 701), (1, 5711)]


def test_report_csv_round_trip_and_overwrite(spark, scratch, small_report):
    out = os.path.join(scratch, "report")
    write_report(small_report, out)
    write_report(small_report, out)
    back = read_csv(spark, out, R.REPORT_SCHEMA)
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in small_report.collect()], rel=0.0)


def test_per_operator_folders(spark, scratch, small_report):
    out = os.path.join(scratch, "per operator")
    write_report_per_operator(small_report, out)
    write_report_per_operator(small_report, out)
    folders = sorted(d for d in os.listdir(out) if d.startswith("operator_id="))
    assert len(folders) == small_report.count()
    for d in folders:
        files = [f for f in os.listdir(os.path.join(out, d)) if f.endswith(".csv")]
        assert len(files) == 1
    back = read_report_per_operator(spark, out, R.REPORT_SCHEMA)
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in small_report.collect()], rel=0.0)


def test_source_headers(spark, scratch, small_report):
    out = os.path.join(scratch, "pt")
    write_report(small_report, out, source_headers=True)
    part = next(f for f in os.listdir(out) if f.endswith(".csv"))
    with open(os.path.join(out, part), encoding="utf-8") as f:
        header = f.readline().strip().split(",")
    assert header[0] == "operator_id" and header[1] == "Beneficiários Totais" and header[-1] == "IDADE MÉDIA"


@pytest.fixture
def small_report(spark):
    d = tables_dir("sf0.001")
    return R.all_operator_report(load_registry(spark, d), load_providers(spark, d))


def test_registry_ingest_splits_rows_and_reruns_cleanly(spark, scratch):
    ben = load_registry(spark, tables_dir("odd"))
    out = os.path.join(scratch, "registry")
    accepted, quarantined = I.ingest_registry(ben, out)
    first = sorted(map(tuple, I.read_registry_table(spark, accepted).collect()), key=repr)
    bad = I.read_registry_quarantine(spark, quarantined)
    assert len(first) + bad.count() == ben.count()
    assert bad.where(~F.col("reason").isin("missing_operator", "bad_operator")).count() == 0
    assert sorted(d for d in os.listdir(accepted) if d.startswith("ref_month="))[0] == "ref_month=202301"
    I.ingest_registry(ben, out)
    again = sorted(map(tuple, I.read_registry_table(spark, accepted).collect()), key=repr)
    assert again == first


def test_command_line_runs_a_job(spark, scratch):
    from planmetrics.__main__ import available_jobs, main

    jobs = available_jobs()
    assert "all_operator_report" in jobs and "registry_stream_dedup" in jobs
    out = os.path.join(scratch, "cli")
    assert main(["run", "beneficiary_counts", "--tables", tables_dir("sf0.001"), "--out", out]) == 0
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    want = sorted(tuple(r) for r in jobs["beneficiary_counts"](spark, tables_dir("sf0.001")).collect())
    assert got == want


def test_inferred_csv_types_are_cast_by_name(spark, scratch):
    path = os.path.join(scratch, "typed.csv")
    write_text(path, f"{REGISTRY_HEADER}\n1;F;2009;41\n2;M;1954;\n")
    rows = read_beneficiaries(spark, path, columns=FOUR, infer_schema=True).collect()
    assert sorted((r["cd_operadora"], r["dt_nascimento"], r["cd_bene_motiv_cancelamento"]) for r in rows) == [
        ("1", "2009", "41"),
        ("2", "1954", None),
    ]
