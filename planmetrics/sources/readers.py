"""Readers for the registry, the plan-provider table and the saved operator list.

Columns are always bound by name. Raw CSV deliveries are read as text with the
header row and then cast by name to the canonical types below, so no file is
scanned twice for schema inference and a column order change cannot shift
values into the wrong column: with ``enforceSchema=False`` Spark checks every
file's header against the first one and fails on a file whose header differs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Canonical registry columns in storage order, with their types.
REGISTRY_COLUMNS: tuple[tuple[str, str], ...] = (
    ("bene_id", "bigint"),
    ("ref_month", "int"),
    ("source_file", "string"),
    ("cd_operadora", "string"),
    ("tp_sexo", "string"),
    ("dt_nascimento", "string"),
    ("cd_bene_motiv_cancelamento", "string"),
    ("sg_uf", "string"),
    ("cd_municipio", "string"),
    ("cd_plano", "bigint"),
    ("dt_carga", "timestamp"),
)

# Canonical plan-provider columns in storage order, with their types.
PROVIDER_COLUMNS: tuple[tuple[str, str], ...] = (
    ("id_plano", "bigint"),
    ("cd_operadora", "string"),
    ("contratacao", "string"),
    ("de_tipo_contratacao", "string"),
    ("sg_uf", "string"),
    ("cd_cnes", "string"),
    ("nm_prestador", "string"),
    ("cd_municipio", "string"),
)

OPERATOR_LIST_COLUMNS: tuple[tuple[str, str], ...] = (("idx", "bigint"), ("operadoras", "bigint"))


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
}


def type_of(name: str) -> T.DataType:
    """The Spark type for a short type name such as ``bigint`` or ``string``."""
    return _TYPES[name]


def schema_of(columns: Sequence[tuple[str, str]]) -> T.StructType:
    """A ``StructType`` for a canonical column list, all fields nullable."""
    return T.StructType([T.StructField(n, type_of(t), True) for n, t in columns])


REGISTRY_SCHEMA = schema_of(REGISTRY_COLUMNS)
PROVIDER_SCHEMA = schema_of(PROVIDER_COLUMNS)


def _is_parquet(path: str | Sequence[str], fmt: str | None) -> bool:
    if fmt is not None:
        return fmt == "parquet"
    first = path if isinstance(path, str) else path[0]
    return first.rstrip("/").endswith(".parquet")


def _bind(df: DataFrame, columns: Sequence[tuple[str, str]], wanted: Sequence[str] | None) -> DataFrame:
    """Select the wanted canonical columns by name, casting text to the canonical type."""
    types = dict(columns)
    names = list(wanted) if wanted is not None else [n for n, _ in columns]
    present = {f.name.lower(): f for f in df.schema.fields}
    out = []
    for name in names:
        field = present.get(name.lower())
        if field is None:
            raise ValueError(f"input has no column {name!r}; found {sorted(present)}")
        target = type_of(types[name])
        c = F.col(field.name)
        if field.dataType != target:
            c = c.try_cast(target) if isinstance(field.dataType, T.StringType) else c.cast(target)
        out.append(c.alias(name))
    return df.select(*out)


def _read_csv(
    spark: SparkSession, path: str | Sequence[str], encoding: str, infer_schema: bool = False, line_breaks: bool = False
) -> DataFrame:
    """All columns of ``;`` files in which a quote within quoted text is doubled and a backslash is a plain character."""
    return spark.read.csv(
        path if isinstance(path, str) else list(path),
        sep=";",
        header=True,
        inferSchema=infer_schema,
        enforceSchema=False,
        encoding=encoding,
        escape='"',
        multiLine=line_breaks,
        mode="FAILFAST",
    )


def read_beneficiaries(
    spark: SparkSession,
    path: str | Sequence[str],
    encoding: str = "UTF-8",
    columns: Sequence[str] | None = None,
    fmt: str | None = None,
    infer_schema: bool = False,
) -> DataFrame:
    """Registry rows from Parquet, or from ``;``-separated CSV files matching a glob.

    ``columns`` restricts the result to some canonical columns (all eleven by
    default), which also lets files that lack the others be read.
    ``infer_schema=True`` lets Spark infer CSV types first (an extra pass over
    the files); the columns are still bound and cast by name. Codes inferred
    as numbers lose their padding and spaces, so text is the default.
    """
    raw = spark.read.parquet(path) if _is_parquet(path, fmt) else _read_csv(spark, path, encoding, infer_schema)
    return _bind(raw, REGISTRY_COLUMNS, columns)


def read_plan_providers(
    spark: SparkSession,
    path: str | Sequence[str],
    encoding: str = "UTF-8",
    columns: Sequence[str] | None = None,
    fmt: str | None = None,
    infer_schema: bool = False,
    line_breaks: bool = False,
) -> DataFrame:
    """Plan-provider rows from Parquet or ``;`` CSV; ``encoding`` e.g. ``ISO-8859-1`` for Latin-1 files.

    Set ``line_breaks`` if quoted texts may hold some. Spark then reads each
    file in one task, so let the files be of moderate size.
    """
    raw = spark.read.parquet(path) if _is_parquet(path, fmt) else _read_csv(spark, path, encoding, infer_schema, line_breaks)
    return _bind(raw, PROVIDER_COLUMNS, columns)


def read_operator_list(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The saved operator list as ``(idx, operadoras)``.

    A CSV list saved with an unnamed index column gets that column back as ``idx``.
    """
    if _is_parquet(path, fmt):
        raw = spark.read.parquet(path)
    else:
        raw = spark.read.csv(path, sep=";", header=True, inferSchema=False)
        first = raw.columns[0]
        if first not in ("idx", "IDX") and (first.startswith("_c") or first.strip() == ""):
            raw = raw.withColumnRenamed(first, "idx")
    return _bind(raw, OPERATOR_LIST_COLUMNS, None)


def table_path(folder: str, table: str) -> str:
    """Location of a table stored as ``<folder>/<table>.parquet``."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def load_registry(spark: SparkSession, folder: str, columns: Sequence[str] | None = None) -> DataFrame:
    return read_beneficiaries(spark, table_path(folder, "beneficiaries"), columns=columns)


def load_providers(spark: SparkSession, folder: str, columns: Sequence[str] | None = None) -> DataFrame:
    return read_plan_providers(spark, table_path(folder, "plan_providers"), columns=columns)


def load_operator_list(spark: SparkSession, folder: str) -> DataFrame:
    return read_operator_list(spark, table_path(folder, "operator_list"))
