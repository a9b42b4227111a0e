"""Ready-made jobs over a folder of input tables.

Each job takes a ``SparkSession`` and the folder holding ``beneficiaries``,
``plan_providers`` and ``operator_list`` as Parquet, and returns the result
``DataFrame``. Jobs that write tables or stream write under the session's
``spark.checkpoint.dir``. Where a job's result can be stated in plain SQL, a
``.sql`` file of the same name sits next to the job modules; the tests run it
on DuckDB against the same tables and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text stating what job ``name`` returns, for DuckDB over the raw tables."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of all jobs that have a reference SQL file."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
