"""Readers, writers and working folders."""

from planmetrics.sources.readers import (
    OPERATOR_LIST_COLUMNS,
    PROVIDER_COLUMNS,
    PROVIDER_SCHEMA,
    REGISTRY_COLUMNS,
    REGISTRY_SCHEMA,
    load_operator_list,
    load_providers,
    load_registry,
    read_beneficiaries,
    read_operator_list,
    read_plan_providers,
    schema_of,
    table_path,
)
from planmetrics.sources.workspace import checkpoint_root, new_work_dir
from planmetrics.sources.writers import (
    SOURCE_HEADERS,
    read_csv,
    read_report_per_operator,
    write_csv,
    write_operator_list,
    write_report,
    write_report_per_operator,
    write_table,
)

__all__ = [
    "OPERATOR_LIST_COLUMNS",
    "PROVIDER_COLUMNS",
    "PROVIDER_SCHEMA",
    "REGISTRY_COLUMNS",
    "REGISTRY_SCHEMA",
    "SOURCE_HEADERS",
    "checkpoint_root",
    "load_operator_list",
    "load_providers",
    "load_registry",
    "new_work_dir",
    "read_beneficiaries",
    "read_csv",
    "read_operator_list",
    "read_plan_providers",
    "read_report_per_operator",
    "schema_of",
    "table_path",
    "write_csv",
    "write_operator_list",
    "write_report",
    "write_report_per_operator",
    "write_table",
]
