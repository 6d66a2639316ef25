"""Sources and sinks: delivered CSV/JSON files, Parquet tables, Parquet output,
per-file delivery checks and shared scratch folders."""

from payaudit.sources.checks import check_empty_inputs, check_strict_ingest, list_files
from payaudit.sources.files import (
    read_orders_csv,
    read_payments_json,
    warn_if_empty,
)
from payaudit.sources.sinks import overwrite_parquet
from payaudit.sources.tables import (
    read_orders_table,
    read_payments_table,
    read_tables,
    table_path,
)
from payaudit.sources.workspace import new_work_folder, shared_folder

__all__ = [
    "check_empty_inputs",
    "check_strict_ingest",
    "list_files",
    "new_work_folder",
    "overwrite_parquet",
    "read_orders_csv",
    "read_orders_table",
    "read_payments_json",
    "read_payments_table",
    "read_tables",
    "shared_folder",
    "table_path",
    "warn_if_empty",
]
