"""Parquet storage of the warehouse layers: create, merge by partition, publish."""

from heliograph.storage.tables import (
    Warehouse,
    create_if_absent,
    materialize,
    merge_into,
    overwrite_table,
    read_table,
    replace_partitions,
    table_exists,
    validate_table_name,
)

__all__ = [
    "Warehouse",
    "create_if_absent",
    "materialize",
    "merge_into",
    "overwrite_table",
    "read_table",
    "replace_partitions",
    "table_exists",
    "validate_table_name",
]
