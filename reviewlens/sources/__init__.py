"""Reading the inputs, staging run tables and writing day-partitioned output."""

from reviewlens.sources.tables import (
    Inputs,
    StagedTable,
    catalog_inputs,
    load_inputs,
    read_table,
    scan_partition_range,
    scan_snapshot,
    scratch_root,
    write_partitioned,
)

__all__ = [
    "Inputs",
    "StagedTable",
    "catalog_inputs",
    "load_inputs",
    "read_table",
    "scan_partition_range",
    "scan_snapshot",
    "scratch_root",
    "write_partitioned",
]
