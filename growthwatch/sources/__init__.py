"""Reading the ERP and history tables, and writing the monitor's outputs."""

from growthwatch.sources.tables import SchemaMismatch, read_input, read_jdbc, read_table
from growthwatch.sources.sinks import (
    export_delimited,
    latest_version,
    publish_version,
    read_or_empty,
    read_version,
    write_partition,
)

__all__ = [
    "SchemaMismatch",
    "export_delimited",
    "latest_version",
    "publish_version",
    "read_input",
    "read_jdbc",
    "read_or_empty",
    "read_table",
    "read_version",
    "write_partition",
]
