"""Sources and sinks: declared schemas, lenient reads by name, conformed writes."""

from portolan.sources.catalog import RawInputs, read_stored, write_stored
from portolan.sources.tables import SchemaError, TableSpec, conform, read_table, spec, write_table
from portolan.sources.versions import StoredTables, table_folder, versions

__all__ = [
    "RawInputs",
    "SchemaError",
    "StoredTables",
    "TableSpec",
    "conform",
    "read_stored",
    "read_table",
    "spec",
    "table_folder",
    "versions",
    "write_stored",
    "write_table",
]
