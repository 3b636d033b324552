"""Name and write the layer tables, which are plain Parquet tables in the session catalog.

All writes are safe to retry after a failure. Only one run at a time may write to a given table.
"""

from lakesmelt.tables.names import LayerTables, TableName, layer_tables

__all__ = ["LayerTables", "TableName", "layer_tables"]
