"""Ready-made jobs over a lake's own tables: payments, accounts, readings, inventory and requests.

Each job takes a session and the folder that holds the tables as ``<name>.parquet``, and returns a
DataFrame. ``lake`` says where jobs publish their tables. Beside each module, ``*_sql`` states the
same results in DuckDB's SQL, as a second opinion for the tests.
"""
