"""Unpivot metrics computed in a single pass from columns into rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def rows_sql(rows: Iterable[Sequence[str]], schema: str) -> str:
    """Build SQL that generates one row per list of expressions. ``schema`` has the form ``"name type, ..."``."""
    columns = [column.split() for column in schema.split(", ")]
    structs = (
        ", ".join(
            f"CAST({expr} AS {sql_type}) AS {name}"
            for expr, (name, sql_type) in zip(row, columns, strict=True)
        )
        for row in rows
    )
    return f"inline(CAST(array({', '.join(f'struct({fields})' for fields in structs)}) AS array<struct<{schema}>>))"
