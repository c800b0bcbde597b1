"""NOT NULL and maximum-length constraints, which Parquet tables do not enforce."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.schema import Table

MALFORMED = "malformed"
BAD_NUMBER = "bad_number"
TOO_LONG = "too_long"
MISSING_VALUE = "missing_value"

VIOLATION_COLUMNS = ("reason", "column_name")


class Check(NamedTuple):
    """A SQL predicate that is true for an invalid row, with the reason and column to report."""

    broken: str
    reason: str
    column_name: str | None


def build_column_checks(table: Table, column_name: str) -> list[Check]:
    checks = []
    if column_name in table.required:
        checks.append(Check(f"`{column_name}` IS NULL", MISSING_VALUE, column_name))
    if column_name in table.max_lengths:
        checks.append(
            Check(
                f"length(`{column_name}`) > {table.max_lengths[column_name]}",
                TOO_LONG,
                column_name,
            )
        )
    return checks


def build_table_checks(table: Table) -> list[Check]:
    return [
        check
        for name in table.loaded_columns
        for check in build_column_checks(table, name)
    ]


def with_first_violation(df: DataFrame, checks: Iterable[Check]) -> DataFrame:
    """Add the ``reason`` and ``column_name`` of each row's first failed check; both are null for valid rows.

    The result is wrapped in a generator to block predicate pushdown. Otherwise Spark would rewrite a downstream
    filter on it to duplicate every expression the checks depend on, including JSON parsing.
    """
    branches = [
        f"WHEN {check.broken} THEN struct('{check.reason}', {repr(check.column_name) if check.column_name else 'NULL'})"
        for check in checks
    ]
    no_violation_expr = "struct(string(NULL), string(NULL))"
    violation_expr = (
        f"CASE {' '.join(branches)} ELSE {no_violation_expr} END"
        if branches
        else no_violation_expr
    )
    return df.selectExpr(
        "*", f"inline(array({violation_expr})) AS (reason, column_name)"
    )


def satisfies_constraints(table: Table) -> Column:
    """Return a predicate that is true for rows that satisfy all of the table's constraints."""
    any_violation = (
        " OR ".join(check.broken for check in build_table_checks(table)) or "false"
    )
    return F.expr(f"({any_violation}) IS NOT TRUE")
