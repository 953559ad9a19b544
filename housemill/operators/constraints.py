"""Checks primary key, foreign key and length constraints, which Parquet does not enforce."""

from __future__ import annotations

from pyspark.sql import DataFrame

from housemill.operators.joins import union_by_name
from housemill.schemas import (
    MAX_LENGTHS,
    WAREHOUSE_TABLES,
    TableSpec,
    get_referenced_dimensions,
)
from housemill.sources.warehouse import Tables

_TABLE_INDEX = {table: index for index, table in enumerate(WAREHOUSE_TABLES)}


class ConstraintViolation(ValueError):
    """Raised when rows about to be written violate a primary or foreign key constraint."""


def _count_violations(
    df: DataFrame, checks: dict[tuple[str, str, str], str]
) -> DataFrame:
    """Sum each check's SQL expression in a single pass and return one row per check."""
    result_structs = ", ".join(
        f"struct('{table}' table_name, '{column}' column_name, '{rule}' rule,"
        f" coalesce(sum(bigint({violation_expr})), 0) violations)"
        for (table, column, rule), violation_expr in checks.items()
    )
    return df.selectExpr(f"array({result_structs}) results").selectExpr(
        "inline(results)"
    )


def _key_occurrences(table: TableSpec, df: DataFrame, is_checked: bool) -> DataFrame:
    """Return one row per occurrence of a primary key and, if ``is_checked``, a foreign key."""
    stack_rows = [f"{_TABLE_INDEX[table]}, {table.key}, 1, {int(is_checked)}, 0"]
    if is_checked:
        stack_rows += [
            f"{_TABLE_INDEX[parent]}, {parent.key}, 0, 0, 1"
            for parent in get_referenced_dimensions(table)
        ]
    return df.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) as (target, key, held, checked, cited)"
    )


def _matching_stored_keys(
    stored: DataFrame, table: TableSpec, inserts: Tables
) -> DataFrame:
    """Return a table's stored keys that appear in ``inserts`` as primary or foreign keys."""
    related_dfs = (
        df
        for other, df in inserts.items()
        if table in (other, *get_referenced_dimensions(other))
    )
    stored_keys = stored.select(table.key)
    incoming_keys = union_by_name(
        [stored_keys.limit(0), *(df.select(table.key) for df in related_dfs)]
    )
    return stored_keys.join(incoming_keys.distinct(), table.key, "left_semi")


def key_violations(tables: Tables, stored: Tables | None = None) -> DataFrame:
    """Count null or duplicate primary keys and null or dangling foreign keys in one shuffle.

    When ``tables`` holds inserts into ``stored``, stored keys count toward uniqueness checks and
    are valid foreign key targets, but violations within the stored rows are not reported. Only
    stored keys that appear in the inserts are considered.
    """
    occurrence_dfs = [_key_occurrences(table, df, True) for table, df in tables.items()]
    for table, df in (stored or {}).items():
        occurrence_dfs.append(
            _key_occurrences(table, _matching_stored_keys(df, table, tables), False)
        )
    occurrences = union_by_name(occurrence_dfs)
    key_counts = occurrences.groupBy("target", "key").sum("held", "checked", "cited")

    checks = {}
    for table in tables:
        targets_table = f"target = {_TABLE_INDEX[table]}"
        checks[table.name, table.key, "null_key"] = (
            f"if({targets_table} and key is null, checked, 0)"
        )
        checks[table.name, table.key, "repeated_key"] = (
            f"{targets_table} and key is not null and checked > 0 and held > 1"
        )
        for parent in get_referenced_dimensions(table):
            targets_parent = f"target = {_TABLE_INDEX[parent]}"
            checks[table.name, parent.key, "null_reference"] = (
                f"if({targets_parent} and key is null, cited, 0)"
            )
            checks[table.name, parent.key, "dangling"] = (
                f"if({targets_parent} and key is not null and held = 0, cited, 0)"
            )
    return _count_violations(key_counts.toDF(*occurrences.columns), checks)


def audit(tables: Tables) -> DataFrame:
    """Count ``violations`` of every key and length constraint, including zero counts."""
    reports = [key_violations(tables)]
    for table, df in tables.items():
        checks = {
            (table.name, name, "too_long"): f"length({name}) > {MAX_LENGTHS[name]}"
            for name in table.columns
            if name in MAX_LENGTHS
        }
        if checks:
            reports.append(_count_violations(df, checks))
    return union_by_name(reports)


def validate_key_constraints(inserts: Tables, stored: Tables) -> None:
    """Raise if ``inserts`` violate a primary or foreign key. Null foreign keys are allowed."""
    report = key_violations(inserts, stored)
    failed_checks = report.filter(
        "violations > 0 and rule != 'null_reference'"
    ).collect()
    if failed_checks:
        messages = (
            f"{r.table_name}.{r.column_name}: {r.violations} {r.rule}"
            for r in failed_checks
        )
        raise ConstraintViolation("; ".join(messages))
