"""Small rule tables as CASE expressions, avoiding joins and Python UDFs."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import when


def first_match(rules: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the value of the first (condition, value) pair whose condition is true, or `default`."""
    first_rule, *remaining_rules = rules
    case_expr = when(*first_rule)
    for condition, value in remaining_rules:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def lookup_value(column: Column, mapping: Mapping, default: Any = None) -> Column:
    """Look up `column` in `mapping` by exact match."""
    return first_match(
        ((column == key, value) for key, value in mapping.items()), default
    )


def grade_by_thresholds(
    column: Column, thresholds: Mapping[str, float], default: str
) -> Column:
    """Return the first grade whose threshold `column` meets, or null for null. Order `thresholds` highest first."""
    rules = [(column >= threshold, grade) for grade, threshold in thresholds.items()]
    return first_match([*rules, (column.isNotNull(), default)])
