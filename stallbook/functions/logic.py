"""Null-aware conditional expressions. Under three-valued logic, a null condition never counts as a match."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_label(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none is true."""
    (label, condition), *rest = cases.items()
    case_expr = reduce(
        lambda acc, case: acc.when(case[1], case[0]), rest, F.when(condition, label)
    )
    return case_expr.otherwise(otherwise)


def all_matching_labels(cases: Mapping[str, Column]) -> Column:
    """Return an array of the labels of all true conditions."""
    return F.array_compact(
        F.array(*(F.when(condition, label) for label, condition in cases.items()))
    )


def any_true(*conditions: Column) -> Column:
    """Return whether at least one condition is true. The result is never null."""
    return F.coalesce(
        reduce(lambda left, right: left | right, conditions), F.lit(False)
    )


def differs(left: Column | str, right: Column | str) -> Column:
    """Test null-safe inequality: two nulls are equal, and a null differs from any non-null value."""
    return ~F.equal_null(left, right)


def coalesce_zero(column: Column | str) -> Column:
    """Replace nulls, such as those from an outer join or an empty sum, with 0."""
    return F.coalesce(column, F.lit(0))
