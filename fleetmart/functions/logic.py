"""Predicates and ratios with well-defined handling of nulls and zeros."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(condition: Column) -> Column:
    """Treat a null condition as false, so every row matches either the result or its negation."""
    return condition.eqNullSafe(True)


def one_if(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return is_true(condition).cast("int")


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike `dropna`, this allows predicate pushdown."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition; null if none match."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.coalesce(*labels, F.lit(None).cast("string"))


def safe_ratio(numerator: Column, denominator: Column, per: int = 1) -> Column:
    """Return `numerator / denominator` scaled by `per`; null unless the denominator is positive."""
    return F.when(denominator > 0, numerator * per / denominator)
