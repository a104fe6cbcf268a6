"""Helpers that ensure an expensive expression is evaluated exactly once.

The optimizer inlines a column's definition into the filters and lambdas that use it. For an array
of two thousand days, that means rebuilding the array for every one of its elements.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode_outer, transform


def evaluate_once(value: Column) -> Column:
    """Wrap `value` for `withColumn` so it is computed once per row regardless of later use."""
    return explode_outer(array(value))


def bind_value(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once however often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def bind_sql(body: str, **bindings: str) -> str:
    """Apply `bind_value` semantics to SQL. `body` and later bindings reference values by name."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body
