"""Scalar `Column -> Column` functions. All use built-in Spark expressions and return null for invalid input."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def chain_transforms(value: Column | str, *steps: Callable[[Column], Column]) -> Column:
    """Apply `steps` in order, evaluating each result once even if the next step references it repeatedly."""
    wrapped = F.array(value)
    for step in steps:
        # The lambda stops `transform` from passing the index to a step with an optional second parameter.
        wrapped = F.transform(wrapped, lambda result: step(result))
    return F.get(wrapped, 0)


@cache
def applied(function: Callable[[str], Column], column: str) -> Column:
    """Return `function(column)`, memoized because building each expression node costs a JVM call."""
    return function(column)
