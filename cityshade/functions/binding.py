"""Let bindings for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once regardless of how often `body` references it.

    Spark does not eliminate common subexpressions inside array lambdas and generators.
    """
    return F.get(F.transform(F.array(value), body), 0)
