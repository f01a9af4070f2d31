"""Let-bindings for reusing an intermediate value within a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates an expression that appears in both the condition and a branch of a ``when``,
    which doubles the cost of parsing.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]
