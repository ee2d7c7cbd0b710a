"""Evaluate a sub-expression once and use it several times."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Binds the value to a lambda variable of a one-element ``transform``.
    Splitting work into separate projections is not enough on its own:
    a filter pushed below them gets the projected expressions inlined,
    and a value used several times would then be recomputed each time.
    """
    return F.element_at(F.transform(F.array(value), body), 1)
