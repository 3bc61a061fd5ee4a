"""Helpers that control how an expression is evaluated."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluated_once(expr: Column) -> Column:
    """Wrap `expr` as a top-level column evaluated once per row, however often it is referenced.

    Catalyst inlines a projected expression into every filter on it, which repeats expensive
    parsing. It cannot inline through a generator, so a single-element `explode` prevents this.
    """
    return explode(array(expr))
