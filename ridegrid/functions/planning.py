"""Query plan helpers that prevent repeated evaluation of expensive expressions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(rows: DataFrame, column: str) -> DataFrame:
    """Add an optimisation barrier so that downstream filters don't recompute ``column``.

    Predicate pushdown inlines a column's expression at every reference in a filter. Passing the
    column through a generator prevents this without changing the rows. Filters on other columns
    are still pushed down to the scan.
    """
    return rows.withColumn(column, F.expr(f"explode(array({column}))"))
