"""Aggregate expressions that handle constant series safely."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlens.functions.columns import ColumnOrName


def has_multiple_values(column: ColumnOrName) -> Column:
    """Check whether a group has at least two distinct values, without the rounding error of a variance check."""
    return F.min(column) < F.max(column)


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the Pearson correlation, or null if either column is constant (where ``corr`` would divide by zero)."""
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )
