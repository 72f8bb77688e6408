"""Conditional expressions and the ``ColumnOrName`` convention shared by all column functions."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def fill_missing(column: ColumnOrName, fallback: Any) -> Column:
    """Replace null with ``fallback``, a constant or a ``Column``."""
    return F.coalesce(column, F.lit(fallback))


def recode(
    column: ColumnOrName, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up values in ``mapping``; null and unmapped values become ``default``."""
    if not mapping:
        return F.lit(default)
    lookup_map = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return fill_missing(F.try_element_at(lookup_map, as_column(column)), default)
