"""Pivot and unpivot operators.

Pivot values are passed explicitly, as a list or as a mapping from value to column name. This fixes the output
schema and lets conditional aggregation compute the pivot in a single shuffle.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.columns import fill_missing

Labels = Mapping[Any, str] | Sequence[Any]


def fold(
    df: DataFrame,
    ids: Sequence[str],
    columns: Labels,
    key: str = "key",
    value: str = "value",
) -> DataFrame:
    """Unpivot ``columns`` into rows. ``key`` holds the source column name, or the label it maps to."""
    labelled = [
        F.col(name).alias(label) for name, label in _to_label_map(columns).items()
    ]
    return df.unpivot(list(ids), labelled, key, value)


def pivot_unique(
    df: DataFrame, index: Sequence[str], column: str, value: str, values: Labels
) -> DataFrame:
    """Pivot ``value`` without summing. Empty cells are null; multiple rows for the same cell fail the job."""

    def build_cell(key: Any) -> Column:
        is_match = F.col(column) == key
        duplicate_error = F.raise_error(
            F.concat_ws(" ", F.lit(f"Several rows for {column} {key} of"), *index)
        )
        return F.when(F.count_if(is_match) > 1, duplicate_error).otherwise(
            F.max(F.when(is_match, F.col(value)))
        )

    return df.groupBy(*index).agg(
        *(build_cell(key).alias(name) for key, name in _to_label_map(values).items())
    )


def pivot_sum(
    df: DataFrame, index: Sequence[str], column: str, value: str, values: Labels
) -> DataFrame:
    """Pivot on ``column`` and sum ``value``. Empty cells are 0."""
    sums = _cell_sums(column, value, values)
    return df.groupBy(*index).agg(
        *(fill_missing(total, 0).alias(name) for name, total in sums.items())
    )


def pivot_global(df: DataFrame, column: str, value: str, values: Labels) -> DataFrame:
    """Pivot the whole table into one row of sums. Empty cells are null; an all-null row is dropped."""
    sums = _cell_sums(column, value, values)
    return df.agg(*(total.alias(name) for name, total in sums.items())).dropna(
        how="all"
    )


def period_change(
    wide_df: DataFrame, first: str | int, last: str | int, name: str = "change"
) -> DataFrame:
    """Add the ``last`` period column minus the ``first`` period column; null if either is null."""
    return wide_df.withColumn(name, F.col(str(last)) - F.col(str(first)))


def year_columns(first: int, last: int) -> dict[int, str]:
    """Map each year in an inclusive range to a pivot column name such as ``y2020``."""
    return {year: f"y{year}" for year in range(first, last + 1)}


def _to_label_map(values: Labels) -> Mapping[Any, str]:
    return (
        values
        if isinstance(values, Mapping)
        else {value: str(value) for value in values}
    )


def _cell_sums(column: str, value: str, values: Labels) -> dict[str, Column]:
    labels = _to_label_map(values)
    return {
        name: F.sum(F.when(F.col(column) == key, F.col(value)))
        for key, name in labels.items()
    }
