"""Sorting and order-dependent calculations over groups of any size.

A Spark window processes each group in a single task. These operators instead range-partition the table into
similarly sized partitions, regardless of group boundaries. Each partition is processed independently and then
adjusted using one-row summaries of the other partitions. The partitioned data is checkpointed because range
boundaries are sampled and must stay fixed between computing and applying the summaries. As a result, calling
these operators evaluates their input eagerly.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.columns import ColumnOrName, fill_missing
from flowlens.operators.joins import join_groups
from flowlens.sources.workspace import checkpoint

_SLICE, _ROW = "_slice", "_row"


def sort_order(
    keys: Sequence[str], ascending: bool | Sequence[bool] = True
) -> list[Column]:
    """Build nulls-last sort expressions, with either one direction for all keys or one per key."""
    directions = [ascending] * len(keys) if isinstance(ascending, bool) else ascending
    return [
        F.asc_nulls_last(key) if is_ascending else F.desc_nulls_last(key)
        for key, is_ascending in zip(keys, directions, strict=True)
    ]


def sort_rows(
    df: DataFrame,
    keys: Sequence[str],
    ascending: bool | Sequence[bool] = True,
    position: str | None = None,
) -> DataFrame:
    """Sort by ``keys``, nulls last. ``position`` names an optional 1-based row number column."""
    order = sort_order(keys, ascending)
    return number_rows(df, order, name=position) if position else df.orderBy(*order)


def first_rows(df: DataFrame, order: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the first ``n`` rows in ``order``. Each task keeps only its local top ``n``, avoiding a global sort."""
    return df.orderBy(*order).limit(n)


def order_by_list(
    df: DataFrame, category: str, values: Sequence[str], name: str = "position"
) -> DataFrame:
    """Add each category's 1-based position in ``values``. Null and unlisted categories get ``len(values) + 1``."""
    position = F.array_position(
        F.lit(list(values)).cast("array<string>"), F.col(category)
    )
    return df.withColumn(
        name, fill_missing(F.nullif(position, F.lit(0)), len(values) + 1).cast("int")
    )


def number_rows(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add a 1-based row number within each group in ``order``. Without ``by``, the result is also sorted."""
    partitioned = _range_partition(df, order, by)
    sizes = partitioned.groupBy(*by, _SLICE).agg(
        F.count("*").alias("_size"), F.min(_ROW).alias("_first")
    )
    offsets = sizes.select(
        *by,
        _SLICE,
        (_sum_preceding_partitions("_size", by) - F.col("_first") + 1).alias(name)
    )
    if not by:
        # There is at most one offset row per shuffle partition. A broadcast join preserves row order.
        offsets = F.broadcast(offsets)
    numbered = join_groups(partitioned, offsets, [*by, _SLICE]).withColumn(
        name, F.col(name) + F.col(_ROW)
    )
    return numbered.drop(_SLICE, _ROW)


def accumulate(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    sums: Mapping[str, Column],
    by: Sequence[str] = (),
    totals: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running totals, group totals and lead values. ``order`` must have no ties within a group.

    Each mapping goes from output column name to input expression. ``sums`` produces running totals including
    the current row, ``totals`` produces group totals, and ``following`` produces the value in the group's next
    row (null for the last row).
    """
    local_window = Window.partitionBy(*by, _SLICE).orderBy(_ROW)
    # Per output column: the partition aggregate, the carry-over from other partitions, and the row-level result.
    partition_aggs, carry, outputs = {}, {}, {}
    for name, value in sums.items():
        partition_aggs[name] = F.sum(value)
        carry[name] = _sum_preceding_partitions(name, by)
        outputs[name] = F.col(name) + fill_missing(F.sum(value).over(local_window), 0)
    for name, value in (totals or {}).items():
        partition_aggs[name] = F.sum(value)
        carry[name] = F.sum(name).over(Window.partitionBy(*by))
    for name, value in (following or {}).items():
        partition_aggs[name] = F.min_by(value, _ROW)
        carry[name] = F.lead(name).over(Window.partitionBy(*by).orderBy(_SLICE))
        is_last_in_partition = F.lead(_ROW).over(local_window).isNull()
        outputs[name] = F.when(is_last_in_partition, F.col(name)).otherwise(
            F.lead(value).over(local_window)
        )

    partitioned = _range_partition(df, order, by)
    summaries = partitioned.groupBy(*by, _SLICE).agg(
        *(expr.alias(name) for name, expr in partition_aggs.items())
    )
    return (
        join_groups(partitioned, summaries.withColumns(carry), [*by, _SLICE])
        .withColumns(outputs)
        .drop(_SLICE, _ROW)
    )


def _range_partition(
    df: DataFrame, order: Sequence[ColumnOrName], by: Sequence[str]
) -> DataFrame:
    ordered = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    return checkpoint(
        ordered.withColumns(
            {_SLICE: F.spark_partition_id(), _ROW: F.monotonically_increasing_id()}
        )
    )


def _sum_preceding_partitions(column: str, by: Sequence[str]) -> Column:
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return fill_missing(F.sum(column).over(preceding_window), 0)
