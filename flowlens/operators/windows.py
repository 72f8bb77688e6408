"""Window-style operators that add totals, shares, growth rates and stack offsets to each row.

The time series operators expect one row per period and ``by`` key. The size of a series is therefore bounded
by the number of periods, regardless of traffic volume, and fits in one task. Similarly, the stacking operators
expect one row per chart segment.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.columns import ColumnOrName, fill_missing
from flowlens.functions.numbers import growth_percent, percent, ratio
from flowlens.operators.joins import attach_aggregates


def attach_total(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    name: str = "total",
    bounded: bool = False,
) -> DataFrame:
    """Add the total of each row's group, or the grand total if ``by`` is empty."""
    if bounded:
        return df.withColumn(
            name, fill_missing(F.sum(value).over(Window.partitionBy(*by)), 0)
        )
    total = fill_missing(F.sum(value), 0).alias(name)
    return (
        attach_aggregates(df, by, total)
        if by
        else df.withColumn(name, df.agg(total).scalar())
    )


def share_of_total(
    df: DataFrame, value: str, by: Sequence[str] = (), bounded: bool = False
) -> DataFrame:
    """Add the group's ``total`` and the row's ``share_pct`` of it, which is null if the total is zero."""
    return attach_total(df, value, by, bounded=bounded).withColumn(
        "share_pct", percent(value, "total")
    )


def growth(
    df: DataFrame, period: str, value: str, lag_rows: int, by: Sequence[str], name: str
) -> DataFrame:
    """Add the percentage growth from ``lag_rows`` rows earlier. The lag counts rows, even if periods are missing."""
    baseline = F.lag(value, lag_rows).over(Window.partitionBy(*by).orderBy(period))
    return df.withColumn(name, growth_percent(value, baseline))


def growth_qoq(
    df: DataFrame,
    period: str,
    value: str,
    by: Sequence[str] = (),
    name: str = "qoq_pct",
) -> DataFrame:
    """Add quarter-over-quarter growth to a quarterly series, using a lag of one row."""
    return growth(df, period, value, 1, by, name)


def growth_yoy(
    df: DataFrame,
    period: str,
    value: str,
    by: Sequence[str] = (),
    name: str = "yoy_pct",
) -> DataFrame:
    """Add year-over-year growth to a quarterly series, using a lag of four rows."""
    return growth(df, period, value, 4, by, name)


def rebase_index(
    df: DataFrame, period: str, value: str, by: Sequence[str] = (), name: str = "index"
) -> DataFrame:
    """Add the series rebased so that its first value is 100; all null if the first value is zero."""
    return df.withColumn(
        name,
        ratio(value, F.first(value).over(Window.partitionBy(*by).orderBy(period)))
        * 100,
    )


def fill_month_gaps(
    df: DataFrame, month: str, value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Insert a row with value 0 and ``filled`` set to true for each missing month within a monthly series."""
    next_month = F.lead(month).over(Window.partitionBy(*by).orderBy(month))
    spans = df.withColumn(
        "_span", fill_missing(F.months_between(next_month, month).cast("int"), 1)
    )
    exploded = spans.withColumn(
        "_step", F.explode(F.sequence(F.lit(0), F.col("_span") - 1))
    )
    is_filled = F.col("_step") > 0
    return exploded.select(
        *by,
        F.add_months(month, "_step").alias(month),
        F.when(is_filled, 0).otherwise(F.col(value)).alias(value),
        is_filled.alias("filled"),
    )


def collect_series(
    df: DataFrame, period: str, value: str, by: Sequence[str]
) -> DataFrame:
    """Aggregate each series into one row with a period-to-value ``series`` map, for use with ``value_at``."""
    return df.groupBy(*by).agg(
        F.map_from_entries(F.collect_list(F.struct(period, value))).alias("series")
    )


def value_at(period: Column) -> Column:
    """Look up ``period`` in the collected ``series`` map, defaulting to 0."""
    return fill_missing(F.try_element_at("series", period), 0)


def stack_offsets(
    df: DataFrame, value: str, by: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add each segment's ``stack_start`` and ``stack_end`` offsets, stacking each group in ``order``."""
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start = df.withColumn(
        "stack_start", fill_missing(F.sum(value).over(preceding_window), 0)
    )
    return with_start.withColumn(
        "stack_end", F.col("stack_start") + fill_missing(value, 0)
    )


def stack_normalized(
    df: DataFrame, value: str, by: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add ``share``, ``band_start`` and ``band_end`` for a stack normalized to 1; null if the total is zero."""
    stacked = attach_total(
        stack_offsets(df, value, by, order), value, by, "_height", bounded=True
    )
    column_map = {"share": value, "band_start": "stack_start", "band_end": "stack_end"}
    return stacked.select(
        *df.columns,
        *(ratio(source, "_height").alias(name) for name, source in column_map.items()),
    )
