"""Sum and count aggregations. All use map-side partial aggregation, so skewed keys add no extra cost."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.columns import fill_missing, recode
from flowlens.functions.dates import quarter_start
from flowlens.operators.cleaning import drop_invalid


def group_sums(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum each measure per group, keeping its column name. Null keys form groups; an all-null sum is 0."""
    return df.groupBy(*keys).agg(
        *(fill_missing(F.sum(name), 0).alias(name) for name in measures)
    )


def group_sum(
    df: DataFrame, keys: Sequence[str], value: str, name: str | None = None
) -> DataFrame:
    """Sum one measure per group, optionally renaming it to ``name``."""
    totals = group_sums(df, keys, [value])
    return totals.withColumnRenamed(value, name) if name else totals


def group_sum_present(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Sum the ``measures`` present in ``df`` per group and rename them as mapped, dropping rows with a null key."""
    present = [name for name in measures if name in df.columns]
    return group_sums(drop_invalid(df, keys), keys, present).withColumnsRenamed(
        dict(measures)
    )


def rollup_grains(
    df: DataFrame, grains: Sequence[Sequence[str]], value: str
) -> DataFrame:
    """Sum ``value`` at several grains in one pass.

    ``grain`` concatenates a row's grouping column names, or is ``all`` for the grand total. Rolled-up columns are null.
    """
    columns = list(dict.fromkeys(name for grain in grains for name in grain))
    # grouping_id() sets one bit per rolled-up column, with the first column as the most significant bit.
    labels = {
        sum(
            1 << bit for bit, name in enumerate(reversed(columns)) if name not in grain
        ): "_".join(grain)
        or "all"
        for grain in grains
    }
    totals = df.groupingSets([list(grain) for grain in grains], *columns).agg(
        F.grouping_id().cast("int").alias("grain"),
        fill_missing(F.sum(value), 0).alias(value),
    )
    return totals.select(recode("grain", labels).alias("grain"), *columns, value)


def resample_quarterly(
    df: DataFrame, date_col: str, value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Sum ``value`` per calendar ``quarter``, identified by its start date. Quarters with no rows are omitted."""
    with_quarter = drop_invalid(df, [date_col]).withColumn(
        "quarter", quarter_start(date_col)
    )
    return group_sum(with_quarter, [*by, "quarter"], value)


def max_group_total(
    df: DataFrame, keys: Sequence[str], value: str, name: str = "global_max"
) -> DataFrame:
    """Return one row with the largest group total, which is null for empty input."""
    return group_sum(df, keys, value).agg(F.max(value).alias(name))


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``columns``."""
    return df.select(*columns).distinct()


def profile_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its row count, null count and exact distinct count."""
    unpivoted = df.unpivot(
        [],
        [F.col(name).cast("string").alias(name) for name in columns],
        "column_name",
        "value",
    )
    value_counts = unpivoted.groupBy("column_name", "value").count()
    # An empty table unpivots to no rows, but its columns must still be listed.
    column_names = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))).alias("column_name")
    )
    return (
        value_counts.unionByName(column_names, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            fill_missing(F.sum("count"), 0).alias("row_count"),
            fill_missing(F.sum(F.when(F.isnull("value"), F.col("count"))), 0).alias(
                "null_count"
            ),
            F.count("value").alias("distinct_count"),
        )
    )
