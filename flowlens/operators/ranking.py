"""Ranking and top-k operators. Values are ranked in descending order, and ties are never broken arbitrarily."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flowlens.functions.columns import fill_missing
from flowlens.operators.joins import (
    GROUP_SIZE,
    Keys,
    as_list,
    join_skewed_groups,
    summarize_groups,
)
from flowlens.operators.ordering import accumulate, first_rows, number_rows
from flowlens.operators.windows import attach_total
from flowlens.sources.workspace import checkpoint


def rank_desc(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    name: str = "rank",
    bounded: bool = False,
) -> DataFrame:
    """Rank rows within their group. Ties share a rank and leave a gap: 1, 1, 3. Nulls come last.

    Unless ``bounded``, only distinct values are sorted, so large groups and large ties do not cause task skew.
    """
    if bounded:
        return df.withColumn(name, F.rank().over(_descending_window(value, by)))
    checkpointed = checkpoint(df)
    tie_count = F.col(GROUP_SIZE)
    running_counts = accumulate(
        summarize_groups(checkpointed, [*by, value]),
        [F.desc(value)],
        {name: tie_count},
        by,
    )
    ranks = running_counts.withColumn(name, F.col(name) - tie_count + 1)
    return join_skewed_groups(checkpointed, ranks, [*by, value])


def dense_rank_desc(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    name: str = "rank",
    bounded: bool = False,
) -> DataFrame:
    """Rank rows within their group. Ties share a rank and leave no gap: 1, 1, 2. Nulls come last."""
    if bounded:
        return df.withColumn(name, F.dense_rank().over(_descending_window(value, by)))
    checkpointed = checkpoint(df)
    ranks = number_rows(
        summarize_groups(checkpointed, [*by, value]), [F.desc(value)], by, name
    )
    return join_skewed_groups(checkpointed, ranks, [*by, value])


def top_k_with_ties(
    df: DataFrame,
    value: str,
    k: int = 10,
    by: Sequence[str] = (),
    name: str = "rank",
    dense: bool = False,
) -> DataFrame:
    """Return the rows with rank at most ``k`` in each group, with their rank. Ties can yield more than ``k`` rows.

    Null values are excluded. With ``by``, Spark's window group limit prunes each partition to its local top ``k``
    before the shuffle. This only applies below a threshold on ``k``; otherwise ranking uses range partitioning.
    """
    if by:
        use_group_limit = k < int(
            df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
        )
        ranked = (dense_rank_desc if dense else rank_desc)(
            df, value, by, name, bounded=use_group_limit
        )
        return ranked.filter((F.col(name) <= k) & F.col(value).isNotNull()).withColumn(
            name, F.col(name).cast("int")
        )
    # A row's rank is the first position of its value in the top-k array, so no task processes the whole table.
    values = df.select(value).distinct() if dense else df.select(value)
    top_values = first_rows(values, [F.desc(value)], k).agg(
        F.sort_array(F.collect_list(value), asc=False)
    )
    return df.withColumn(
        name, F.array_position(top_values.scalar(), F.col(value)).cast("int")
    ).filter(F.col(name) > 0)


def top_n_groups(
    df: DataFrame,
    group_keys: Keys,
    value: str,
    n: int = 3,
    by: Sequence[str] = (),
    bounded: bool = False,
) -> DataFrame:
    """Return all rows of the groups with the top ``n`` distinct totals, adding ``group_total`` and ``group_rank``."""
    totals = attach_total(
        df, value, [*by, *as_list(group_keys)], "group_total", bounded
    )
    return top_k_with_ties(totals, "group_total", n, by, "group_rank", dense=True)


def filter_top_ranked(df: DataFrame, rank_column: str = "rank") -> DataFrame:
    """Return all rows with rank 1, including ties."""
    return df.filter(F.col(rank_column) == 1)


def order_by_measure(
    df: DataFrame, category: str, value: str, name: str = "position"
) -> DataFrame:
    """Add each category's 1-based position, ordered by total descending and then by name."""
    checkpointed = checkpoint(df)
    totals = summarize_groups(
        checkpointed, [category], fill_missing(F.sum(value), 0).alias("_total")
    )
    positions = number_rows(
        totals, [F.desc("_total"), F.asc_nulls_last(category)], name=name
    )
    return join_skewed_groups(checkpointed, positions.drop("_total"), [category])


def _descending_window(value: str, by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*by).orderBy(F.desc(value))
