"""Control totals for inputs split across several exports, so that each provider can reconcile what was loaded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.columns import fill_missing
from flowlens.functions.dates import parse_date
from flowlens.operators.cleaning import drop_invalid, with_valid_dates
from flowlens.plans.facts import SOURCE_ROWS_COLUMN
from flowlens.sources.inputs import EXPORT_NAME_COLUMN
from flowlens.sources.workspace import stage


def sum_by_day(
    fact_df: DataFrame, measure: str, amount: Column, by: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Scan ``fact_df`` once, and return its daily totals and the unmodified rows that have no valid date.

    The totals hold the sum of ``amount`` as ``measure`` and the ``source_rows`` count, per export, day and ``by``.
    """
    keys = [
        name for name in (EXPORT_NAME_COLUMN, "date", *by) if name in fact_df.columns
    ]
    has_invalid_date = parse_date("date").isNull()
    # Give each row without a valid date a unique ID so that the aggregation does not collapse duplicates.
    raw_row = F.when(has_invalid_date, F.struct("*"))
    row_id = F.when(F.isnotnull("_row"), F.monotonically_increasing_id())
    rows = fact_df.select(
        *keys, raw_row.alias("_row"), amount.alias(measure)
    ).withColumn("_number", row_id)
    aggregated = stage(
        rows.groupBy(*keys, "_row", "_number").agg(
            F.sum(measure).alias(measure), F.count("*").alias(SOURCE_ROWS_COLUMN)
        )
    )
    daily_totals = aggregated.filter(F.isnull("_number")).select(
        *keys, measure, SOURCE_ROWS_COLUMN
    )
    return daily_totals, drop_invalid(aggregated, ["_number"]).select("_row.*")


def compute_control_totals(
    daily_totals: DataFrame,
    rejected: DataFrame,
    table_name: str,
    measure: str,
    amount: Column,
) -> DataFrame:
    """Return ``row_count`` and total ``amount`` per export and day, with stored ``rejected`` rows under a null date.

    ``daily_totals`` comes from ``sum_by_day`` with the same ``measure`` and ``amount``. An input that is not split
    into exports is treated as a single export named ``table_name``.
    """
    export_name = (
        F.col(EXPORT_NAME_COLUMN)
        if EXPORT_NAME_COLUMN in daily_totals.columns
        else F.lit(table_name)
    )
    undated_rows = rejected.withColumns(
        {measure: amount, SOURCE_ROWS_COLUMN: F.lit(1)}
    ).drop("date")
    all_rows = with_valid_dates(daily_totals).unionByName(
        undated_rows, allowMissingColumns=True
    )
    return all_rows.groupBy(export_name.alias(EXPORT_NAME_COLUMN), "date").agg(
        fill_missing(F.sum(SOURCE_ROWS_COLUMN), 0).alias("row_count"),
        fill_missing(F.sum(measure), 0).cast("decimal(30,3)").alias("amount"),
    )
