"""Time series reports per entry point. Arrivals are aggregated to daily or coarser grain before any window."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.columns import fill_missing
from flowlens.functions.dates import parse_date
from flowlens.functions.numbers import ratio
from flowlens.operators.aggregates import distinct_rows
from flowlens.operators.cleaning import (
    derive,
    drop_invalid,
    filter_year_range,
    filter_positive,
)
from flowlens.operators.ordering import accumulate
from flowlens.operators.partitioning import repartition_for_parallelism
from flowlens.operators.reshape import period_change, pivot_sum, year_columns
from flowlens.operators.windows import fill_month_gaps, growth, rebase_index
from flowlens.plans.facts import (
    FIRST_YEAR,
    LAST_YEAR,
    aggregate_by_entry_point,
    parse_arrivals,
)


def entry_point_recovery_index(arrivals: DataFrame) -> DataFrame:
    """Index each entry point's quarterly arrivals to its first quarter (100), omitting quarters without records."""
    base_quarter = F.first("quarter").over(Window.partitionBy("poe").orderBy("quarter"))
    quarterly = aggregate_by_entry_point(arrivals, "quarter").withColumn(
        "base_quarter", base_quarter
    )
    return rebase_index(quarterly, "quarter", "arrivals", ["poe"], "arrivals_idx")


def entry_point_year_pivot(
    arrivals: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR
) -> DataFrame:
    """Pivot each entry point's arrivals by year (0 if missing) and add the change from ``first`` to ``last``."""
    year_cols = year_columns(first, last)
    parsed = parse_arrivals(
        drop_invalid(filter_year_range(arrivals, "date", first, last), ["poe"])
    )
    return period_change(
        pivot_sum(parsed, ["poe"], "year", "arrivals", year_cols),
        year_cols[first],
        year_cols[last],
    )


def entry_point_cumulative_share(arrivals: DataFrame) -> DataFrame:
    """Rank each year's entry points with positive totals, busiest first, and compute their cumulative share."""
    yearly = filter_positive(aggregate_by_entry_point(arrivals, "year"), "arrivals")
    running_sums = {"position": F.lit(1), "cumulative_arrivals": F.col("arrivals")}
    return accumulate(
        yearly,
        [F.desc("arrivals"), "poe"],
        running_sums,
        ["year"],
        {"total": F.col("arrivals")},
    ).select(
        "year",
        "poe",
        "arrivals",
        *running_sums,
        ratio("cumulative_arrivals", "total").alias("cumulative_share")
    )


def monthly_calendar_growth(arrivals: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year growth per entry point, after filling in missing months."""
    monthly = fill_month_gaps(
        aggregate_by_entry_point(arrivals, "month"), "month", "arrivals", ["poe"]
    )
    monthly = growth(monthly, "month", "arrivals", 1, ["poe"], "mom_pct")
    return growth(monthly, "month", "arrivals", 12, ["poe"], "yoy_pct")


def compute_rolling_daily_arrivals(arrivals: DataFrame) -> DataFrame:
    """Compute trailing 7-day, 28-day and year-to-date totals per entry point, for each day with records."""
    daily_window = Window.partitionBy("poe").orderBy("day")

    def trailing_sum(days: int) -> Column:
        # Subtract two running totals, because Spark would recompute a sliding frame for every row.
        prior_total = F.sum("arrivals").over(
            daily_window.rangeBetween(Window.unboundedPreceding, -days)
        )
        return F.sum("arrivals").over(daily_window) - fill_missing(prior_total, 0)

    daily = aggregate_by_entry_point(arrivals, "date").withColumn(
        "day", F.unix_date("date")
    )
    ytd_window = Window.partitionBy("poe", F.year("date")).orderBy("day")
    rolling = derive(daily, last_7_days=trailing_sum(7), last_28_days=trailing_sum(28))
    return rolling.withColumn("year_to_date", F.sum("arrivals").over(ytd_window)).drop(
        "day"
    )


def entry_point_closures(
    arrivals: DataFrame,
    entry_points: DataFrame,
    min_days: int = 30,
    summed: bool = False,
) -> DataFrame:
    """Find gaps of at least ``min_days`` without arrivals that follow an active day at a registered entry point.

    An ongoing gap extends through the latest date in ``arrivals``. Set ``summed`` to skip aggregation when
    ``arrivals`` is the stored output of ``aggregate_by_entry_point`` by date.
    """
    max_date = distinct_rows(arrivals, ["date"]).agg(F.max(parse_date("date"))).scalar()
    daily = (
        repartition_for_parallelism(arrivals, ["poe"])
        if summed
        else aggregate_by_entry_point(arrivals, "date")
    )
    active_days = filter_positive(daily, "arrivals")
    closed_to = fill_missing(F.date_sub("next_active", 1), max_date)
    return (
        active_days.withColumn(
            "next_active",
            F.lead("date").over(Window.partitionBy("poe").orderBy("date")),
        )
        .select(
            "poe",
            F.date_add("date", 1).alias("closed_from"),
            closed_to.alias("closed_to"),
            F.datediff(closed_to, "date").alias("days"),
            F.col("next_active").isNotNull().alias("reopened"),
        )
        .filter(F.col("days") >= min_days)
        # Join the entry points after the window to avoid sorting all daily rows twice.
        .join(distinct_rows(entry_points, ["poe"]), "poe")
    )
