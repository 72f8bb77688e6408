"""Destination and origin market reports: recovery by state, and growth contributions and seasonality by origin."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.numbers import percent, ratio
from flowlens.operators.cleaning import filter_year_range, filter_positive
from flowlens.operators.reshape import pivot_sum
from flowlens.operators.windows import (
    attach_total,
    collect_series,
    fill_month_gaps,
    value_at,
)
from flowlens.plans.facts import (
    FIRST_YEAR,
    LAST_YEAR,
    aggregate_by_origin,
    get_route_arrivals,
    aggregate_by_state,
    parse_arrivals,
)


def find_recovery_milestones(
    arrivals: DataFrame,
    entry_points: DataFrame,
    first: int = FIRST_YEAR,
    last: int = LAST_YEAR,
) -> DataFrame:
    """Find each state's trough after the baseline quarter (Q1 of ``first``) and when it recovered to the baseline.

    Quarters without records count as 0. States without a positive baseline are excluded.
    """
    totals = aggregate_by_state(
        parse_arrivals(filter_year_range(arrivals, "date", first, last)),
        entry_points,
        ["quarter"],
    )
    states = collect_series(totals, "quarter", "arrivals", ["state"])

    def quarter_at(offset: Column) -> Column:
        quarter = F.add_months(F.lit(date(first, 1, 1)), 3 * offset)
        return F.struct(value_at(quarter).alias("arrivals"), quarter.alias("quarter"))

    later_quarters = F.transform(
        F.sequence(F.lit(1), F.lit(4 * (last - first) + 3)), quarter_at
    )
    series = states.select(
        "state",
        quarter_at(F.lit(0)).arrivals.alias("baseline"),
        later_quarters.alias("path"),
    )
    trough = F.col("trough")
    recovered_quarters = F.filter(
        "path",
        lambda x: (x.quarter >= trough.quarter) & (x.arrivals >= F.col("baseline")),
    )
    return (
        filter_positive(series, "baseline")
        .withColumn("trough", F.array_min("path"))
        .select(
            "state",
            "baseline",
            trough.quarter.alias("trough_quarter"),
            trough.arrivals.alias("trough_arrivals"),
            F.get(recovered_quarters, 0).quarter.alias("recovered_quarter"),
        )
    )


def origin_growth_contributions(
    arrivals: DataFrame,
    entry_points: DataFrame,
    first: int = FIRST_YEAR,
    last: int = LAST_YEAR,
) -> DataFrame:
    """Compute each origin's percentage-point contribution to a state's growth, for the years after ``first``."""
    route_arrivals = get_route_arrivals(
        filter_year_range(arrivals, "date", first, last)
    )
    totals = aggregate_by_state(
        route_arrivals, entry_points, ["country", "year"]
    ).repartition("state")
    # Explode each total into its own year and the next, so an origin with no records the next year still gets a row.
    exploded = totals.select(
        "state",
        "country",
        "arrivals",
        F.posexplode(F.array("year", F.col("year") + 1)).alias("age", "year"),
    ).filter(F.col("year").between(first + 1, last))
    pivoted = pivot_sum(
        exploded,
        ["state", "year", "country"],
        "age",
        "arrivals",
        {0: "arrivals", 1: "previous_arrivals"},
    )
    with_base = attach_total(
        pivoted, "previous_arrivals", ["state", "year"], "base", bounded=True
    )
    contribution = percent(F.col("arrivals") - F.col("previous_arrivals"), "base")
    return with_base.select(*pivoted.columns, contribution.alias("contribution_pct"))


def compute_origin_seasonal_indices(arrivals: DataFrame) -> DataFrame:
    """Compute each origin's seasonal index per calendar month, normalized to a mean of 1.

    Uses the classical ratio-to-moving-average method: a centred 13-month window, the outer two months at half weight.
    """
    monthly = fill_month_gaps(
        aggregate_by_origin(arrivals, "month"), "month", "arrivals", ["country"]
    )
    monthly_window = Window.partitionBy("country").orderBy("month")
    outer = monthly_window.rowsBetween(-6, 6)
    inner = monthly_window.rowsBetween(-5, 5)
    trend = F.when(
        F.count("*").over(outer) == 13,
        (F.sum("arrivals").over(outer) + F.sum("arrivals").over(inner)) / 24,
    )
    mean_ratios = (
        filter_positive(monthly.withColumn("trend", trend), "trend")
        .groupBy("country", F.month("month").alias("month_of_year"))
        .agg(
            F.count("*").cast("int").alias("years"),
            F.avg(ratio("arrivals", "trend")).alias("mean"),
        )
    )
    seasonal_index = ratio("mean", F.avg("mean").over(Window.partitionBy("country")))
    return mean_ratios.select(
        "country", "month_of_year", "years", seasonal_index.alias("seasonal_index")
    )
