"""Relationship between each state's GDP and the arrivals at its entry points."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.statistics import correlation, has_multiple_values
from flowlens.operators.aggregates import group_sum
from flowlens.operators.cleaning import drop_invalid
from flowlens.operators.joins import align_series
from flowlens.operators.windows import collect_series, growth_qoq
from flowlens.plans.economy.sectors import get_state_sector_gdp
from flowlens.plans.facts import (
    get_headline_gdp,
    sum_reported_gdp,
    aggregate_by_state,
    parse_arrivals,
)

STATE_QUARTER_KEYS = ("state", "quarter")
# Two points always lie on a line, so a meaningful fit needs at least three.
_MIN_POINTS = 3


def join_state_gdp_and_arrivals(
    arrivals: DataFrame, entry_points: DataFrame, gdp: DataFrame
) -> DataFrame:
    """Return headline ``gdp`` and ``tourist_arrivals`` for each state and quarter present in both datasets."""
    state_arrivals = aggregate_by_state(
        parse_arrivals(arrivals), entry_points, ["quarter"]
    )
    aligned = align_series(
        group_sum(get_headline_gdp(gdp), STATE_QUARTER_KEYS, "value"),
        state_arrivals,
        STATE_QUARTER_KEYS,
    )
    return aligned.select(
        *STATE_QUARTER_KEYS,
        F.col("value").cast("double").alias("gdp"),
        F.col("arrivals").alias("tourist_arrivals")
    )


def state_gdp_vs_arrivals(state_quarters: DataFrame) -> DataFrame:
    """Add GDP and arrivals growth over each state's previous row to the ``join_state_gdp_and_arrivals`` output."""
    with_gdp_growth = growth_qoq(
        state_quarters, "quarter", "gdp", ["state"], "gdp_growth_pct"
    )
    return growth_qoq(
        with_gdp_growth, "quarter", "tourist_arrivals", ["state"], "tourism_growth_pct"
    )


def fit_state_gdp_regression(state_quarters: DataFrame) -> DataFrame:
    """Fit a least-squares regression of GDP on arrivals per state, using the ``join_state_gdp_and_arrivals`` output.

    States with constant arrivals or too few quarters are omitted.
    """
    x, y = F.col("tourist_arrivals"), F.col("gdp")
    slope = F.when(
        has_multiple_values(y), F.try_divide(F.covar_pop(x, y), F.var_pop(x))
    ).otherwise(0.0)
    fits = state_quarters.groupBy("state").agg(
        F.count("*").cast("int").alias("quarters"),
        slope.alias("slope"),
        (F.avg(y) - slope * F.avg(x)).alias("intercept"),
        F.pow(correlation(x, y), 2).alias("r_squared"),
        has_multiple_values(x).alias("defined"),
    )
    return fits.filter(F.col("defined") & (F.col("quarters") >= _MIN_POINTS)).drop(
        "defined"
    )


def sector_arrivals_correlation(
    arrivals: DataFrame,
    entry_points: DataFrame,
    gdp: DataFrame,
    sectors: DataFrame,
    lags: Sequence[int] = (0, 1, 2),
) -> DataFrame:
    """Correlate each state's GDP per tourism sector with its arrivals lagged by ``lags`` calendar quarters."""
    state_arrivals = aggregate_by_state(
        parse_arrivals(arrivals), entry_points, ["quarter"]
    )
    sector_gdp = sum_reported_gdp(
        get_state_sector_gdp(gdp, sectors), [*STATE_QUARTER_KEYS, "sector"]
    )
    lagged_arrivals = F.try_element_at(
        "series", F.add_months("quarter", -3 * F.col("lag_quarters"))
    )
    # Repartition by state so that the join and aggregation need no further shuffle.
    pairs = (
        sector_gdp.repartition("state")
        .join(collect_series(state_arrivals, "quarter", "arrivals", ["state"]), "state")
        .withColumn("lag_quarters", F.explode(F.lit(list(lags))))
        .withColumn("arrivals", lagged_arrivals)
    )
    return (
        drop_invalid(pairs, ["arrivals"])
        .groupBy("state", "sector", "lag_quarters")
        .agg(
            F.count("*").cast("int").alias("pairs"),
            correlation("arrivals", "value").alias("correlation"),
        )
        .filter(F.col("pairs") >= _MIN_POINTS)
    )
