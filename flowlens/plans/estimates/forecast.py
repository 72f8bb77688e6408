"""Short-term forecast of each state's monthly arrivals.

Most states have too little data to fit their own trend, and the closure years are not predictive. A single trend
is therefore fitted to the last twelve months of national arrivals, and each state keeps its recent share of it.
The model uses daily rates to normalize for month length.
"""

from datetime import date
from itertools import combinations
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.columns import fill_missing
from flowlens.functions.numbers import row_total
from flowlens.operators.windows import collect_series, value_at
from flowlens.plans.facts import aggregate_by_state, parse_arrivals
from flowlens.sources.workspace import checkpoint

# Twelve months of history, as offsets from the first forecast month.
_HISTORY_MONTH_OFFSETS = range(-12, 0)
# Monthly decay factor for the exponentially weighted average that gives a state's recent level.
_DECAY = 0.7
_WEIGHTS = [
    _DECAY**-offset / sum(_DECAY**-i for i in _HISTORY_MONTH_OFFSETS)
    for offset in _HISTORY_MONTH_OFFSETS
]
# Monthly damping factor for the trend, because a recovery levels off.
_DAMPING = 0.9


def forecast_arrivals(
    arrivals: DataFrame, entry_points: DataFrame, start: date, horizon: int
) -> DataFrame:
    """Return forecast, actual and prior-year arrivals for ``horizon`` months from ``start``.

    The forecast uses only records dated before ``start``. States with no such records are omitted.
    """
    first_month = F.lit(start.replace(day=1))
    monthly = aggregate_by_state(parse_arrivals(arrivals), entry_points, ["month"])
    state_series = collect_series(monthly, "month", "arrivals", ["state"])
    state_series = checkpoint(
        state_series.filter(F.array_min(F.map_keys("series")) < first_month)
    )

    past_months = [
        F.add_months(first_month, offset) for offset in _HISTORY_MONTH_OFFSETS
    ]
    daily_rates = [value_at(month) / _days_in_month(month) for month in past_months]
    national_rates = state_series.agg(
        *(
            fill_missing(F.sum(value_at(month)), 0) / _days_in_month(month)
            for month in past_months
        )
    )
    trend_factors = _forecast_trend_factors(list(national_rates.first()), horizon)

    level = row_total([rate * weight for rate, weight in zip(daily_rates, _WEIGHTS)])
    forecast_rows = state_series.select(
        "*",
        level.alias("level"),
        F.posexplode(F.lit(trend_factors)).alias("step", "outlook"),
    )
    month = F.add_months(first_month, "step")
    return forecast_rows.select(
        "state",
        month.alias("month"),
        value_at(month).alias("actual"),
        value_at(F.add_months(month, -12)).alias("year_before"),
        F.greatest(
            F.col("level") * F.col("outlook") * _days_in_month(month), F.lit(0.0)
        ).alias("forecast"),
    )


def _forecast_trend_factors(daily_rates: list[float], horizon: int) -> list[float]:
    """Forecast national daily rates as multiples of the recent national level.

    Uses a Theil-Sen fit so that one outlier month, such as a mistyped count, does not skew the trend.
    """
    level = sum(rate * weight for rate, weight in zip(daily_rates, _WEIGHTS))
    if level <= 0:
        return [1.0] * horizon
    points = list(zip(_HISTORY_MONTH_OFFSETS, daily_rates))
    slope = median(
        (y2 - y1) / (x2 - x1) for (x1, y1), (x2, y2) in combinations(points, 2)
    )
    last_fitted_rate = median(rate + slope * (-1 - offset) for offset, rate in points)
    if last_fitted_rate <= 0:
        return [1.0] * horizon
    damped_steps = [
        sum(_DAMPING**month for month in range(1, step + 1))
        for step in range(1, horizon + 1)
    ]
    return [
        max(last_fitted_rate + slope * damped_step, 0.0) / level
        for damped_step in damped_steps
    ]


def _days_in_month(month: Column) -> Column:
    return F.dayofmonth(F.last_day(month))
