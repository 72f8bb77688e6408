"""Nowcast quarterly tourism GDP from arrivals, ahead of the official release.

Each state and sector is projected from its last known value using two components: the change in traffic, scaled
by the series' historical sensitivity to it, and a seasonal drift, estimated from that sector's residuals across
all states in earlier years. All windows are backward-looking, so the estimates have no look-ahead bias.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flowlens.functions.columns import fill_missing
from flowlens.functions.numbers import ratio
from flowlens.operators.aggregates import group_sum
from flowlens.operators.cleaning import derive, drop_invalid
from flowlens.operators.joins import left_enrich, semi_filter
from flowlens.plans.facts import get_state_gdp, aggregate_by_state, parse_arrivals
from flowlens.sources.workspace import stage

_SERIES_KEYS = ("state", "sector")
# Peak quarterly arrivals at which state and national traffic are weighted equally.
_RELIABLE_ARRIVALS = 5_000
# Shrinks the traffic coefficient towards zero until traffic has varied enough to estimate it.
_RIDGE_PENALTY = 0.02
# A traffic change of this size halves an observation's weight in the seasonal drift estimate.
_STABLE_TRAFFIC_THRESHOLD = 0.1
# Log changes are clipped to this magnitude so that one bad value cannot distort a series.
_MAX_CHANGE = 2.0


def nowcast_tourism_gdp(
    arrivals: DataFrame,
    entry_points: DataFrame,
    gdp: DataFrame,
    sectors: DataFrame,
    first_year: int = 2021,
) -> DataFrame:
    """Return ``actual``, ``last_known`` and ``nowcast`` GDP from ``first_year`` on, for rows with a prior value."""
    state_arrivals = stage(
        aggregate_by_state(parse_arrivals(arrivals), entry_points, ["quarter"])
    )
    national_index = stage(
        _compute_traffic_index(
            group_sum(state_arrivals, ["quarter"], "arrivals"), [], "national"
        )
    )
    sector_gdp = left_enrich(
        _figures(gdp, sectors), national_index, "quarter", bounded=True
    )
    changes = stage(
        _compute_log_changes(
            sector_gdp.join(
                _compute_traffic_index(state_arrivals, ["state"], "own"),
                ["state", "quarter"],
                "left",
            )
        )
    )

    with_drift = left_enrich(
        changes,
        stage(_estimate_seasonal_drift(changes)),
        ["sector", "quarter"],
        bounded=True,
    )
    nowcast = F.col("last_known") * F.exp(
        _clip_change(F.col("from_traffic") + fill_missing("drift", 0.0))
    )
    target_quarters = with_drift.filter(F.year("quarter") >= first_year)
    return target_quarters.select(
        *_SERIES_KEYS, "quarter", "actual", "last_known", nowcast.alias("nowcast")
    )


def _figures(gdp: DataFrame, sectors: DataFrame) -> DataFrame:
    """Average the distinct GDP values reported for each state, tourism sector and quarter."""
    valid_gdp = drop_invalid(
        get_state_gdp(semi_filter(gdp, sectors, "sector", bounded=True)), ["value"]
    )
    mean = F.sum_distinct("value").cast("double") / F.count_distinct("value")
    return valid_gdp.groupBy(*_SERIES_KEYS, "quarter").agg(mean.alias("actual"))


def _compute_traffic_index(
    totals: DataFrame, partition_cols: Sequence[str], prefix: str
) -> DataFrame:
    """Index quarterly arrivals to their running peak, taking the fourth root because GDP falls less than traffic."""
    running_peak = F.greatest(
        F.max("arrivals").over(Window.partitionBy(*partition_cols).orderBy("quarter")),
        F.lit(1),
    )
    level = (F.greatest("arrivals", F.lit(0)) / running_peak) ** 0.25
    return totals.select(
        *partition_cols,
        "quarter",
        level.alias(f"{prefix}_level"),
        running_peak.alias(f"{prefix}_best"),
    )


def _compute_log_changes(sector_gdp: DataFrame) -> DataFrame:
    """Compute the log ``change`` from the last known value and its traffic-driven component, ``from_traffic``."""

    def lag(name: str) -> Column:
        return F.lag(name).over(Window.partitionBy(*_SERIES_KEYS).orderBy("quarter"))

    national_delta, state_delta = (
        F.col(name) - lag(name) for name in ("national_level", "own_level")
    )
    state_weight = F.col("own_best") / (F.col("own_best") + _RELIABLE_ARRIVALS)
    changes = derive(
        sector_gdp,
        last_known=lag("actual"),
        consecutive=F.add_months(lag("quarter"), 3) == F.col("quarter"),
        change=_clip_change(F.log(ratio("actual", lag("actual")))),
        traffic=F.coalesce(
            national_delta + state_weight * (state_delta - national_delta),
            national_delta,
            F.lit(0.0),
        ),
    )
    traffic = F.col("traffic")
    change = F.col("change")
    window = _prior_quarters_window(*_SERIES_KEYS)
    coefficient = F.sum(traffic * change).over(window) / (
        F.sum(F.when(change.isNotNull(), traffic**2)).over(window) + _RIDGE_PENALTY
    )
    return drop_invalid(
        derive(changes, from_traffic=fill_missing(coefficient * traffic, 0.0)),
        ["last_known"],
    )


def _estimate_seasonal_drift(changes: DataFrame) -> DataFrame:
    """Estimate drift per sector and quarter as the weighted mean residual for the same quarter of earlier years."""
    weight = F.when(
        F.col("consecutive") & F.isnotnull("change"),
        1 / (1 + (F.col("traffic") / _STABLE_TRAFFIC_THRESHOLD) ** 2),
    )
    residual_sum = F.sum(weight * (F.col("change") - F.col("from_traffic"))).alias(
        "unexplained"
    )
    quarterly = changes.groupBy("sector", "quarter").agg(
        residual_sum, F.sum(weight).alias("weight")
    )
    window = _prior_quarters_window("sector", F.quarter("quarter"))
    drift = F.sum("unexplained").over(window) / F.sum("weight").over(window)
    return quarterly.select("sector", "quarter", drift.alias("drift"))


def _prior_quarters_window(*partition_cols: Column | str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy("quarter")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _clip_change(change: Column) -> Column:
    return F.when(
        F.abs(change) > _MAX_CHANGE, F.signum(change) * _MAX_CHANGE
    ).otherwise(change)
