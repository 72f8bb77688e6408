"""Estimate each state's losses from the border closures against a no-closure counterfactual.

Arrivals and GDP use the same model. Each series (monthly per entry point, or quarterly per state and tourism
sector) has its own level and shares a growth rate with its peer group: all entry points, or the same sector
across states. Both are fitted on baseline periods only, before the decline and after the recovery, and the
trend is interpolated over the closure. Lasting damage lowers the post-recovery baseline, so losses are more
likely to be underestimated than overestimated.
"""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.columns import fill_missing
from flowlens.functions.numbers import percent, ratio
from flowlens.operators.cleaning import drop_invalid
from flowlens.operators.joins import left_enrich
from flowlens.operators.windows import fill_month_gaps
from flowlens.plans.economy.sectors import get_state_sector_gdp
from flowlens.plans.facts import aggregate_by_entry_point, with_state
from flowlens.sources.workspace import stage

# An entry point whose last record is at most this many months before the decline is assumed open until then.
_INACTIVE_MONTHS = 3
_MEASURES = ("arrivals", "tourism_gdp")
_PEER_GROUP_KEYS = ["measure", "peers"]
_SERIES_KEYS = [*_PEER_GROUP_KEYS, "state", "series"]


@dataclass(frozen=True)
class ClosureTimeline:
    """Start dates of the closure phases. ``start`` and ``end`` must be the first day of a quarter."""

    decline: date = date(2020, 3, 1)
    start: date = date(2020, 4, 1)
    end: date = date(2022, 4, 1)
    recovered: date = date(2023, 7, 1)


def estimate_closure_loss(
    arrivals: DataFrame,
    entry_points: DataFrame,
    gdp: DataFrame,
    sectors: DataFrame,
    closure: ClosureTimeline = ClosureTimeline(),
) -> DataFrame:
    """Return actual, expected and lost arrivals and constant-price tourism GDP per state during ``closure``.

    Two columns describe the uncertainty of each loss. ``margin`` is two standard errors, based on the residual
    variance of the state's series. ``no_growth`` is the loss with every series held at its level, which shows
    the sensitivity to the growth rate. A state without entry points or GDP data has nulls for that measure.
    """
    periods = _build_arrival_periods(arrivals, entry_points, closure).unionByName(
        _build_gdp_periods(gdp, sectors)
    )
    periods = stage(_with_phase(periods, closure))
    totals = _compute_closure_totals(
        left_enrich(
            periods,
            stage(_compute_growth_rates(periods)),
            _PEER_GROUP_KEYS,
            bounded=True,
        ),
        closure,
    )
    return totals.groupBy("state").agg(
        *(expr for measure in _MEASURES for expr in _build_loss_aggregates(measure))
    )


def _build_arrival_periods(
    arrivals: DataFrame, entry_points: DataFrame, closure: ClosureTimeline
) -> DataFrame:
    """Return monthly arrivals per entry point from its first record to its last, filling gaps with zero.

    An entry point that stopped reporting with the closure and never reopened is zero-filled until the closure ends.
    """
    month = F.col("month")
    last_closed_month = F.add_months(F.lit(closure.end), -1)
    is_permanently_closed = (
        (month == F.max(month).over(Window.partitionBy("poe")))
        & (month >= F.add_months(F.lit(closure.decline), -_INACTIVE_MONTHS))
        & (month < last_closed_month)
    )
    observed_row = F.struct(month, "arrivals")
    padding_row = F.struct(last_closed_month.alias("month"), F.lit(0).alias("arrivals"))
    rows = F.when(is_permanently_closed, F.array(observed_row, padding_row)).otherwise(
        F.array(observed_row)
    )
    padded = (
        aggregate_by_entry_point(arrivals, "month")
        .withColumn("rows", rows)
        .select("poe", F.inline("rows"))
    )
    monthly = fill_month_gaps(padded, "month", "arrivals", ["poe"])
    return with_state(monthly, entry_points).select(
        F.lit("arrivals").alias("measure"),
        F.lit("entry points").alias("peers"),
        "state",
        F.col("poe").alias("series"),
        F.col("month").alias("opens"),
        F.add_months("month", 1).alias("closes"),
        F.col("arrivals").cast("double").alias("observed"),
    )


def _build_gdp_periods(gdp: DataFrame, sectors: DataFrame) -> DataFrame:
    """Return quarterly GDP per state and tourism sector, averaging duplicates and dropping missing values."""
    quarterly = (
        get_state_sector_gdp(gdp, sectors)
        .groupBy("state", "sector", "quarter")
        .agg(F.avg("value").alias("value"))
    )
    return drop_invalid(quarterly, ["value"]).select(
        F.lit("tourism_gdp").alias("measure"),
        F.col("sector").alias("peers"),
        "state",
        F.col("sector").alias("series"),
        F.col("quarter").alias("opens"),
        F.add_months("quarter", 3).alias("closes"),
        F.col("value").cast("double").alias("observed"),
    )


def _with_phase(periods: DataFrame, closure: ClosureTimeline) -> DataFrame:
    """Add each period's ``phase``, length in ``days`` and midpoint ``time`` in days since the closure start.

    ``phase`` is null during the decline and the recovery.
    """
    period_start = F.col("opens")
    period_end = F.col("closes")
    phase = (
        F.when(period_end <= closure.decline, "before")
        .when((period_start >= closure.start) & (period_end <= closure.end), "closed")
        .when(period_start >= closure.recovered, "after")
    )
    days = F.datediff(period_end, period_start)
    midpoint = F.datediff(period_start, F.lit(closure.start)) + days / 2
    return periods.withColumns({"phase": phase, "days": days, "time": midpoint})


def _compute_growth_rates(periods: DataFrame) -> DataFrame:
    """Compute daily log ``growth`` per peer group from series observed both before and after the closure."""

    def daily_average(phase: str, amount: Column) -> Column:
        return ratio(
            _sum_in_phases([phase], amount), _sum_in_phases([phase], F.col("days"))
        )

    weighted_time = F.col("time") * F.col("days")
    baselines = periods.groupBy(*_SERIES_KEYS).agg(
        daily_average("before", F.col("observed")).alias("before"),
        daily_average("after", F.col("observed")).alias("after"),
        (
            daily_average("after", weighted_time)
            - daily_average("before", weighted_time)
        ).alias("apart"),
    )
    valid_baselines = baselines.filter((F.col("before") > 0) & (F.col("after") > 0))
    return valid_baselines.groupBy(*_PEER_GROUP_KEYS).agg(
        (F.log(F.sum("after") / F.sum("before")) / F.avg("apart")).alias("growth")
    )


def _compute_closure_totals(periods: DataFrame, closure: ClosureTimeline) -> DataFrame:
    """Compute each series' ``actual`` and ``expected`` closure totals and the ``variance`` of the estimate.

    Missing periods are extrapolated from the reported ones. A series with no baseline data has zero loss.
    """
    sum_baseline = partial(_sum_in_phases, ["before", "after"])
    sum_closed = partial(_sum_in_phases, ["closed"])
    observed, days = F.col("observed"), F.col("days")
    trend = days * F.exp(fill_missing("growth", 0.0) * F.col("time"))
    level = ratio(sum_baseline(observed), sum_baseline(trend))

    # Baseline residual variance adds uncertainty to both each closure period and the fitted level.
    sse = (
        sum_baseline(observed**2)
        - 2 * level * sum_baseline(observed * trend)
        + level**2 * sum_baseline(trend**2)
    )
    n_baseline = sum_baseline(F.lit(1))
    n_closed = sum_closed(F.lit(1))
    residual_variance = ratio(F.greatest(sse, F.lit(0.0)), n_baseline - 1)

    days_in_service = F.datediff(
        F.least(F.max("closes"), F.lit(closure.end)),
        F.greatest(F.min("opens"), F.lit(closure.start)),
    )
    scale_factor = ratio(days_in_service, sum_closed(days))
    metrics = {
        "actual": scale_factor * sum_closed(observed),
        "expected": scale_factor
        * fill_missing(level * sum_closed(trend), sum_closed(observed)),
        "expected_no_growth": scale_factor
        * fill_missing(level * sum_closed(days), sum_closed(observed)),
        "variance": scale_factor**2
        * residual_variance
        * n_closed
        * (1 + ratio(n_closed, n_baseline)),
    }
    return periods.groupBy(*_SERIES_KEYS).agg(
        *(fill_missing(expr, 0.0).alias(name) for name, expr in metrics.items())
    )


def _build_loss_aggregates(measure: str) -> list[Column]:
    def sum_metric(metric_col: str) -> Column:
        return F.sum(F.when(F.col("measure") == measure, F.col(metric_col)))

    loss = sum_metric("expected") - sum_metric("actual")
    return [
        sum_metric("actual").alias(f"actual_{measure}"),
        sum_metric("expected").alias(f"expected_{measure}"),
        loss.alias(f"lost_{measure}"),
        percent(loss, sum_metric("expected")).alias(f"lost_{measure}_pct"),
        (2 * F.sqrt(sum_metric("variance"))).alias(f"lost_{measure}_margin"),
        (sum_metric("expected_no_growth") - sum_metric("actual")).alias(
            f"lost_{measure}_no_growth"
        ),
    ]


def _sum_in_phases(phases: list[str], amount: Column) -> Column:
    return F.sum(F.when(F.col("phase").isin(phases), amount))
