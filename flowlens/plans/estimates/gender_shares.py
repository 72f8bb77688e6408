"""Estimate each route's male share to impute missing gender counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.columns import fill_missing
from flowlens.functions.numbers import ratio
from flowlens.operators.aggregates import group_sums
from flowlens.operators.cleaning import derive
from flowlens.operators.joins import inner_enrich
from flowlens.plans.facts import LAST_YEAR, ROUTE_KEYS, get_route_arrivals
from flowlens.sources.workspace import stage

# Prior strengths: the visitor count at which an observed deviation is shrunk by half. Entry points and origins
# vary widely, whereas an individual route adds little information beyond those two effects.
_GROUP_PRIOR, _ROUTE_PRIOR = 30, 1_000


def impute_gender_shares(arrivals: DataFrame, first_year: int = LAST_YEAR) -> DataFrame:
    """Predict ``male_share`` for each route active from ``first_year`` on, using only earlier years.

    Also returns the later years' known gender counts for validation, and the arrivals that need imputation.
    The estimate is the overall share plus entry point, origin and route offsets, each shrunk according to its
    sample size. A new route therefore still gets its entry point and origin offsets.
    """
    routes = stage(_aggregate_route_gender_counts(arrivals, first_year))
    overall_share = routes.agg(
        fill_missing(ratio(F.sum("past_male"), F.sum("past_total")), 0.5)
    ).first()[0]
    baseline = F.lit(overall_share)
    # The initial entry point offsets partly reflect origin mix, so refit them once the origin offsets are known.
    initial_fit = routes.join(_estimate_share_offsets(routes, "poe", baseline), "poe")
    origin_offsets = stage(
        _estimate_share_offsets(initial_fit, "country", baseline + F.col("poe_shift"))
    )
    origin_fit = inner_enrich(routes, origin_offsets, "country", bounded=True)
    full_fit = origin_fit.join(
        _estimate_share_offsets(origin_fit, "poe", baseline + F.col("country_shift")),
        "poe",
    )
    prior_share = baseline + F.col("country_shift") + F.col("poe_shift")
    smoothed_share = (F.col("past_male") + _ROUTE_PRIOR * prior_share) / (
        F.col("past_total") + _ROUTE_PRIOR
    )
    return full_fit.filter(F.col("recent_tallies") > 0).select(
        *ROUTE_KEYS,
        "known_male",
        "known_total",
        "unsplit_arrivals",
        F.least(F.greatest(smoothed_share, F.lit(0.0)), F.lit(1.0)).alias("male_share"),
    )


def _aggregate_route_gender_counts(arrivals: DataFrame, first_year: int) -> DataFrame:
    """Sum gender counts per route before and from ``first_year``, using records where both counts are valid."""
    male = F.col("arrivals_male")
    female = F.col("arrivals_female")
    has_gender_counts = fill_missing(
        (male >= 0) & (female >= 0) & (male + female > 0), False
    )
    is_recent = F.col("year") >= first_year
    measures = {
        "past_male": F.when(has_gender_counts & ~is_recent, male),
        "past_total": F.when(has_gender_counts & ~is_recent, male + female),
        "known_male": F.when(has_gender_counts & is_recent, male),
        "known_total": F.when(has_gender_counts & is_recent, male + female),
        "unsplit_arrivals": F.when(~has_gender_counts & is_recent, F.col("arrivals")),
        "recent_tallies": is_recent.cast("int"),
    }
    return group_sums(
        derive(get_route_arrivals(arrivals, bad_count=None), **measures),
        ROUTE_KEYS,
        list(measures),
    )


def _estimate_share_offsets(
    routes: DataFrame, key: str, expected_share: Column
) -> DataFrame:
    """Estimate the offset of each ``key``'s historical male share from ``expected_share``, shrunk towards zero."""
    residual = F.sum(F.col("past_male") - expected_share * F.col("past_total"))
    return routes.groupBy(key).agg(
        (residual / (F.sum("past_total") + _GROUP_PRIOR)).alias(f"{key}_shift")
    )
