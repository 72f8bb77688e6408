"""Arrivals by travel mode for the top origin countries, all origin countries and states."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.columns import recode
from flowlens.functions.numbers import row_shares, row_total
from flowlens.functions.regions import super_region_by_region
from flowlens.functions.text import (
    compose_label,
    format_count,
    format_percent,
    truncate_label,
)
from flowlens.operators.aggregates import group_sum
from flowlens.operators.cleaning import (
    ALL,
    derive,
    drop_invalid,
    filter_optional,
    project,
)
from flowlens.operators.ordering import order_by_list, sort_order
from flowlens.operators.ranking import filter_top_ranked, order_by_measure, top_n_groups
from flowlens.operators.reshape import pivot_sum
from flowlens.operators.windows import attach_total, stack_offsets
from flowlens.plans.facts import (
    TRAVEL_MODES,
    normalize_arrivals,
    aggregate_by_entry_point,
    join_entry_points,
    with_state,
)

_MODE_COLUMNS = {mode: mode.lower() for mode in TRAVEL_MODES}
_BAR_KEYS = ("country_label", "super_region")


def top_countries_by_mode(
    detail: DataFrame, super_region: str = ALL, n: int = 3, group_by_code: bool = False
) -> DataFrame:
    """Return a super-region's top ``n`` origin countries across all years of the flow ``detail``, split by ``type``.

    Bars are grouped by truncated label, so countries that share one are merged unless ``group_by_code`` is set.
    """
    bar_keys = [*_BAR_KEYS, "country"] if group_by_code else list(_BAR_KEYS)
    segments = _aggregate_bar_segments(detail, bar_keys)
    return _select_top_bars(
        filter_optional(segments, "super_region", super_region), bar_keys, n, by=[]
    )


def get_top_countries_all_choices(detail: DataFrame, n: int = 3) -> DataFrame:
    """Compute ``top_countries_by_mode`` for every super-region ``choice``, including ``All``."""
    segments = _aggregate_bar_segments(detail, list(_BAR_KEYS))
    exploded = segments.withColumn(
        "choice", F.explode(F.array(F.lit(ALL), "super_region"))
    )
    return _select_top_bars(exploded, list(_BAR_KEYS), n, by=["choice"])


def top_country_mode_mix(top_df: DataFrame, super_region: str = ALL) -> DataFrame:
    """Compute sea, air and land shares and caption lines for each rank-1 country in ``top_countries_by_mode``.

    Other and unknown modes are excluded from both the output and the percentage denominator.
    """
    return compute_mode_mix_all_choices(
        top_df.withColumn("choice", F.lit(super_region))
    ).drop("choice")


def compute_mode_mix_all_choices(top_df: DataFrame) -> DataFrame:
    """Compute ``top_country_mode_mix`` for every ``choice`` in the output of ``get_top_countries_all_choices``."""
    region_label = recode("choice", {ALL: "All Regions"}, F.col("choice"))
    columns = list(_MODE_COLUMNS.values())
    share_labels = [
        compose_label(f"{mode} ", format_percent(f"{name}_pct"))
        for mode, name in _MODE_COLUMNS.items()
    ]
    pivoted = pivot_sum(
        filter_top_ranked(top_df, "country_rank"),
        ["choice", *_BAR_KEYS],
        "type",
        "total",
        _MODE_COLUMNS,
    )
    return derive(
        pivoted.select(
            "*", row_total(columns).alias("total_sum"), *row_shares(columns)
        ),
        title_line=compose_label("Top Country (", region_label, ")"),
        name_line=F.col("country_label"),
        meta_line=compose_label(format_count("total_sum"), " arrivals (all segments)"),
        pct_line=F.when(F.col("total_sum") != 0, F.concat_ws(" • ", *share_labels)),
    )


def country_mode_stack(arrivals: DataFrame, entry_points: DataFrame) -> DataFrame:
    """Build one stacked bar per country code, largest first, with start and end offsets for each mode's segment."""
    routes = group_sum(
        drop_invalid(normalize_arrivals(arrivals), ["country"]),
        ["poe", "country"],
        "arrivals",
        "total",
    )
    segments = group_sum(
        join_entry_points(routes, entry_points, "type"), ["country", "type"], "total"
    )
    bars = order_by_measure(segments, "country", "total", "bar_position")
    bars = attach_total(bars, "total", ["country"], "total_country", bounded=True)
    stacked = stack_offsets(
        order_by_list(bars, "type", TRAVEL_MODES),
        "total",
        ["country"],
        sort_order(["position", "type"]),
    )
    return stacked.select(
        "country",
        "type",
        "total",
        "total_country",
        F.col("bar_position").cast("int"),
        "stack_start",
        "stack_end",
    )


def state_mode_mix(arrivals: DataFrame, entry_points: DataFrame) -> DataFrame:
    """Pivot each state's yearly arrivals by mode. Remaining modes go in ``other``, which the percentages exclude."""
    totals_with_state = with_state(
        aggregate_by_entry_point(arrivals, "year"), entry_points, "type"
    )
    columns = list(_MODE_COLUMNS.values())
    totals_with_mode = totals_with_state.withColumn(
        "mode", recode("type", _MODE_COLUMNS, "other")
    )
    pivoted = pivot_sum(
        totals_with_mode, ["state", "year"], "mode", "arrivals", [*columns, "other"]
    )
    return pivoted.select("*", *row_shares(columns))


def _aggregate_bar_segments(detail: DataFrame, bar_keys: list[str]) -> DataFrame:
    labelled = derive(
        detail,
        country_label=truncate_label("country_label"),
        super_region=super_region_by_region("region"),
    )
    return group_sum(labelled, [*bar_keys, "type"], "total_arrivals", "total")


def _select_top_bars(
    segments: DataFrame, bar_keys: list[str], n: int, by: list[str]
) -> DataFrame:
    top_df = top_n_groups(segments, bar_keys, "total", n, by, bounded=True)
    renames = {"group_total": "total_country", "group_rank": "country_rank"}
    return project(top_df, [*by, *bar_keys, "type", "total", *renames], renames)
