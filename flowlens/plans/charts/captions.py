"""Chart captions for every combination of filter selections."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.operators.cleaning import derive
from flowlens.operators.ranking import filter_top_ranked
from flowlens.operators.reshape import pivot_unique
from flowlens.plans.charts.entry_points import leader_caption
from flowlens.plans.charts.gender import format_centre_label
from flowlens.plans.charts.modes import compute_mode_mix_all_choices

_COLUMNS = (
    "chart",
    "year",
    "choice",
    "super_region",
    "title_line",
    "name_line",
    "meta_line",
    "pct_line",
    "desc_line",
)


def chart_captions(
    entry_point_bars: DataFrame, mode_bars: DataFrame, gender_donut: DataFrame
) -> DataFrame:
    """Build one caption row per ``chart``, filter selection and top-ranked entry, including ties.

    Each input is a chart's table covering all filter selections. Caption lines and filter columns that do not
    apply to a chart are null.
    """
    shares = pivot_unique(
        gender_donut,
        ["year", "choice"],
        "gender",
        "pct",
        {"Male": "male", "Female": "female"},
    )
    captions = (
        derive(
            filter_top_ranked(entry_point_bars),
            chart=F.lit("entry_points"),
            **leader_caption(F.col("year"))
        ),
        derive(compute_mode_mix_all_choices(mode_bars), chart=F.lit("modes")),
        derive(
            shares,
            chart=F.lit("gender"),
            pct_line=format_centre_label("male", "female"),
        ),
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), captions
    ).select(*_COLUMNS)
