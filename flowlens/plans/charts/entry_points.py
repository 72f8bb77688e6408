"""Top entry points by arrivals. Grouped by raw name: unregistered names are included and nulls form one group."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.columns import recode
from flowlens.functions.dates import extract_year, parse_date
from flowlens.functions.text import clean_state, compose_label, format_count
from flowlens.operators.aggregates import group_sum, max_group_total
from flowlens.operators.cleaning import derive, filter_year, filter_year_range
from flowlens.operators.ranking import filter_top_ranked, rank_desc, top_k_with_ties
from flowlens.plans.facts import (
    FIRST_YEAR,
    LAST_YEAR,
    parse_count_column,
    parse_arrivals,
    join_entry_points,
)

DEFAULT_DESCRIPTION = "No entry point received more visitors this year."


def top_entry_points(
    arrivals: DataFrame, entry_points: DataFrame, year: int = LAST_YEAR, k: int = 10
) -> DataFrame:
    """Return the top ``k`` entry points in ``year``, including ties, with their mode and state if registered."""
    totals = group_sum(
        parse_arrivals(filter_year(arrivals, "date", year)),
        ["poe"],
        "arrivals",
        "total_arrivals",
    )
    top_df = join_entry_points(
        top_k_with_ties(totals, "total_arrivals", k), entry_points, "type", "state"
    )
    return top_df.select(
        "poe",
        "total_arrivals",
        "type",
        "state",
        clean_state("state").alias("state_clean"),
        "rank",
    )


def top_entry_point_summary(
    top_df: DataFrame,
    year: int = LAST_YEAR,
    descriptions: Mapping[str, str] | None = None,
    default_description: str = DEFAULT_DESCRIPTION,
) -> DataFrame:
    """Build four caption lines per rank-1 row of ``top_entry_points``. ``descriptions`` is keyed by entry point."""
    caption_columns = leader_caption(F.lit(year), descriptions, default_description)
    return (
        filter_top_ranked(top_df).withColumns(caption_columns).select(*caption_columns)
    )


def leader_caption(
    year: Column,
    descriptions: Mapping[str, str] | None = None,
    default_description: str = DEFAULT_DESCRIPTION,
) -> dict[str, Column]:
    """Return the caption expressions for the top entry point of ``year``, keyed by output column name."""
    return {
        "title_line": compose_label("Top POE (", year, ")"),
        "name_line": F.col("poe"),
        "meta_line": compose_label(
            format_count("total_arrivals"), " arrivals • ", F.col("type")
        ),
        "desc_line": recode("poe", descriptions or {}, default_description),
    }


def top_entry_points_all_years(
    arrivals: DataFrame,
    entry_points: DataFrame,
    first: int = FIRST_YEAR,
    last: int = LAST_YEAR,
    k: int = 10,
) -> DataFrame:
    """Return each year's entry points ranked ``k`` or better, with their prior-year rank even if outside the top k."""
    records = parse_arrivals(filter_year_range(arrivals, "date", first, last))
    ranked = rank_desc(
        group_sum(records, ["year", "poe"], "arrivals", "total_arrivals"),
        "total_arrivals",
        ["year"],
    )
    prior_year_window = Window.partitionBy("poe").orderBy("year").rangeBetween(-1, -1)
    top_df = ranked.withColumn(
        "previous_rank", F.max("rank").over(prior_year_window)
    ).filter(F.col("rank") <= k)
    return join_entry_points(top_df, entry_points, "type", "state").select(
        "year",
        "poe",
        "total_arrivals",
        F.col("rank").cast("int"),
        F.col("previous_rank").cast("int"),
        "type",
        "state",
    )


def peak_entry_point_total(arrivals: DataFrame) -> DataFrame:
    """Return the maximum yearly total of any entry point. Undated records are grouped under a null year."""
    records = derive(
        arrivals,
        year=extract_year(parse_date("date")),
        arrivals=parse_count_column(arrivals, "arrivals"),
    )
    return max_group_total(records, ["poe", "year"], "arrivals")
