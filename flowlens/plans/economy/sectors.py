"""Tourism sector metrics: yearly GDP, ranks, change over time and shares."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.columns import fill_missing
from flowlens.functions.numbers import percent
from flowlens.functions.text import strip
from flowlens.operators.cleaning import (
    ALL,
    derive,
    drop_invalid,
    filter_optional,
    filter_year_range,
)
from flowlens.operators.joins import inner_enrich, left_enrich
from flowlens.operators.ordering import order_by_list
from flowlens.operators.ranking import dense_rank_desc
from flowlens.operators.reshape import period_change, pivot_unique, year_columns
from flowlens.operators.windows import stack_normalized
from flowlens.plans.facts import (
    FIRST_YEAR,
    HEADLINE_SECTOR,
    LAST_YEAR,
    sum_reported_gdp,
    get_state_gdp,
    parse_gdp,
)

# Sector codes in stacking order for the composition chart, from bottom to top.
STACK_ORDER = ("p6.1.2", "p6.2.4", "p6.2.1", "p7.2.3", "p7.1.2", "p6.3.1")


def aggregate_sector_gdp(
    gdp: DataFrame,
    sectors: DataFrame,
    first: int = FIRST_YEAR,
    last: int = LAST_YEAR,
    series: str = ALL,
) -> DataFrame:
    """Compute exact yearly GDP totals for tourism sectors that have a description, joining on the raw sector code."""
    filtered_gdp = filter_year_range(
        filter_optional(gdp, "series", series), "date", first, last
    )
    lookup = drop_invalid(sectors, ["desc_en"]).select("sector", "desc_en")
    sector_gdp = parse_gdp(
        inner_enrich(
            filtered_gdp.select("date", "sector", "value"),
            lookup,
            "sector",
            bounded=True,
        )
    )
    return sum_reported_gdp(sector_gdp, ["year", "sector", "desc_en"])


def sector_ranks(
    gdp: DataFrame,
    sectors: DataFrame,
    first: int = FIRST_YEAR,
    last: int = LAST_YEAR,
    series: str = ALL,
) -> DataFrame:
    """Return ``aggregate_sector_gdp`` totals with each sector's dense rank per year, by descending GDP."""
    ranked = dense_rank_desc(
        aggregate_sector_gdp(gdp, sectors, first, last, series),
        "value",
        ["year"],
        bounded=True,
    )
    return ranked.withColumn("value", F.col("value").cast("double"))


def sector_change(
    ranks: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR
) -> DataFrame:
    """Pivot sector GDP to one column per year and add the change from ``first`` to ``last``.

    Rows are keyed by description, so two sectors with the same description fail the job instead of being summed.
    """
    years = year_columns(first, last)
    return period_change(
        pivot_unique(ranks, ["desc_en"], "year", "value", years),
        years[first],
        years[last],
    )


def compute_sector_composition(
    totals: DataFrame, order: Sequence[str] = STACK_ORDER
) -> DataFrame:
    """Compute each sector's share of yearly tourism GDP (not total GDP) as a stacked band between 0 and 1.

    ``totals`` comes from ``aggregate_sector_gdp`` or ``sector_ranks``. Sectors not in ``order`` are stacked
    on top, sorted by code.
    """
    bands = stack_normalized(
        order_by_list(totals, "sector", order),
        "value",
        ["year"],
        ["position", "sector"],
    )
    return bands.select(
        "year",
        "sector",
        "desc_en",
        F.col("value").cast("double"),
        "share",
        "band_start",
        "band_end",
    )


def get_state_sector_gdp(gdp: DataFrame, sectors: DataFrame) -> DataFrame:
    """Return state-level constant-price GDP for the tourism sectors, joining on the raw sector code."""
    return get_state_gdp(
        inner_enrich(gdp, sectors.select("sector"), "sector", bounded=True)
    )


def state_sector_ranks(
    gdp: DataFrame, sectors: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR
) -> DataFrame:
    """Compute each tourism sector's dense rank per state and year, with its rank in the previous calendar year."""
    sector_gdp = get_state_sector_gdp(
        filter_year_range(gdp, "date", first, last), sectors
    )
    totals = sum_reported_gdp(sector_gdp, ["state", "year", "sector"])
    # Each state has only one row per year and tourism sector, so both windows can share a single shuffle by state.
    ranked = dense_rank_desc(
        totals.repartition("state"), "value", ["state", "year"], bounded=True
    )
    prior_year_window = (
        Window.partitionBy("state", "sector").orderBy("year").rangeBetween(-1, -1)
    )
    return derive(
        ranked,
        value=F.col("value").cast("double"),
        previous_rank=F.max("rank").over(prior_year_window),
    )


def tourism_share_of_gdp(gdp: DataFrame, sectors: DataFrame) -> DataFrame:
    """Compute the tourism sectors' share of headline GDP per state and quarter, joining on trimmed sector codes."""
    sector_codes = sectors.select(strip("sector").alias("sector")).distinct()
    flagged = left_enrich(
        gdp.withColumn("sector", strip("sector")),
        sector_codes,
        "sector",
        "tourism",
        bounded=True,
    )
    is_headline = F.col("sector") == HEADLINE_SECTOR
    is_tourism = F.col("tourism")
    totals = (
        get_state_gdp(flagged.filter(is_headline | is_tourism))
        .groupBy("state", "quarter")
        .agg(
            F.sum(F.when(is_headline, F.col("value"))).cast("double").alias("gdp"),
            fill_missing(F.sum(F.when(is_tourism, F.col("value"))), 0)
            .cast("double")
            .alias("tourism_gdp"),
        )
    )
    return drop_invalid(totals, ["gdp"]).withColumn(
        "share_pct", percent("tourism_gdp", "gdp")
    )
