"""CSV writers for the economy tables. Each function writes under ``folder`` and returns the published DataFrame."""

from pyspark.sql import DataFrame

from flowlens.operators.cleaning import ALL
from flowlens.operators.ordering import sort_rows
from flowlens.plans.economy import national, sectors
from flowlens.plans.facts import FIRST_YEAR, LAST_YEAR
from flowlens.sources.csv_files import scan_csv_typed, publish_csv


def publish_growth(
    arrivals: DataFrame,
    gdp: DataFrame,
    listed: DataFrame,
    folder: str,
    series: str = ALL,
) -> DataFrame:
    """Publish the ``listed`` sectors' total GDP with arrivals and growth rates, sorted by quarter."""
    quarterly = national.sector_gdp_vs_arrivals(arrivals, gdp, listed, series)
    return publish_csv(
        sort_rows(quarterly, ["date"]), f"{folder}/sector_gdp_vs_arrivals"
    )


def publish_headline(arrivals: DataFrame, gdp: DataFrame, folder: str) -> DataFrame:
    """Publish national GDP and arrivals, sorted by quarter."""
    quarterly = national.headline_gdp_vs_arrivals(arrivals, gdp)
    return publish_csv(
        sort_rows(quarterly, ["quarter"]), f"{folder}/headline_gdp_vs_arrivals"
    )


def publish_ranks(
    gdp: DataFrame,
    listed: DataFrame,
    folder: str,
    first: int = FIRST_YEAR,
    last: int = LAST_YEAR,
    series: str = ALL,
) -> DataFrame:
    """Publish the GDP and rank of each sector in ``listed``, sorted by year and rank."""
    ranks = sectors.sector_ranks(gdp, listed, first, last, series)
    return publish_csv(
        sort_rows(ranks, ["year", "rank", "sector"]), f"{folder}/sector_ranks"
    )


def publish_change(
    gdp: DataFrame,
    listed: DataFrame,
    folder: str,
    first: int = FIRST_YEAR,
    last: int = LAST_YEAR,
    series: str = ALL,
) -> DataFrame:
    """Publish sector ranks, then read them back to publish each sector's GDP change over the period."""
    publish_ranks(gdp, listed, folder, first, last, series)
    ranks = scan_csv_typed(
        gdp.sparkSession, f"{folder}/sector_ranks", {"year": "int", "value": "double"}
    )
    # Every ranked sector has a non-null description, so a null here is an empty string lost in the CSV round trip.
    change = sectors.sector_change(ranks.fillna("", ["desc_en"]), first, last)
    return publish_csv(sort_rows(change, ["desc_en"]), f"{folder}/sector_change")
