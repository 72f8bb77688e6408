"""National quarterly time series of GDP and arrivals.

Both fact tables are aggregated to one row per quarter before any window function, so the unpartitioned
windows here process only four rows per year of history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.dates import extract_year, quarter_end, quarter_period
from flowlens.operators.aggregates import group_sum, resample_quarterly
from flowlens.operators.cleaning import (
    ALL,
    filter_equals,
    filter_optional,
    project,
    with_valid_dates,
)
from flowlens.operators.joins import align_series, semi_filter
from flowlens.operators.windows import growth_qoq, growth_yoy, rebase_index
from flowlens.plans.facts import (
    PRODUCTION_METHOD,
    parse_count_column,
    get_headline_gdp,
    parse_gdp,
)


def aggregate_quarterly_arrivals(arrivals: DataFrame, name: str) -> DataFrame:
    """Sum arrivals per quarter into a column called ``name``."""
    # Pre-aggregate by the raw date string so that dates are parsed once per day instead of once per record.
    daily = group_sum(
        arrivals.withColumn(name, parse_count_column(arrivals, "arrivals")),
        ["date"],
        name,
    )
    return resample_quarterly(with_valid_dates(daily), "date", name)


def sector_gdp_vs_arrivals(
    arrivals: DataFrame, gdp: DataFrame, sectors: DataFrame, series: str = ALL
) -> DataFrame:
    """Join quarterly tourism sector GDP and arrivals, with the growth of both over the previous common quarter.

    All series are summed by default; use ``series="abs"`` to avoid mixing constant and current prices.
    If the GDP table has a ``method`` column, only the production method is used, to avoid double counting.
    """
    if "method" in gdp.columns:
        gdp = filter_equals(gdp, method=PRODUCTION_METHOD)
    sector_gdp = parse_gdp(
        semi_filter(
            filter_optional(gdp, "series", series), sectors, "sector", bounded=True
        )
    )
    tourism_gdp = resample_quarterly(sector_gdp, "date", "value")
    aligned = align_series(
        tourism_gdp,
        aggregate_quarterly_arrivals(arrivals, "tourism_arrivals"),
        "quarter",
    )
    aligned = growth_qoq(aligned, "quarter", "value", name="gdp_tourism_growth_pct")
    aligned = growth_qoq(
        aligned, "quarter", "tourism_arrivals", name="tourism_growth_pct"
    )
    return aligned.select(
        quarter_period("quarter").alias("qtr"),
        quarter_end("quarter").alias("date"),
        F.col("value").cast("double").alias("gdp_tourism_value"),
        "tourism_arrivals",
        "gdp_tourism_growth_pct",
        "tourism_growth_pct",
    )


def headline_gdp_vs_arrivals(
    arrivals: DataFrame, gdp: DataFrame, with_growth: bool = False
) -> DataFrame:
    """Inner join headline GDP and arrivals on quarter.

    ``with_growth`` adds year-on-year growth for each series. Growth is computed before the join, so
    quarters present in only one series can still serve as its base periods.
    """
    quarterly_gdp = resample_quarterly(get_headline_gdp(gdp), "date", "value")
    quarterly_arrivals = aggregate_quarterly_arrivals(arrivals, "tourist_arrivals")
    aligned = align_series(
        growth_yoy(quarterly_gdp, "quarter", "value", name="gdp_yoy_pct"),
        growth_yoy(
            quarterly_arrivals, "quarter", "tourist_arrivals", name="tourism_yoy_pct"
        ),
        "quarter",
    )
    return aligned.select(
        "quarter",
        extract_year("quarter").alias("year"),
        F.col("value").cast("double").alias("gdp"),
        "tourist_arrivals",
        *(["gdp_yoy_pct", "tourism_yoy_pct"] if with_growth else []),
    )


def compute_growth_comparison(quarterly: DataFrame) -> DataFrame:
    """Compute quarter-on-quarter growth of both ``headline_gdp_vs_arrivals`` series, without rounding or capping."""
    growth_df = growth_qoq(
        quarterly, "quarter", "tourist_arrivals", name="tourism_growth"
    )
    growth_df = growth_qoq(growth_df, "quarter", "gdp", name="gdp_growth")
    return project(
        growth_df, ["quarter", "tourism_growth", "gdp_growth"], {"quarter": "qtr"}
    )


def recovery_index(quarterly: DataFrame) -> DataFrame:
    """Rebase both ``headline_gdp_vs_arrivals`` series to 100 at their first common quarter."""
    rebased = rebase_index(
        quarterly, "quarter", "tourist_arrivals", name="arrivals_idx"
    )
    rebased = rebase_index(rebased, "quarter", "gdp", name="gdp_idx")
    return project(rebased, ["quarter", "arrivals_idx", "gdp_idx"], {"quarter": "qtr"})
