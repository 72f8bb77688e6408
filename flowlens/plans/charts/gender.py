"""Arrivals by gender.

Shares use the sum of the two gender counts as the denominator, not ``arrivals``, because many records have
no gender breakdown. Origin countries are mapped to super-regions by an exact match on the raw code.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.columns import fill_missing
from flowlens.functions.numbers import percent, round_percent, row_total
from flowlens.functions.regions import (
    OTHER_SUPER_REGION,
    SUPER_REGIONS,
    super_region_by_country,
)
from flowlens.functions.text import compose_label, format_percent
from flowlens.operators.aggregates import group_sums
from flowlens.operators.cleaning import (
    ALL,
    derive,
    filter_optional,
    filter_year,
    filter_year_range,
    filter_positive,
)
from flowlens.operators.reshape import fold, pivot_global
from flowlens.plans.facts import (
    FIRST_YEAR,
    LAST_YEAR,
    ROUTE_KEYS,
    get_route_arrivals,
    parse_arrivals,
)
from flowlens.sources.schemas import GENDER_COUNT_COLUMNS

GENDER_LABELS = {"arrivals_male": "Male", "arrivals_female": "Female"}


def gender_split(
    arrivals: DataFrame,
    year: int = FIRST_YEAR,
    super_region: str = ALL,
    super_region_codes: DataFrame | None = None,
) -> DataFrame:
    """Compute each gender's total and whole-number percentage in ``year``, omitting non-positive totals."""
    records = parse_arrivals(filter_year(arrivals, "date", year))
    if super_region != ALL:
        records = filter_optional(
            _aggregate_with_super_region(records, super_region_codes),
            "super_region",
            super_region,
        )
    return _compute_gender_shares(records, by=[])


def compute_gender_split_all_choices(
    arrivals: DataFrame,
    super_region_codes: DataFrame | None = None,
    first: int = FIRST_YEAR,
    last: int = LAST_YEAR,
) -> DataFrame:
    """Compute ``gender_split`` for every year and super-region ``choice``, including ``All``."""
    totals = _aggregate_with_super_region(
        parse_arrivals(filter_year_range(arrivals, "date", first, last)),
        super_region_codes,
    )
    known_super_region = F.when(
        F.col("super_region").isin(*SUPER_REGIONS), F.col("super_region")
    )
    exploded = totals.withColumn(
        "choice", F.explode(F.array_compact(F.array(F.lit(ALL), known_super_region)))
    )
    return _compute_gender_shares(exploded, by=["year", "choice"])


def summarize_gender_split(split_df: DataFrame) -> DataFrame:
    """Pivot ``gender_split`` output to one row with the donut chart's centre label. Empty input yields no rows."""
    shares = pivot_global(
        split_df, "gender", "pct", {"Male": "male", "Female": "female"}
    )
    male_pct = format_percent("male")
    female_pct = format_percent("female")
    return derive(
        shares,
        male_pct=male_pct,
        female_pct=female_pct,
        center_label=format_centre_label("male", "female"),
    )


def format_centre_label(male_column: str, female_column: str) -> Column:
    """Format the donut chart's label from two percentage columns. Return null if either is null."""
    return compose_label(
        "Male ",
        format_percent(male_column),
        " • Female ",
        format_percent(female_column),
    )


def gender_long_form(arrivals: DataFrame) -> DataFrame:
    """Return one row per year, route and gender with a positive total."""
    keys = ["year", *ROUTE_KEYS]
    return _unpivot_gender_counts(
        group_sums(get_route_arrivals(arrivals), keys, GENDER_COUNT_COLUMNS), keys
    )


def _aggregate_with_super_region(
    records: DataFrame, super_region_codes: DataFrame | None
) -> DataFrame:
    """Sum gender counts by year and country, adding ``super_region`` from the lookup table or built-in mapping."""
    totals = group_sums(records, ["year", "country"], GENDER_COUNT_COLUMNS)
    if super_region_codes is None:
        return totals.withColumn("super_region", super_region_by_country("country"))
    joined = totals.join(
        super_region_codes.select("country", "super_region"), "country", "left"
    )
    return joined.withColumn(
        "super_region", fill_missing("super_region", OTHER_SUPER_REGION)
    )


def _compute_gender_shares(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    positive_total = row_total(
        [F.greatest(name, F.lit(0)) for name in GENDER_COUNT_COLUMNS]
    )
    totals = group_sums(counts, by, GENDER_COUNT_COLUMNS).withColumn(
        "grand_total", positive_total
    )
    share = round_percent(percent("total", "grand_total"))
    return _unpivot_gender_counts(totals, [*by, "grand_total"]).select(
        *by,
        "gender",
        "total",
        "grand_total",
        share.alias("pct"),
        format_percent(share).alias("pct_label")
    )


def _unpivot_gender_counts(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    return filter_positive(
        fold(totals, keys, GENDER_LABELS, "gender", "total"), "total"
    )
