"""Handling of missing and duplicate quarterly state reports in headline GDP.

National GDP is a simple sum over states, so either data quality issue causes a spurious spike or drop.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.columns import fill_missing
from flowlens.functions.numbers import growth_percent
from flowlens.operators.cleaning import derive, drop_invalid
from flowlens.plans.facts import get_headline_gdp
from flowlens.sources.workspace import checkpoint


def like_for_like_gdp_growth(gdp: DataFrame) -> DataFrame:
    """Compute national growth over the previous calendar quarter, using only states that reported both quarters."""
    return (
        _pair_with_previous_quarter(gdp)
        .filter(F.col("quarters_apart") == 1)
        .groupBy("quarter")
        .agg(
            F.count("*").alias("states"),
            F.sum("gdp").alias("gdp"),
            F.sum("previous_gdp").alias("previous_gdp"),
        )
        .withColumn("growth_pct", growth_percent("gdp", "previous_gdp"))
    )


def gdp_reporting_gaps(gdp: DataFrame) -> DataFrame:
    """Return each state's missing quarters within the national reporting range, with imputed GDP.

    Gaps between two reports are linearly interpolated and flagged as ``interpolated``. Leading gaps are
    backward-filled and trailing gaps are forward-filled. States with no valid reports are omitted.
    """
    reports = checkpoint(_pair_with_previous_quarter(gdp))
    quarter, first, last = F.col("quarter"), *(
        reports.agg(agg_fn("quarter")).scalar() for agg_fn in (F.min, F.max)
    )

    def impute_gaps(
        df: DataFrame, gap_length: Column, direction: int, step: Column
    ) -> DataFrame:
        """Impute ``gap_length`` quarters before or after each report, with GDP changing by ``step`` per quarter."""
        with_gaps = df.withColumn("count", gap_length).filter(F.col("count") > 0)
        offset = direction * F.col("away")
        return with_gaps.withColumn(
            "away", F.explode(F.sequence(F.lit(1), "count"))
        ).select(
            "state",
            F.add_months(quarter, 3 * offset).alias("quarter"),
            (F.col("gdp") + fill_missing(step, 0.0) * offset).alias("estimated_gdp"),
            step.isNotNull().alias("interpolated"),
        )

    gap_before = F.coalesce(
        F.col("quarters_apart") - 1, _quarters_between(quarter, first)
    )
    slope = (F.col("gdp") - F.col("previous_gdp")) / F.col("quarters_apart")
    latest = reports.groupBy("state").agg(
        F.max(quarter).alias("quarter"), F.max_by("gdp", quarter).alias("gdp")
    )
    return impute_gaps(reports, gap_before, -1, slope).union(
        impute_gaps(latest, _quarters_between(last, quarter), 1, F.lit(None))
    )


def _quarters_between(end: Column, start: Column) -> Column:
    return (F.months_between(end, start) / 3).cast("int")


def _pair_with_previous_quarter(gdp: DataFrame) -> DataFrame:
    """Return valid GDP per state and quarter, averaging duplicates, with the previously reported quarter's GDP."""
    valid_gdp = drop_invalid(get_headline_gdp(gdp), ["state", "value"])
    mean = F.sum("value").cast("double") / F.count("*")
    state_window = Window.partitionBy("state").orderBy("quarter")
    return derive(
        valid_gdp.groupBy("state", "quarter").agg(mean.alias("gdp")),
        previous_gdp=F.lag("gdp").over(state_window),
        quarters_apart=_quarters_between(
            F.col("quarter"), F.lag("quarter").over(state_window)
        ),
    )
