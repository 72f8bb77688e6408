"""Jobs that rebuild all dashboard tables. Each reads the arrivals and GDP inputs once."""

import logging
from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.concurrency import run_concurrently
from flowlens.functions.columns import fill_missing
from flowlens.plans.charts import entry_points, gender, maps, modes
from flowlens.plans.charts.captions import chart_captions
from flowlens.plans.economy import national, publishing, sectors
from flowlens.plans.facts import preaggregate_arrivals
from flowlens.plans.flows.detail import build_detail_with_modes
from flowlens.plans.flows.publishing import publish_flows
from flowlens.plans.flows.reading import read_flow_inputs
from flowlens.plans.refresh.condensed import (
    RefreshInputs,
    read_condensed,
    compute_input_fingerprint,
)
from flowlens.plans.refresh.progress import ProgressTracker
from flowlens.plans.refresh.releases import ReleaseStore
from flowlens.plans.reporting import quarantine_malformed, report_bad_dates
from flowlens.sources.csv_files import scan_csv, publish_csv
from flowlens.sources.inputs import read_optional_table, read_table
from flowlens.sources.schemas import GDP, SOURCE_FILES, SUPER_REGION_CODES
from flowlens.sources.workspace import resolve_output_folder, stage

log = logging.getLogger(__name__)

# Maps each step to its output tables, and each table to its arrivals column, if any.
_OUTPUTS = {
    "flow_detail": dict.fromkeys(
        ("flow_detail", "flow_country_totals", "flow_region_summary"), "total_arrivals"
    ),
    "sector_gdp_vs_arrivals": {"sector_gdp_vs_arrivals": "tourism_arrivals"},
    "headline_gdp_vs_arrivals": {"headline_gdp_vs_arrivals": "tourist_arrivals"},
    "sector_change": {"sector_ranks": None, "sector_change": None},
}


def full_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the seven published tables and return the row count and total arrivals written to each.

    After an interrupted run, only the steps that have not completed for the current inputs are run. After a
    complete run, everything is rebuilt. A missing input fails the run before anything is written.
    """
    folder = resolve_output_folder(spark, output_dir)
    progress = ProgressTracker(
        spark, folder, compute_input_fingerprint(spark, data_dir)
    )
    steps = _build_refresh_steps(read_condensed(spark, data_dir), folder)

    pending = [
        step for step in steps if not progress.is_finished(step, list(_OUTPUTS[step]))
    ] or list(steps)
    log.info("Refreshing %s", ", ".join(pending))
    run_concurrently(
        spark, *(partial(progress.run, step, steps[step]) for step in pending)
    )

    outputs = [
        output for step_outputs in _OUTPUTS.values() for output in step_outputs.items()
    ]
    summaries = run_concurrently(
        spark,
        *(partial(_summarize_output, spark, folder, *output) for output in outputs),
    )
    return reduce(DataFrame.union, summaries)


def publish_chart_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a CSV table per chart, plus captions, for all filter combinations and return their row counts.

    The dashboard can then render its charts by filtering these tables, without downloading the raw arrivals.
    """
    inputs = read_condensed(spark, data_dir)
    folder = f"{resolve_output_folder(spark, output_dir)}/charts"
    region_codes = read_optional_table(spark, data_dir, SUPER_REGION_CODES)
    arrivals, gdp, entry_point_dim, sector_dim, origins = inputs
    publish = partial(_publish_all, spark, folder=folder)

    def publish_captioned_charts() -> dict[str, DataFrame]:
        charts = publish(
            _build_captioned_charts(arrivals, entry_point_dim, origins, region_codes)
        )
        return charts | publish({"captions": chart_captions(**charts)})

    def publish_quarterly_charts() -> dict[str, DataFrame]:
        charts = publish(
            {
                "gdp_scatter": national.headline_gdp_vs_arrivals(
                    arrivals, gdp, with_growth=True
                )
            }
        )
        return charts | publish(
            {"growth_lines": national.compute_growth_comparison(charts["gdp_scatter"])}
        )

    def publish_standalone_charts() -> dict[str, DataFrame]:
        charts = {
            "map": maps.entry_point_geo_totals_all_years(arrivals, entry_point_dim),
            "entry_point_axis": entry_points.peak_entry_point_total(arrivals),
            "sector_areas": sectors.compute_sector_composition(
                sectors.aggregate_sector_gdp(gdp, sector_dim)
            ),
        }
        return publish(charts)

    counts = (
        df.agg(F.lit(chart).alias("chart"), F.count("*").alias("row_count"))
        for published in run_concurrently(
            spark,
            publish_captioned_charts,
            publish_quarterly_charts,
            publish_standalone_charts,
        )
        for chart, df in published.items()
    )
    return reduce(DataFrame.union, counts)


def publish_chart_captions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the top entry point, top origin and gender split captions for all filter combinations."""
    arrivals, entry_point_dim, origins = read_flow_inputs(spark, data_dir)
    region_codes = read_optional_table(spark, data_dir, SUPER_REGION_CODES)
    captions = chart_captions(
        **_build_captioned_charts(
            stage(preaggregate_arrivals(arrivals, "year")),
            entry_point_dim,
            origins,
            region_codes,
        )
    )
    return publish_csv(
        captions, f"{resolve_output_folder(spark, output_dir)}/charts/captions"
    )


def publish_release_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a release that includes the delivered files and return every changed metric.

    The first release is a baseline of the input tables only. A new release is created whenever an input has changed
    since the latest one; otherwise the latest release's changes are returned again.
    """
    files = read_table(spark, data_dir, SOURCE_FILES)
    version = compute_input_fingerprint(spark, data_dir, SOURCE_FILES)
    releases = ReleaseStore(
        spark, f"{resolve_output_folder(spark, output_dir)}/releases"
    )
    _, released_version = releases.latest()
    if released_version != version:
        releases.publish(read_condensed(spark, data_dir), files, version)
    return releases.changes(releases.latest()[0])


def _build_refresh_steps(
    inputs: RefreshInputs, folder: str
) -> dict[str, Callable[[], object]]:
    arrivals, gdp, entry_point_dim, sector_dim, origins = inputs

    def run_headline_step() -> None:
        publishing.publish_headline(arrivals, gdp, folder)
        quarantine_malformed(gdp, GDP.name, folder)
        report_bad_dates(gdp, GDP.name)

    return {
        "flow_detail": partial(
            publish_flows, arrivals, entry_point_dim, origins, folder
        ),
        "sector_gdp_vs_arrivals": partial(
            publishing.publish_growth, arrivals, gdp, sector_dim, folder
        ),
        "headline_gdp_vs_arrivals": run_headline_step,
        "sector_change": partial(publishing.publish_change, gdp, sector_dim, folder),
    }


def _build_captioned_charts(
    arrivals: DataFrame,
    entry_point_dim: DataFrame,
    origins: DataFrame | None,
    region_codes: DataFrame | None,
) -> dict[str, DataFrame]:
    return {
        "entry_point_bars": entry_points.top_entry_points_all_years(
            arrivals, entry_point_dim
        ),
        "mode_bars": modes.get_top_countries_all_choices(
            build_detail_with_modes(arrivals, entry_point_dim, origins)
        ),
        "gender_donut": gender.compute_gender_split_all_choices(arrivals, region_codes),
    }


def _publish_all(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    writes = (
        partial(publish_csv, df, f"{folder}/{name}") for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *writes)))


def _summarize_output(
    spark: SparkSession, folder: str, name: str, arrivals: str | None
) -> DataFrame:
    total = (
        fill_missing(F.sum(F.col(arrivals).cast("bigint")), 0)
        if arrivals
        else F.lit(None).cast("bigint")
    )
    return scan_csv(spark, f"{folder}/{name}", infer_types=False).agg(
        F.lit(name).alias("output_name"),
        F.count("*").alias("row_count"),
        total.alias("arrivals_total"),
    )
