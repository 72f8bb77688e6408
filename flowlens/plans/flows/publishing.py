"""Write the three flow tables, and report rejected rows and unmatched keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.concurrency import run_concurrently
from flowlens.functions.dates import extract_year, parse_date
from flowlens.functions.text import country_code
from flowlens.operators.aggregates import distinct_rows
from flowlens.operators.cleaning import derive, drop_invalid
from flowlens.plans.facts import preaggregate_arrivals
from flowlens.plans.flows import detail as flows
from flowlens.plans.reporting import (
    quarantine_malformed,
    report_bad_dates,
    report_unmatched,
)
from flowlens.sources.csv_files import csv_sink
from flowlens.sources.schemas import ARRIVALS
from flowlens.sources.workspace import checkpoint


def publish_flows(
    arrivals: DataFrame, entry_points: DataFrame, origins: DataFrame | None, folder: str
) -> DataFrame:
    """Write the flow tables under ``folder`` and return the detail. Arrivals are read, aggregated and joined once."""
    yearly = preaggregate_arrivals(
        derive(arrivals, country=country_code("country")), "year"
    )
    enriched = checkpoint(
        flows.enrich_routes(
            derive(yearly, year=extract_year(parse_date("date"))), entry_points, origins
        )
    )
    routes = drop_invalid(enriched, ["year"])
    detail = flows.select_flow_detail(routes)
    run_concurrently(
        arrivals.sparkSession,
        lambda: csv_sink(flows.sort_for_report(detail), f"{folder}/flow_detail"),
        lambda: csv_sink(
            flows.flow_country_totals(detail), f"{folder}/flow_country_totals"
        ),
        lambda: csv_sink(
            flows.flow_region_summary(detail), f"{folder}/flow_region_summary"
        ),
        lambda: quarantine_malformed(enriched, ARRIVALS.name, folder),
        lambda: report_bad_dates(
            enriched.filter(F.isnull("year")).select(*yearly.columns), ARRIVALS.name
        ),
        lambda: report_unmatched(
            distinct_rows(routes.filter(F.isnull("registered")), ["poe"]), "poe"
        ),
        lambda: report_unmatched(
            distinct_rows(routes.filter(F.isnull("listings")), ["country"]), "country"
        ),
    )
    return detail


def publish_detail(detail: DataFrame, folder: str) -> None:
    """Write ``detail`` under ``folder`` in report order."""
    csv_sink(flows.sort_for_report(detail), f"{folder}/flow_detail")
