"""Job diagnostics: sample rows are logged, and full results are written to tables alongside the job output."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from flowlens.operators.cleaning import MALFORMED, drop_invalid, rejected_rows
from flowlens.operators.ordering import first_rows
from flowlens.plans.facts import SOURCE_ROWS_COLUMN, source_rows
from flowlens.sources.parquet_files import parquet_sink

log = logging.getLogger(__name__)

_EXAMPLE_ROWS = 5
_PREVIEW_ROWS = 8
_LISTED_KEYS = 20


def report_bad_dates(fact: DataFrame, table: str) -> None:
    """Log the number of input rows without a valid date, with examples, or that all dates are valid.

    Pass the pre-aggregated ``fact`` table or its stored rejected rows to avoid rescanning the input.
    """
    rejected = rejected_rows(fact)
    dropped_count = rejected.agg(F.sum(source_rows(fact))).first()[0]
    if not dropped_count:
        log.info("All dates of %s are valid", table)
        return
    examples = rejected.take(_EXAMPLE_ROWS)
    log.warning(
        "Dropped %d rows of %s without a valid date, such as:\n%s",
        dropped_count,
        table,
        _format_rows(examples),
    )


def store_rejected_rows(fact: DataFrame, table: str, folder: str) -> DataFrame:
    """Write all rows without a valid date to ``rejected_<table>``, log a summary, and return the stored rows."""
    stored = parquet_sink(rejected_rows(fact), f"{folder}/rejected_{table}")
    report_bad_dates(stored, table)
    return stored


def quarantine_malformed(fact: DataFrame, table: str, folder: str) -> None:
    """If a condensed ``fact`` came from CSV, write the text of its malformed records to ``malformed_<table>``."""
    if MALFORMED in fact.columns:
        parquet_sink(
            drop_invalid(fact, [MALFORMED]).select(MALFORMED, SOURCE_ROWS_COLUMN),
            f"{folder}/malformed_{table}",
        )


def report_unmatched(keys: DataFrame, dimension: str) -> None:
    """Log the first keys missing from a dimension table, in lexicographic order. ``keys`` must have one column."""
    sample_keys = [
        key
        for (key,) in first_rows(keys.dropna(), keys.columns, _LISTED_KEYS).collect()
    ]
    if sample_keys:
        log.warning("First %s keys that match nothing: %s", dimension, sample_keys)
    else:
        log.info("Every %s key is registered", dimension)


def report_preview(result: DataFrame, title: str) -> None:
    """Log the first rows of an already materialized result."""
    log.info("Preview of %s:\n%s", title, _format_rows(result.take(_PREVIEW_ROWS)))


def report_iterations(model: str, iterations: int, max_iterations: int) -> None:
    """Warn if fitting ``model`` reached the iteration limit."""
    if iterations >= max_iterations:
        log.warning(
            "%s stopped at max_iterations=%d and may not have converged",
            model,
            max_iterations,
        )


def _format_rows(rows: Sequence[Row]) -> str:
    return "\n".join(f"  {row.asDict()}" for row in rows)
