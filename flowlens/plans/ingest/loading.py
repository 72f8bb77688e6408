"""Parse source files into typed records.

Each loader returns every record with its ``raw_text`` and a rejection ``reason``, which is null if it is accepted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.columns import fill_missing
from flowlens.functions.dates import parse_date, quarter_start
from flowlens.functions.numbers import parse_count, parse_number
from flowlens.functions.text import clean_code, country_code, short_name, strip
from flowlens.operators.cleaning import filter_equals
from flowlens.plans.facts import PRODUCTION_METHOD
from flowlens.sources.deliveries import parse_file_records, has_field
from flowlens.sources.parquet_files import parquet_sink
from flowlens.sources.schemas import ARRIVALS, COUNTRIES, COUNT_COLUMNS, GDP, TableSpec

QUARANTINE_SCHEMA = "file_id bigint, record_no int, reason string, raw_text string"


def load_arrival_files(files: DataFrame) -> DataFrame:
    """Parse the ``arrivals`` files. Invalid counts default to 0, but a gender column missing from a file is null."""
    records = _parse_dataset_records(files, "arrivals", ARRIVALS).withColumn(
        "date", parse_date("date")
    )
    counts = (
        F.when(has_field(name), fill_missing(parse_count(name), 0)).alias(name)
        for name in COUNT_COLUMNS
    )
    reason = F.when(F.col("date").isNull(), "bad date")
    return _with_rejection_reason(
        records,
        reason,
        "poe",
        country_code("country").alias("country"),
        "date",
        *counts
    )


def load_gdp_files(files: DataFrame) -> DataFrame:
    """Parse the ``gdp`` files. If a file has a ``method`` column, only production-method records are accepted."""
    records = _parse_dataset_records(files, "gdp", GDP).withColumns(
        {
            "quarter": quarter_start(parse_date("date")),
            "sector": strip("sector"),
            "value": parse_number("value"),
        }
    )
    reason = (
        F.when(F.col("quarter").isNull(), "bad date")
        .when(F.col("value").isNull(), "bad value")
        .when(
            has_field("method") & ~F.col("method").eqNullSafe(PRODUCTION_METHOD),
            "other method",
        )
    )
    return _with_rejection_reason(
        records, reason, "series", "quarter", "sector", "value", "state"
    )


def load_country_files(files: DataFrame) -> DataFrame:
    """Parse the ``countries`` files, accepting any known header alias and shortening country names."""
    records = _parse_dataset_records(files, "countries", COUNTRIES).withColumns(
        {
            "three_letter_country_code": clean_code("three_letter_country_code"),
            "country_name": short_name("country_name"),
        }
    )
    return _with_rejection_reason(records, F.lit(None), *COUNTRIES.columns)


def accepted(records: DataFrame) -> DataFrame:
    """Return a loader's accepted records with their typed columns."""
    return records.filter(F.col("reason").isNull()).drop("reason", "raw_text")


def quarantined(records: DataFrame) -> DataFrame:
    """Return a loader's rejected records with their raw text and rejection reason."""
    return records.filter(F.col("reason").isNotNull()).select(
        "file_id", "record_no", "reason", "raw_text"
    )


def store_records(records: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write a loader's records and return the stored accepted and quarantined tables.

    They are the ``outcome=accepted`` and ``outcome=quarantined`` partitions of a single write, so each file is
    parsed once and every record ends up in exactly one of them.
    """
    is_rejected = F.col("reason").isNotNull()
    classified = records.withColumns(
        {
            "outcome": F.when(is_rejected, "quarantined").otherwise("accepted"),
            "raw_text": F.when(is_rejected, F.col("raw_text")),
        }
    )
    stored = parquet_sink(classified, path, partition_by=["outcome"])
    return (
        accepted(filter_equals(stored, outcome="accepted").drop("outcome")),
        quarantined(filter_equals(stored, outcome="quarantined")),
    )


def _parse_dataset_records(
    files: DataFrame, dataset: str, table: TableSpec
) -> DataFrame:
    return parse_file_records(
        filter_equals(files, dataset=dataset).select("file_id", "content"), table
    )


def _with_rejection_reason(
    records: DataFrame, reason: Column, *columns: Column | str
) -> DataFrame:
    return records.select(
        "file_id",
        "record_no",
        *columns,
        F.coalesce("reason", reason).alias("reason"),
        "raw_text"
    )
