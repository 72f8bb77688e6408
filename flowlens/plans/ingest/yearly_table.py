"""Read and write the cleaned arrivals table, partitioned by year."""

from pyspark.sql import DataFrame, SparkSession

from flowlens.operators.cleaning import filter_year
from flowlens.plans.facts import ROUTE_KEYS, normalize_arrivals
from flowlens.sources.filesystem import reserve_output_path, exists
from flowlens.sources.parquet_files import parquet_sink
from flowlens.sources.schemas import COUNT_COLUMNS

_COLUMNS = ("year", "quarter", "date", *ROUTE_KEYS, *COUNT_COLUMNS)
_SCHEMA = (
    "year int, quarter date, date date, poe string, country string, "
    "arrivals bigint, arrivals_male bigint, arrivals_female bigint"
)


def store_years(arrivals: DataFrame, path: str) -> None:
    """Clean the raw ``arrivals`` and overwrite the whole table with the rows that have a valid date."""
    parquet_sink(_prepare_rows(arrivals), path, partition_by=["year"])


def rebuild_year(arrivals: DataFrame, path: str, year: int) -> None:
    """Overwrite one year's partition from the raw ``arrivals``. Old files remain until the new ones are written."""
    rows = _prepare_rows(filter_year(arrivals, "date", year))
    reserve_output_path(arrivals.sparkSession, path, ["year"])
    partition_path = f"{path}/year={year}"
    if not rows.isEmpty():
        rows.write.option("partitionOverwriteMode", "dynamic").parquet(
            path, mode="overwrite", partitionBy="year"
        )
    elif exists(arrivals.sparkSession, partition_path):
        # Dynamic overwrite only replaces partitions that receive rows, so clear this one explicitly.
        rows.drop("year").write.parquet(partition_path, mode="overwrite")


def read_years(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored arrivals. Filtering on ``year`` enables partition pruning."""
    return spark.read.schema(_SCHEMA).parquet(path).select(*_COLUMNS)


def _prepare_rows(arrivals: DataFrame) -> DataFrame:
    normalized = normalize_arrivals(arrivals)
    return normalized.select(*(name for name in _COLUMNS if name in normalized.columns))
