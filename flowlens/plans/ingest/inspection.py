"""Audit source files and infer their schemas before loading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.dates import parse_date
from flowlens.functions.numbers import is_numeric
from flowlens.operators.joins import attach_aggregates
from flowlens.sources.deliveries import parse_file_lines, field_at, header_index
from flowlens.sources.workspace import checkpoint

# Two files are duplicates if they match on these columns of the ``with_digest`` output.
FILE_DEDUP_KEYS = ("file_name", "digest")

_INTEGER, _DECIMAL, _DATE, _STRING = range(4)


def with_digest(files: DataFrame) -> DataFrame:
    """Add a SHA-256 ``digest`` column so that files can be compared without shuffling their content."""
    return files.withColumn("digest", F.sha2("content", 256))


def source_file_audit(files: DataFrame) -> DataFrame:
    """Return each file's header and record counts, with flags for resent duplicates and strict validation.

    Missing dates do not count as bad. ``strict_ok`` requires at least one record, none malformed and no bad dates.
    """
    file_columns = ["file_id", "dataset", *FILE_DEDUP_KEYS]
    is_record = F.col("record_no") > 0
    file_stats = checkpoint(
        parse_file_lines(with_digest(files).select(*file_columns, "content"))
        .withColumn("date", field_at(header_index("date")))
        .groupBy(
            *file_columns,
            F.when(F.col("record_no").isNotNull(), F.array_join("headers", ",")).alias(
                "header"
            )
        )
        .agg(
            F.count_if(is_record).alias("records"),
            F.count_if(is_record & F.col("fields").isNull()).alias("malformed"),
            F.count_if(
                is_record & F.col("date").isNotNull() & parse_date("date").isNull()
            ).alias("bad_dates"),
        )
    )
    return attach_aggregates(
        file_stats, FILE_DEDUP_KEYS, F.min("file_id").alias("first_id")
    ).select(
        "file_id",
        "dataset",
        "header",
        "records",
        "malformed",
        "bad_dates",
        (F.col("digest").isNotNull() & (F.col("file_id") > F.col("first_id"))).alias(
            "resent"
        ),
        (
            (F.col("records") > 0)
            & (F.col("malformed") == 0)
            & (F.col("bad_dates") == 0)
        ).alias("strict_ok"),
    )


def infer_file_schemas(files: DataFrame) -> DataFrame:
    """Count files per dataset, column and inferred type (empty, integer, decimal, date or string).

    A column gets the narrowest type that fits all its values in the file's well-formed records.
    """
    column_name = F.get("headers", "index")
    cells = (
        parse_file_lines(files.select("file_id", "dataset", "content"))
        .select("*", F.posexplode("fields").alias("index", "field"))
        .filter(
            (column_name != "")
            & (F.array_position("headers", column_name) == F.col("index") + 1)
        )
        .withColumns(
            {
                "column_name": column_name,
                "text": F.when(F.col("record_no") > 0, F.nullif("field", F.lit(""))),
            }
        )
    )
    value_type = (
        F.when(
            is_numeric("text"),
            F.when(F.col("text").contains("."), _DECIMAL).otherwise(_INTEGER),
        )
        .when(parse_date("text").isNotNull(), _DATE)
        .when(F.col("text").isNotNull(), _STRING)
    )
    narrowest_type = F.min("kind")
    widest_type = F.max("kind")
    inferred_type = (
        F.when(widest_type.isNull(), "empty")
        .when(widest_type == _INTEGER, "integer")
        .when(widest_type == _DECIMAL, "decimal")
        .when((narrowest_type == _DATE) & (widest_type == _DATE), "date")
        .otherwise("string")
    )
    return (
        cells.withColumn("kind", value_type)
        .groupBy("dataset", "file_id", "column_name")
        .agg(
            inferred_type.alias("inferred_type"), F.count("kind").alias("filled_values")
        )
        .groupBy("dataset", "column_name", "inferred_type")
        .agg(F.count("*").alias("files"), F.sum("filled_values").alias("filled_values"))
    )
