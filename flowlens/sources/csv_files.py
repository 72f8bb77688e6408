"""Read and write UTF-8 CSV with a header row. Quotes are doubled, as spreadsheets and chart libraries expect."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowlens.functions.dates import parse_date
from flowlens.functions.numbers import parse_count, parse_number
from flowlens.operators.cleaning import MALFORMED, normalize_headers, require_columns
from flowlens.sources.filesystem import reserve_output_path, exists, is_managed_output
from flowlens.sources.workspace import checkpoint

# Limit the size of output files, because a multiline CSV file is not splittable and is read by a single task.
_ROWS_PER_FILE = 2_000_000

_RAW_RECORD_COLUMN = "_raw_record"
_PARSERS = {"date": parse_date, "count": parse_count, "money": parse_number}


def scan_csv(
    spark: SparkSession,
    path: str,
    required: bool = True,
    infer_types: bool = True,
    multiline: bool = False,
) -> DataFrame | None:
    """Read a CSV file or directory. If it is missing, raise when ``required`` and return ``None`` otherwise.

    By default each line is one record, so an unbalanced quote corrupts only that record. With ``multiline``, values
    may contain line breaks and each file is read by a single task. ``csv_sink`` output is always read as multiline.
    """
    if not exists(spark, path):
        if required:
            raise FileNotFoundError(f"Missing input: {path}")
        return None
    return _build_reader(spark, multiline or is_managed_output(spark, path)).csv(
        path, inferSchema=infer_types
    )


def read_csv_records(
    spark: SparkSession, paths: Sequence[str], multiline: bool = False
) -> DataFrame:
    """Read CSV as strings. Rows with the wrong field count get null fields and raw text in ``malformed_record``."""
    schema = _build_reader(spark, multiline).csv(list(paths)).schema
    # Disable column pruning, because the field count can only be checked if every field is parsed.
    reader = _build_reader(spark, multiline).options(
        columnPruning=False, columnNameOfCorruptRecord=_RAW_RECORD_COLUMN
    )
    records = normalize_headers(
        reader.schema(StructType([*schema]).add(_RAW_RECORD_COLUMN, "string")).csv(
            list(paths)
        )
    )
    raw_record = F.col(_RAW_RECORD_COLUMN)
    fields = F.when(raw_record.isNull(), F.struct("*")).alias("fields")
    return (
        records.select(fields, raw_record.alias(MALFORMED))
        .select("fields.*", MALFORMED)
        .drop(_RAW_RECORD_COLUMN)
    )


def scan_csv_typed(
    spark: SparkSession, path: str, types: Mapping[str, str], multiline: bool = False
) -> DataFrame:
    """Read CSV as strings and cast the columns in ``types``, matching by header name rather than position.

    Supported types are ``date``, ``count``, ``money`` and any Spark type. Values that cannot be cast become null.
    """
    raw_df = normalize_headers(
        scan_csv(spark, path, infer_types=False, multiline=multiline)
    )
    require_columns(raw_df, types, path)
    return raw_df.withColumns(
        {name: _cast_column(name, dtype) for name, dtype in types.items()}
    )


def csv_sink(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV directory, overwriting previous output. File name order matches row order."""
    reserve_output_path(df.sparkSession, path)
    df.write.option("maxRecordsPerFile", _ROWS_PER_FILE).csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def publish_csv(df: DataFrame, path: str) -> DataFrame:
    """Checkpoint ``df``, then write and return it. If the computation fails, previous output is left intact."""
    result = checkpoint(df)
    csv_sink(result, path)
    return result


def _build_reader(spark: SparkSession, multiline: bool) -> DataFrameReader:
    return spark.read.options(header=True, escape='"', multiLine=multiline)


def _cast_column(name: str, dtype: str) -> Column:
    return _PARSERS[dtype](name) if dtype in _PARSERS else F.col(name).try_cast(dtype)
