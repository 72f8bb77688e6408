"""Read input tables from a data directory, where each is stored as ``<name>.parquet`` or ``<name>.csv``."""

import logging
import posixpath
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.concurrency import run_concurrently
from flowlens.functions.dates import as_iso_date
from flowlens.operators.cleaning import (
    MissingColumnsError,
    normalize_headers,
    resolve_aliases,
)
from flowlens.sources.csv_files import read_csv_records
from flowlens.sources.filesystem import (
    exists,
    is_file,
    is_managed_output,
    list_data_files,
    list_names,
)
from flowlens.sources.formats import CsvFormat, Formats, resolve_formats
from flowlens.sources.schemas import TableSpec

log = logging.getLogger(__name__)

EXPORT_NAME_COLUMN = "export_name"


def locate_table(spark: SparkSession, data_dir: str, table: TableSpec) -> str | None:
    """Return the file or directory path of ``table``, preferring Parquet, or ``None`` if it does not exist."""
    candidates = (f"{data_dir}/{table.name}.{suffix}" for suffix in ("parquet", "csv"))
    return next((path for path in candidates if exists(spark, path)), None)


def read_table(
    spark: SparkSession, data_dir: str, table: TableSpec, formats: Formats | None = None
) -> DataFrame:
    """Read ``table`` with its declared column names and types. Raise an error naming any missing table or column.

    For CSV, dates in a declared format become ``yyyy-MM-dd``, and a malformed record becomes a row of nulls with its
    raw text in ``malformed_record``. If formats are declared per subdirectory, ``export_name`` holds each row's source.
    """
    name = _get_table_basename(spark, data_dir, table)
    csv_formats = (
        resolve_formats(spark, data_dir, formats) if name.endswith(".csv") else {}
    )
    if not any(key.startswith(f"{table.name}/") for key in csv_formats):
        return read_files(spark, data_dir, table, [name], formats)
    export_dfs = [
        read_files(spark, data_dir, table, [f"{name}/{export}"], formats).withColumn(
            EXPORT_NAME_COLUMN, F.lit(export)
        )
        for export in sorted(list_names(spark, f"{data_dir}/{name}"))
        if not export.startswith((".", "_"))
    ]
    if not export_dfs:
        raise FileNotFoundError(f"Missing input: {data_dir}/{name} holds no exports")
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), export_dfs)


def read_tables(
    spark: SparkSession,
    data_dir: str,
    *tables: TableSpec,
    formats: Formats | None = None,
) -> list[DataFrame]:
    """Read several required tables concurrently and return them in the order given."""
    return run_concurrently(
        spark,
        *(partial(read_table, spark, data_dir, table, formats) for table in tables),
    )


def list_table_files(spark: SparkSession, data_dir: str, table: TableSpec) -> list[str]:
    """List the files of ``table`` as sorted paths relative to ``data_dir``."""
    name = _get_table_basename(spark, data_dir, table)
    if is_file(spark, f"{data_dir}/{name}"):
        return [name]
    return [f"{name}/{file}" for file in list_data_files(spark, f"{data_dir}/{name}")]


def read_files(
    spark: SparkSession,
    data_dir: str,
    table: TableSpec,
    relative_paths: Sequence[str],
    formats: Formats | None = None,
) -> DataFrame:
    """Like ``read_table``, but read only ``relative_paths``: sibling files or directories under ``data_dir``."""
    paths = [f"{data_dir}/{relative_path}" for relative_path in relative_paths]
    basename, *export = relative_paths[0].split("/")[:2]
    try:
        if basename.endswith(".csv"):
            csv_formats = resolve_formats(spark, data_dir, formats)
            csv_format = (
                csv_formats.get("/".join([table.name, *export]))
                or csv_formats.get(table.name)
                or CsvFormat()
            )
            raw_df = _scan_csv(spark, paths, csv_format)
        else:
            raw_df = normalize_headers(spark.read.parquet(*paths))
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            raise FileNotFoundError(
                f"Missing input: {paths[0]} holds no data files"
            ) from error
        raise
    renamed_df = resolve_aliases(
        raw_df, {name: table.headers(name) for name in table.required}, paths[0]
    )
    casts = {
        name: _cast_to_declared_type(F.col(name), source_type, table.columns[name])
        for name, source_type in renamed_df.dtypes
        if table.columns.get(name, source_type) != source_type
    }
    return renamed_df.withColumns(casts) if casts else renamed_df


def read_optional_table(
    spark: SparkSession, data_dir: str, table: TableSpec
) -> DataFrame | None:
    """Read ``table``, or log a warning and return ``None`` if it or a required column is missing."""
    try:
        return read_table(spark, data_dir, table)
    except (FileNotFoundError, MissingColumnsError) as error:
        log.warning("Going on without %s. %s", table.name, error)
        return None


def inputs_version(spark: SparkSession, paths: Sequence[str]) -> str:
    """Fingerprint all files under ``paths`` by path, size and modification time, without reading their content."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    count, digest = files.agg(
        F.count("*"), F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    ).first()
    return f"{count}-{digest}"


def stable_row_id(df: DataFrame) -> Column:
    """Return an ID that is unique for each row of ``df``, including duplicates, and stable across reruns.

    For Parquet it is the file path and row index, regardless of partitioning. Otherwise it falls back to
    ``monotonically_increasing_id``, which is stable as long as the input and session settings are unchanged.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        row_id = F.struct(metadata["file_path"], metadata["row_index"])
        df.select(row_id)
    except AnalysisException:
        return F.monotonically_increasing_id()
    return row_id


def _get_table_basename(spark: SparkSession, data_dir: str, table: TableSpec) -> str:
    path = locate_table(spark, data_dir, table)
    if path is None:
        raise FileNotFoundError(
            f"Missing input: no {table.name}.parquet or {table.name}.csv in {data_dir}"
        )
    return posixpath.basename(path)


def _scan_csv(
    spark: SparkSession, paths: Sequence[str], csv_format: CsvFormat
) -> DataFrame:
    is_managed = any(
        is_managed_output(spark, folder)
        for folder in (paths[0], posixpath.dirname(paths[0]))
    )
    records = read_csv_records(spark, paths, csv_format.multiline or is_managed)
    if csv_format.date_layout and "date" in records.columns:
        return records.withColumn("date", as_iso_date("date", csv_format.date_layout))
    return records


def _cast_to_declared_type(
    column: Column, source_type: str, declared_type: str
) -> Column:
    """Cast a column whose stored type differs from its declared type."""
    if source_type == "timestamp":
        epoch = F.lit("1970-01-01").cast("timestamp_ntz")
        column = F.timestamp_add("MICROSECOND", F.unix_micros(column), epoch)
    if declared_type == "string" and source_type.startswith("timestamp"):
        column = column.cast("date")
    if declared_type == "string" and source_type in ("float", "double"):
        # Large doubles are formatted in scientific notation (1.0E7), which the number parsers reject.
        column = column.try_cast("decimal(38,6)")
    return column.try_cast(declared_type)
