"""Parse delivered CSV files that arrive as rows of a table, each with its own header.

Spark's CSV reader requires one schema for all files and silently repairs invalid quoting. Delivered files vary in
schema and their malformed records must be quarantined, so they are parsed here with built-in string functions.
A record is one non-empty line. A field is either unquoted, or quoted with its inner quotes doubled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.text import compose_label, strip
from flowlens.sources.schemas import TableSpec

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'


def parse_file_lines(files: DataFrame) -> DataFrame:
    """Explode each file's ``content`` into one row per non-empty line, keeping the file's other columns.

    ``headers`` lists the file's trimmed, lower-cased column names. ``record_no`` is 0 for the header line
    and numbers the records from 1; an empty file yields one row where it is null. ``raw_text`` is the unparsed
    line. ``fields`` holds the parsed values, and is null if the quoting is invalid or the field count is wrong.
    """
    return _explode_lines(_read_headers(files))


def parse_file_records(files: DataFrame, table: TableSpec) -> DataFrame:
    """Parse ``files`` into records with the string columns of ``table`` and a rejection ``reason`` if invalid.

    A file that is missing a required column is rejected entirely, so its header line is returned too.
    """
    string_cols = [name for name, dtype in table.columns.items() if dtype == "string"]
    indices = F.struct(
        *(header_index(*table.headers(name)).alias(name) for name in string_cols)
    )
    missing_cols = F.concat_ws(
        ", ", *(F.when(~has_field(name), name) for name in table.required)
    )
    lines = _explode_lines(
        _read_headers(files)
        .withColumn("places", indices)
        .withColumn("lacking", missing_cols)
    )
    reason = (
        F.when(F.col("record_no").isNull(), "empty file")
        .when(
            F.col("lacking") != "", compose_label("missing columns: ", F.col("lacking"))
        )
        .when(F.col("fields").isNull(), "malformed record")
    )
    is_valid_header = F.col("record_no").eqNullSafe(0) & (F.col("lacking") == "")
    field_values = {name: field_at(F.col("places")[name]) for name in string_cols}
    return lines.filter(~is_valid_header).withColumns(
        {"reason": reason, **field_values}
    )


def has_field(name: str) -> Column:
    """Return whether the source file of a ``parse_file_records`` row has the column ``name``."""
    return F.col("places")[name].isNotNull()


def header_index(*names: str) -> Column:
    """Return the zero-based index of the first of ``names`` present in the file's header, or null if none is."""
    positions = (
        F.nullif(F.array_position("headers", name), F.lit(0)) for name in names
    )
    return F.coalesce(*positions).cast("int") - 1


def field_at(index: Column) -> Column:
    """Return the value of the field at ``index``, or null if it is empty or missing."""
    value = F.get("fields", index)
    return F.when(value != "", value)


def _read_headers(files: DataFrame) -> DataFrame:
    lines = F.array_remove(
        F.split(F.regexp_replace("content", "^\N{BYTE ORDER MARK}", ""), "\r?\n"), ""
    )
    headers = F.transform(
        _split_csv_line(F.get("lines", 0)), lambda name: F.lower(strip(name))
    )
    return (
        files.withColumn("lines", lines)
        .withColumn("headers", F.coalesce(headers, F.array()))
        .drop("content")
    )


def _explode_lines(files: DataFrame) -> DataFrame:
    passthrough_cols = [name for name in files.columns if name != "lines"]
    # Split inside the generator so that the optimizer cannot inline the split into later filters and repeat it.
    split_lines = F.transform(
        "lines",
        lambda line: F.struct(
            line.alias("text"), _split_csv_line(line).alias("fields")
        ),
    )
    return files.select(
        *passthrough_cols, F.posexplode_outer(split_lines).alias("record_no", "line")
    ).select(
        *passthrough_cols,
        "record_no",
        F.col("line.text").alias("raw_text"),
        F.when(F.size("line.fields") == F.size("headers"), F.col("line.fields")).alias(
            "fields"
        ),
    )


def _split_csv_line(line: Column) -> Column:
    """Split a line into fields. Return null if a quoted field does not close at a comma or the end of the line."""
    has_valid_quoting = line.rlike(rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, F.transform(fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
