"""Header normalization, projections and row filters."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.dates import parse_date
from flowlens.functions.text import is_blank

# Sentinel value that disables an optional filter.
ALL = "All"
# Corrupt record column, which holds the raw text of CSV records that failed to parse.
MALFORMED = "malformed_record"

_LAST_YEAR = 9999


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and lowercase the column names, keeping the first column when names collide."""
    names = [name.strip().lower() for name in df.columns]
    unique_names = list(dict.fromkeys(names))
    if unique_names == df.columns:
        return df
    positional_df = df.toDF(*(f"_{index}" for index in range(len(names))))
    return positional_df.select(
        *(F.col(f"_{names.index(name)}").alias(name) for name in unique_names)
    )


def require_columns(
    df: DataFrame, columns: Iterable[str], source: str = "The table"
) -> None:
    """Raise ``MissingColumnsError``, naming ``source``, if ``df`` is missing any of ``columns``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(f"{source} lacks the columns {', '.join(missing)}")


def resolve_aliases(
    df: DataFrame,
    column_aliases: Mapping[str, Sequence[str]],
    source: str = "The table",
) -> DataFrame:
    """Resolve each missing canonical column by renaming its first alias found in ``df``; raise if there is none."""
    for canonical_name, aliases in column_aliases.items():
        present = [name for name in (canonical_name, *aliases) if name in df.columns]
        if present and present[0] != canonical_name:
            df = df.withColumnRenamed(present[0], canonical_name)
    require_columns(df, column_aliases, source)
    return df


def project(
    df: DataFrame, columns: Sequence[str], renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Select ``columns`` in the given order, then apply ``renames``."""
    return df.select(*columns).withColumnsRenamed(dict(renames or {}))


def derive(df: DataFrame, **expressions: Column) -> DataFrame:
    """Add or overwrite columns, evaluating every expression against the input row."""
    return df.withColumns(expressions)


def filter_equals(df: DataFrame, **values: Any) -> DataFrame:
    """Keep rows where every named column equals the given value."""
    for name, value in values.items():
        df = df.filter(F.col(name) == value)
    return df


def filter_optional(df: DataFrame, column: str, value: str = ALL) -> DataFrame:
    """Keep rows where ``column`` equals ``value``, or all rows if ``value`` is ``All``."""
    return df if value == ALL else df.filter(F.col(column) == value)


def filter_year_range(
    df: DataFrame, date_col: str, start_year: int, end_year: int
) -> DataFrame:
    """Filter a date, timestamp or ISO string column to ``start_year`` through ``end_year``, inclusive.

    Unlike a filter on ``year(date_col)``, a range predicate is pushed down to the Parquet scan and skips whole row
    groups. ISO strings sort chronologically, so this works before dates are parsed.
    """
    filtered = df.filter(F.col(date_col) >= f"{start_year:04d}-01-01")
    return (
        filtered
        if end_year >= _LAST_YEAR
        else filtered.filter(F.col(date_col) < f"{end_year + 1:04d}-01-01")
    )


def filter_year(df: DataFrame, date_col: str, year: int) -> DataFrame:
    """Filter a date, timestamp or ISO string column to a single year."""
    return filter_year_range(df, date_col, year, year)


def drop_invalid(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with null or NaN in any of ``columns``. Unlike ``dropna``, this allows predicate pushdown."""
    dtypes = dict(df.dtypes)
    for name in columns:
        df = df.filter(F.col(name).isNotNull())
        if dtypes[name] in ("float", "double"):
            df = df.filter(~F.isnan(name))
    return df


def filter_positive(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where ``column`` is positive, excluding NaN, which Spark treats as greater than any number."""
    return drop_invalid(df, [column]).filter(F.col(column) > 0)


def with_valid_dates(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Parse the string column ``date_col`` as a date and drop rows where it is missing or invalid."""
    # Without explode, the optimizer would inline the parser into the filter and rerun it ahead of cheaper steps.
    return df.withColumn(date_col, F.explode(F.array(parse_date(date_col)))).filter(
        F.col(date_col).isNotNull()
    )


def rejected_rows(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Return the rows ``with_valid_dates`` drops, unchanged, with a ``reason``: missing, unparseable or malformed."""
    reason = F.when(is_blank(date_col), "missing").otherwise("unparseable")
    if MALFORMED in df.columns:
        reason = F.when(F.isnull(MALFORMED), reason).otherwise("malformed")
    return df.filter(parse_date(date_col).isNull()).withColumn("reason", reason)
