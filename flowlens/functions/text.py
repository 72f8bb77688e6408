"""String cleaning for codes and names, and formatting for chart labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlens.functions.columns import ColumnOrName, as_column, fill_missing


def strip(column: ColumnOrName) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks."""
    text = as_column(column).cast("string")
    # trim removes only spaces, but is several times faster than btrim and nearly always enough.
    has_other_whitespace = (
        text.contains("\t") | text.contains("\r") | text.contains("\n")
    )
    return F.when(has_other_whitespace, F.btrim(text, F.lit(" \t\r\n"))).otherwise(
        F.trim(text)
    )


def is_blank(column: ColumnOrName) -> Column:
    """Check whether a string is null, empty or only whitespace."""
    return fill_missing(strip(column), "") == ""


def clean_code(column: ColumnOrName, upper: bool = True) -> Column:
    """Trim a code and, by default, convert it to uppercase."""
    return F.upper(strip(column)) if upper else strip(column)


def country_code(column: ColumnOrName) -> Column:
    """Trim and uppercase an origin country code. Blank values return null."""
    code = fill_missing(strip(column), "")
    return F.when(code != "", F.upper(code))


def clean_state(column: ColumnOrName) -> Column:
    """Format a state name for display, replacing the first underscore with a space and null with an empty string."""
    return fill_missing(F.regexp_replace(column, "^([^_]*)_", "$1 "), "")


def short_name(column: ColumnOrName) -> Column:
    """Return the part of an official name before the first comma: ``Chad, Republic of`` becomes ``Chad``."""
    return strip(F.substring_index(column, ",", 1))


def truncate_label(column: ColumnOrName, n: int = 15) -> Column:
    """Truncate a label to ``n`` characters to fit on a chart axis."""
    return F.substring(column, 1, n)


def format_count(column: ColumnOrName) -> Column:
    """Format a count with thousands separators, such as ``1,234,567``."""
    return F.format_number(column, 0)


def format_percent(column: ColumnOrName) -> Column:
    """Format a percentage to one decimal place, such as ``32.4%``. Rounds ties away from zero and preserves nulls."""
    value = as_column(column).cast("double")
    return F.when(value.isNotNull(), F.format_string("%.1f%%", F.round(value, 1)))


def compose_label(*parts: Column | str | int) -> Column:
    """Concatenate columns and literals into a label. Returns null if any column is null."""
    return F.concat(*(F.lit(part).cast("string") for part in parts))
