"""Date parsing and calendar periods."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlens.functions.columns import ColumnOrName, as_column
from flowlens.functions.text import compose_label, is_blank

# A plain cast would also accept 2020-1, surrounding whitespace and a trailing time.
_ISO_DATE = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_SECONDS_PER_DAY = 86_400


def parse_date(
    column: ColumnOrName, strict: bool = False, date_format: str | None = None
) -> Column:
    """Parse a string as a date using ``date_format``, or ``yyyy-MM-dd`` by default.

    Unparseable values return null, or fail the job when ``strict`` is set. Blanks count as missing and never fail.
    """
    text = as_column(column).cast("string")
    if date_format:
        # Parse in UTC, because the hour or day may not exist in the session time zone.
        timestamp = F.try_to_timestamp(
            F.concat(text, F.lit("|Z")), F.lit(f"{date_format}'|'X")
        )
        parsed_date = F.date_from_unix_date(
            F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
        )
    else:
        parsed_date = F.when(text.rlike(_ISO_DATE), text.try_cast("date"))
    if not strict:
        return parsed_date
    return F.coalesce(
        parsed_date,
        F.when(
            ~is_blank(text), F.raise_error(compose_label("Unparseable date: ", text))
        ),
    )


def as_iso_date(column: ColumnOrName, date_format: str) -> Column:
    """Reformat a date string from ``date_format`` to ``yyyy-MM-dd``.

    Unparseable values pass through unchanged, but get a suffix if they could be mistaken for a valid ISO date.
    """
    text = as_column(column)
    fallback = F.when(parse_date(text).isNull(), text).otherwise(
        compose_label(text, f" (not {date_format})")
    )
    return F.coalesce(
        parse_date(text, date_format=date_format).cast("string"), fallback
    )


def extract_year(column: ColumnOrName) -> Column:
    """Return the calendar year of a date."""
    return F.year(column)


def month_start(column: ColumnOrName) -> Column:
    """Return the first day of a date's month."""
    return F.trunc(column, "month")


def quarter_start(column: ColumnOrName) -> Column:
    """Return the first day of a date's quarter."""
    return F.trunc(column, "quarter")


def quarter_end(column: ColumnOrName) -> Column:
    """Return the last day of a date's quarter."""
    return F.date_sub(F.add_months(quarter_start(column), 3), 1)


def quarter_period(column: ColumnOrName) -> Column:
    """Return a date's quarter label, such as ``2020Q2``."""
    return compose_label(F.year(column), "Q", F.quarter(column))
