"""Number parsing, percentages and growth rates."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlens.functions.columns import ColumnOrName, as_column

# Sum monetary values as decimals so totals and ties do not depend on row order.
MONEY = "decimal(20,3)"

_NUMERIC = r"^[ \t\r\n]*[+-]?\d{1,12}(?:\.\d+)?[ \t\r\n]*\z"


def is_numeric(column: ColumnOrName) -> Column:
    """Check for a numeric string: up to 12 integer digits, with optional sign, fraction and surrounding whitespace."""
    return as_column(column).cast("string").rlike(_NUMERIC)


def parse_number(column: ColumnOrName) -> Column:
    """Parse a numeric string as ``MONEY``, rounded to three decimal places. Invalid values return null."""
    text = as_column(column).cast("string")
    return F.when(is_numeric(text), text.try_cast(MONEY))


def parse_count(column: ColumnOrName) -> Column:
    """Parse a numeric string as a bigint, truncating any fraction. Invalid values return null."""
    text = as_column(column).cast("string")
    # Fast path: most counts are just one or two digits, which comparisons detect much faster than the regex.
    is_small = (
        (F.octet_length(text) <= 2)
        & text.between("0", "99")
        & F.substring(text, -1, 1).between("0", "9")
    )
    return (
        F.when(is_small, text)
        .when(is_numeric(text), F.substring_index(text, ".", 1))
        .try_cast("bigint")
    )


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero.

    Multiplying first avoids floating-point error on exact halves: 57 of 200 is 28.5, not 28.499999999999996.
    """
    return ratio(as_column(part).cast("double") * 100, total)


def growth_percent(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the percentage change from ``base`` to ``value``, or null if ``base`` is zero or null."""
    return (ratio(value, base) - 1) * 100


def round_percent(column: ColumnOrName, digits: int = 0) -> Column:
    """Round a percentage using HALF_UP (ties round away from zero)."""
    return F.round(column, digits)


def row_total(columns: Sequence[ColumnOrName]) -> Column:
    """Return the row-wise sum of ``columns``."""
    return reduce(add, map(as_column, columns))


def row_shares(columns: Sequence[str]) -> list[Column]:
    """Return each column as a percentage of the row total, aliased as ``<column>_pct``."""
    total = row_total(columns)
    return [percent(name, total).alias(f"{name}_pct") for name in columns]
