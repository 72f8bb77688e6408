"""Input table schemas.

Dates, counts and amounts are declared as strings because the raw data is dirty and jobs handle invalid
values differently. Timestamps have no time zone and are interpreted as UTC.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableSpec:
    """An input table's name in the data folder, column types, optional columns and column aliases."""

    name: str
    columns: Mapping[str, str]
    optional: Sequence[str] = ()
    aliases: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @property
    def required(self) -> list[str]:
        """The names of the required columns."""
        return [name for name in self.columns if name not in self.optional]

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def headers(self, column: str) -> list[str]:
        """Return the accepted header names for ``column``, in order of preference."""
        return [column, *self.aliases.get(column, ())]


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


GENDER_COUNT_COLUMNS = ("arrivals_male", "arrivals_female")
COUNT_COLUMNS = ("arrivals", *GENDER_COUNT_COLUMNS)
ARRIVAL_COLUMNS = ("poe", "country", "date", *COUNT_COLUMNS)

ARRIVALS = TableSpec(
    "visitor_arrivals",
    {**_string_columns(*ARRIVAL_COLUMNS), "received_at": "timestamp_ntz"},
    optional=(*GENDER_COUNT_COLUMNS, "received_at"),
)
REVISIONS = TableSpec(
    "arrival_revisions",
    {
        "revision_id": "bigint",
        "issued_at": "timestamp_ntz",
        **_string_columns("op", *ARRIVAL_COLUMNS),
    },
)
GDP = TableSpec(
    "gdp_quarterly",
    _string_columns("series", "date", "sector", "value", "state", "method"),
    optional=("state", "method"),
)
ENTRY_POINTS = TableSpec(
    "entry_points",
    {**_string_columns("poe", "state", "type"), "lat": "double", "long": "double"},
    optional=("type", "lat", "long"),
)
SOURCE_FILES = TableSpec(
    "source_files",
    {
        "file_id": "bigint",
        **_string_columns("dataset", "file_name", "content"),
        "received_at": "timestamp_ntz",
    },
)
COUNTRIES = TableSpec(
    "countries",
    _string_columns("continent_name", "three_letter_country_code", "country_name"),
    # Alternative header names used by public country lists.
    aliases={
        "continent_name": ("continent", "continentname"),
        "three_letter_country_code": ("alpha_3_code", "iso3", "three_lett"),
        "country_name": ("name", "country_n"),
    },
)
TOURISM_SECTORS = TableSpec(
    "tourism_sectors",
    _string_columns("sector", "method", "desc_en"),
    optional=("method",),
)
SECTOR_CATALOG = TableSpec("sector_catalog", _string_columns("code", "method"))
REGION_MAP = TableSpec("region_map", _string_columns("country", "region"))
SUPER_REGION_CODES = TableSpec(
    "super_region_codes", _string_columns("country", "super_region")
)
