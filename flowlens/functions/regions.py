"""Mappings for world regions and the three super-regions used as chart filters."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlens.functions.columns import ColumnOrName, as_column, recode

OTHER_REGION = "Other"
OTHER_SUPER_REGION = "Others"
SUPER_REGIONS = ("Asia", "Europe", OTHER_SUPER_REGION)

# World region by ISO 3166 alpha-3 code. Fallback for runs with neither country metadata nor a region table.
DEFAULT_REGIONS = {
    "MYS": "ASEAN",
    "SGP": "ASEAN",
    "IDN": "ASEAN",
    "THA": "ASEAN",
    "VNM": "ASEAN",
    "PHL": "ASEAN",
    "MMR": "ASEAN",
    "KHM": "ASEAN",
    "BRN": "ASEAN",
    "LAO": "ASEAN",
    "CHN": "East Asia",
    "JPN": "East Asia",
    "KOR": "East Asia",
    "TWN": "East Asia",
    "HKG": "East Asia",
    "MAC": "East Asia",
    "IND": "South Asia",
    "PAK": "South Asia",
    "BGD": "South Asia",
    "LKA": "South Asia",
    "NPL": "South Asia",
    "AFG": "South Asia",
    "SAU": "Middle East",
    "ARE": "Middle East",
    "QAT": "Middle East",
    "KWT": "Middle East",
    "BHR": "Middle East",
    "OMN": "Middle East",
    "IRN": "Middle East",
    "TUR": "Middle East",
    "GBR": "Europe",
    "FRA": "Europe",
    "DEU": "Europe",
    "ITA": "Europe",
    "ESP": "Europe",
    "NLD": "Europe",
    "SWE": "Europe",
    "NOR": "Europe",
    "FIN": "Europe",
    "RUS": "Europe",
    "POL": "Europe",
    "CHE": "Europe",
    "BEL": "Europe",
    "AUT": "Europe",
    "DNK": "Europe",
    "CZE": "Europe",
    "PRT": "Europe",
    "GRC": "Europe",
    "IRL": "Europe",
    "HUN": "Europe",
    "AUS": "Oceania",
    "NZL": "Oceania",
    "FJI": "Oceania",
    "PNG": "Oceania",
    "USA": "Americas",
    "CAN": "Americas",
    "BRA": "Americas",
    "MEX": "Americas",
    "ARG": "Americas",
    "CHL": "Americas",
    "COL": "Americas",
    "PER": "Americas",
    "VEN": "Americas",
    "CUB": "Americas",
    "PAN": "Americas",
    "URY": "Americas",
    "JAM": "Americas",
    "DOM": "Americas",
    "ZAF": "Africa",
    "EGY": "Africa",
    "KEN": "Africa",
    "NGA": "Africa",
    "MAR": "Africa",
    "ETH": "Africa",
    "TUN": "Africa",
    "TZA": "Africa",
    "GHA": "Africa",
    "KAZ": "Central Asia",
    "UZB": "Central Asia",
    "TKM": "Central Asia",
    "KGZ": "Central Asia",
    "TJK": "Central Asia",
    "WSM": "Oceania",
    "TON": "Oceania",
    "SLB": "Oceania",
}

# ISO 3166 alpha-3 codes by super-region. Fallback for the gender chart when it has no lookup table.
DEFAULT_SUPER_REGION_CODES = {
    "Asia": (
        "SGP",
        "THA",
        "IDN",
        "CHN",
        "BRN",
        "AFG",
        "MYS",
        "PHL",
        "VNM",
        "KHM",
        "LAO",
        "MMR",
        "JPN",
        "KOR",
    ),
    "Europe": ("GBR", "FRA", "DEU", "ITA", "ESP", "NLD", "SWE", "NOR", "DNK"),
}


def map_region(
    column: ColumnOrName,
    mapping: Mapping[str, str] = DEFAULT_REGIONS,
    default: str = OTHER_REGION,
) -> Column:
    """Map a country code to its world region."""
    return recode(column, mapping, default)


def super_region_by_country(
    column: ColumnOrName,
    groups: Mapping[str, Sequence[str]] = DEFAULT_SUPER_REGION_CODES,
) -> Column:
    """Map a country code to its super-region by exact match, defaulting to ``Others``."""
    super_region_by_code = {
        code: name for name, codes in groups.items() for code in codes
    }
    return recode(column, super_region_by_code, OTHER_SUPER_REGION)


def super_region_by_region(column: ColumnOrName) -> Column:
    """Return ``Asia`` for ASEAN and region names containing "Asia", ``Europe`` for Europe, otherwise ``Others``."""
    region = as_column(column)
    return (
        F.when(region.contains("Asia") | (region == "ASEAN"), "Asia")
        .when(region == "Europe", "Europe")
        .otherwise(OTHER_SUPER_REGION)
    )
