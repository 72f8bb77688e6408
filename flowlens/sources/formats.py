"""Format options for the CSV inputs of a data directory that do not use the defaults.

Formats are declared in the directory's ``formats.json`` or passed to a job. They are keyed by table name or, for
one subdirectory of a table, by ``table/export``::

    {"visitor_arrivals/airports": {"date_layout": "dd/MM/yyyy"}, "entry_points": {"multiline": true}}
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from flowlens.sources.filesystem import read_text

FORMATS_FILE = "formats.json"

Formats = Mapping[str, Mapping[str, object]]


@dataclass(frozen=True)
class CsvFormat:
    """The Spark datetime pattern of the ``date`` column, if not ``yyyy-MM-dd``, and whether values span lines."""

    date_layout: str | None = None
    multiline: bool = False


def resolve_formats(
    spark: SparkSession, data_dir: str, overrides: Formats | None = None
) -> dict[str, CsvFormat]:
    """Load the formats declared in ``data_dir``, with ``overrides`` taking precedence."""
    declared = json.loads(read_text(spark, f"{data_dir}/{FORMATS_FILE}") or "{}")
    return {
        name: CsvFormat(**options)
        for name, options in {**declared, **(overrides or {})}.items()
    }
