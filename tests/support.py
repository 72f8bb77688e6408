"""Helpers for building small inputs and comparing results."""

import csv
import io
import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def _make_string_fields(*names: str) -> list[tuple[str, pa.DataType]]:
    return [(name, pa.string()) for name in names]


_TIMESTAMP_TYPE = pa.timestamp("us")
_ARRIVAL_FIELDS = _make_string_fields(
    "poe", "country", "date", "arrivals", "arrivals_male", "arrivals_female"
)
TABLE_SCHEMAS = {
    "visitor_arrivals": [*_ARRIVAL_FIELDS, ("received_at", _TIMESTAMP_TYPE)],
    "arrival_revisions": [
        ("revision_id", pa.int64()),
        ("issued_at", _TIMESTAMP_TYPE),
        *_make_string_fields("op"),
        *_ARRIVAL_FIELDS,
    ],
    "gdp_quarterly": _make_string_fields("series", "date", "sector", "value", "state"),
    "entry_points": [
        *_make_string_fields("poe", "state"),
        ("lat", pa.float64()),
        ("long", pa.float64()),
        *_make_string_fields("type", "abb", "iso"),
    ],
    "source_files": [
        ("file_id", pa.int64()),
        *_make_string_fields("dataset", "file_name"),
        ("received_at", _TIMESTAMP_TYPE),
        *_make_string_fields("content"),
    ],
    "countries": _make_string_fields(
        "continent_name", "three_letter_country_code", "country_name"
    ),
    "tourism_sectors": _make_string_fields("sector", "method", "desc_en"),
    "sector_catalog": _make_string_fields("code", "method"),
    "region_map": _make_string_fields("country", "region"),
    "super_region_codes": _make_string_fields("country", "super_region"),
}
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def make_frame(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Create a DataFrame from ``rows``, using Arrow to avoid the cost of starting Python workers."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def append_rows(folder: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Append ``rows`` to an input table as one Parquet file. Short rows are padded with nulls."""
    schema = pa.schema(TABLE_SCHEMAS[table])
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Write to a hidden file and rename it so that a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / f".{name}")
    (table_dir / f".{name}").rename(table_dir / name)


def write_tables(folder: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write only the given ``tables`` to a data directory and return its path."""
    for table, rows in tables.items():
        append_rows(folder, table, rows)
    return str(folder)


def make_arrival_row(
    poe="Gate",
    country="AAA",
    day="2023-01-01",
    arrivals="1",
    male="1",
    female="0",
    received=None,
) -> tuple:
    """Build a ``visitor_arrivals`` row with valid defaults for unspecified fields."""
    return poe, country, day, arrivals, male, female, received or datetime(2024, 7, 1)


def read_csv_rows(folder: Path) -> list[dict[str, str]]:
    """Read the rows of a CSV output directory without Spark, in part file name order."""
    rows = []
    for path in sorted(folder.glob("part-*")):
        with path.open(encoding="utf-8", newline="") as file:
            rows.extend(csv.DictReader(file))
    return rows


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df``, with the final operator first."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples in a deterministic order that tolerates nulls and floating-point error."""

    def sort_key(row: tuple) -> tuple:
        non_float_keys = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return repr(non_float_keys), [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both sides contain the same rows in any order, with a float tolerance of 1e-9."""
    actual_rows, expected_rows = (
        sort_rows(side.collect() if isinstance(side, DataFrame) else side)
        for side in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:5]} against {expected_rows[:5]}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as running ``sql`` in DuckDB."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        cursor = connection.execute(sql)
        expected_dtypes = [
            (name, _SPARK_TYPES.get(str(dtype), str(dtype).lower()))
            for name, dtype, *_ in cursor.description
        ]
        assert (
            result.dtypes == expected_dtypes
        ), f"{result.dtypes} instead of {expected_dtypes}"
        assert_rows_equal(result, cursor.fetchall())


def _values_match(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(value) and math.isnan(other)
        )
    return value == other
