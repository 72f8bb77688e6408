"""Helpers for running this package's Python code in Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowlens.sources.filesystem import qualified_uri, write_bytes
from flowlens.sources.workspace import resolve_output_folder

Batches = Iterator[pa.RecordBatch]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on the executors, unless it was loaded from an archive they already have."""
    package_dir = Path(__file__).parents[1]
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        zip_path = f"{resolve_output_folder(spark)}/{package_dir.name}-tasks.zip"
        write_bytes(spark, zip_path, _zip_package(package_dir))
        spark.sparkContext.addPyFile(qualified_uri(spark, zip_path))
        _shipped_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Ship this package to the executors, then apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
