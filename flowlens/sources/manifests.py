"""Versioned manifests that provide atomic commits for a table spanning several directories.

A writer first writes its data to new directories and then commits a manifest that references them. Readers use the
latest manifest, so uncommitted data from an interrupted write is never visible.
"""

import json

from pyspark.sql import DataFrame, SparkSession

from flowlens.sources.filesystem import list_names, write_text_atomically, read_text


def list_manifest_versions(spark: SparkSession, table: str) -> list[int]:
    """List the manifest versions committed to the directory ``table``, in ascending order."""
    names = list_names(spark, f"{table}/manifests")
    return sorted(
        int(name.removesuffix(".json")) for name in names if name.endswith(".json")
    )


def read_latest_manifest(spark: SparkSession, table: str) -> dict | None:
    """Return the latest manifest, including its ``version``, or ``None`` if none has been committed."""
    versions = list_manifest_versions(spark, table)
    return read_manifest(spark, table, versions[-1]) if versions else None


def read_manifest(spark: SparkSession, table: str, version: int) -> dict | None:
    """Return the manifest for ``version``, or ``None`` if it has not been committed."""
    return json.loads(read_text(spark, f"{table}/manifests/{version}.json") or "null")


def read_all_manifests(spark: SparkSession, table: str, schema_ddl: str) -> DataFrame:
    """Return one row per manifest, with its ``version`` and the fields defined in ``schema_ddl``."""
    paths = [
        f"{table}/manifests/{version}.json"
        for version in list_manifest_versions(spark, table)
    ]
    return spark.read.schema(f"version bigint, {schema_ddl}").json(
        paths, multiLine=True
    )


def commit_manifest(
    spark: SparkSession, table: str, version: int, **content: object
) -> None:
    """Atomically commit ``content`` as a new manifest of ``table``. Raise if ``version`` already exists."""
    write_text_atomically(
        spark,
        f"{table}/manifests/{version}.json",
        json.dumps({"version": version, **content}, indent=1),
    )
