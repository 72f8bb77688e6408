"""Corpus table schemas and shared expressions for reading and identifying documents."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.sources.schemas import TableSpec

DOCUMENTS = TableSpec("documents", {"doc_id": "bigint", "text": "string"})
BENCHMARK = TableSpec("benchmark", {"item_id": "string", "text": "string"})
LABELS = TableSpec("labels", {"doc_id": "bigint", "quality": "int"})

ROW_KEY_TYPE = "struct<doc_id: long, text_hash: long>"

_MAX_DOC_ID = 2**63 - 1


def doc_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def seniority() -> Column:
    """Return a nulls-last sort key: ``doc_id``, or the maximum long value if it is null."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID))


def sanitized_text() -> Column:
    """Return ``text``, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def row_key() -> Column:
    """Build a join key from ``doc_id`` and a text hash, to match results to rows even with null or duplicate ids."""
    # Cast to the type that is read back from Parquet. Otherwise a join would cast the key implicitly, and the
    # next operation on that key would shuffle again.
    return (
        F.struct("doc_id", F.xxhash64(F.col("text").cast("string")))
        .cast(ROW_KEY_TYPE)
        .alias("row_key")
    )


def texts(documents: DataFrame) -> DataFrame:
    """Select only the ``doc_id`` and ``sanitized_text`` of each row."""
    return documents.select(doc_id(), sanitized_text().alias("text"))


def with_row_key(documents: DataFrame) -> DataFrame:
    """Nest all columns in a ``row`` struct alongside ``row_key`` to avoid column name collisions in joins."""
    return documents.select(row_key(), F.struct("*").alias("row"))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
