"""Deduplicate rows and files across the full history of a stream."""

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.columns import fill_missing
from flowlens.plans.ingest.inspection import FILE_DEDUP_KEYS, with_digest

LOADED_FILES_SCHEMA = "file_name string, digest string, file_id bigint"


def deduplicate_stream(stream_df: DataFrame, chunk_size: int = 500_000) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it. State is never evicted.

    Streaming ``dropDuplicates`` shuffles all copies of a row to one task without partial aggregation.
    To limit skew, each task first deduplicates locally in chunks of about ``chunk_size`` rows.
    """

    def deduplicate_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            chunk = pa.Table.from_batches(
                [first_batch, *islice(batches, chunk_size // max(len(first_batch), 1))]
            )
            yield from chunk.group_by(chunk.schema.names, use_threads=False).aggregate(
                []
            ).to_batches()

    return stream_df.mapInArrow(deduplicate_chunks, stream_df.schema).dropDuplicates()


def find_new_files(files: DataFrame, loaded_files: DataFrame) -> DataFrame:
    """Return the name, digest and lowest id of each distinct file in ``files`` that is not in ``loaded_files``."""
    hashed_files = with_digest(files.withColumn("content", fill_missing("content", "")))
    distinct_files = hashed_files.groupBy(*FILE_DEDUP_KEYS).agg(
        F.min("file_id").alias("file_id")
    )
    return distinct_files.join(loaded_files, list(FILE_DEDUP_KEYS), "left_anti")
