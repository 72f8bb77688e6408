"""Hash partitioning for high-cardinality aggregations, which have almost as many groups as rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from flowlens.operators.joins import estimated_bytes

# On-disk bytes per task. Rows take roughly 40x more space once grouped in memory.
_LEAST_TASK_BYTES = 2**19
_MOST_TASK_BYTES = 24 * 2**20
# Up to this many partitions, Spark by default writes shuffle output without buffering rows in memory.
_BYPASS_MERGE_THRESHOLD = 200
# An estimate above this value means the size is unknown to Spark.
_MAX_SIZE_ESTIMATE_BYTES = 2**44


def repartition_by_size(
    df: DataFrame, keys: Sequence[str], source: DataFrame | None = None
) -> DataFrame:
    """Repartition ``df`` by ``keys``, scaling the partition count to the stored table ``source`` (default ``df``).

    Aggregations whose grouping includes the keys then need no further shuffle. By default, Spark would partially
    aggregate each input split in memory and size tasks by their compressed bytes. The keys must not be skewed.
    """
    size_bytes = estimated_bytes(df if source is None else source)
    if size_bytes > _MAX_SIZE_ESTIMATE_BYTES:
        return df.repartition(*keys)
    bypass_partitions = min(
        math.ceil(size_bytes / _LEAST_TASK_BYTES), _BYPASS_MERGE_THRESHOLD
    )
    return df.repartition(
        max(2, bypass_partitions, math.ceil(size_bytes / _MOST_TASK_BYTES)), *keys
    )


def repartition_for_parallelism(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``repartition_by_size``, but scale up to the session's shuffle partition count if ``df`` is large enough."""
    size_bytes = estimated_bytes(df)
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(shuffle_partitions, math.ceil(size_bytes / _LEAST_TASK_BYTES))
    if num_partitions > max(_BYPASS_MERGE_THRESHOLD, size_bytes / _MOST_TASK_BYTES):
        return df.repartition(num_partitions, *keys)
    return repartition_by_size(df, keys)
