"""Bounded-size sketches that approximate a full aggregation."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowlens.operators.aggregates import group_sum


def estimate_heavy_hitters(
    df: DataFrame, keys: Sequence[str], weight: str, counters: int
) -> DataFrame:
    """Compute lower bounds on the total ``weight`` of each heavy hitter without shuffling every key.

    Keys must be non-null and weights must be positive integers. Each task maintains a weighted Misra-Gries
    sketch of at most ``counters`` keys. Treating absent keys as 0, each key is underestimated by at most the
    total weight divided by ``counters``. Discarded weight is returned under null keys, so the column still
    sums to the exact total.
    """
    keys = list(keys)

    def build_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch, discarded_weight = None, 0
        for batch in batches:
            table = pa.table(batch.columns, names=[*keys, weight])
            if sketch is not None:
                table = pa.concat_tables([sketch, table])
            totals = table.group_by(keys, use_threads=False).aggregate(
                [(weight, "sum")]
            )
            weights = totals[f"{weight}_sum"].to_numpy()
            decrement = (
                np.partition(weights, -counters - 1)[-counters - 1]
                if len(weights) > counters
                else 0
            )
            discarded_weight += int(np.minimum(weights, decrement).sum())
            sketch = (
                totals.select(keys)
                .append_column(weight, [weights - decrement])
                .filter(weights > decrement)
            )
        if sketch is not None:
            yield from sketch.to_batches()
            yield pa.RecordBatch.from_pylist(
                [{weight: discarded_weight}], schema=sketch.schema
            )

    weighted = df.select(*keys, df[weight].cast("bigint"))
    return group_sum(
        weighted.mapInArrow(build_sketch, weighted.schema.toNullable()), keys, weight
    )
