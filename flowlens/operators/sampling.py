"""Random sampling whose shuffle volume scales with the sample size rather than the table size.

Each row gets a pseudorandom score between 0 and 1, and the lowest-scoring rows in each stratum are selected.
The stratum size predicts the score cutoff, so nearly all other rows can be filtered out before the shuffle.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.columns import fill_missing
from flowlens.operators.joins import attach_aggregates, inner_enrich
from flowlens.sources.workspace import checkpoint, stage

# Score cutoffs are broadcast for this many groups, smallest strata first. The rest share a lower cutoff.
_LISTED_GROUPS = 100_000


def stratified_sample(
    df: DataFrame,
    groups: DataFrame,
    strata: Sequence[str],
    row_id: Column,
    size: int,
    seed: int = 0,
    margin: float = 5.0,
) -> DataFrame:
    """Sample ``size`` rows from each stratum without replacement and add each row's sampling ``weight``.

    ``groups`` holds the row ``count`` of ``df`` grouped by their shared columns, plus each group's ``strata``,
    which may come from a table too large to join to every row. ``row_id`` must be unique, even across duplicate
    rows, so that each has the same selection probability. The sample is determined by ``row_id`` and ``seed``.

    The score cutoff oversamples by ``margin`` standard deviations. If a stratum still has too few rows, the
    cutoffs are doubled and applied to the same scores again, so ``margin`` does not affect the result.
    """
    keys = [name for name in groups.columns if name in df.columns]
    with_population = attach_aggregates(
        checkpoint(groups), strata, F.sum("count").alias("_population")
    )
    group_strata = stage(
        with_population.withColumn("_group", F.struct(*keys)).drop(*keys, "count")
    )
    quota = F.least("_population", F.lit(size))
    stratum_quotas = (
        group_strata.select("*", "_group.*")
        .groupBy(*strata)
        .agg(F.max(quota).alias("quota"))
    )
    target_count = stratum_quotas.agg(fill_missing(F.sum("quota"), 0)).first()[0]

    smallest_strata = group_strata.orderBy("_population").limit(_LISTED_GROUPS)
    bounds = smallest_strata.groupBy(F.xxhash64("_group").alias("_hash")).agg(
        F.min("_population").alias("_at_least")
    )
    default_bound = smallest_strata.agg(F.max("_population")).scalar()
    score = F.shiftrightunsigned(F.xxhash64(F.lit(seed), row_id), 11) / 2.0**53
    scored = df.withColumns({"_lot": score, "_hash": F.xxhash64(*keys)}).join(
        F.broadcast(bounds), "_hash", "left"
    )

    threshold = size + margin * (math.sqrt(size) + 2)
    while True:
        prefiltered = scored.filter(
            F.col("_lot") * F.coalesce("_at_least", default_bound) < threshold
        )
        enriched = inner_enrich(
            checkpoint(prefiltered.withColumn("_group", F.struct(*keys))),
            group_strata,
            "_group",
        )
        candidates = enriched.filter(F.col("_lot") * F.col("_population") < threshold)
        row_number = F.row_number().over(Window.partitionBy(*strata).orderBy("_lot"))
        sampled = checkpoint(
            candidates.withColumn("_place", row_number).filter(F.col("_place") <= size)
        )
        if (
            sampled.count() >= target_count
            or group_strata.filter(F.col("_population") > threshold).isEmpty()
        ):
            columns = dict.fromkeys((*strata, *df.columns))
            return sampled.select(
                *columns, (F.col("_population") / quota).alias("weight")
            )
        threshold *= 2
