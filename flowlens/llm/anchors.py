"""Hamming-distance similarity join on 64-bit fingerprints, using the anchor-points algorithm.

Anchors are the codewords of a Hamming code: words whose set-bit positions XOR to zero. That XOR is a word's
syndrome, and flipping the bit at that position yields an anchor, so the covering radius is 1. This nearest anchor
is stored as ``home``. If two fingerprints are at most d bits apart, each is within 1 + d bits of the other's nearest
anchor. Each fingerprint is therefore replicated to all anchors in that radius and joined on the others' ``home``.

An anchor is nearest to at most 64 distinct fingerprints, and the radius alone bounds the replicas it receives, so
join skew is bounded for any input. See Afrati et al., "Anchor-points algorithms for Hamming and edit distances
using MapReduce" (2014).
"""

from functools import reduce
from itertools import combinations
from operator import add, xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.corpus import get_shuffle_partitions

BITS = 64
COVERING_RADIUS = 1
# Fan-out is about 33, 684 and 10,600 anchors at distances 1, 2 and 3. Distance 3 requires a 5 MB broadcast.
MAX_DISTANCE = 3


def syndrome(word: Column) -> Column:
    """Return the XOR of the set-bit positions in ``word``."""

    def compute_parity(bit_value: int) -> Column:
        mask = sum(1 << position for position in range(BITS) if position & bit_value)
        return F.bit_count(word.bitwiseAND(int(np.uint64(mask).view(np.int64)))) % 2

    return reduce(
        add,
        (compute_parity(bit_value) * bit_value for bit_value in (1, 2, 4, 8, 16, 32)),
    )


def home(word: Column) -> Column:
    """Return the anchor nearest to ``word``."""
    flipped = word.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), syndrome(word))
    )
    return F.when(syndrome(word) == 0, word).otherwise(flipped)


def explode_anchors(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Replicate each row once per ``anchor`` within ``radius`` bits of its ``fingerprint``."""
    masks_df = F.broadcast(
        fingerprints.sparkSession.createDataFrame(_build_syndrome_table(radius))
    )
    joined_df = fingerprints.withColumn(
        "syndrome", syndrome(F.col("fingerprint"))
    ).join(masks_df, "syndrome")
    exploded_df = joined_df.select(
        *fingerprints.columns, F.explode("flips").alias("flip")
    )
    return exploded_df.select(
        *fingerprints.columns,
        F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("anchor"),
    )


def find_hamming_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each pair ``a``, ``b`` within ``max_distance`` bits once. Input fingerprints must be distinct."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    # Fingerprints are small before replication, so size-based partitioning would create too few tasks.
    partitioned_df = fingerprints.select("fingerprint").repartition(
        get_shuffle_partitions(fingerprints), "fingerprint"
    )
    anchored_df = partitioned_df.withColumn("home", home(F.col("fingerprint")))
    build_df = anchored_df.select(
        F.col("home").alias("anchor"), F.col("fingerprint").alias("b")
    )
    # A pair would match on both of its nearest anchors. Joining only on the higher one halves the shuffle.
    probe_df = explode_anchors(anchored_df, COVERING_RADIUS + max_distance).filter(
        F.col("anchor") >= F.col("home")
    )
    pairs_df = probe_df.select("anchor", F.col("fingerprint").alias("a")).join(
        build_df.hint("shuffle_hash"), "anchor"
    )
    a, b = F.col("a"), F.col("b")
    is_canonical_pair = (a < b) | (home(a) != F.col("anchor"))
    return pairs_df.filter(
        (F.bit_count(a.bitwiseXOR(b)) <= max_distance) & is_canonical_pair
    ).select("a", "b")


def _build_syndrome_table(radius: int) -> pa.Table:
    """Group XOR masks of up to ``radius`` set bits by syndrome. A mask with a word's syndrome maps it to an anchor."""
    masks_by_syndrome = [[] for _ in range(BITS)]
    for num_bits in range(radius + 1):
        for positions in combinations(range(BITS), num_bits):
            masks_by_syndrome[reduce(xor, positions, 0)].append(
                sum(1 << position for position in positions)
            )
    signed_masks = [
        np.array(masks, np.uint64).view(np.int64) for masks in masks_by_syndrome
    ]
    return pa.table(
        {"syndrome": pa.array(range(BITS), pa.int32()), "flips": signed_masks}
    )
