"""Fuzzy matching of misspelt names against a reference table without comparing all pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.text import strip


def nearest_spelling(names: DataFrame, reference: DataFrame, column: str) -> DataFrame:
    """Match distinct ``names`` to the closest reference name within edit distance 1, ignoring case and padding.

    Adds the match as ``suggestion``, breaking ties lexicographically, and its edit ``distance`` (0 or 1). Both
    are null if there is no match.

    Two strings are within one edit if and only if masking one character, or one gap between characters, in
    each yields the same pattern. Matching is therefore an equi-join on patterns. The reference table is first
    deduplicated to one name per pattern to avoid join fan-out.
    """
    text = F.lower(strip(column)).alias("text")
    ref_names = reference.select(column, text)
    # Skip values, such as pasted notes, that exceed the longest reference name by 2+ characters and cannot match.
    queries = names.select(column, text).filter(
        F.length("text") <= ref_names.agg(F.max(F.length("text")) + 1).scalar()
    )
    index = (
        _hash_edit_patterns(ref_names, column)
        .groupBy("pattern", "check")
        .agg(F.min(column).alias("suggestion"))
    )
    # Prevent a broadcast join: Spark estimates the exploded patterns to be no larger than the names.
    matches = _hash_edit_patterns(queries, column).join(
        index.hint("merge"), ["pattern", "check"]
    )
    best_matches = matches.groupBy(column).agg(
        F.min(F.struct("distance", "suggestion")).alias("best")
    )
    return names.join(
        best_matches.select(column, "best.suggestion", "best.distance"), column, "left"
    )


def _hash_edit_patterns(df: DataFrame, column: str) -> DataFrame:
    """Explode each ``text`` into its edit patterns, hashed to 128 bits to keep the join key small for long names."""
    # Repartition explicitly: each name explodes into many rows, which Spark ignores when sizing partitions.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = df.repartition(num_partitions, column)
    # Slot -1 is the unmasked text, slot 2i is the gap after i characters, and slot 2i + 1 is the next character.
    slots = repartitioned.withColumn(
        "slot", F.explode(F.sequence(F.lit(-1), 2 * F.length("text")))
    )
    slot = F.col("slot")
    distance = (slot >= 0).cast("int")
    prefix = F.left("text", F.shiftright(slot, 1))
    suffix = F.substr("text", F.shiftright(slot + 1, 1) + 1)
    return slots.select(
        column, distance.alias("distance"), *_digest(distance, prefix, suffix)
    )


def _digest(*parts: Column) -> list[Column]:
    return [
        F.xxhash64(*parts).alias("pattern"),
        F.xxhash64(*reversed(parts)).alias("check"),
    ]
