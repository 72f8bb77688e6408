"""Near-duplicate detection with SimHash (Charikar, 2002).

Each text is ASCII-lowercased and split on ASCII whitespace. Every shingle of ``shingle_words`` words is hashed (a
shorter text is one shingle), and a fingerprint bit is set if it is set in more than half of the hashes; ties give
0. Null, empty and blank texts have fingerprint zero and are matched like any other. Documents match if the Hamming
distance between their fingerprints is at most ``max_distance``, and groups are the connected components of matches.

Grouping reads the texts once and never shuffles them. Fingerprints are deduplicated before the pair search, so a
group of exact duplicates costs the same as one document.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from flowlens.llm.anchors import BITS, find_hamming_pairs
from flowlens.llm.corpus import (
    ROW_KEY_TYPE,
    with_row_key,
    row_key,
    seniority,
    sanitized_text,
)
from flowlens.llm.link_forest import sparsify_edges
from flowlens.llm.tasks import Batches, map_batches
from flowlens.operators.components import connected_components
from flowlens.operators.joins import inner_enrich
from flowlens.sources.workspace import stage

_SEED = 42
_HASH_BATCH_SIZE = 2**15


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (a long) and ``component_id`` (the smallest id in its group).

    Rows with the same id are grouped independently by text. ``component_id`` is null if all ids in a group are null.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words)
    grouped = inner_enrich(
        fingerprints, _select_representatives(fingerprints, max_distance), "fingerprint"
    )
    return grouped.select(
        "row_key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one unchanged row per group: the one with the smallest id, then the smallest text hash."""
    by_fingerprint = _select_representatives(
        _compute_fingerprints(documents, shingle_words), max_distance
    )
    representatives = by_fingerprint.select(F.col("leader").alias("row_key")).distinct()
    # Unlike a semi join, an inner join leaves the texts partitioned for the dropDuplicates that follows.
    return (
        with_row_key(documents)
        .join(representatives, "row_key")
        .dropDuplicates(["row_key"])
        .select("row.*")
    )


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    keyed = documents.select(row_key(), sanitized_text().cast("binary").alias("text"))
    schema = f"row_key {ROW_KEY_TYPE}, fingerprint long"
    return stage(
        map_batches(
            keyed, partial(_fingerprint_batches, shingle_words=shingle_words), schema
        )
    )


def _select_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``leader``, the row key of the first-ranked row in its group."""
    with_ids = fingerprints.withColumn("doc_id", F.col("row_key.doc_id"))
    distinct = stage(
        with_ids.groupBy("fingerprint").agg(
            F.min(F.struct(seniority(), "row_key")).alias("first")
        )
    )

    components = connected_components(
        sparsify_edges(find_hamming_pairs(distinct, max_distance))
    ).toDF("fingerprint", "component")
    matched = stage(distinct.join(components, "fingerprint"))
    representatives = matched.groupBy("component").agg(
        F.min("first").alias("group_first")
    )
    assigned = distinct.join(
        inner_enrich(matched.drop("first"), representatives, "component"),
        "fingerprint",
        "left",
    )
    return assigned.select(
        "fingerprint", F.coalesce("group_first", "first")["row_key"].alias("leader")
    )


def _fingerprint_batches(batches: Batches, shingle_words: int) -> Batches:
    for batch in batches:
        fingerprints = [
            _fingerprint(text.as_py(), shingle_words) for text in batch["text"]
        ]
        yield pa.record_batch(
            {
                "row_key": batch["row_key"],
                "fingerprint": pa.array(fingerprints, pa.int64()),
            }
        )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_hashes = 0
    while len(hash_batch := np.fromiter(islice(hashes, _HASH_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_hashes += len(hash_batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_hashes), "little", signed=True
    )
