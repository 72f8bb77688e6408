"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

Spark counts the pieces of each length, ``packing_plan`` turns those counts into slots, and each piece is assigned
a slot by its rank among pieces of the same length. The packing is therefore global, while the sizes of the count
and slot tables are bounded by the capacity.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    split_text_batches,
    to_binaries,
)
from flowlens.llm.corpus import get_shuffle_partitions, texts
from flowlens.llm.packing_plan import Layout, plan_sequences
from flowlens.llm.tasks import Batches, map_batches
from flowlens.llm.tokenizer import MAX_BATCH_BYTES, worker_encoder
from flowlens.sources.workspace import stage

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)
# Approximate number of ranking groups per shuffle partition, to avoid skew from frequent lengths.
_GROUPS_PER_PARTITION = 4


def split_into_pieces(
    documents: DataFrame, vocabulary: str, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Only the first piece of a split document can be partial, so the end of the document always has a full context.
    Each piece has a ``doc_id``, a ``piece`` index, a ``start`` offset in the document, a ``length`` and token ``ids``.
    A null or empty text yields one piece containing only ``end_id``. Duplicate rows yield duplicate pieces.
    """
    vocabulary_broadcast = documents.sparkSession.sparkContext.broadcast(vocabulary)
    split_fn = partial(
        _split_batches,
        vocabulary=vocabulary_broadcast,
        end_id=end_id,
        capacity=capacity,
    )
    return map_batches(
        texts(documents),
        split_fn,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 1024, order: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` based on its ``length``, which must be 1 to ``capacity``.

    Sequences are numbered from 0 and filled without gaps. Pieces of equal length are distributed by a hash of the
    ``order`` columns, which mixes the corpus. Sequences with adjacent ids contain pieces of similar lengths, so
    shuffle them before training.
    """
    # Include the input partition id in the hash to spread out duplicate rows.
    row_hash = F.xxhash64(*order, F.spark_partition_id()).alias("lot")
    rows = stage(
        pieces.select(
            F.col("length").cast("long"), row_hash, F.struct("*").alias("row")
        ),
        compression="zstd",
    )
    # Map out-of-range lengths to 0, which bounds the number of collected counts and is rejected by the planner.
    bounded_length = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    counts = dict(rows.groupBy(bounded_length).count().collect())
    slots = F.broadcast(
        pieces.sparkSession.createDataFrame(
            _build_slot_table(plan_sequences(counts, capacity))
        )
    )

    ranked = _rank_within_length(rows, counts)
    with_slots = ranked.join(slots, "length").filter(
        "first_rank <= rank AND rank < end_rank"
    )
    packed_row = (
        F.col("row")
        .withField(
            "sequence_id",
            F.expr("first_sequence + (rank - first_rank) div per_sequence"),
        )
        .withField(
            "offset",
            F.expr("first_offset + (rank - first_rank) % per_sequence * length"),
        )
    )
    return with_slots.select(packed_row.alias("row")).select("row.*")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its unpadded ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    sequences = packed_pieces.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def _split_batches(
    batches: Batches, vocabulary: Broadcast, end_id: int, capacity: int
) -> Batches:
    for batch in split_text_batches(batches, MAX_BATCH_BYTES):
        ids, offsets = worker_encoder(vocabulary.value).encode(batch["text"], end_id)
        sizes = np.diff(offsets)
        piece_counts = -(-sizes // capacity)
        doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
        piece_idx = concat_ranges(0, piece_counts)
        end = sizes[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
        length = np.minimum(end, capacity)
        columns = {
            "piece": piece_idx.astype(np.int32),
            "start": end - length,
            "length": length,
        }
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                **columns,
                "ids": to_binaries(ids, sizes_to_offsets(length)),
            }
        )


def _rank_within_length(rows: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` per length: the row's index in its group plus the sizes of the preceding groups.

    Each length is salted into a number of groups proportional to its row count. The two broadcast tables have one
    row per length and one row per group, respectively.
    """
    lengths, n_pieces = np.array(list(counts.items()), np.int64).reshape(-1, 2).T
    group_size = (
        n_pieces.sum() // (_GROUPS_PER_PARTITION * get_shuffle_partitions(rows)) + 1
    )
    groups = rows.sparkSession.createDataFrame(
        pa.table({"length": lengths, "groups": n_pieces // group_size + 1})
    )
    salted = rows.join(F.broadcast(groups), "length").withColumn(
        "group", F.pmod("lot", "groups")
    )

    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("group"))
    group_offsets = (
        salted.groupBy("length", "group")
        .count()
        .withColumn("earlier", running_total - F.col("count"))
    )
    row_idx = (
        F.row_number().over(Window.partitionBy("length", "group").orderBy("lot")) - 1
    )
    return salted.join(F.broadcast(group_offsets), ["length", "group"]).withColumn(
        "rank", F.col("earlier") + row_idx
    )


def _build_slot_table(layouts: Sequence[Layout]) -> pa.Table:
    """Build one row per layout and length, with its rank range and the sequence and offset of its first piece."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for layout in layouts:
        offset = 0
        for length, n_pieces in layout.contents:
            end_rank = next_rank[length] + n_pieces * layout.sequences
            slots.append(
                (length, next_rank[length], end_rank, n_pieces, first_sequence, offset)
            )
            next_rank[length] = end_rank
            offset += n_pieces * length
        first_sequence += layout.sequences
    return pa.table(
        dict(
            zip(
                _SLOT_COLUMNS,
                np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T,
            )
        )
    )
