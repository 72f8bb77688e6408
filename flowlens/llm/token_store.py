"""On-disk storage for token ids, compressed per document with a shared zstandard dictionary.

Short documents compress poorly on their own, while a large block must be fully decompressed to read one document.
A dictionary trained on serialized id arrays gives each small frame the context of a block, so any document can
be fetched with one range read. A store is a directory containing:

- ``dictionary.zdict``.
- ``shards/*.zst``: a skippable frame with the dictionary's SHA-256, then one frame per document, in id order. A
  frame holds little-endian unsigned 16-bit ids, or 32-bit ids if the vocabulary requires them.
- ``index``: Parquet, with each document's ``shard``, byte ``offset`` and ``size``, ``start`` and ``n_tokens``.
- ``manifests/0.json``, written last, with the id type and the hashes of the dictionary and the vocabulary.

Each task attempt writes uniquely named shards, and only shards in the committed index are read, so executor loss
and speculative execution cannot corrupt a store. Tasks access the shards through ``pyarrow.fs``.
"""

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.llm.arrays import (
    sizes_to_offsets,
    slice_by_size,
    split_text_batches,
    to_binaries,
)
from flowlens.llm.corpus import seniority, texts
from flowlens.llm.tasks import Batches, map_batches
from flowlens.llm.tokenizer import ID_TYPE, MAX_BATCH_BYTES, Encoder, worker_encoder
from flowlens.sources.filesystem import (
    list_names,
    qualified_uri,
    read_bytes,
    write_bytes,
)
from flowlens.sources.manifests import commit_manifest, read_latest_manifest
from flowlens.sources.workspace import stage

_INDEX_SCHEMA = (
    "doc_id long, start long, n_tokens long, shard string, offset long, size long"
)
_SKIPPABLE_FRAME = 0x184D2A50
_SHORT_DOCUMENT_BYTES = 4096
_TOKENS_PER_READ = 2**20


@dataclass(frozen=True)
class _ShardConfig:
    """Configuration that a task uses to read or write a store's shards."""

    uri: str
    dictionary: bytes
    id_type: str

    @property
    def header(self) -> bytes:
        digest = hashlib.sha256(self.dictionary).digest()
        return struct.pack("<II", _SKIPPABLE_FRAME, len(digest)) + digest

    def write(
        self, batches: Batches, vocabulary: Broadcast, end_id: int, level: int
    ) -> Batches:
        """Write a partition as one shard and yield its index rows, with ``start`` relative to the shard."""
        chunks = split_text_batches(batches, MAX_BATCH_BYTES)
        if (first_chunk := next(chunks, None)) is None:
            return
        encoder = worker_encoder(vocabulary.value)
        dictionary = zstandard.ZstdCompressionDict(self.dictionary)
        compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
        fs, shard_dir = self._locate()
        fs.create_dir(shard_dir)
        name = f"part-{TaskContext.get().partitionId():08}-{uuid.uuid4().hex}.zst"
        token_offset = 0
        with fs.open_output_stream(f"{shard_dir}/{name}", compression=None) as shard:
            shard.write(self.header)
            for chunk in chain([first_chunk], chunks):
                ids, offsets = encoder.encode(chunk["text"], end_id)
                frames = list(
                    map(compressor.compress, _serialize(ids, offsets, self.id_type))
                )
                sizes = np.fromiter(map(len, frames), np.int64)
                locations = {
                    "shard": [name] * len(chunk),
                    "offset": shard.tell() + sizes_to_offsets(sizes)[:-1],
                    "size": sizes,
                }
                shard.write(b"".join(frames))
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "start": token_offset + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        **locations,
                    }
                )
                token_offset += len(ids)

    def read(self, batches: Batches) -> Batches:
        """Yield the documents referenced by the given batches of index rows."""
        for batch in batches:
            for row_slice in slice_by_size(
                batch["n_tokens"].to_numpy(), _TOKENS_PER_READ
            ):
                entries = batch[row_slice]
                ids = list(self._unpack(entries))
                counts = np.fromiter(map(len, ids), np.int64)
                token_columns = {
                    "n_tokens": counts,
                    "ids": to_binaries(
                        np.concatenate(ids, dtype=ID_TYPE), sizes_to_offsets(counts)
                    ),
                }
                yield pa.record_batch(
                    {
                        "doc_id": entries["doc_id"],
                        "start": entries["start"],
                        **token_columns,
                    }
                )

    def _unpack(self, entries: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield the decompressed token ids of each index entry, fetching contiguous frames in one read."""
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )
        fs, shard_dir = self._locate()
        header = self.header
        for name, shard_entries in groupby(entries.to_pylist(), itemgetter("shard")):
            offsets, sizes = np.array(
                [(entry["offset"], entry["size"]) for entry in shard_entries]
            ).T
            gap_indices = np.flatnonzero(offsets[1:] != (offsets + sizes)[:-1]) + 1
            with fs.open_input_file(f"{shard_dir}/{name}") as shard:
                if shard.read_at(len(header), 0) != header:
                    raise ValueError(
                        f"Shard {name} was written with another dictionary"
                    )
                for run_start, run_end in pairwise([0, *gap_indices, len(offsets)]):
                    frames = shard.read_at(
                        sizes[run_start:run_end].sum(), offsets[run_start]
                    )
                    for start, end in pairwise(
                        sizes_to_offsets(sizes[run_start:run_end])
                    ):
                        yield np.frombuffer(
                            decompressor.decompress(frames[start:end]), self.id_type
                        )

    def _locate(self) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", self.uri))


def write_token_store(
    documents: DataFrame,
    path: str,
    vocabulary: str,
    end_id: int,
    sample_size: int = 2_000,
    dictionary_bytes: int = 110 * 2**10,
    level: int = 3,
) -> None:
    """Tokenize each document, append ``end_id`` and write a store to the new or empty directory ``path``.

    The dictionary is trained on at most ``sample_size`` documents of up to 4 KB and affects only file sizes.
    There is one shard per shuffle partition. A null or empty text is stored as just ``end_id``. Rows with a null
    id sort last, and rows with duplicate ids are all stored, ordered by text hash. Empty input produces a store
    with no shards.
    """
    spark = documents.sparkSession
    if list_names(spark, path):
        raise FileExistsError(f"{path} is not empty")
    text_df = texts(documents)
    encoder = Encoder(vocabulary)
    id_type = "<u2" if max(encoder.largest_id, end_id) < 2**16 else "<u4"
    samples = _serialize(
        *encoder.encode(_sample_texts(text_df, sample_size), end_id), id_type
    )
    dictionary = _train_dictionary(samples, dictionary_bytes, level)
    write_bytes(spark, f"{path}/dictionary.zdict", dictionary)

    # The input partition id only breaks ties between identical rows, which would otherwise all go to one task.
    sort_keys = {
        "seniority": seniority(),
        "text_hash": F.xxhash64("text"),
        "origin": F.spark_partition_id(),
    }
    sorted_df = (
        text_df.withColumns(sort_keys)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop(*sort_keys)
    )
    shard_config = _ShardConfig(
        qualified_uri(spark, f"{path}/shards"), dictionary, id_type
    )
    write_shard = partial(
        shard_config.write,
        vocabulary=spark.sparkContext.broadcast(vocabulary),
        end_id=end_id,
        level=level,
    )
    _add_global_offsets(
        stage(map_batches(sorted_df, write_shard, _INDEX_SCHEMA))
    ).write.parquet(f"{path}/index")
    hashes = {
        "dictionary_sha256": _sha256(dictionary),
        "vocabulary_sha256": _sha256(vocabulary.encode()),
    }
    commit_manifest(spark, path, 0, id_type=id_type, end_id=end_id, **hashes)


def read_token_store(
    spark: SparkSession, path: str, where: Column | str | None = None
) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    ``where`` filters on the index columns, and only the matching documents' frames are read. An uncommitted
    store, a mismatched dictionary or a corrupt frame raises an error.
    """
    manifest = read_latest_manifest(spark, path)
    if manifest is None:
        raise FileNotFoundError(f"{path} holds no finished token store")
    dictionary = read_bytes(spark, f"{path}/dictionary.zdict")
    if dictionary is None or _sha256(dictionary) != manifest["dictionary_sha256"]:
        raise ValueError(f"{path} lacks the dictionary that it was written with")
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")
    selected = index if where is None else index.filter(where)
    # The index is much smaller than the data it references, so partitioning by its size would give too few tasks.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    entries = selected.repartitionByRange(num_partitions, "start").sortWithinPartitions(
        "start"
    )
    shard_config = _ShardConfig(
        qualified_uri(spark, f"{path}/shards"), dictionary, manifest["id_type"]
    )
    return map_batches(
        entries, shard_config.read, "doc_id long, start long, n_tokens long, ids binary"
    )


def _sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def _serialize(ids: np.ndarray, offsets: np.ndarray, id_type: str) -> list[bytes]:
    cast_ids = ids.astype(id_type)
    return [cast_ids[start:end].tobytes() for start, end in pairwise(offsets)]


def _sample_texts(df: DataFrame, size: int) -> pa.Array:
    is_sampled = F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(df.count(), 1))) < size
    sample = df.filter(
        is_sampled & (F.octet_length("text") <= _SHORT_DOCUMENT_BYTES)
    ).limit(size)
    return pa.array(sorted(row.text for row in sample.collect()), pa.string())


def _train_dictionary(samples: list[bytes], size: int, level: int) -> bytes:
    """Train a dictionary of at most ``size`` bytes, falling back to the raw samples if there are too few."""
    try:
        return zstandard.train_dictionary(
            size, samples, k=200, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def _add_global_offsets(index: DataFrame) -> DataFrame:
    """Convert ``start`` to a global token offset. The window and the broadcast hold one row per shuffle partition."""
    totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    shard_offsets = totals.select(
        "shard",
        (F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")).alias(
            "earlier"
        ),
    )
    shifted = index.join(F.broadcast(shard_offsets), "shard").withColumn(
        "start", F.col("start") + F.col("earlier")
    )
    return shifted.select(*index.columns)
