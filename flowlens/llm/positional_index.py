"""A persistent positional inverted index of a corpus, for phrase and proximity search.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The corpus is split into
segments of whole documents. The index is a single Parquet table with two row types: a posting list per segment
and term, and an entry per document that records its range of word positions in the segment.

Building the index requires no shuffle. A search shuffles only the posting lists of its query terms, keyed by
segment. Frequent words therefore cause no skew, and a task holds at most one segment at a time.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from flowlens.llm.arrays import split_text_batches
from flowlens.llm.corpus import row_key, sanitized_text
from flowlens.llm.postings import Phrases, PostingLists, build_postings, split_words
from flowlens.llm.tasks import Batches, map_batches, ship_package
from flowlens.sources.workspace import resolve_output_folder, stage

_ENTRY_COLUMNS = ("ordinal", "doc_id", "text_hash", "first_word", "n_words")
_INDEX_SCHEMA = pa.schema(
    {"segment": pa.int64(), "term": pa.string(), "gaps": pa.list_(pa.int32())}
    | dict.fromkeys(_ENTRY_COLUMNS, pa.int64())
)
_MATCH_SCHEMA = pa.schema(
    dict.fromkeys(("segment", "ordinal", "doc_id", "start", "end"), pa.int64())
    | {"item_id": pa.string()}
)


@dataclass(frozen=True)
class PositionalIndex:
    """A positional index stored at ``path``, in which ``segment`` and ``ordinal`` identify a corpus row."""

    spark: SparkSession
    path: str

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        path: str | None = None,
        segment_bytes: int = 8 * 2**20,
    ) -> "PositionalIndex":
        """Index all words in ``documents`` and write to the new directory ``path``. Null texts have no words."""
        index = cls(
            documents.sparkSession, resolve_output_folder(documents.sparkSession, path)
        )
        rows = documents.select(row_key(), sanitized_text().alias("text")).select(
            "row_key.*", "text"
        )
        segments = map_batches(
            rows,
            partial(_index_segments, size=segment_bytes),
            from_arrow_schema(_INDEX_SCHEMA),
        )
        segments.write.option("parquet.enable.dictionary", False).parquet(
            index.path, compression="zstd"
        )
        return index

    def entries(self) -> DataFrame:
        """Return one entry per indexed row, including its ``doc_id``, ``text_hash`` and ``n_words``."""
        return (
            self._scan()
            .where(F.isnotnull("ordinal"))
            .select("segment", *_ENTRY_COLUMNS)
        )

    def postings(self) -> DataFrame:
        """Return the delta-encoded positions (``gaps``) for each ``segment`` and ``term``."""
        return self._scan().where(F.isnotnull("term")).select("segment", "term", "gaps")

    def search(
        self,
        items: DataFrame,
        window: int = 13,
        slop: int = 0,
        block_bytes: int = 4 * 2**20,
    ) -> DataFrame:
        """Search for every ``window``-word n-gram of ``items`` (``item_id``, ``text``), or the whole item if shorter.

        With ``slop`` 0 the words must match as an exact phrase; otherwise up to ``slop`` intervening words are
        allowed. Each match has the document, the ``item_id`` as a string, and ``start`` and exclusive ``end`` word
        offsets in the document. Overlapping occurrences of an item may be returned as one match or several.

        Items are broadcast in blocks of about ``block_bytes``, with one pass over the index per block.
        """
        distinct = items.select(
            F.col("item_id").cast("string"), sanitized_text().alias("text")
        ).distinct()
        total_bytes = distinct.agg(
            F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
        ).first()[0]
        n_blocks = math.ceil((total_bytes or 1) / block_bytes)
        blocks = (
            distinct.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == i)
            for i in range(n_blocks)
        )
        return reduce(
            DataFrame.union,
            (self._search_block(block.toArrow(), window, slop) for block in blocks),
        )

    def _search_block(self, items: pa.Table, window: int, slop: int) -> DataFrame:
        ship_package(self.spark)
        phrases = Phrases.of(
            items["item_id"].combine_chunks(), items["text"].combine_chunks(), window
        )
        terms = self.spark.createDataFrame(
            pa.table({"term": phrases.terms, "number": np.arange(len(phrases.terms))})
        )
        query_postings = self.postings().join(F.broadcast(terms), "term").drop("term")
        phrases_broadcast = self.spark.sparkContext.broadcast(phrases)

        def search_segment(postings: pa.Table, entries: pa.Table) -> pa.Table:
            return _find_matches(
                postings, entries.sort_by("ordinal"), phrases_broadcast.value, slop
            )

        segments = query_postings.groupBy("segment").cogroup(
            self.entries().groupBy("segment")
        )
        matches = stage(
            segments.applyInArrow(search_segment, from_arrow_schema(_MATCH_SCHEMA))
        )
        phrases_broadcast.unpersist()
        return matches

    def _scan(self) -> DataFrame:
        return self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            self.path
        )


def _index_segments(batches: Batches, size: int) -> Batches:
    for batch_idx, batch in enumerate(split_text_batches(batches, size)):
        segment = TaskContext.get().partitionId() << 32 | batch_idx
        words, offsets = split_words(batch["text"])
        position_columns = {
            "ordinal": np.arange(len(batch)),
            "first_word": offsets[:-1],
            "n_words": np.diff(offsets),
        }
        yield _build_index_batch(
            segment,
            doc_id=batch["doc_id"],
            text_hash=batch["text_hash"],
            **position_columns
        )
        yield _build_index_batch(
            segment, term=words.dictionary, gaps=build_postings(words)
        )


def _build_index_batch(
    segment: int, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    null_columns = {field.name: pa.nulls(n_rows, field.type) for field in _INDEX_SCHEMA}
    return pa.record_batch(
        null_columns | columns | {"segment": np.full(n_rows, segment)}, _INDEX_SCHEMA
    )


def _find_matches(
    postings: pa.Table, entries: pa.Table, phrases: Phrases, slop: int
) -> pa.Table:
    matches = [_MATCH_SCHEMA.empty_table()]
    if not postings.num_rows:
        return matches[0]
    posting_lists = PostingLists(
        postings["number"].to_numpy(),
        postings["gaps"].combine_chunks(),
        len(phrases.terms),
    )
    doc_offsets = entries["first_word"].to_numpy()

    def find_entry_index(position: np.ndarray) -> np.ndarray:
        return np.searchsorted(doc_offsets, position, "right") - 1

    for windows, starts, ends in posting_lists.occurrences(phrases.windows, slop):
        same_doc = find_entry_index(starts) == find_entry_index(ends - 1)
        for item_idx, start, end in phrases.spans(
            windows[same_doc], starts[same_doc], ends[same_doc]
        ):
            entry_idx = find_entry_index(start)
            key_columns = (
                entries.select(["segment", "ordinal", "doc_id"]).take(entry_idx).columns
            )
            span = [
                start - doc_offsets[entry_idx],
                end - doc_offsets[entry_idx],
                phrases.item_ids.take(item_idx),
            ]
            matches.append(pa.table([*key_columns, *span], schema=_MATCH_SCHEMA))
    return pa.concat_tables(matches)
