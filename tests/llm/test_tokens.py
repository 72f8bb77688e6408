"""Tests for the encoder and the token store."""

import os
import zlib
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowlens.llm import jobs
from flowlens.llm.token_store import read_token_store, write_token_store
from flowlens.llm.tokenizer import Encoder, read_vocabulary
from flowlens.sources.filesystem import write_bytes
from tests.llm import brute_force
from tests.llm.samples import DOCUMENT_SCHEMA, prose, read_pairs
from tests.support import assert_rows_equal

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0  　᠎​'séàß1.,!ж×🙂",
    "  ",
    " a",
    "'ll",
    "<|endoftext|>",
    "word",
]
TEXTS_STRATEGY = st.lists(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
    ).map("".join)
)


def encode(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), 7)
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.fixture(scope="module")
def forgetful_encoder(vocabulary):
    return Encoder(vocabulary, memory_words=60)


@settings(max_examples=400, deadline=None, database=None)
@given(texts=TEXTS_STRATEGY)
def test_cached_word_encoding_matches_tokenizer(forgetful_encoder, texts):
    assert encode(forgetful_encoder, texts) == [
        brute_force.encode_text(text, 7) for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    vocabulary = read_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    texts = ["Two  Words, ÉTÉ", "", prose(50, 1)]
    expected = Tokenizer.from_str(vocabulary).encode_batch(
        texts, add_special_tokens=False
    )
    assert encode(Encoder(vocabulary), texts) == [
        [*encoding.ids, 7] for encoding in expected
    ]


def test_token_files_round_trips_all_documents_in_id_order(corpus):
    stored = sorted(jobs.token_files(*corpus).collect(), key=lambda row: row.start)
    encoded = [
        (doc_id, brute_force.encode_text(text, 0))
        for doc_id, text in read_pairs(corpus[1])
    ]
    assert_rows_equal(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in stored],
        [
            (doc_id, len(ids), zlib.crc32(brute_force.pack_token_ids(ids)))
            for doc_id, ids in encoded
        ],
    )
    assert [row.doc_id for row in stored] == sorted(
        (row.doc_id for row in stored), key=brute_force.seniority
    )
    assert [row.start for row in stored] == np.cumsum(
        [0, *(row.n_tokens for row in stored)]
    )[:-1].tolist()


SHORT_DOCUMENTS = [(doc_id, prose(25, doc_id)) for doc_id in range(1_200)]


@pytest.fixture
def store(spread_frame, vocabulary, tmp_path) -> Path:
    store_dir = tmp_path / "token störe"
    write_token_store(
        spread_frame(SHORT_DOCUMENTS[::-1], DOCUMENT_SCHEMA),
        str(store_dir),
        vocabulary,
        0,
        400,
        8_192,
    )
    return store_dir


def test_shards_are_valid_zstd_streams_and_dictionary_improves_compression(store):
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict((store / "dictionary.zdict").read_bytes())
    )
    shards = [path.read_bytes() for path in sorted((store / "shards").iterdir())]
    arrays = [
        np.array(brute_force.encode_text(text, 0), "<u2").tobytes()
        for _, text in SHORT_DOCUMENTS
    ]
    assert len(shards) > 1
    assert decompressor.stream_reader(
        b"".join(shards), read_across_frames=True
    ).read() == b"".join(arrays)
    assert sum(map(len, shards)) < 0.9 * sum(
        len(zstandard.compress(array)) for array in arrays
    )


def test_point_lookups_are_unaffected_by_corruption_in_other_documents(spark, store):
    entry = pq.read_table(store / "index", filters=[("doc_id", "=", 601)]).to_pylist()[
        0
    ]
    # Simulate an orphaned shard from a failed task attempt and corrupt one document.
    (store / "shards" / "part-00000000-lost.zst").write_bytes(b"half a sha")
    with (store / "shards" / entry["shard"]).open("r+b") as shard:
        shard.seek(entry["offset"] + entry["size"] // 2)
        shard.write(b"oops")
    expected = [
        (
            doc_id,
            brute_force.pack_token_ids(brute_force.encode_text(prose(25, doc_id), 0)),
        )
        for doc_id in (3, 600, 602)
    ]
    assert_rows_equal(
        read_token_store(spark, str(store), F.col("doc_id").isin(3, 600, 602)).select(
            "doc_id", "ids"
        ),
        expected,
    )
    with pytest.raises(PythonException, match="ZstdError"):
        read_token_store(spark, str(store), F.col("doc_id") == 601).collect()


def test_rejects_overwrite_missing_store_and_mismatched_dictionary(
    spark, frame, vocabulary, store
):
    with pytest.raises(FileExistsError):
        write_token_store(frame([], DOCUMENT_SCHEMA), str(store), vocabulary, 0)
    with pytest.raises(FileNotFoundError):
        read_token_store(spark, str(store / "shards"))
    write_bytes(spark, str(store / "dictionary.zdict"), b"another dictionary")
    with pytest.raises(ValueError, match="dictionary"):
        read_token_store(spark, str(store))


def test_token_ids_wider_than_16_bits_round_trip(spark, frame, vocabulary, tmp_path):
    write_token_store(
        frame([(1, "word")], DOCUMENT_SCHEMA), str(tmp_path), vocabulary, end_id=70_000
    )
    assert read_token_store(
        spark, str(tmp_path)
    ).first().ids == brute_force.pack_token_ids(brute_force.encode_text("word", 70_000))
