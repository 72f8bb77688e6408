"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest

import corpus_pipeline
from flowlens.sources.workspace import stage
from tests.llm import brute_force
from tests.llm.samples import FOOTER, BENCHMARK_PASSAGE, prose, read_pairs, write_corpus
from tests.support import assert_rows_equal

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_removes_expected_documents_or_lines(spark, tmp_path):
    long_text = prose(6_000, 4)
    documents = [
        (1, f"{prose(80, 1)}\n{FOOTER}"),
        (2, f"{prose(80, 2)}\n{FOOTER}"),
        (0, f"{'spam ' * 80}\n{FOOTER}"),
        (4, long_text),
        (5, f"{long_text} extra"),
        (6, f"{prose(80, 6)} {BENCHMARK_PASSAGE}"),
    ]
    data_dir = write_corpus(tmp_path, documents, [(1, BENCHMARK_PASSAGE)])
    documents_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    doc_ids_per_stage = []
    for _, run_stage in corpus_pipeline.STAGES[:-1]:
        documents_df = stage(run_stage(spark, documents_df, data_dir))
        assert documents_df.dtypes == input_df.dtypes
        doc_ids_per_stage.append(sorted(row.doc_id for row in documents_df.collect()))
    assert doc_ids_per_stage == [
        [1, 2, 4, 5, 6],
        [1, 2, 4, 5, 6],
        [1, 2, 4, 6],
        [1, 2, 4],
    ]
    expected = [documents[0], (2, prose(80, 2)), documents[3]]
    assert_rows_equal(
        documents_df.select("doc_id", "text", "n_chars"),
        [(doc_id, text, len(text)) for doc_id, text in expected],
    )
    assert_rows_equal(
        [row[:5] for row in corpus_pipeline.run(spark, data_dir).collect()],
        brute_force.pieces(expected),
    )


def test_pipeline_matches_brute_force_end_to_end(spark, small_dir):
    documents = [
        row
        for row in read_pairs(small_dir)
        if not brute_force.compute_word_statistics(row[1])[-1]
    ]
    # Exclude the sample's menus and symbol spam, which pass the word thresholds but fail the calibrated bands.
    documents = [row for row in documents if row[0] not in (14, 83, 140, 142, 148, 171)]
    documents = [row[:2] for row in brute_force.dedup_lines(documents)]
    documents = [min(group)[:2] for group in brute_force.group_by_simhash(documents)]
    contamination_rows = brute_force.compute_contamination(
        documents, read_pairs(small_dir, "benchmark")
    )
    documents = [
        row
        for row, contamination in zip(documents, contamination_rows)
        if not contamination[-1]
    ]
    packed_df = corpus_pipeline.run(spark, small_dir)
    assert_rows_equal(
        [row[:5] for row in packed_df.collect()], brute_force.pieces(documents)
    )
    assert packed_df.filter("crc32(ids) != ids_crc32").isEmpty()


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_stage_handles_edge_case_rows_and_preserves_other_columns(
    spark, odd_corpus, name
):
    documents_df = spark.read.parquet(f"{odd_corpus}/documents.parquet")
    result_df = stage(STAGES[name](spark, documents_df, odd_corpus))
    assert result_df.dtypes == documents_df.dtypes and not result_df.isEmpty()
    assert (
        result_df.drop("text", "n_chars")
        .exceptAll(documents_df.drop("text", "n_chars"))
        .isEmpty()
    )


def test_packing_handles_edge_case_rows(spark, odd_corpus):
    packed_df = corpus_pipeline.pack_sequences(
        spark, spark.read.parquet(f"{odd_corpus}/documents.parquet"), odd_corpus
    )
    assert_rows_equal(
        [row[:5] for row in packed_df.collect()],
        brute_force.pieces(read_pairs(odd_corpus)),
    )


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
