"""Tests for line deduplication and the sorted runs that store its state."""

import pyarrow.parquet as pq
import pytest

from flowlens.catalog import get_equivalent_sql
from flowlens.llm import jobs, line_runs
from flowlens.llm.line_dedup import dedup_batch, dedup_lines
from flowlens.llm.line_runs import LineRuns
from tests.llm import brute_force
from tests.llm.samples import DOCUMENT_SCHEMA, FOOTER, EDGE_CASE_DOCUMENTS, read_pairs
from tests.support import assert_matches_sql, assert_rows_equal


def test_line_dedup_job_matches_brute_force_and_sql(corpus, without_python_workers):
    result_df = jobs.line_dedup(*corpus).cache()
    expected = brute_force.dedup_lines(read_pairs(corpus[1]))
    assert_rows_equal(
        result_df,
        [
            (doc_id, n_lines, n_dropped, brute_force.sha256(text))
            for doc_id, text, n_lines, n_dropped in expected
        ],
    )
    assert_matches_sql(result_df, get_equivalent_sql(jobs.line_dedup), corpus[1])
    result_df.unpersist()


def test_preserves_repeated_lines_in_first_document_and_extra_columns(frame):
    documents_df = frame(
        [
            (2, "\tTEN LETTER \nnine char\nown", "b", "x"),
            (1, "ten letter\nnine char\nten letter", "a", "x"),
        ],
        f"{DOCUMENT_SCHEMA}, lines string, n_lines string",
    )
    deduped_df = dedup_lines(documents_df)
    assert deduped_df.columns == ["doc_id", "text", "lines", "n_lines", "n_dropped"]
    assert_rows_equal(
        deduped_df,
        [
            (1, "ten letter\nnine char\nten letter", "a", 3, 0),
            (2, "nine char\nown", "b", 3, 1),
        ],
    )


def test_single_batch_matches_brute_force(frame):
    assert_rows_equal(
        dedup_lines(frame(EDGE_CASE_DOCUMENTS, DOCUMENT_SCHEMA), batches=1),
        brute_force.dedup_lines(EDGE_CASE_DOCUMENTS),
    )


def test_runs_are_compacted_into_levels_and_stay_sorted_and_disjoint(
    spark, frame, tmp_path
):
    runs_dir, run_layouts = tmp_path / "it's runs", []
    for batch_id in range(5):
        runs = LineRuns(spark, str(runs_dir), buckets=2, fanout=2)
        text = "\n".join(f"line number {i}" for i in range(5 * batch_id + 5))
        assert (
            dedup_batch(frame([(-batch_id, text)], DOCUMENT_SCHEMA), runs, batch_id)
            .first()
            .n_dropped
            == 5 * batch_id
        )
        run_layouts.append([(run.level, run.batches) for run in runs.runs])
    assert run_layouts == [
        [(0, 1)],
        [(1, 2)],
        [(1, 2), (0, 1)],
        [(2, 4)],
        [(2, 4), (0, 1)],
    ]
    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist()
        for run in runs.runs
        for file in (runs_dir / run.name).glob("part*")
    ]
    assert all(digests == sorted(digests) for digests in digests_per_file)
    assert sum(map(len, digests_per_file)) == len(set().union(*digests_per_file)) == 25


def test_batch_commit_is_atomic_and_replay_is_idempotent(
    spark, frame, tmp_path, monkeypatch
):
    def fail_commit(*args, **kwargs):
        raise InterruptedError

    dedup_lines(
        frame([(1, FOOTER)], DOCUMENT_SCHEMA),
        batches=1,
        runs=LineRuns(spark, str(tmp_path)),
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(line_runs, "commit_manifest", fail_commit)
        dedup_batch(
            frame([(2, "something new")], DOCUMENT_SCHEMA),
            LineRuns(spark, str(tmp_path)),
            1,
        )
    for _ in range(2):
        runs = LineRuns(spark, str(tmp_path))
        assert_rows_equal(
            dedup_batch(
                frame([(3, f"something new\n{FOOTER}")], DOCUMENT_SCHEMA), runs, 1
            ),
            [(3, "something new", 2, 1)],
        )
        assert runs.claims().count() == 2
    for _ in range(2):
        assert_rows_equal(
            dedup_batch(frame([(1, FOOTER)], DOCUMENT_SCHEMA), runs, 5, counts=False),
            [(1, "")],
        )
    with pytest.raises(ValueError, match="too late"):
        dedup_batch(frame([], DOCUMENT_SCHEMA), runs, 4)
    with pytest.raises(ValueError, match="already hold lines"):
        dedup_lines(frame([], DOCUMENT_SCHEMA), runs=runs)


def test_adding_batch_does_not_shuffle_existing_runs(
    spark, frame, tmp_path, monkeypatch
):
    runs = LineRuns(spark, str(tmp_path), fanout=4)
    plans = []
    lines_df = frame([(bytes([i]), i) for i in range(9)], "digest binary, owner long")
    runs.add(lines_df.filter("owner < 3"), 0)
    runs.add(lines_df.filter("owner < 6"), 1)
    original_write = runs._write

    def capture_plan_and_write(claims_df, **kwargs):
        plans.append(claims_df._jdf.queryExecution().executedPlan().toString())
        return original_write(claims_df, **kwargs)

    monkeypatch.setattr(runs, "_write", capture_plan_and_write)
    assert_rows_equal(runs.add(lines_df, 2).select("owner"), [(6,), (7,), (8,)])
    assert (plans[0].count("SortMergeJoin"), plans[0].count("Exchange")) == (2, 1)
