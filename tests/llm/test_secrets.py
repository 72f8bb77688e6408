"""Tests for secret scanning and its trigram queries. All credentials are fake."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from flowlens.llm import jobs
from flowlens.llm.secret_scan import (
    RULES,
    SecretRule,
    index_documents,
    scan_index,
    scan_secrets,
)
from flowlens.llm.trigram_index import TrigramIndex
from flowlens.llm.trigram_query import MATCH_ALL, all_of, any_of, build_trigram_query
from tests.llm import brute_force
from tests.llm.samples import DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS, prose, read_pairs
from tests.support import assert_rows_equal

# Fake credentials for testing only.
EXAMPLES = {
    "assign": "PassWd: 'not-a-real-one",
    "access": "AKIA" + "Z" * 16,
    "hex": "0f" * 16,
    "private_key": "-----BEGIN TEST PRIVATE KEY-----\nbm90aGluZw==\n-----END TEST PRIVATE KEY-----",
    "github_token": "ghp_" + "Z" * 36,
    "gitlab_token": "glpat-" + "Z" * 20,
    "slack_token": "xoxb-" + "Z" * 12,
    "stripe_key": "sk_live_" + "Z" * 24,
    "google_key": "AIza" + "Z" * 35,
    "npm_token": "npm_" + "Z" * 36,
    "web_token": ".".join(["eyJ" + "Z" * 10] * 3),
    "bearer": "Authorization: Bearer " + "Z" * 20,
    "url_password": "://nobody:nothing@",
}

REGEX_STRATEGY = st.recursive(
    st.sampled_from(
        [
            "a",
            "B",
            "é",
            "abc",
            "bA",
            "[ab]",
            "[^a]",
            "[a-z]",
            ".",
            r"\d",
            "(?i:ab)",
            "(?!c)",
        ]
    ),
    lambda inner: st.lists(inner, min_size=2, max_size=5).map("".join)
    | st.builds("(?:{}|{})".format, inner, inner)
    | st.builds(
        "({}){}".format,
        inner,
        st.sampled_from(["?", "*", "+", "{2}", "{2,3}", "{4}", "+?"]),
    ),
    max_leaves=10,
)


def test_secret_scan_job_matches_brute_force(corpus):
    expected = [
        (doc_id, *brute_force.summarize_spans(text, brute_force.SECRET_PATTERNS))
        for doc_id, text in read_pairs(corpus[1])
    ]
    assert_rows_equal(jobs.secret_scan(*corpus), expected)


def test_trigram_query_reflects_regex_structure():
    assert build_trigram_query("AKIA[A-Z]+") == all_of([b"aki", b"kia"])
    assert build_trigram_query("ab[cd]e") == any_of(
        [all_of([b"abc", b"bce"]), all_of([b"abd", b"bde"])]
    )
    assert build_trigram_query("key.*(one|two)") == all_of(
        [b"key", any_of([b"one", b"two"])]
    )
    assert build_trigram_query("abc|x") == build_trigram_query("(abc)?") == MATCH_ALL
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


@settings(max_examples=300, deadline=None, database=None)
@given(REGEX_STRATEGY, st.lists(st.text("abcABé1", max_size=14), max_size=40))
def test_trigram_prefilter_has_no_false_negatives(pattern, texts):
    texts = [*texts, re.sub("[^abcABé]", "", pattern), "abcabcabcabc", "bAbAbAbA"]
    candidates = TrigramIndex.of(pa.array(texts)).candidates(
        build_trigram_query(pattern)
    )
    assert {
        i for i, text in enumerate(texts) if re.search(pattern, text[:14], re.ASCII)
    } <= set(candidates)


def test_index_prunes_non_matching_texts_and_trigrams_do_not_span_texts():
    texts = [*(prose(200, seed) for seed in range(50)), "", "ak", "ia", "x akia y"]
    assert TrigramIndex.of(pa.array(texts)).candidates(
        build_trigram_query("AKIA[A-Z]+")
    ).tolist() == [53]


def test_every_rule_finds_its_example_at_code_point_offsets_in_any_shard(frame):
    rows = [
        (doc_id, f"🙂é {example} .")
        for doc_id, example in enumerate([*EXAMPLES.values()] * 25)
    ]
    expected_spans = [
        [(kind, 3, 3 + len(example))] for kind, example in EXAMPLES.items()
    ] * 25
    actual = (
        scan_secrets(frame(rows, DOCUMENT_SCHEMA).coalesce(1))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.spans for row in actual] == expected_spans


def test_persisted_index_supports_default_and_custom_rules(spark, frame, tmp_path):
    documents_df = frame(EDGE_CASE_DOCUMENTS, DOCUMENT_SCHEMA)
    index_documents(documents_df).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    assert_rows_equal(scan_index(index_df), scan_secrets(documents_df))
    assert scan_index(index_df, [SecretRule("word", "déjà +VU")]).filter(
        "size(spans) > 0"
    ).collect() == [(4, [("word", 0, 8)])]
