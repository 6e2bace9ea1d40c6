from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ringtrace.llm import queries, secret_scans
from ringtrace.llm.secret_scans import (
    BASE_RULES,
    DEFAULT_RULES,
    find_secrets,
    build_trigram_index,
)
from ringtrace.llm.trigram_queries import MATCH_ALL, build_trigram_query
from ringtrace.runtime.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_documents,
    generate_text,
    uses_python_udf,
)
from tests.support import records, rows

# All of these credentials are dummy test values.
FRAGMENTS = [
    *[
        "token",
        "PassWord",
        "API_KEY",
        "apikey",
        "to\u212aen",
        "=",
        " : ",
        '"',
        " ",
        "\n",
        "😀",
        "İ",
    ],
    *[
        "token=",
        "secret = 'short'",
        "passwd:abcdefgh",
        "0f" * 16,
        "0f" * 15,
        "AKIA",
        "X" * 12,
    ],
    *["ghp_" + "x" * 36, "xoxb-" + "0" * 10, "sk_live_" + "0" * 16, "ftp://name:word@"],
    *["eyJxxxxxxxx.eyJxxxxxxxx.x", "-----BEGIN PRIVATE KEY-----\nAAAA\n", "z" * 250],
]
ATOMS = st.sampled_from(
    ["abc", "bcd", "a", "D", "[ab]", "[^a]", "[a-z]", ".", "é", r"\d"]
)
PATTERNS = st.recursive(
    ATOMS,
    lambda inner: st.one_of(
        st.builds("{}{}".format, inner, inner),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "(?:{}){}".format, inner, st.sampled_from(["?", "{0,20}", "{1,20}", "{2}"])
        ),
    ),
    max_leaves=6,
)


def brute_force_scan(text: str | None, rules=DEFAULT_RULES) -> tuple:
    matches = sorted(
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )
    return tuple((kind, start, end) for start, _, kind, end in matches)


def collect_spans(findings_df) -> Counter:
    return Counter(
        (doc_id, tuple(tuple(span.values()) for span in spans))
        for doc_id, spans in rows(findings_df)
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(500)]
    texts += ["token=token = abcdefgh", "token=abcdefgh " * 5000]
    texts += ["AKIA" + "X" * length for length in (11, 12)]
    return make_documents(texts, -70) + EDGE_CASE_DOCUMENTS


def test_indexed_scan_matches_brute_force(spark, corpus):
    findings_df = find_secrets(documents(spark, corpus))
    expected = Counter((doc_id, brute_force_scan(text)) for doc_id, text, *_ in corpus)
    assert collect_spans(findings_df) == expected and not uses_python_udf(findings_df)
    assert {span[0] for _, spans in expected for span in spans} == {
        r.kind for r in DEFAULT_RULES
    }


@pytest.mark.parametrize("pattern", [r"z{3}(AKIA|xox)", r"[0f]{31}"])
def test_materialized_index_supports_new_rules(spark, corpus, pattern):
    docs_df = documents(spark, corpus)
    rules = [secret_scans.SecretRule("new", pattern)]
    findings_df = find_secrets(
        docs_df, rules, materialize(build_trigram_index(docs_df))
    )
    assert collect_spans(findings_df) == Counter(
        (r[0], brute_force_scan(r[1], rules)) for r in corpus
    )


def test_only_documents_with_all_trigrams_are_candidates(spark):
    texts = [generate_text(0, 50), "tok ken", "z" * 254 + "TOKEN", "oke ken tok"]
    index_df = build_trigram_index(documents(spark, make_documents(texts, 64)))
    assert rows(
        secret_scans.candidate_bitmaps(index_df, [build_trigram_query("token")])
    ) == [(1, [0b1100])]


def test_builds_trigram_queries_for_common_patterns():
    assert build_trigram_query("AKIA[A-Z0-9]+") == {frozenset({"aki", "kia"})}
    assert build_trigram_query("ab_?cd") == {
        frozenset({"abc", "bcd"}),
        frozenset({"ab_", "b_c", "_cd"}),
    }
    assert build_trigram_query("(one)+.*two") == {frozenset({"one", "two"})}
    assert (
        build_trigram_query("[0-9a-f]{32,}")
        == build_trigram_query("long|ab")
        == MATCH_ALL
    )
    with pytest.raises(ValueError, match="empty string"):
        build_trigram_query("(abc)?")


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.data(), PATTERNS)
def test_every_regex_match_satisfies_trigram_query(data, pattern):
    text = data.draw(st.from_regex(f"x{pattern}", fullmatch=True)).lower()
    assert any(
        all(trigram in text for trigram in clause)
        for clause in build_trigram_query(f"x{pattern}")
    )


def test_redaction_removes_exactly_the_matched_spans(spark, corpus):
    def remove_spans(text: str | None) -> str | None:
        redacted_positions = {
            i for _, start, end in brute_force_scan(text) for i in range(start, end)
        }
        return text and "".join(
            c for i, c in enumerate(text) if i not in redacted_positions
        )

    docs_df = documents(spark, corpus)
    redacted_df = secret_scans.redact_secrets(docs_df, placeholder="")
    assert redacted_df.columns == docs_df.columns
    expected = Counter((doc_id, remove_spans(text)) for doc_id, text, *_ in corpus)
    assert Counter(row[:2] for row in rows(redacted_df)) == expected


def test_overlapping_spans_share_a_placeholder(spark):
    docs_df = documents(spark, make_documents([f"é token={'0f' * 16}x, {'0f' * 16}"]))
    assert (
        secret_scans.redact_secrets(docs_df).first().text == "é [REDACTED], [REDACTED]"
    )


def test_secret_findings_reports_base_rule_digests_and_counts(spark, sample_tables):
    text_by_id = dict(
        row[:2]
        for row in rows(spark.read.parquet(f"{sample_tables}/documents.parquet"))
    )
    findings = records(queries.secret_findings(spark, sample_tables))
    assert len(findings) == len(text_by_id) and any(row["n_assign"] for row in findings)
    for row in findings:
        spans = brute_force_scan(text_by_id[row["doc_id"]], BASE_RULES)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row["base_sha256"] == hashlib.sha256(serialized.encode()).hexdigest()
        assert all(
            row[f"n_{rule.kind}"] == serialized.count(rule.kind) for rule in BASE_RULES
        )
