"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re

from tallyhouse.llm import queries
from tallyhouse.llm.secret_scan import (
    BASE_RULES,
    FORMAT_RULES,
    SecretRule,
    TrigramIndex,
    find_secrets,
)
from tallyhouse.llm.trigram_query import MATCH_ALL, AllOf, AnyOf, build_trigram_query
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_df, read_sample_rows
from tests.support.compare import assert_same_rows, collect_tuples

FRAGMENTS = [
    *[
        "PassWord",
        "passwd",
        "secret",
        "TOKEN",
        "toKen",
        "api_key",
        "ApiKey",
        "AKIA",
        "akia",
        "A1B2C3D4",
    ],
    *["0123456789ab", "abc", "=", "=", ":", " ", '"', "'", "\n", "😀", "é"],
]


def reference_secret_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", match)
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    matches += [
        ("access", match)
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    matches += [
        ("hex", match)
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(
        [(kind, *match.span()) for kind, match in matches], key=lambda span: span[1]
    )


def collect_spans_by_document(secrets_df):
    return [
        (doc_id, [tuple(span.values()) for span in spans])
        for doc_id, spans in collect_tuples(secrets_df)
    ]


def matches_query(query, text):
    if isinstance(query, bytes):
        return query in text.encode().lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(part, text) for part in query.parts
    )


def generate_random_pattern(rng, depth):
    atoms = ["a", "b", "ab", "Ba", "abc", "é", "[ab]", "[a-c]", "[^a]", ".", r"\w"]
    if depth:
        subpatterns = [generate_random_pattern(rng, depth - 1) for _ in range(2)]
        atoms += [
            f"({subpatterns[0]}|{subpatterns[1]})",
            f"(?i:{subpatterns[0]})",
            f"(?!{subpatterns[1]})c",
        ] * 2
    quantifiers = ["", "", "", "", "?", "*", "+", "{2}", "{1,2}?", "{2,}"]
    return "".join(
        rng.choice(atoms) + rng.choice(quantifiers) for _ in range(rng.randint(1, 4))
    )


def test_trigram_query_extracts_required_trigrams():
    assert build_trigram_query("AKIA[A-Z0-9]+") == AllOf((b"aki", b"kia"))
    assert build_trigram_query(r"(foo|bar)\d+end") == AllOf(
        (AnyOf((b"bar", b"foo")), b"end")
    )
    assert build_trigram_query("foo|x") == build_trigram_query("(foo)?") == MATCH_ALL
    assert [
        rule.kind
        for rule in BASE_RULES + FORMAT_RULES
        if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(1)
    texts = ["".join(rng.choices("aabbcBAé", k=rng.randrange(10))) for _ in range(300)]
    for pattern in [generate_random_pattern(rng, 1) for _ in range(600)]:
        query = build_trigram_query(pattern)
        assert all(
            matches_query(query, text)
            for text in texts
            if re.search(pattern, text, re.ASCII)
        ), pattern


def test_index_matches_full_scan_and_supports_new_rules(spark):
    rng = random.Random(2)
    rows = [
        *EDGE_CASE_ROWS,
        *[
            (doc_id, "".join(rng.choices(FRAGMENTS, k=rng.randrange(40))))
            for doc_id in range(800)
        ],
    ]
    index = TrigramIndex.build(create_corpus_df(spark, rows), block_bytes=8_000)
    expected = [(doc_id, reference_secret_spans(text or "")) for doc_id, text in rows]
    assert {span[0] for _, spans in expected for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert_same_rows(collect_spans_by_document(index.search(BASE_RULES)), expected)

    new_rule = SecretRule("later", "😀é|abcabc")
    expected = [
        (doc_id, [("later", *span) for span in new_rule.spans(text or "")])
        for doc_id, text in rows
    ]
    assert_same_rows(collect_spans_by_document(index.search([new_rule])), expected)
    query = build_trigram_query(new_rule.pattern)
    n_candidates = sum(
        len(candidates)
        for ([candidates],) in collect_tuples(index.candidates([query]), "rows")
    )
    assert (
        n_candidates
        == sum(matches_query(query, text or "") for _, text in rows)
        < len(rows) / 5
    )


def test_detects_known_secret_formats(spark):
    samples = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
        "github_token": "ghp_" + "x" * 36,
        "slack_token": "xoxb-0000000000-madeup",
        "stripe_key": "sk_test_" + "x" * 24,
        "google_key": "AIza" + "x" * 35,
        "web_token": "eyJtYWRlIjoidXAifQ.eyJtYWRlIjoidXAifQ.bWFkZXVw",
        "bearer_token": "Authorization: Bearer " + "x" * 20,
        "url_password": "://someone:madeup@",
    }
    secrets_df = find_secrets(
        create_corpus_df(
            spark, enumerate(f"é {sample} end" for sample in samples.values())
        )
    )
    expected = enumerate(
        [(kind, 2, 2 + len(sample))] for kind, sample in samples.items()
    )
    assert_same_rows(collect_spans_by_document(secrets_df), expected)


def test_rules_without_trigrams_do_not_require_postings(spark):
    secrets_df = find_secrets(
        create_corpus_df(spark, [(1, "a 1234"), (2, None)]),
        [SecretRule("pin", r"\d{4}")],
    )
    assert_same_rows(
        collect_spans_by_document(secrets_df), [(1, [("pin", 2, 6)]), (2, [])]
    )


def test_query_matches_full_scan(spark, sample_dir):
    def summarize_spans(spans):
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        return *counts, hashlib.sha256(serialized.encode()).hexdigest(), serialized

    expected = [
        (doc_id, *summarize_spans(reference_secret_spans(text or "")))
        for doc_id, text in read_sample_rows(sample_dir)
    ]
    assert_same_rows(queries.secret_scan(spark, sample_dir), expected)
