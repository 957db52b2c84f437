"""Test the secret scanner's automaton against Python's backtracking regex engine. All credentials here are fake."""

import hashlib
import re
from base64 import urlsafe_b64encode

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bateia.llm.automaton import Scanner, compile_patterns
from bateia.llm.queries import secret_spans
from bateia.llm.secret_scan import FORMAT_RULES, GENERIC_RULES, SecretScanner
from tests.llm.support import EDGE_CASE_ROWS, canonicalize_rows, table

RULES = GENERIC_RULES + FORMAT_RULES
FRAGMENTS = [
    *"=:\"' \né@/",
    "token",
    "PassWD",
    "api_key",
    "AKIA",
    "AB12CD34",
    "0123456789abcdef",
    "ghp_",
    "://u:",
]
ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
PRIVATE_KEY_PEM = (
    "-----BEGIN TEST PRIVATE KEY-----\n"
    + "Tm90IGEga2V5\n" * 4
    + "-----END TEST PRIVATE KEY-----"
)


def test_combined_scanner_matches_individual_regexes():
    scanner = Scanner([rule.pattern for rule in RULES])

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.integers(200, 260),
        st.lists(st.sampled_from(FRAGMENTS + ["token=", "a" * 600]), max_size=60),
    )
    def assert_same_matches(prefix_length, fragments):
        data = ("." * prefix_length + "".join(fragments)).encode()
        expected = [
            (m.start(), n, m.end())
            for n, rule in enumerate(RULES)
            for m in re.finditer(rule.pattern, data)
        ]
        assert list(scanner.matches(np.frombuffer(data, np.uint8))) == expected

    assert_same_matches()


@pytest.mark.parametrize(
    "pattern",
    [rb"a{2,3}b?", rb"(?:ab|c)+\d", rb"[^a]b.", rb"(?i:A)[^b\s]*c", rb"(?:a*b*)*c"],
)
def test_custom_patterns_match_standard_library(pattern):
    data = bytes(np.random.default_rng(0).choice(list(b"aabbcA1\n"), 3000).tolist())
    actual = [
        (start, end)
        for start, _, end in Scanner([pattern]).matches(np.frombuffer(data, np.uint8))
    ]
    assert actual == [match.span() for match in re.finditer(pattern, data)] != []


def test_automata_are_minimal():
    assert len(compile_patterns([rb"abb"]).moves) == 4
    assert (
        len(compile_patterns([rb"ax|bx|[ab]x"]).moves)
        == len(compile_patterns([rb"[ab]x"]).moves)
        == 3
    )


@pytest.mark.parametrize("pattern", [rb"^a", rb"(a)\1", rb"a(?=b)", rb"a+?", rb"a*"])
def test_unsupported_patterns_are_rejected(pattern):
    with pytest.raises(ValueError):
        Scanner([pattern])


def test_spans_use_code_point_offsets_and_never_cross_rows(spark, tmp_path):
    texts = [
        f"é汉\U0001f600 Token = '{'ab12' * 6}' {ACCESS_KEY} {ACCESS_KEY[:-1]}",
        "token=token: hidden-by-the-short-match",
        "secret=",
        "abcdefgh " + "f" * 23,
        "f" * 23 + " ſecret=abcdefgh",
        "0" * 50_000 + " ghp_" + "Z" * 36,
    ]
    rows = list(enumerate(texts)) + EDGE_CASE_ROWS
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    def build_expected_row(doc_id: int, text: str) -> tuple:
        spans = sorted(
            (match.start(), rule_index, f"{rule.kind}:{match.start()}:{match.end()}")
            for rule_index, rule in enumerate(RULES)
            for match in re.finditer(rule.pattern.decode(), text or "", re.ASCII)
            if len(match[match.re.groups]) >= rule.min_length
        )
        counts = [
            sum(rule_index == target_index for _, rule_index, _ in spans)
            for target_index in range(3)
        ]
        generic_spans = ",".join(
            span for _, rule_index, span in spans if rule_index < 3
        )
        return (
            doc_id,
            *counts,
            hashlib.sha256(generic_spans.encode()).hexdigest(),
            ",".join(span for *_, span in spans),
        )

    actual = secret_spans(spark, str(tmp_path)).collect()
    assert canonicalize_rows(actual) == canonicalize_rows(
        build_expected_row(*row) for row in rows
    )
    assert {row.doc_id: row.spans for row in actual if row.spans} == {
        0: "assign:4:37,hex:13:37,access:39:59",
        5: "hex:0:50000,service_token:50001:50041",
    }


def test_web_tokens_are_detected_regardless_of_first_header_field(spark):
    def encode_token(*parts: bytes) -> str:
        return ".".join(urlsafe_b64encode(part).decode().rstrip("=") for part in parts)

    # These tokens are fake test data.
    headers = [
        b'{"alg":"HS256"}',
        b'{"typ":"JWT","alg":"HS256"}',
        b'{"kid":"example","alg":"RS256"}',
    ]
    claims = b'{"sub":"nobody-at-all"}'
    signature = b"not a real signature"
    bodies = [(claims, signature), (claims, b""), (b"", signature), (signature,) * 4]
    tokens = [encode_token(header, *body) for header in headers for body in bodies] + [
        encode_token(headers[0], claims)
    ]
    non_secrets = [
        encode_token(claims * 3),
        "keyJoinOperator.someRatherLongFieldName.anotherMethodName",
    ]
    expected = {
        f"Bearer {text} ok": ("Bearer <SECRET> ok", ["web_token"]) for text in tokens
    }
    expected |= {text: (text, []) for text in non_secrets}

    df = table(spark, list(enumerate(expected)))
    scanner = SecretScanner()
    actual = df.select(
        "text", scanner.masked("text"), scanner.spans("text").kind
    ).collect()
    assert {text: (masked, kinds) for text, masked, kinds in actual} == expected


def test_only_secrets_are_masked(spark):
    cases = {
        f"é token: \"{'ab12' * 6}\" and {ACCESS_KEY}": 'é token: "<SECRET>" and <SECRET>',
        ACCESS_KEY: "<SECRET>",
        "see ftp://user:not-real@example.org": "see ftp://user:<SECRET>@example.org",
        PRIVATE_KEY_PEM: "-----BEGIN TEST PRIVATE KEY-----<SECRET>-----END TEST PRIVATE KEY-----",
        "a token of thanks": "a token of thanks",
        None: "",
    }
    df = table(spark, list(enumerate(cases)))
    masked_col = SecretScanner().masked("text")
    assert dict(df.select("text", masked_col).collect()) == cases
    assert table(spark, []).select(masked_col).collect() == []
