"""Secret scanning tests. All credentials are fake and grant no access."""

import re
import string
import tracemalloc
import zlib
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from shelfledger.llm.corpus_jobs import document_secrets
from shelfledger.llm.secret_rules import BASE_RULES, RULES
from shelfledger.llm.secret_scan import Scanner, redact_secrets
from tests.comparison import assert_same_rows, query_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents

ASSIGNMENT = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def brute_force_scan(text: str) -> list[tuple]:
    matches = [("assign", m) for m in re.finditer(ASSIGNMENT, text) if len(m[2]) >= 6]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def encode_base_n(number: int, alphabet: str, width: int) -> str:
    base = len(alphabet)
    return "".join(
        alphabet[number // base**power % base] for power in reversed(range(width))
    )


TEXT_FRAGMENTS = [
    *"password PassWd secret ſecret TOKEN apikey Api_Key = : \" ' İ 😀 é x AKIA akia".split(),
    *[" ", "\n", "ABCDEF1234", "0123456789ab", "abc"],
]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_prefiltered_scan_matches_brute_force(text):
    assert Scanner(BASE_RULES).spans(text) == brute_force_scan(text)


@pytest.mark.parametrize("stretch_chars", [1, 5, 23])
def test_secret_spanning_chunk_boundary_is_detected_once(monkeypatch, stretch_chars):
    monkeypatch.setattr("shelfledger.llm.secret_scan._STRETCH_CHARS", stretch_chars)
    text = f"é password = 'made-up' AKIA{'Q' * 16} {'ab12' * 6} token={'0' * 60} " * 3
    assert Scanner(BASE_RULES).spans(text) == brute_force_scan(text)


def test_keyword_inside_rejected_match_is_ignored():
    assert Scanner(RULES).spans("secret=token: abcdefgh") == []


def test_long_hex_dump_has_bounded_memory_overhead():
    hex_dump = "0123456789abcdef" * 25_000
    scanner = Scanner(RULES)
    tracemalloc.start()
    spans = scanner.spans(hex_dump)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert spans == [("hex", 0, len(hex_dump))]
    assert peak_bytes < 20 * len(hex_dump)


def make_crc32_token(prefix: str) -> str:
    body = "MadeUpForThisTest".ljust(30, "x")
    alphabet = string.digits + string.ascii_uppercase + string.ascii_lowercase
    return prefix + body + encode_base_n(zlib.crc32(body.encode()), alphabet, 6)


def make_wallet_key() -> str:
    payload = bytes.fromhex("0488ade4") + bytes(74)
    payload += sha256(sha256(payload).digest()).digest()[:4]
    alphabet = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
    return encode_base_n(int.from_bytes(payload), alphabet, 111)


@pytest.mark.parametrize(
    "kind, secret",
    [
        ("github", make_crc32_token("ghp_")),
        ("npm", make_crc32_token("npm_")),
        ("wallet", make_wallet_key()),
        ("card", "4111 1111 1111 1111"),
        ("card", "5555555555554444"),
    ],
)
def test_checksum_validation_rejects_false_positives(kind, secret):
    assert Scanner(RULES).spans(f"é {secret}.") == [(kind, 2, 2 + len(secret))]
    assert Scanner(RULES).spans(f"é {secret[:-8]}9{secret[-7:]}.") == []


def test_complete_and_truncated_private_keys_are_redacted():
    header, footer = (f"-----{word} RSA PRIVATE KEY-----" for word in ("BEGIN", "END"))
    body = "\n" + "MadeUp" * 10
    for key in (f"{header}{body}\n{footer}", f"{header}{body}"):
        assert Scanner(RULES).redact(f"a {key} b", "?") == "a ? b"
    assert Scanner(RULES).spans(f"A key file starts with {header} as a rule.") == []


def expected_scan_summary(doc_id: int, text: str | None) -> tuple:
    spans = brute_force_scan(text or "")
    serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
    counts = [
        sum(span[0] == kind for span in spans) for kind in ("assign", "access", "hex")
    ]
    return (
        doc_id,
        *counts,
        sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_job_reports_span_offsets_in_code_points(spark, sample):
    rows = query_rows(sample, "SELECT doc_id, text FROM documents") + EDGE_CASE_ROWS
    rows.append((None, "😀 " * 70_000 + f"token = '{'ab12' * 6}' AKIA{'Q' * 16}"))
    secrets_df = document_secrets(spark, {"documents": documents(spark, rows)})
    non_card_spans = expr(
        r"trim(',' FROM regexp_replace(spans, r'card:\d+:\d+,?', ''))"
    )
    assert_same_rows(
        secrets_df.withColumn("spans", non_card_spans),
        [expected_scan_summary(*row) for row in rows],
    )


def test_extended_rule_matches_are_reported_without_changing_base_digest(spark):
    secrets_df = document_secrets(
        spark, {"documents": documents(spark, [(1, make_crc32_token("ghp_"))])}
    )
    assert collect_rows(secrets_df) == [
        (1, 0, 0, 0, sha256().hexdigest(), "github:0:40")
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    secret_row = (70, f"é token={'ab12' * 6}, AKIA{'Q' * 16}")
    redacted_df = redact_secrets(documents(spark, [*EDGE_CASE_ROWS, secret_row]))
    assert_same_rows(
        redacted_df,
        documents(spark, [*EDGE_CASE_ROWS, (70, "é [REDACTED], [REDACTED]")]),
    )
    assert redact_secrets(documents(spark, [])).isEmpty()
