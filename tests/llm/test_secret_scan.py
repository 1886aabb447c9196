"""Test the secret scanner against reference regexes. All credentials here are fake."""

import base64
import hashlib
import re
import time
import zlib

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import checksums, queries
from shelfcast.llm.secret_scan import SecretScanner
from tests.llm.corpora import documents, with_clashing_columns
from tests.support import assert_same_rows

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
]
SCANNER = SecretScanner()


def plain_spans(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def encode_number(number, alphabet, width):
    return "".join(
        alphabet[number // len(alphabet) ** power % len(alphabet)]
        for power in reversed(range(width))
    )


def with_crc32(prefix, body="Example" * 4 + "00"):
    return prefix + body + encode_number(zlib.crc32(body.encode()), checksums.BASE62, 6)


def make_wallet_key():
    payload = bytes.fromhex("0488ade4") + bytes(74)
    checksum = hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    return encode_number(int.from_bytes(payload + checksum), checksums.BASE58, 111)


TEXT_FRAGMENTS = "token|TOKEN|toKen|secre|Secret|passwd|passWord|api_key|ApiKey|AKIA|akia|QRSTUVW|09afbe12|f|=|:| |'|\"|é|😀|#"


@settings(deadline=None, database=None, max_examples=1500)
@given(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS.split("|"), "token=", "#" * 16]), max_size=25
    ).map("".join)
)
def test_base_spans_match_reference_regexes(text):
    assert [span[:3] for span in SCANNER.spans(text) if span.base] == plain_spans(text)


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        ("github", with_crc32("ghp_")),
        ("npm", with_crc32("npm_")),
        ("wallet", make_wallet_key()),
        ("age", "AGE-SECRET-KEY-1" + "Q" * 52 + "8H00W3"),
        (
            "jwt",
            base64.urlsafe_b64encode(b'{"alg":"HS256"}').decode() + ".e30." + "x" * 20,
        ),
    ],
)
def test_single_corrupted_character_fails_validation(kind, secret):
    assert SCANNER.spans(f"é {secret}, ") == [(kind, 2, 2 + len(secret), False)]
    assert SCANNER.spans(secret[:18] + "Z" + secret[19:]) == []


def test_checksums_accept_published_test_vectors():
    assert checksums.is_bech32(
        "abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw"
    ) and not checksums.is_bech32("a12uel5m")
    assert checksums.is_base58check("1111111111111111111114oLvT2")
    assert checksums.passes_luhn("79927398713") and not checksums.passes_luhn(
        "79927398710"
    )


def test_detects_formats_without_checksum():
    pem_marker = "-----{0} RSA PRIVATE KEY-----"
    text = f"sql://me:hunter2@db AIza{'x' * 35} sk_live_{'x' * 24} xoxb-{'1' * 9}-{'x' * 12} "
    text += f"{pem_marker.format('BEGIN')}\n{'Q' * 64}\n{pem_marker.format('END')}"
    assert [span.kind for span in SCANNER.spans(text)] == [
        "login",
        "google",
        "stripe",
        "slack",
        "pem",
    ]


@pytest.mark.parametrize(
    "unit",
    ["token ", "token=", "AKIA", "a", "eyJ", "eyJaaaaaaaa.", "://a:", "xoxb-", "#"],
)
def test_scans_adversarial_input_in_linear_time(unit):
    start_time = time.process_time()
    SCANNER.spans(unit * 100_000)
    assert time.process_time() - start_time < 5


def test_scans_and_redacts_edge_case_rows(spark):
    texts = [
        None,
        "",
        "😀" * 1_000_000 + "token: 0123456789abcdef0 end",
        "fine",
        "fine",
    ]
    df = with_clashing_columns(documents(spark, texts, [1, None, 2, 3, 3]))
    assert [
        [span[:3] for span in row.spans] for row in SCANNER.scan(df).collect()
    ] == list(map(plain_spans, texts))
    redacted = [row.text and row.text[-13:] for row in SCANNER.redact(df).collect()]
    assert redacted == [None, "", "😀[ASSIGN] end", "fine", "fine"]
    assert SCANNER.scan(documents(spark, [])).collect() == []


def test_query_on_sample_tables(spark, odd_dir):
    expected = []
    for doc_id, text in pd.read_parquet(f"{odd_dir}/documents.parquet").values[:, :2]:
        spans = plain_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [sum(span[0] == rule[0] for span in spans) for rule in REFERENCE_RULES]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert_same_rows(queries.secret_findings(spark, odd_dir), expected)
