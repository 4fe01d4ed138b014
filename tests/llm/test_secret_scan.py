"""Test secret scanning. All credentials here are fake: randomly generated or hard-coded dummy values."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column,
    in_order,
    create_documents_df,
    generate_text,
    read_sample_rows,
    write_documents,
)
from tickloom.llm import jobs
from tickloom.llm.secret_scan import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    SecretScanner,
    scan_secrets,
    window_entropies,
)

HEX = "0123456789abcdef"
UPPER = string.ascii_uppercase + string.digits
BASE64 = string.ascii_letters + string.digits + "+/"

KNOWN_SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def generate_fake_key(alphabet, length, seed=0):
    return "".join(random.Random(seed).choices(alphabet, k=length))


@given(st.text("abcd", max_size=60), st.integers(1, 12))
def test_incremental_entropies_match_brute_force(text, window):
    window_counts = [
        Counter(text[i : i + window]).values() for i in range(len(text) - window + 1)
    ]
    expected = [
        -sum(count / window * math.log2(count / window) for count in counts)
        for counts in window_counts
    ]
    assert list(window_entropies(text, window)) == pytest.approx(expected, abs=1e-9)


def test_known_pattern_findings_match_reference_regexes(spark, sample_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        f"\U0001f600 é API_Key' : '{generate_fake_key(HEX, 32)}' and {generate_fake_key(HEX, 31)} AKIA{generate_fake_key(UPPER, 12)}",
        f"AKIA{generate_fake_key(UPPER, 11)} token=token = abcdefghij passwd:1234567",
        "to\u212aen=abcdefghij \u017fecret=abcdefghij",
        f"{generate_text(0, 200_000)} password=nonsense",
        *(doc["text"] for doc in read_sample_rows(sample_dir)),
    ]
    for text, row in zip(
        texts,
        in_order(jobs.secret_findings(spark, write_documents(tmp_path, texts))),
        strict=True,
    ):
        findings = [
            (match.start(), f"{kind}:{match.start()}:{match.end()}")
            for kind, (pattern, group, min_length) in KNOWN_SECRET_PATTERNS.items()
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        ]
        spans = [span for _, span in sorted(findings, key=lambda finding: finding[0])]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
            for kind in KNOWN_SECRET_PATTERNS
        )
        assert [
            span
            for span in row["spans"].split(",")
            if span.startswith(tuple(KNOWN_SECRET_PATTERNS))
        ] == spans
        assert spans or not row["spans"]


@pytest.mark.parametrize("alphabet", [HEX.upper(), UPPER, UPPER.lower(), BASE64])
def test_entropy_scan_detects_full_span_of_random_keys(alphabet):
    scanner = SecretScanner(CHARACTER_CLASSES, ALLOW_LIST)
    results = [
        scanner.find(f"use {generate_fake_key(alphabet, 36, seed)}.")
        for seed in range(300)
    ]
    assert (
        sum(
            any((secret.start, secret.end) == (4, 40) for secret in findings)
            for findings in results
        )
        >= 285
    )


def test_detects_key_inside_low_entropy_padding():
    assert SecretScanner(CHARACTER_CLASSES, ALLOW_LIST).find(
        "z" * 500 + generate_fake_key(BASE64, 30) + "z" * 500
    )


@pytest.mark.parametrize(
    "harmless",
    [
        "3f2a9c1e-7b4d-4e8a-9c5f-1d2e6b7a8c90",
        f"sha384-{generate_fake_key(BASE64, 64)}",
        f"{generate_fake_key(UPPER, 24)}EXAMPLE",
        "0123456789abcdefghijklmnopqrstuvwxyz",
        "AbstractSingletonProxyFactoryBean2 quickbrownfoxjumpsoverthelazydog",
        "/usr/lib/jvm/java-17-openjdk/bin/keytool 8401937562019384756102938475",
    ],
)
def test_ignores_public_and_wordlike_strings(harmless):
    assert SecretScanner(CHARACTER_CLASSES, ALLOW_LIST).find(harmless) == []


def test_masks_each_secret_once_and_preserves_key_name(spark):
    texts = [
        f'é token = "{generate_fake_key(HEX, 40)}", {generate_fake_key(BASE64, 40)} end',
        "nothing here",
    ]
    assert collect_column(
        scan_secrets(create_documents_df(spark, texts)), "masked_text"
    ) == ['é token = "[SECRET]", [SECRET] end', None]
    allow_listed_df = scan_secrets(
        create_documents_df(spark, texts), allow_list=["."], mask="*"
    )
    assert (
        collect_column(allow_listed_df, "masked_text")[0]
        == f'é token = "*", {generate_fake_key(BASE64, 40)} end'
    )
