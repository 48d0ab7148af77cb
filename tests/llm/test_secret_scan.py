"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re

from forecast_lake.llm import queries
from forecast_lake.llm.secret_scan import scan_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_numbered_documents,
    with_conflicting_columns,
)

SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_PATTERNS = [
    ("assign", SECRET_ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
OWN = "zq7Lm2Vx9Rt4Kp8Wn3Hs6Jd5Gy"
COPIED = "Mw4Tz8Qr2Ly6Nv9Xk3Ps7Hg5Ju"


def find_reference_spans(text):
    matches = sorted(
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            REFERENCE_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [f"{kind}:{start}:{end}" for start, _, kind, end in matches]


def test_base_pattern_spans_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "AKIA",
        "😀",
        "x",
    ]
    fragments += ["Q7Z9" * 2, "0f1e2d3c4b5a", "token=", "apikey' = 'ab"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=120)) for _ in range(150)),
    ]
    texts += [
        "token=token = 0f1e2d3c",
        "a" * 23,
        "a" * 24,
        "é token=0f1e2d3c " * 20_000,
    ]
    make_numbered_documents(spark, texts).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    for text, row in zip(
        texts,
        collect_sorted_by_id(queries.secret_spans(spark, str(tmp_path))),
        strict=True,
    ):
        expected_spans = find_reference_spans(text)
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert (
            re.findall(r"(?:assign|access|hex):\d+:\d+", row["spans"]) == expected_spans
        )
        for kind, *_ in REFERENCE_PATTERNS:
            assert row[f"n_{kind}"] == sum(
                span.startswith(kind) for span in expected_spans
            )


def test_owner_count_distinguishes_examples_from_live_credentials(cluster_like):
    rows = [(n, f"token={COPIED} or {COPIED}", f"owner {n % 3}") for n in range(600)]
    rows += [(600 + n, f"use {OWN} as secret: {OWN}", None) for n in range(30)]
    rows += [(700, "password=changeme1", "a")] * 2
    rows += [(None, "ftp://me:k9Xw2Lq7Zp@host.example", "a")]
    scanned = collect_sorted_by_id(
        scan_secrets(with_conflicting_columns(make_documents(cluster_like, rows)))
    )

    spans = [[tuple(span.values()) for span in row["secrets"]] for row in scanned]
    assert spans == [
        *[[("assign", 0, 32, "example", 600, 3)]] * 600,
        *[[("opaque", 4, 30, "live", 30, 1), ("assign", 34, 68, "live", 30, 1)]] * 30,
        *[[("assign", 0, 18, "weak", 1, 1)]] * 2,
        [("login", 3, 20, "live", 1, 1)],
    ]


def test_empty_input_returns_no_secrets(spark):
    assert scan_secrets(make_numbered_documents(spark, [])).collect() == []
