"""Tests for the quality rules and line deduplication, which both count lines per host."""

import random
from collections import Counter

import pytest

from forecast_lake.llm.line_dedup import drop_boilerplate
from forecast_lake.llm.quality_rules import (
    STATISTICS,
    QualityThresholds,
    apply_quality_rules,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_numbered_documents,
    generate_text,
    with_conflicting_columns,
    words,
)


def plain_statistics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        pos + i
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return [
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def make_unique_words(seed, count):
    return " ".join(f"{chr(97 + seed)}{chr(0x4E00 + n)}" for n in range(count))


def test_statistics_match_brute_force(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("ab#é  \n\r\t", k=length)) for length in range(0, 400, 5)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a b c",
        "a a a a",
        generate_text(0, 300_000),
        "spam " * 100_000,
    ]
    rows = collect_sorted_by_id(
        apply_quality_rules(make_numbered_documents(spark, texts))
    )
    actual = [[row[name] for name in STATISTICS] for row in rows]
    assert actual == list(map(plain_statistics, texts))


def test_base_rule_thresholds_are_inclusive(spark):
    repeated_prefix = f"{make_unique_words(0, 15)} x {make_unique_words(0, 15)} "
    texts = [make_unique_words(1, n) for n in (50, 49)] + [
        repeated_prefix + make_unique_words(3, n) for n in (29, 28)
    ]
    rows = collect_sorted_by_id(
        apply_quality_rules(make_numbered_documents(spark, texts))
    )
    assert [(row["base_failed"], row["kept"]) for row in rows] == [
        (False, True),
        (True, False),
    ] * 2


def test_removes_frequent_lines_and_rejects_documents_losing_too_many_words(
    cluster_like,
):
    notice = make_unique_words(20, 12)
    quote = make_unique_words(21, 12)
    thresholds = QualityThresholds(
        5, short_line_words=4, max_short_line_documents=2, max_line_documents=3
    )
    rows = [
        (0, f"Page 1 of 9\n{make_unique_words(0, 16)}\n{notice}", "a"),
        (1, f" PAGE\t22  of 9\r\n{make_unique_words(1, 15)}\n{notice}", "a"),
        (2, f"page 3 of 9\n{notice}\n\n{quote}\n{make_unique_words(2, 40)}", "a"),
        (None, notice, "a"),
        *[(3, f"Page 1 of 9\nPage 2 of 9\n{notice}", None)] * 3,
        (4, quote, "a"),
        (5, quote, "a"),
    ]
    docs = with_conflicting_columns(make_documents(cluster_like, rows))
    result = collect_sorted_by_id(apply_quality_rules(docs, limits=thresholds))
    assert [row["n_words_removed"] for row in result] == [16, 16, 16, 0, 0, 0, 0, 0, 12]
    assert [row["doc_id"] for row in result if not row["kept"]] == [1, None]
    assert result[2]["clean_text"] == f"\n{quote}\n{make_unique_words(2, 40)}"
    assert {row[name] for row in result for name in CONFLICTING_COLUMNS} == {"extra"}


def test_boilerplate_is_detected_per_host(cluster_like):
    def make_page(n):
        return f"own {n}\n" + "a tenth\n" * (n < 100) + "just over\n" * (n < 101)

    large_host_rows = [
        (n, f"menu\n{make_page(n)}\n  menu\r", "large") for n in range(1000)
    ]
    small_host_rows = [
        (1000 + n, f"own {n}\nmenu" if n < 2 else "rare", None) for n in range(5)
    ]
    edge_case_rows = [
        (2000, None, "large"),
        (2001, "", "large"),
        small_host_rows[0],
        small_host_rows[0],
        (None, "rare", None),
    ]
    docs = with_conflicting_columns(
        make_documents(cluster_like, large_host_rows + small_host_rows + edge_case_rows)
    )
    rows = collect_sorted_by_id(drop_boilerplate(docs, max_ratio=0.1, min_pages=3))

    cleaned = [(row["text"], row["n_lines_dropped"]) for row in rows]
    expected = [
        (make_page(n).replace("just over\n", ""), 2 + (n < 101)) for n in range(1000)
    ]
    assert cleaned[:1000] == expected
    assert cleaned[1000:] == [
        *[("own 0\nmenu", 0)] * 3,
        ("own 1\nmenu", 0),
        *[("", 1)] * 3,
        (None, 0),
        ("", 0),
        ("", 1),
    ]
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"extra"}


def test_removes_all_boilerplate_from_long_page(spark):
    long_text = "\n".join(f"line {n}\nmenu" for n in range(100_000))
    first_row = collect_sorted_by_id(
        drop_boilerplate(
            make_numbered_documents(spark, [long_text, "menu"]), min_pages=2
        )
    )[0]
    assert (first_row["text"], first_row["n_lines_dropped"]) == (
        long_text.replace("\nmenu", ""),
        100_000,
    )


@pytest.mark.parametrize("operator", [apply_quality_rules, drop_boilerplate])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_numbered_documents(spark, [])).collect() == []
