import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from forecast_lake.llm.decontamination import decontaminate, find_contamination
from forecast_lake.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_numbered_documents,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = "What is the sum of the first twelve odd whole numbers?"


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(text, items, min_words, percent):
    doc_words = words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, words(item)) for item_id, item in items if words(item)
    ):
        ngram_size = min(min_words, -(-len(item_words) * percent // 100))
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(doc_words)):
            if tuple(doc_words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return (
        len(doc_words),
        len(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.mark.parametrize(
    ("min_words", "percent", "part_bytes"), [(10, 100, 2**20), (7, 60, 200)]
)
def test_find_contamination_matches_brute_force(spark, min_words, percent, part_bytes):
    rng = random.Random(0)

    def make_random_text(n_words):
        return "".join(
            rng.choice("aAbé") + rng.choice([" ", ", ", "\n_"]) for _ in range(n_words)
        )

    items = [(i % 25, make_random_text(rng.randint(6, 40))) for i in range(30)]
    items += [
        (100, "ONE"),
        (101, "two, words"),
        (102, None),
        (103, "?!"),
        (None, "same same"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_random_text(rng.randint(0, 300)) for _ in range(60)),
    ]
    texts += [
        f"{make_random_text(5)} {item} {make_random_text(5)}" for _, item in items[:5]
    ]
    contamination_df = find_contamination(
        make_numbered_documents(spark, texts),
        make_benchmark(spark, items * 2),
        min_words,
        percent,
        part_bytes,
    )
    for text, row in zip(texts, collect_sorted_by_id(contamination_df), strict=True):
        expected = brute_force_contamination(text, items, min_words, percent)
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == expected
        assert (
            sum(len(words(text[span["start"] : span["end"]])) for span in row["spans"])
            == row["n_hit"]
        )
        assert (
            brute_force_contamination(row["clean_text"], items, min_words, percent)[1]
            == 0
        )
        assert row["n_hit"] or row["clean_text"] == text


def test_removes_matched_spans_and_drops_mostly_contaminated_documents(spark):
    long_text = generate_text(0, 200_000)
    rows = [
        (1, f"{long_text} é {BENCHMARK_ITEM.upper()} End"),
        (2, f"Quiz: {BENCHMARK_ITEM}"),
        (3, None),
        (3, None),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, [*rows, (None, "What is the sum of it?")])
    )
    cleaned_df = decontaminate(docs_df, make_benchmark(spark, [(0, BENCHMARK_ITEM)]))
    assert cleaned_df.dtypes == docs_df.dtypes
    assert [
        (row["doc_id"], row["text"]) for row in collect_sorted_by_id(cleaned_df)
    ] == [
        (1, f"{long_text} é ? End"),
        (3, None),
        (3, None),
        (None, "What is the sum of it?"),
    ]


def test_handles_empty_benchmark_or_corpus(spark):
    assert (
        find_contamination(
            make_numbered_documents(spark, [BENCHMARK_ITEM]), make_benchmark(spark, [])
        )
        .first()
        .n_hit
        == 0
    )
    assert (
        find_contamination(
            make_numbered_documents(spark, []),
            make_benchmark(spark, [(0, BENCHMARK_ITEM)]),
        ).collect()
        == []
    )


@given(st.lists(st.text("abc"), max_size=5), st.text("abcd"))
def test_suffix_automaton_tracks_longest_match(items, text):
    automaton = SuffixAutomaton.of_items(
        [(item, list(item.encode()), 1) for item in items]
    )
    expected = [
        max(
            n
            for n in range(end + 1)
            if any(text[end - n : end] in item for item in ["", *items])
        )
        for end in range(1, len(text) + 1)
    ]
    assert [length for _, length in automaton.stream(text.encode())] == expected
    assert len(automaton.moves) <= 2 * sum(map(len, items)) + 1
