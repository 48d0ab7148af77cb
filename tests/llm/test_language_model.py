import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from forecast_lake.llm.elias_fano import EliasFano, encode
from forecast_lake.llm.language_model import (
    load_language_model,
    score_texts,
    train_language_model,
)
from forecast_lake.llm.ngram_trie import CODE_VALUES, map_arrays, quantise
from forecast_lake.llm.packets import pack, unpack
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_numbered_documents,
    generate_text,
    with_conflicting_columns,
    words,
)

TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        generate_text(seed, 150, 300)
        + " of the hot pair of the "
        + generate_text(-seed, 3)
        for seed in range(60)
    ),
    *(f"of the {generate_text(seed, 1)} " * 30 for seed in range(100)),
]
HELD_OUT_TEXTS = [generate_text(seed, 200, 900) for seed in range(100, 110)] + [
    "of the of the",
    "Never seen",
]


def compute_reference_scores(
    training_texts, texts, order, discount, rounded=lambda p: CODE_VALUES[quantise(p)]
):
    """Yield expected scores from a dictionary-based implementation of the n-gram model."""

    def tokenise(text):
        return [" start", *words(text, lower=True), " end"]

    counts = Counter(
        tuple(sequence[pos : pos + n])
        for sequence in map(tokenise, training_texts)
        for n in range(1, order + 1)
        for pos in range(len(sequence) - n + 1)
    )
    successor_counts = Counter(ngram[:-1] for ngram in counts)
    total = sum(len(tokenise(text)) - 1 for text in training_texts) + max(
        successor_counts[()], 1
    )
    for sequence in map(tokenise, texts):
        n_known = base_score = score = 0
        for pos, word in list(enumerate(sequence))[1:]:
            probability = (counts[word,] + 1) / total
            n_known = n_known + (counts[word,] > 0)
            base_score = base_score + math.log10(probability)
            for n in range(1, min(order - 1, pos) + 1):
                if context_count := counts[context := tuple(sequence[pos - n : pos])]:
                    discounted = rounded(
                        max(counts[*context, word] - discount, 0) / context_count
                    )
                    probability = (
                        discounted
                        + rounded(discount * successor_counts[context] / context_count)
                        * probability
                    )
            score += math.log10(min(probability, 1))
        yield {
            "n_tokens": len(sequence) - 1,
            "n_known": n_known,
            "base_score": base_score,
            "score": score,
        }


def scores(docs, model):
    return collect_sorted_by_id(score_texts(docs, model))


@pytest.mark.parametrize(
    ("order", "discount", "split"),
    [
        (3, 1.0, {"shard_tokens": 700, "coded_words": 40}),
        (3, 0.75, {"shard_tokens": 700, "coded_words": 40}),
        (4, 0.7, {"shard_tokens": 900}),
        (2, 1.0, {}),
    ],
)
def test_scores_match_reference_regardless_of_sharding(spark, order, discount, split):
    training_df = with_conflicting_columns(
        make_numbered_documents(spark, TRAINING_TEXTS)
    )
    model = train_language_model(training_df, order=order, discount=discount, **split)
    assert order == 2 or (model.layout.hot_parents >= 0).any()
    texts = TRAINING_TEXTS + HELD_OUT_TEXTS
    expected = compute_reference_scores(TRAINING_TEXTS, texts, order, discount)
    actual = scores(
        with_conflicting_columns(make_numbered_documents(spark, texts)), model
    )
    assert actual == [
        pytest.approx({"doc_id": i} | row) for i, row in enumerate(expected)
    ]


def test_singleton_ngrams_are_stored_and_increase_score(spark):
    model = train_language_model(make_numbered_documents(spark, ["a b c d"]))
    tries = [
        map_arrays(model.uri, f"{shard}.trie") for shard in np.flatnonzero(model.filled)
    ]
    assert [sum(len(trie[f"probabilities{n}"]) for trie in tries) for n in (1, 2)] == [
        5,
        4,
    ]
    original, reordered = scores(
        make_numbered_documents(spark, ["a b c d", "d c b a"]), model
    )
    assert original["base_score"] == pytest.approx(reordered["base_score"])
    assert original["score"] > original["base_score"] > reordered["score"]


@pytest.mark.parametrize("discount", [0.75, 1.0])
def test_quantisation_error_is_within_tolerance(discount):
    exact_scores = compute_reference_scores(
        TRAINING_TEXTS, HELD_OUT_TEXTS[:10], 3, discount, rounded=float
    )
    for quantised, exact in zip(
        compute_reference_scores(TRAINING_TEXTS, HELD_OUT_TEXTS[:10], 3, discount),
        exact_scores,
        strict=True,
    ):
        assert quantised["score"] == pytest.approx(exact["score"], rel=0.005)


def test_loaded_model_scores_long_texts_and_null_or_duplicate_ids(spark, tmp_path):
    train_language_model(make_numbered_documents(spark, TRAINING_TEXTS), str(tmp_path))
    model = load_language_model(spark, str(tmp_path))
    rows = [
        (-5, generate_text(1, 60_000)),
        (7, "of the hot pair"),
        (8, "pair hot the of"),
        (None, "x"),
    ]
    duplicated_df = make_documents(spark, rows).union(make_documents(spark, rows))
    reference_scores = compute_reference_scores(
        TRAINING_TEXTS, [text for _, text in rows], 3, 0.75
    )
    expected = [
        pytest.approx({"doc_id": i} | row)
        for (i, _), row in zip(rows, reference_scores)
    ]
    actual = scores(duplicated_df, model)
    assert actual[0::2] == actual[1::2] == expected
    assert actual[2]["score"] > actual[4]["score"] + 3


def test_batched_scoring_preserves_rows_and_scores(spark):
    model = train_language_model(make_numbered_documents(spark, TRAINING_TEXTS))
    docs = make_numbered_documents(spark, HELD_OUT_TEXTS)
    single_batch_rows = collect_sorted_by_id(score_texts(docs, model, waves=1))
    assert len(single_batch_rows) == len(HELD_OUT_TEXTS)
    assert collect_sorted_by_id(score_texts(docs, model, waves=3)) == [
        pytest.approx(row) for row in single_batch_rows
    ]
    with pytest.raises(ValueError, match="waves"):
        score_texts(docs, model, waves=0)


def test_training_and_scoring_handle_empty_input(spark):
    model = train_language_model(make_numbered_documents(spark, []))
    assert scores(make_numbered_documents(spark, []), model) == []
    assert scores(make_numbered_documents(spark, ["a b"]), model) == [
        {"doc_id": 0, "n_tokens": 3, "n_known": 0, "base_score": 0, "score": 0}
    ]


@given(
    st.lists(st.integers(0, 50) | st.integers(0, 2**45)),
    st.lists(st.integers(0, 2**46)),
)
def test_elias_fano_round_trips_and_finds_successors(values, probes):
    values = np.array(sorted(values), np.int64)
    sequence = EliasFano(encode(values))
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    probes = np.concatenate([np.array(probes, np.int64), values, values + 1])
    assert (
        sequence.successor(probes).tolist() == np.searchsorted(values, probes).tolist()
    )


def test_elias_fano_is_compact():
    values = np.sort(np.random.default_rng(0).integers(0, 2**26, 2**16))
    assert 8 * len(encode(values)) / len(values) < 12.1


@given(
    st.lists(
        st.tuples(*[st.sampled_from([0, 255, 256, 2**24 - 1, 2**24, 2**64 - 1])] * 3)
    )
)
def test_packets_round_trip(columns):
    matrix = np.array(columns, np.uint64).reshape(-1, 3).T
    assert np.array_equal(unpack(pack(matrix)), matrix)
