import random
from itertools import combinations

import numpy as np
import pytest

from forecast_lake.llm import signature_tree
from forecast_lake.llm.jaccard_join import (
    SimilarityConfig,
    _Join,
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_pairs,
)
from forecast_lake.llm.words import counts_to_offsets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_numbered_documents,
    generate_text,
    with_conflicting_columns,
    words,
)


def apply_random_edits(text, seed, n_edits):
    rng, tokens = random.Random(seed), text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + rng.randint(0, 1)] = [
            f"edit{rng.randrange(50)}"
        ] * rng.randint(0, 1)
    return " ".join(tokens)


def make_corpus():
    """Build texts with duplicates, edits around the threshold, transitive matches and shared passages."""
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two words",
        "a a a a a",
        "a b c d e",
        "a b c d e f",
    ]
    for seed in range(12):
        original = generate_text(seed, 20 + 25 * seed)
        texts += [
            apply_random_edits(original, variant, variant % 7) for variant in range(10)
        ]
    texts += [
        apply_random_edits(generate_text(50, 120), variant, 1 + variant % 5)
        for variant in range(120)
    ]
    chain_tokens = generate_text(60, 400).split()
    texts += [" ".join(chain_tokens[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        generate_text(70, 60) + " " + generate_text(100 + seed, seed)
        for seed in range(40)
    ]
    random.Random(0).shuffle(texts)
    return texts


def make_shingle_set(text, shingle_size):
    tokens = words(text, lower=True)
    starts = range(max(len(tokens) - shingle_size + 1, min(len(tokens), 1)))
    return frozenset(tuple(tokens[start : start + shingle_size]) for start in starts)


def brute_force_similar_pairs(sets, threshold_percent):
    pairs = combinations(enumerate(sets), 2)
    overlaps = ((i, j, len(a & b), len(a | b)) for (i, a), (j, b) in pairs if a and b)
    return {
        overlap
        for overlap in overlaps
        if 100 * overlap[2] >= threshold_percent * overlap[3]
    }


def compute_reference_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for i, j, *_ in edges:
        low, high = sorted((labels[i], labels[j]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(4, 85, block_shingles=900), SimilarityConfig()]
)
def test_near_duplicate_groups_match_brute_force(cluster_like, similarity):
    texts = make_corpus()
    shingle_sets = [make_shingle_set(text, similarity.words) for text in texts]
    rows = collect_sorted_by_id(
        group_near_duplicates(make_numbered_documents(cluster_like, texts), similarity)
    )
    assert [row["n_shingles"] for row in rows] == list(map(len, shingle_sets))
    assert [row["representative_id"] for row in rows] == [
        shingle_sets.index(shingles) if shingles else i
        for i, shingles in enumerate(shingle_sets)
    ]
    expected = compute_reference_components(
        len(shingle_sets), brute_force_similar_pairs(shingle_sets, similarity.percent)
    )
    assert [row["component_id"] for row in rows] == expected


def test_similar_representative_pairs_match_brute_force(spark):
    texts = make_corpus()
    shingle_sets = [make_shingle_set(text, 3) for text in texts]
    representatives = [
        shingles if shingle_sets.index(shingles) == i else frozenset()
        for i, shingles in enumerate(shingle_sets)
    ]
    pairs = find_similar_pairs(
        make_numbered_documents(spark, texts),
        SimilarityConfig(3, 70, block_shingles=3000),
    ).collect()
    assert sorted(map(tuple, pairs)) == sorted(
        brute_force_similar_pairs(representatives, 70)
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    long_text = generate_text(1, 80_000)
    at_threshold = [
        (6, "a b c d e f g h"),
        (7, "a b c d e f g h i"),
        (8, "a b c d e f g"),
    ]
    rows = [
        (3, long_text),
        (2, apply_random_edits(long_text, 0, 50)),
        (4, None),
        (5, None),
        (None, long_text),
        (3, long_text),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows + at_threshold * 2))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert [row["doc_id"] for row in collect_sorted_by_id(deduplicated_df)] == [
        2,
        4,
        5,
        6,
        8,
        None,
    ]


def test_texts_sharing_only_common_phrases_are_not_candidates(spark):
    # Synthetic texts: each phrase recurs across the corpus, but rarely within a single partition.
    rng = random.Random(0)
    common_words = [f"word{i}" for i in range(16)]
    texts = [
        " ".join(
            [
                *rng.choices(common_words, k=120),
                *(f"rare{doc_id}x{pos}" for pos in range(60)),
            ]
        )
        for doc_id in range(600)
    ]
    join = _Join.prepare(
        make_numbered_documents(spark, texts).repartition(12), SimilarityConfig(4, 85)
    )
    assert join.members.count() == 0


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(make_numbered_documents(spark, [])).collect() == []


def test_dissimilar_variants_are_not_compared_with_every_near_duplicate(monkeypatch):
    comparison_counts = []
    original_may_link = signature_tree.Level.may_link

    def spy_may_link(level, a, b, percent):
        comparison_counts.append(len(a))
        return original_may_link(level, a, b, percent)

    monkeypatch.setattr(signature_tree.Level, "may_link", spy_may_link)
    rng, sets = random.Random(0), [list(range(400))]
    for variant in range(1, 2001):
        n_replaced = 4 if variant % 2 else 40
        unique_tokens = range(1000 * variant, 1000 * variant + n_replaced)
        sets.append([*sorted(rng.sample(range(400), 400 - n_replaced)), *unique_tokens])
    tokens = np.array(sets, np.uint64).ravel()
    offsets = counts_to_offsets([400] * len(sets))
    edges = list(signature_tree.similar_sets(tokens, offsets, 85, np.arange(len(sets))))
    assert {node for edge in edges for node in edge[:2]} == {0, *range(1, 2001, 2)}
    assert sum(comparison_counts) < 25 * len(sets)


@pytest.mark.parametrize("seed", range(12))
def test_signature_tree_has_no_false_negatives_with_saturated_bitmaps(
    seed, monkeypatch
):
    monkeypatch.setattr(signature_tree, "_BITS_PER_TOKEN", seed % 3)
    rng = random.Random(seed)
    base_sets = [set(rng.sample(range(900), rng.randint(1, 200))) for _ in range(5)]
    extras = (rng.sample(range(900), rng.randint(0, 30)) for _ in range(70))
    sets = [rng.choice(base_sets).union(extra) for extra in extras]
    tokens = np.array(
        [token for token_set in sets for token in sorted(token_set)], np.uint64
    )
    offsets = counts_to_offsets(list(map(len, sets)))
    expected = brute_force_similar_pairs(sets, 75)

    actual = signature_tree.similar_sets(tokens, offsets, 75)
    assert sorted((min(i, j), max(i, j), n) for i, j, n in actual) == sorted(
        edge[:3] for edge in expected
    )
    spanning_edges = list(
        signature_tree.similar_sets(tokens, offsets, 75, np.arange(len(sets)))
    )
    labels = compute_reference_components(len(sets), expected)
    assert compute_reference_components(len(sets), spanning_edges) == labels
    assert len(spanning_edges) == len(sets) - len(set(labels))
