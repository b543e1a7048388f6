"""Tests for the n-gram Jaccard similarity join against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfledger.llm.dedup.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
)
from shelfledger.llm.dedup.minhash import (
    Banding,
    compute_ngram_sets,
    pairwise_intersection_sizes,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_keeps,
    collect_sorted_by_id,
    make_corpus,
    prose,
)


def brute_force(texts):
    word_lists = [(text or "").lower().encode().split() for text in texts]
    ngram_sets = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        for words in word_lists
    ]
    cluster_ids, degrees = list(range(len(texts))), [0] * len(texts)
    for i, j in combinations(range(len(texts)), 2):
        if 5 * len(ngram_sets[i] & ngram_sets[j]) >= 4 * len(
            ngram_sets[i] | ngram_sets[j]
        ):
            degrees[i] += 1
            degrees[j] += 1
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return list(zip(range(len(texts)), cluster_ids, degrees))


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(block_documents=7)],
    ids=["whole", "tiled"],
)
def test_clusters_and_degrees_match_brute_force(spark, similarity):
    rng = random.Random(1)
    base_words = prose(150, 1)
    chain_words = prose(400, 2)
    near_duplicates = [
        [f"x{i}" if rng.random() < 0.01 else word for word in base_words]
        for i in range(80)
    ]
    sliding_windows = [chain_words[start : start + 100] for start in range(0, 300, 8)]
    threshold_docs = [prose(104, 3), prose(84, 3), prose(104, 4), prose(83, 4)]
    long_docs = [prose(60_000, 5), prose(59_000, 5)]
    texts = [
        *map(" ".join, near_duplicates + sliding_windows + threshold_docs + long_docs),
        "\n".join(base_words).upper(),
    ]
    texts += [*EDGE_CASE_TEXTS, "one", "one one"]
    rng.shuffle(texts)
    assert collect_sorted_by_id(
        jaccard_join(make_corpus(spark, texts), similarity)
    ) == brute_force(texts)


def test_rows_sharing_an_id_are_each_counted_once(spark):
    text_a = " ".join(prose(100, 1))
    text_b = " ".join(prose(100, 2))
    docs_df = make_corpus(
        spark,
        [text_a, text_a, text_a, text_b, text_a + " more", text_b + " more"],
        [1, 1, 1, 1, 2, 3],
    )
    assert sorted(jaccard_join(docs_df).collect()) == [
        (1, 1, 1),
        *[(1, 1, 3)] * 3,
        (2, 1, 3),
        (3, 1, 1),
    ]


def test_drop_near_duplicates_keeps_min_id_per_cluster(spark):
    text_a = " ".join(prose(100, 1))
    text_b = " ".join(prose(100, 2))
    docs_df = make_corpus(
        spark,
        [text_a + " more", text_a, text_a, text_b, None, text_b],
        [7, 8, 8, 9, 10, None],
    )
    assert_keeps(drop_near_duplicates(docs_df), docs_df, [7, 9, 10])


def test_empty_input_produces_no_clusters(spark):
    assert jaccard_join(make_corpus(spark, [])).collect() == []


def test_banding_achieves_expected_recall_at_threshold():
    banding = Banding.for_recall(0.8, 0.9, 64)
    texts = [
        " ".join(prose(num_words, seed, 10**9))
        for seed in range(1500)
        for num_words in (54, 44)
    ]
    keys = banding.keys(compute_ngram_sets(pa.array(texts), 5))
    assert banding.recall_at(0.8) >= 0.9
    assert (keys[::2] == keys[1::2]).any(axis=1).mean() == pytest.approx(
        banding.recall_at(0.8), abs=0.025
    )


def test_banding_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.9999, 8)


def test_intersection_sizes_count_rare_and_common_elements():
    rng = np.random.default_rng(0)
    sets = [
        np.flatnonzero(rng.random(6000) < np.linspace(0, 1, 6000)) for _ in range(40)
    ]
    intersection_sizes = pairwise_intersection_sizes(sets)
    for i, j in combinations(range(40), 2):
        assert intersection_sizes[i, j] == len(
            set(sets[i].tolist()) & set(sets[j].tolist())
        )
