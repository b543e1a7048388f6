"""Tests for the byte-level network and the quality filter."""

import numpy as np
import pyarrow as pa
import pytest

from shelfledger.llm.batches import create_broadcast_df
from shelfledger.llm.filters.byte_network import ByteNetwork, sample_chunks_evenly
from shelfledger.llm.filters.quality import (
    drop_low_quality,
    score_quality,
    train_quality_network,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_keeps,
    collect_sorted_by_id,
    make_corpus,
    prose,
)

_LABELS_SCHEMA = "doc_id long, quality int"


def clean(words, seed):
    return " ".join(prose(words, seed))


def junk(words, seed):
    return "!! ".join(prose(words, seed)).upper()


@pytest.fixture(scope="module")
def network(spark):
    texts = [(clean if seed % 2 else junk)(20 + seed, seed) for seed in range(80)]
    labels = [
        *((seed, seed % 2) for seed in range(80)),
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return train_quality_network(
        make_corpus(spark, texts),
        create_broadcast_df(spark, labels, _LABELS_SCHEMA),
        max_examples=60,
        steps=60,
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    shapes = (weights.shape for weights in vars(ByteNetwork.untrained()).values())
    model = ByteNetwork(*(rng.normal(0, 0.3, shape) for shape in shapes))
    texts = pa.array([clean(20, 0), junk(10, 1), ""])
    labels = np.array([1, 0, 1])
    gradient = model.gradient(sample_chunks_evenly(texts, 1), labels)

    def compute_loss(name, weights):
        scores = ByteNetwork(**vars(model) | {name: weights}).probabilities(texts)
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, weights in vars(model).items():
        perturbation = rng.normal(0, 1e-7, weights.shape)
        central_difference = (
            compute_loss(name, weights + perturbation)
            - compute_loss(name, weights - perturbation)
        ) / 2
        assert central_difference == pytest.approx(
            (getattr(gradient, name) * perturbation).sum(), rel=1e-3
        ), name


def test_quality_filter_considers_full_text(spark, network):
    texts = [clean(200, 100), junk(200, 101)]
    texts += [
        clean(2000, 102) + junk(100_000, 103),
        junk(2000, 104) + clean(100_000, 105),
    ]
    docs_df = make_corpus(spark, [*texts, texts[0], texts[0]], [0, 1, 2, 3, 0, None])
    assert_keeps(drop_low_quality(docs_df, network), docs_df, [0, 0, 3])


def test_score_is_independent_of_other_rows_in_batch(spark, network):
    unbatched_scores = [
        network.probabilities(pa.array([text or ""]))[0] for text in EDGE_CASE_TEXTS
    ]
    scores = [
        row.score
        for row in collect_sorted_by_id(
            score_quality(make_corpus(spark, EDGE_CASE_TEXTS), network)
        )
    ]
    assert (
        scores == pytest.approx(unbatched_scores, abs=1e-4)
        and 0 <= min(scores) <= max(scores) <= 1
    )


def test_all_documents_pass_without_training_examples(spark):
    docs_df = make_corpus(spark, [junk(30, 0), None])
    untrained_network = train_quality_network(
        docs_df, create_broadcast_df(spark, [], _LABELS_SCHEMA)
    )
    assert_keeps(drop_low_quality(docs_df, untrained_network), docs_df, [0, 1])
    assert score_quality(make_corpus(spark, []), untrained_network).collect() == []
