"""Tests for substring deduplication against a brute-force reference implementation."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, count_if

from shelfledger.llm.dedup.automaton import SuffixAutomaton
from shelfledger.llm.dedup.leads import deal_windows, match_windows
from shelfledger.llm.dedup.substrings import (
    remove_repeated_passages,
    replicate_skewed_shards,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted_by_id, make_corpus, prose

_SIZE_CONFIGS = {
    "broadcast": {},
    "mixed": {"shard_words": 300, "broadcast_words": 1000},
    "replicated": {"shard_words": 300, "broadcast_words": 0, "replica_words": 200},
}


def brute_force(texts, width=13):
    seen, rows = set(), []
    for doc_id, text in enumerate(texts):
        words = (text or "").encode().split()
        windows = [
            tuple(words[pos : pos + width]) for pos in range(len(words) - width + 1)
        ]
        removed_positions = {
            pos + offset
            for pos, window in enumerate(windows)
            if window in seen
            for offset in range(width)
        }
        seen.update(windows)
        deduped_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        rows.append((doc_id, deduped_text.decode(), len(words), len(removed_positions)))
    return rows


@given(
    st.lists(st.text("abc", max_size=12), max_size=5),
    st.text("abcd", max_size=20),
    st.integers(0, 5),
)
def test_matching_statistics_count_only_earlier_documents(passages, text, query_doc_id):
    automaton = SuffixAutomaton()
    for doc_id, passage in enumerate(passages):
        automaton.add(doc_id, passage)
    earlier_text = "|".join(passages[:query_doc_id])
    expected = [
        max(n for n in range(end + 1) if text[end - n : end] in earlier_text)
        for end in range(1, len(text) + 1)
    ]
    assert list(automaton.matching_statistics(text, query_doc_id)) == expected


@pytest.mark.parametrize("sizes", _SIZE_CONFIGS.values(), ids=_SIZE_CONFIGS)
def test_deduplicated_text_matches_brute_force(spark, sizes):
    rng = random.Random(0)
    source_words = prose(1000, 0)
    passages = [
        source_words[pos : pos + rng.choice([5, 12, 13, 40])] for pos in range(950)
    ]
    overlapping_docs = [sum(rng.sample(passages, 6), []) for _ in range(60)]
    small_vocab_docs = [prose(150, seed, vocabulary=2) for seed in range(20)]
    long_docs = [
        prose(30_000, 1),
        prose(300, 2) + prose(20_000, 1),
        ["la"] * 5000,
        ["la"] * 12,
        ["la"] * 700,
    ]
    texts = [
        *map(" ".join, overlapping_docs + small_vocab_docs + long_docs),
        "\n\t".join(source_words),
        " ".join(source_words).upper(),
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    rows = collect_sorted_by_id(
        remove_repeated_passages(make_corpus(spark, texts), **sizes)
    )
    assert [row[:4] for row in rows] == brute_force(texts)
    assert all(
        row.n_removed == sum(end - start for start, end in row.removed) for row in rows
    )


def distribute_duplicates(doc_ids, buckets):
    """Return (bucket, packed windows) rows for documents with identical text, processed in batches of 20."""
    texts = [" ".join(prose(100, 0))] * 20
    batches = (
        pa.record_batch({"doc_id": doc_ids[start : start + 20], "text": texts})
        for start in range(0, len(doc_ids), 20)
    )
    return [
        row
        for batch in batches
        for columns in deal_windows([batch], 13, buckets)
        for row in zip(*columns)
    ]


def test_large_duplicate_group_does_not_skew_buckets():
    bucket_sizes = Counter()
    for bucket, packed_windows in distribute_duplicates(list(range(2000)), buckets=50):
        bucket_sizes[bucket] += len(packed_windows)
    assert max(bucket_sizes.values()) < 0.1 * bucket_sizes.total()


@pytest.mark.parametrize("portion_bytes", [1, 50_000, 10**9])
def test_duplicate_windows_match_earlier_document_for_any_chunk_size(portion_bytes):
    buckets, packed_windows = zip(
        *distribute_duplicates(random.Random(0).sample(range(200), 200), buckets=1)
    )
    match_batches = match_windows(
        [pa.record_batch({"bucket": buckets, "windows": packed_windows})], portion_bytes
    )
    matches = [match for columns in match_batches for match in zip(*columns)]
    assert {match[:2] for match in matches} == {
        (doc_id, pos) for doc_id in range(1, 200) for pos in range(88)
    }
    assert all(
        source_id < doc_id and source_pos == pos
        for doc_id, pos, source_id, source_pos in matches
    )


def test_skewed_shard_is_split_into_replicas_that_each_contain_the_original(spark):
    spans_df = spark.range(1001).selectExpr(
        "7L AS shard", "id = 0 AS is_original", "id AS doc_id", "0 AS start"
    )
    shard_loads_df = spark.createDataFrame([(7, 20_000)], "shard long, demand long")
    replicas = replicate_skewed_shards(
        spans_df, shard_loads_df, replica_words=2000
    ).groupBy("shard")
    _, original_counts, candidate_counts = zip(
        *replicas.agg(count_if("is_original"), count_if(~col("is_original"))).collect()
    )
    assert original_counts == (1,) * 10
    assert sum(candidate_counts) == 1000 and max(candidate_counts) < 150


def test_rows_with_same_doc_id_do_not_match_each_other(spark):
    text = " ".join(prose(20, 0))
    rows = collect_sorted_by_id(
        remove_repeated_passages(
            make_corpus(spark, [text] * 5, [-1, -1, 2**40, 2**40, None])
        )
    )
    assert [(row.doc_id, row.n_removed) for row in rows] == [
        (-1, 0),
        (-1, 0),
        (2**40, 20),
        (2**40, 20),
    ]


@pytest.mark.parametrize("texts", [[], [None, "too short"]])
def test_removes_nothing_when_corpus_has_no_windows(spark, texts):
    assert [
        row[:4]
        for row in collect_sorted_by_id(
            remove_repeated_passages(make_corpus(spark, texts))
        )
    ] == brute_force(texts)
