"""Tests for exact deduplication with a Bloom filter."""

import hashlib

import pytest
from pyspark.sql.functions import least, lit, sha2

from shelfledger.llm.dedup.exact import (
    MAX_FILTER_BLOCKS,
    RepeatFilter,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_keeps,
    collect_sorted_by_id,
    make_corpus,
)


@pytest.mark.parametrize("max_blocks", [MAX_FILTER_BLOCKS, 3])
def test_duplicate_groups_of_varying_size_match_brute_force(spark, max_blocks):
    duplicates = [
        f"group {size}"
        for size in (2, 3, 4, 8, 15, 16, 17, 32, 256)
        for _ in range(size)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *duplicates,
        "Group 2",
        "group 2 ",
        "x" * 2_000_000,
        "x" * 2_000_001,
        *map(str, range(300)),
    ]
    coalesced_texts = [text or "" for text in texts]
    max_id_by_text = {text: doc_id for doc_id, text in enumerate(coalesced_texts)}
    expected = [
        (
            doc_id,
            max_id_by_text[text],
            coalesced_texts.count(text),
            doc_id == max_id_by_text[text],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in enumerate(coalesced_texts)
    ]
    assert (
        collect_sorted_by_id(
            find_exact_duplicates(make_corpus(spark, texts), max_blocks)
        )
        == expected
    )


def test_unique_rows_pass_filter_without_shuffle(spark):
    hashed_df = spark.range(20_000).select(
        sha2(least("id", lit(19_900)).cast("string"), 256).alias("text_sha256")
    )
    unique_df, candidates_df = RepeatFilter.of(hashed_df).split(
        hashed_df, hashed_df["text_sha256"]
    )
    assert 100 <= candidates_df.count() < 600
    assert (
        "Exchange hashpartitioning"
        not in unique_df._jdf.queryExecution().executedPlan().toString()
    )


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    docs_df = make_corpus(
        spark, ["a", "a", "b", "b", None, "", "c", "no id"], [1, 2, 3, 3, 4, 5, 6, None]
    )
    assert_keeps(drop_exact_duplicates(docs_df), docs_df, [2, 3, 5, 6])


def test_empty_input_produces_no_duplicates(spark):
    assert find_exact_duplicates(make_corpus(spark, [])).collect() == []
