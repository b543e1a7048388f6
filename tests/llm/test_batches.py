"""Tests for Arrow rebatching, word splitting and the token ID cache."""

from itertools import pairwise

import pyarrow as pa

from shelfledger.llm.batches import get_string_buffers, rebatch_by_bytes
from shelfledger.llm.words import (
    TokenCache,
    split_at_boundaries,
    pack_token_ids,
    split_words,
)
from tests.llm.support import EDGE_CASE_TEXTS, prose


def test_rebatching_is_independent_of_input_batch_size():
    texts = ["x" * size for size in [436] * 10 + [50_000, 0]]
    table = pa.table({"text": texts})
    for rows_per_batch in (1, 3, 100):
        batches = list(rebatch_by_bytes(table.to_batches(rows_per_batch), size=2000))
        assert [len(batch) for batch in batches] == [4, 4, 3, 1]
        assert pa.Table.from_batches(batches).equals(table)


def test_words_are_split_on_ascii_whitespace_only():
    texts = EDGE_CASE_TEXTS[1:]
    words = split_words(pa.array(texts))
    word_bytes = words.vocabulary.cast(pa.binary()).take(words.codes).to_pylist()
    assert [word_bytes[start:end] for start, end in pairwise(words.offsets)] == [
        text.encode().split() for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids():
    cache = TokenCache(
        lambda words: pack_token_ids(map(list, words.to_pylist())), max_bytes=2000
    )
    for seed in range(20):
        content, offsets = get_string_buffers(
            pa.array([" ".join(prose(200, seed, 300)), ""])
        )
        ids, id_offsets = cache.ids_of(
            split_at_boundaries(content, offsets, content[1:] == ord(" "))
        )
        assert (ids.tolist(), id_offsets.tolist()) == (
            content.tolist(),
            offsets.tolist(),
        )
