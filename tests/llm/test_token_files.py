"""Tests for the range coder, the per-word text encoder, and token file I/O."""

from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from shelfledger.llm.jobs import WORD_TOKENIZER, resolve_tokenizer_path
from shelfledger.llm.tokens.encoder import TextEncoder
from shelfledger.llm.tokens.files import read_token_files, write_token_files
from shelfledger.llm.tokens.range_coder import (
    MAX_ALPHABET,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, prose

_FRAGMENTS = st.sampled_from(
    [*EDGE_CASE_TEXTS[1:], *"aZ .'\n|<>É×ÿ̸́", "'s", "<|endoftext|>"]
) | st.text(max_size=3)


@pytest.mark.parametrize("count", [0, 1, 2, 511, 512, 513, 100_003])
@pytest.mark.parametrize("alphabet", [1, 3, MAX_ALPHABET])
def test_block_encoding_round_trips(count, alphabet):
    token_ids = np.random.default_rng(count).integers(alphabet, size=count)
    assert decode_block(encode_block(token_ids)).tolist() == token_ids.tolist()


def test_each_context_order_achieves_expected_compression():
    rng = np.random.default_rng(0)
    order0_ids = rng.integers(16, size=100_000) * 1000
    order1_ids = np.tile(rng.permutation(1000), 100)
    order2_ids = [1, 1]
    while len(order2_ids) < 100_000:
        order2_ids.append((order2_ids[-1] + order2_ids[-2]) % 263)
    bits_per_token = [
        8 * len(encode_block(np.array(ids))) / len(ids)
        for ids in (order0_ids, order1_ids, order2_ids)
    ]
    assert (
        bits_per_token[0] < 4.6 and bits_per_token[1] < 0.7 and bits_per_token[2] < 0.7
    )


def test_detects_corruption_at_any_byte():
    block = encode_block(np.arange(50))
    for offset in range(len(block)):
        # Deliberately corrupt the block by truncating it or flipping a bit.
        for corrupt_block in (
            block[:offset],
            block[:offset] + bytes([block[offset] ^ 4]) + block[offset + 1 :],
        ):
            with pytest.raises(CorruptBlockError):
                decode_block(corrupt_block)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer_json = resolve_tokenizer_path(name).read_text(encoding="utf-8")
    encoder = TextEncoder(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, max_examples=300)
    @given(st.lists(st.lists(_FRAGMENTS).map("".join), min_size=1))
    def assert_matches_reference(texts):
        token_ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            token_ids[start:end].tolist() for start, end in pairwise(offsets)
        ] == expected

    assert_matches_reference()


def test_token_files_contain_all_documents_in_order(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(prose(50_000, 0)),
        *(" ".join(prose(300, seed)) for seed in range(60)),
        "so",
        "so",
    ]
    doc_ids = [*range(len(texts) - 2), 1000, 1000]
    docs_df = make_corpus(spark, [*texts, "no id"], [*doc_ids, None])
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    write_token_files(
        docs_df,
        str(tmp_path),
        tokenizer_path,
        1,
        part_bytes=100_000,
        block_bytes=10_000,
    )

    reference_tokenizer = Tokenizer.from_file(str(tokenizer_path))
    token_ids = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]
    expected = list(
        zip(
            doc_ids,
            accumulate(map(len, token_ids), initial=0),
            map(len, token_ids),
            token_ids,
        )
    )
    assert sorted(read_token_files(spark, str(tmp_path)).collect()) == expected
    packed_rows = sorted(read_token_files(spark, str(tmp_path), packed=True).collect())
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in packed_rows] == token_ids
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs_df, str(tmp_path), tokenizer_path, 1)


def test_empty_corpus_round_trips(spark, tmp_path):
    write_token_files(
        make_corpus(spark, []), str(tmp_path), resolve_tokenizer_path(WORD_TOKENIZER), 1
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
