"""Tests for detecting benchmark contamination by edit distance."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfledger.llm.batches import lengths_to_offsets, create_broadcast_df
from shelfledger.llm.filters.decontamination import (
    drop_contaminated,
    find_leaks,
    mark_contaminated,
)
from shelfledger.llm.filters.edit_search import (
    ItemIndex,
    EditTolerance,
    substring_edit_distance,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_keeps,
    collect_sorted_by_id,
    make_corpus,
    prose,
)

_ITEMS_SCHEMA = "item_id long, text string"


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for _ in range(num_edits):
        pos, (num_deleted, num_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        words[pos : pos + num_deleted] = [rng.getrandbits(64)] * num_inserted
    return words


@given(
    st.text("abc", min_size=1, max_size=80),
    st.text("abc", max_size=100),
    st.integers(1, 9),
)
def test_edit_distance_matches_dynamic_programming(item, text, strip_words):
    row = [0] * (len(text) + 1)
    for i, item_char in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (item_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    assert (
        substring_edit_distance(item, text)
        == substring_edit_distance(item, text, strip_words)
        == min(row)
    )


def test_search_meets_target_recall_at_max_edit_distance():
    rng, tolerance = random.Random(0), EditTolerance()
    items = [
        [rng.getrandbits(64) for _ in range(rng.randint(3, 120))] for _ in range(500)
    ]
    texts = [
        [7] * rng.choice([0, 30])
        + apply_random_edits(item, tolerance.edits(len(item)), rng)
        + [9] * rng.choice([0, 30])
        for item in items
    ]
    index = ItemIndex([np.array(item, np.uint64) for item in items], tolerance)
    matches = index.search(
        np.array(sum(texts, []), np.uint64), lengths_to_offsets(list(map(len, texts)))
    )
    for text_idx, item_idx, distance in matches:
        assert (item_idx, distance) == (
            text_idx,
            substring_edit_distance(items[item_idx], texts[text_idx]),
        )
    assert len(matches) >= 0.98 * len(items)


@pytest.mark.parametrize("length", [128, 129, 1000, 5000])
def test_search_finds_long_items_up_to_max_edit_distance(length):
    rng = random.Random(length)
    max_edits = EditTolerance().edits(length)
    item = [rng.getrandbits(64) for _ in range(length)]
    edited_item = apply_random_edits(item, max_edits, rng)
    texts = [
        [7] * 3 * length + item + [9] * 50,
        item[max_edits:],
        item[:-max_edits],
        edited_item,
        item[max_edits + 1 :],
    ]
    index = ItemIndex(
        [np.array(words, np.uint64) for words in ([], [1, 2, 3], item)], EditTolerance()
    )
    matches = index.search(
        np.array(sum(texts, []), np.uint64), lengths_to_offsets(list(map(len, texts)))
    )
    assert sorted(matches) == [
        (0, 2, 0),
        (1, 2, max_edits),
        (2, 2, max_edits),
        (3, 2, substring_edit_distance(item, edited_item)),
    ]


def test_leaks_are_detected_in_every_block(spark):
    item, other_item = prose(40, 1), prose(20, 2)
    texts = [
        " ".join(prose(50_000, 3) + item + prose(10, 4)),
        "!! | ".join(item).upper(),
        " ".join(item[:10] + ["changed"] + item[11:30] + item[31:])
        + "\n"
        + " ".join(other_item),
        " ".join(item[:20]),
        " ".join(item[20:]),
        " ".join(reversed(item)),
        *EDGE_CASE_TEXTS,
    ]
    items = [
        (1, " ".join(item)),
        (2, " ".join(other_item)),
        (3, None),
        (4, " ... "),
        (None, "Two spaces"),
    ]
    docs_df = make_corpus(spark, texts)
    benchmark_df = create_broadcast_df(spark, items, _ITEMS_SCHEMA)
    leaks = find_leaks(docs_df, benchmark_df, block_characters=200).collect()
    assert sorted(leaks) == [(0, 1, 0), (1, 1, 0), (2, 1, 2), (2, 2, 0), (10, None, 0)]
    assert collect_sorted_by_id(mark_contaminated(docs_df, benchmark_df))[2:4] == [
        (2, True, 2, 2, 0),
        (3, False, 0, None, None),
    ]
    assert_keeps(
        drop_contaminated(docs_df, benchmark_df), docs_df, [3, 4, 5, 6, 7, 8, 9, 11, 12]
    )


def test_empty_inputs_produce_no_leaks(spark):
    docs_df = make_corpus(spark, ["a b c", "a b c"], [1, 1])
    assert_keeps(
        drop_contaminated(docs_df, create_broadcast_df(spark, [], _ITEMS_SCHEMA)),
        docs_df,
        [1, 1],
    )
    assert_keeps(
        drop_contaminated(
            docs_df, create_broadcast_df(spark, [(1, "")], _ITEMS_SCHEMA)
        ),
        docs_df,
        [1, 1],
    )
    assert (
        mark_contaminated(
            make_corpus(spark, []),
            create_broadcast_df(spark, [(1, "a b c")], _ITEMS_SCHEMA),
        ).collect()
        == []
    )
