"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    block bucket class_id end hub ids keep_id kind node repeated row score shard slot spans start text_sha256
    unwanted_id
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "  Two  spaces,\ttab\r\nand a\x0bvertical tab\x1f no break ",
    "é é İ J̌ ΣΑΣ ß ﬁ Ａ 漢字 😀👩‍👩‍👧 \x00 � ▁mark▁ ▁",
    "it's 'tis we'LL... <|endoftext|>x<|startoftext|>. <s></s> 3.14 a.b,c!",
]


def prose(num_words: int, seed: int, vocabulary: int = 5000) -> list[str]:
    """Generate random alphabetic words."""
    rng = random.Random(seed)
    return [
        "".join(chr(97 + int(digit)) for digit in str(rng.randrange(vocabulary)))
        for _ in range(num_words)
    ]


def make_corpus(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Build a three-partition corpus with extra columns to expose name collisions. IDs start at 0 by default."""
    ids = list(range(len(texts)) if ids is None else ids)
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})
    )


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    """Collect the rows and sort them by the first column."""
    return sorted(df.collect(), key=lambda row: row[0])


def assert_keeps(
    filtered_df: DataFrame, docs_df: DataFrame, expected_ids: Sequence[int]
) -> None:
    """Assert that a filter retained exactly the expected documents, with every column unchanged."""
    rows_by_id = {row.doc_id: row for row in docs_df.collect()}
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_by_id(filtered_df) == [
        rows_by_id[doc_id] for doc_id in expected_ids
    ]
