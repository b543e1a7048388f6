"""Tests for the corpus jobs and pipeline on the sample tables."""

import hashlib
import html
import re
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from shelfledger.llm import jobs
from shelfledger.llm.definitions import EXACT_DUPLICATES_SQL, REPEATED_PASSAGES_SQL
from tests.llm.support import collect_sorted_by_id
from tests.llm.test_jaccard import brute_force as similar_classes
from tests.llm.test_personal_data import find_reference_spans
from tests.support.sql import assert_same_rows


def read_column_by_key(data_dir, table_name, key_col, value_col):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by(key_col)
    return dict(zip(table[key_col].to_pylist(), table[value_col].to_pylist()))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_column_by_key(sample_dir, "documents", "doc_id", "text")


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.exact_copies, EXACT_DUPLICATES_SQL),
        (jobs.repeated_passages, REPEATED_PASSAGES_SQL),
    ],
    ids=["exact_copies", "repeated_passages"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, sql):
    with duckdb.connect() as conn:
        conn.register("documents", pq.read_table(f"{sample_dir}/documents.parquet"))
        assert_same_rows(job(spark, sample_dir), conn.sql(sql).to_arrow_table())


def test_page_texts_match_article_elements(spark, sample_dir):
    pages = read_column_by_key(sample_dir, "pages", "page_id", "html")
    articles = (
        re.sub("<[^>]*>", " ", re.search("<article>(.*)</article>", page, re.S)[1])
        for page in pages.values()
    )
    expected = [" ".join(html.unescape(article).split()) for article in articles]
    assert [
        row[2:] for row in collect_sorted_by_id(jobs.page_texts(spark, sample_dir))
    ] == [(text, len(text)) for text in expected]


def test_token_files_report_checksum_per_document(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(
        str(jobs.resolve_tokenizer_path(jobs.WORD_TOKENIZER))
    )
    offset = 0
    for row, text in zip(
        collect_sorted_by_id(jobs.token_files(spark, sample_dir)),
        texts.values(),
        strict=True,
    ):
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [1]
        assert row[1:] == (
            offset,
            len(ids),
            zlib.crc32(b"".join(token_id.to_bytes(4, "little") for token_id in ids)),
        )
        offset += len(ids)


def test_piece_digests_match_sentencepiece(spark, sample_dir, texts):
    processor = SentencePieceProcessor(
        model_file=str(jobs.resolve_tokenizer_path(jobs.PIECE_MODEL))
    )
    for row, ids in zip(
        collect_sorted_by_id(jobs.piece_digests(spark, sample_dir)),
        processor.encode([*texts.values()]),
        strict=True,
    ):
        assert row[1:] == (
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(processor.decode(ids)),
        )


def test_quality_is_predicted_for_held_out_documents(spark, sample_dir):
    labels = read_column_by_key(sample_dir, "labels", "doc_id", "quality")
    rows = jobs.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_shards_are_balanced_and_colocate_duplicates(spark, sample_dir, texts):
    rows = jobs.document_shards(spark, sample_dir).collect()
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(8)
    ]
    assert sum(shard_sizes) == sum(len(text.encode()) + 1 for text in texts.values())
    assert max(shard_sizes) < 1.01 * min(shard_sizes)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


def test_personal_data_lists_base_spans_first_and_adds_only_secrets(
    spark, sample_dir, texts
):
    for row, text in zip(
        collect_sorted_by_id(jobs.personal_data(spark, sample_dir)),
        texts.values(),
        strict=True,
    ):
        base_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in find_reference_spans(text)
        ]
        secret_spans = [
            f"secret:{match.start(1)}:{match.end(1)}"
            for match in re.finditer(r'token = "(\w{20,})', text)
        ]
        spans = row.spans.split(",") if row.spans else []
        assert (sum(row[1:5]), row.base_sha256, spans[: len(base_spans)]) == (
            len(base_spans),
            sha256(",".join(base_spans)),
            base_spans,
        )
        assert set(secret_spans) <= set(spans) and all(
            span.startswith("secret") for span in spans[len(base_spans) :]
        )


def test_pipeline_applies_every_stage(spark, sample_dir, texts, tmp_path):
    result_df = corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    stage_tables = [
        pq.read_table(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    high_quality_ids, exact_dedup_ids, near_dedup_ids, decontaminated_ids = (
        sorted(table["doc_id"].to_pylist()) for table in stage_tables
    )
    labels = read_column_by_key(sample_dir, "labels", "doc_id", "quality")
    benchmark_items = read_column_by_key(
        sample_dir, "benchmark", "item_id", "text"
    ).values()

    assert all(
        table.column_names == pq.read_schema(f"{sample_dir}/documents.parquet").names
        for table in stage_tables
    )
    assert sum(
        (doc_id in high_quality_ids) == label for doc_id, label in labels.items()
    ) >= 0.98 * len(labels)
    assert exact_dedup_ids == sorted(
        {texts[doc_id]: doc_id for doc_id in high_quality_ids}.values()
    )
    cluster_assignments = similar_classes([texts[doc_id] for doc_id in exact_dedup_ids])
    assert near_dedup_ids == [
        exact_dedup_ids[i]
        for i, cluster_id, _ in cluster_assignments
        if i == cluster_id
    ]
    assert decontaminated_ids == [
        doc_id
        for doc_id in near_dedup_ids
        if not any(item in texts[doc_id] for item in benchmark_items)
    ]
    assert [
        row.doc_id for row in collect_sorted_by_id(result_df.select("doc_id"))
    ] == decontaminated_ids


def test_pipeline_accepts_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
