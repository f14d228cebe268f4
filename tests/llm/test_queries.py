"""Tests for the corpus queries and pipeline on the sample tables."""

import zlib
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from curveledger.llm import queries, sql
from curveledger.llm.corpus import SCHEMAS, read_corpus, get_tokenizer_path
from curveledger.session import materialize
from tests.builders import make_arrow_table, collect_sorted
from tests.comparison import assert_matches_sql, connect
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, with_colliding_columns
from tests.llm.test_repeated_spans import brute_force_repeated_spans


@pytest.fixture(scope="module")
def sample(sample_data):
    return f"{sample_data}/sf0.001"


@pytest.fixture(scope="module")
def texts(sample):
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    ]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.quality_verdicts, sql.QUALITY_COUNTS),
        (queries.archived_pages, sql.FIRST_PAGES_BY_PAYLOAD),
        (queries.source_mix, sql.SOURCE_SIZES),
        (queries.nearest_embeddings, sql.NEAREST_EMBEDDINGS),
        (queries.near_duplicates, sql.NEAR_DUPLICATES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_matches_sql(spark, sample, query, statement):
    with connect(sample) as connection:
        sql_columns = connection.sql(statement).columns
    assert (
        assert_matches_sql(
            query(spark, sample).select(sql_columns).toArrow(), statement, sample
        )
        > 0
    )


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, sample, texts
):
    held_out_ids = [
        doc_id for doc_id, _ in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    ]
    scores = queries.language_model_scores(spark, sample).toArrow()
    statement = (
        f"WITH held_out AS (SELECT unnest({held_out_ids})) FROM ({sql.UNIGRAM_SCORES})"
    )
    assert assert_matches_sql(scores.drop_columns("score"), statement, sample) == len(
        texts
    )
    held_out_scores = scores.filter(scores["held_out"]).to_pandas()
    assert held_out_scores.base_score.sum() < held_out_scores.score.sum() < 0


def test_repeated_passages_match_brute_force(spark, sample, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(removed_spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, retained_bytes, removed_spans in brute_force_repeated_spans(
            texts, 50
        )
    ]
    assert collect_sorted(queries.repeated_passages(spark, sample)) == expected


def test_packing_preserves_all_tokens_with_near_minimal_sequence_count(
    spark, sample, texts
):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    for doc_id, text in texts:
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        split_offsets = range((len(ids) - 1) % 2048 + 1, len(ids), 2048)
        pieces = enumerate(zip([0, *split_offsets], np.split(ids, split_offsets)))
        expected += [
            (doc_id, index, start, len(piece), zlib.crc32(piece))
            for index, (start, piece) in pieces
        ]
    packed_rows = collect_sorted(queries.packed_sequences(spark, sample))
    assert [row[:5] for row in packed_rows] == expected
    assert (
        len({row[5] for row in packed_rows})
        < sum(row[3] for row in packed_rows) / 2048 + 3
    )


def write_corpus(corpus_dir, rows):
    documents = [(doc_id, text, None, source, None) for doc_id, source, text in rows]
    pq.write_table(
        make_arrow_table(SCHEMAS["documents"], documents),
        corpus_dir / "documents.parquet",
    )
    labels = [(doc_id, 1, None) for doc_id, *_ in rows[:40]]
    pq.write_table(
        make_arrow_table(SCHEMAS["labels"], labels), corpus_dir / "labels.parquet"
    )
    return str(corpus_dir)


def test_secret_digest_covers_pattern_matches_and_spans_cover_all_findings(
    spark, tmp_path
):
    # These are fake test credentials.
    corpus_dir = write_corpus(
        tmp_path,
        [(1, None, f"é token={'a1' * 12} pwd='m4de-Up!v@lue9'"), (2, None, None)],
    )
    pattern_spans = "assign:2:32,hex:8:32"
    assert collect_sorted(queries.secret_findings(spark, corpus_dir)) == [
        (
            1,
            1,
            0,
            1,
            sha256(pattern_spans.encode()).hexdigest(),
            f"{pattern_spans},literal:38:52",
        ),
        (2, 0, 0, 0, sha256().hexdigest(), ""),
    ]


def test_every_pipeline_stage_takes_effect(spark, tmp_path):
    clean_rows = [
        (n, ["a", "b", "c", None][n % 4], generate_text(n, 200)) for n in range(80)
    ]
    # The token is a fake test credential.
    secret_row = (80, "a", generate_text(80, 200) + " token=madeUp123")
    near_duplicate_row = (81, "a", generate_text(3, 200) + " end")
    spam_row = (82, "a", generate_text(82, 400).replace(" ", "### "))
    edge_case_rows = [(90 + n, "a", text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    corpus_dir = write_corpus(
        tmp_path,
        [
            *clean_rows,
            clean_rows[0],
            secret_row,
            near_duplicate_row,
            spam_row,
            *edge_case_rows,
        ],
    )
    stage_dfs = [with_colliding_columns(read_corpus(spark, corpus_dir, "documents"))]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir), name))
    input_df, filtered_df, deduplicated_df, redacted_df, mixed_df, packed_df = stage_dfs

    assert [df.dtypes for df in stage_dfs[:-1]] == [input_df.dtypes] * 5
    assert collect_sorted(filtered_df, "doc_id") == [(n,) for n in (0, *range(82), 98)]
    assert collect_sorted(deduplicated_df, "doc_id") == [(n,) for n in (*range(81), 98)]
    redacted_text = secret_row[2].replace("madeUp123", "[REDACTED]")
    assert collect_sorted(
        redacted_df.join(deduplicated_df, "text", "left_anti"), "text", "n_chars"
    ) == [(redacted_text, len(redacted_text))]
    assert (
        dict(collect_sorted(mixed_df.groupBy("source").agg({"*": "count"})))["b"] == 40
    )
    assert collect_sorted(packed_df.where("piece = 0"), "doc_id") == collect_sorted(
        mixed_df, "doc_id"
    )


def test_pipeline_runs_on_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
