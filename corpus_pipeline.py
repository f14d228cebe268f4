"""Build packed training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Each stage takes the session, the previous stage's output and the corpus directory. Its result is materialized as
Parquet and read back by the next stage, so upstream stages are never recomputed.

Every stage processes the full text, accepts nulls in any column, and returns empty output for empty input. All but the
last preserve their input columns, including extra ones. Duplicate rows are treated identically until deduplication.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from curveledger.llm import corpus
from curveledger.llm.frames import make_unique_column_name
from curveledger.llm.mixing import mix_sources
from curveledger.llm.near_duplicates import drop_near_duplicates
from curveledger.llm.packing import pack_pieces
from curveledger.llm.quality import fit_log_ratios, filter_by_quality
from curveledger.llm.secret_scan import redact_secrets
from curveledger.llm.tokens import tokenize_and_split
from curveledger.session import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive, or dissimilar to the trusted documents (if any exist)."""
    trusted_docs = corpus.filter_trusted_documents(
        docs, corpus.read_corpus(spark, sf_dir, "labels")
    )
    return filter_by_quality(docs, fit_log_ratios(docs, trusted_docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (five-word shingles, similarity threshold 0.8).

    Documents with no words are always kept.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` for the redacted documents.

    Other rows, including those with null text, are unchanged.
    """
    original_col = make_unique_column_name(docs, "original")
    n_chars = when(col("text") != col(original_col), length("text")).otherwise(
        col("n_chars")
    )
    return (
        redact_secrets(docs.withColumn(original_col, col("text")))
        .withColumn("n_chars", n_chars)
        .drop(original_col)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Repeated documents keep their ``doc_id``."""
    return mix_sources(docs, **corpus.MIX_CONFIG)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each document copy, with its token IDs and position in a packed sequence.

    Null text is treated as empty.
    """
    chunks = tokenize_and_split(
        docs,
        corpus.get_tokenizer_path(),
        corpus.SEQUENCE_TOKENS,
        corpus.END_OF_DOCUMENT,
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")), corpus.SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a corpus directory."""
    docs = corpus.read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace("_", "-"))
    return docs
