"""Predefined corpus queries. Each runs one operator over a whole table and reports counts and digests per row."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, col, crc32, get, length, sha2, size

from curveledger.llm import corpus
from curveledger.llm.captures import assemble_captures
from curveledger.llm.corpus import read_corpus
from curveledger.llm.language_model import score_documents, train_language_model
from curveledger.llm.minhash import MinHashScheme
from curveledger.llm.mixing import plan_mix
from curveledger.llm.near_duplicates import find_near_duplicate_groups
from curveledger.llm.packing import pack_pieces
from curveledger.llm.quality import fit_log_ratios, evaluate_quality
from curveledger.llm.repeated_spans import remove_repeated_spans
from curveledger.llm.secret_scan import PATTERN_KINDS, scan_secrets, format_spans
from curveledger.llm.tokens import tokenize_and_split
from curveledger.llm.top_k import quantize, top_k
from curveledger.llm.warc import read_archives, write_archives
from curveledger.session import scratch_folder


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, and whether it resembles the trusted documents."""
    documents = read_corpus(spark, data_dir, "documents")
    trusted = corpus.filter_trusted_documents(
        documents, read_corpus(spark, data_dir, "labels")
    )
    return evaluate_quality(documents, fit_log_ratios(documents, trusted))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    return plan_mix(read_corpus(spark, data_dir, "documents"), **corpus.MIX_CONFIG)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of pattern-matched secrets, plus the spans of all findings."""
    pattern_findings = F.filter(
        "findings", lambda finding: finding["kind"].isin(*PATTERN_KINDS)
    )
    counts = {
        kind: size("findings") - size(array_remove("findings.kind", kind))
        for kind in PATTERN_KINDS
    }
    return scan_secrets(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        *[count.cast("bigint").alias(f"n_{kind}") for kind, count in counts.items()],
        sha2(format_spans(pattern_findings), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset of each document piece, with a checksum of its token ids."""
    documents = read_corpus(spark, data_dir, "documents")
    pieces = tokenize_and_split(
        documents,
        corpus.get_tokenizer_path(),
        corpus.SEQUENCE_TOKENS,
        corpus.END_OF_DOCUMENT,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), corpus.SEQUENCE_TOKENS
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and ``kept`` flag, using two-word shingles at 0.8 similarity."""
    return find_near_duplicate_groups(
        read_corpus(spark, data_dir, "documents"), MinHashScheme(shingle_words=2)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 50+ bytes found in earlier documents; return removal counts and a digest of the remaining text."""
    return remove_repeated_spans(
        read_corpus(spark, data_dir, "documents"), min_length=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on 6/7 of the corpus and under a unigram model."""
    documents = read_corpus(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    scores = score_documents(
        documents, train_language_model(documents.filter(~is_held_out))
    )
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read them back and return one row per capture."""
    pages = read_corpus(spark, data_dir, "pages")
    archives = write_archives(
        pages, scratch_folder(spark, "warc"), fetched_at=datetime.now(UTC)
    )
    fields = get("metadata", 0)["fields"]
    return assemble_captures(read_archives(archives, payloads=False)).select(
        fields["page-id"].cast("bigint").alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        "response.record_type",
        fields["duplicate-of"].cast("bigint").alias("refers_to"),
        get("requests", 0)["start_line"].alias("request_line"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 other embeddings by inner product for every 50th embedding, quantized to steps of 1/256."""
    vectors = read_corpus(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    return top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)
