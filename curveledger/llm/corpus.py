"""Corpus table definitions and the operator settings shared by the queries and the pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession

from curveledger.llm.frames import filter_by_ids
from curveledger.llm.mixing import cyclic_weights

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

# Source weights cycle through 5, 2, 1 in name order. The budget is 1.5x the corpus, with at most two copies per document.
MIX_CONFIG = {
    "weights": cyclic_weights((5, 2, 1)),
    "budget_share": 1.5,
    "max_copies": 2,
}

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from a corpus directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def filter_trusted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents labelled as high quality."""
    return filter_by_ids(documents, labels.filter("quality = 1"))


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the byte-level BPE tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
