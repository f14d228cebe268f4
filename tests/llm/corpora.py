"""Small synthetic corpora and assertions shared across test modules."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Names that collide with the operators' internal columns or require quoting.
COLLIDING_COLUMNS = [
    "count",
    "size",
    "rank",
    "part",
    "salt",
    "copies",
    "content",
    "first",
    "kept",
    "score",
    "row",
    "a.b",
]

_SYLLABLES = "an ber co del é fin ga hu is ko lam ñe or pa qui ro st tion ü ve".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic text with a few frequent words and many rare ones."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 2, 3])))
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "No\xa0break and\x1cno\x85split \x00 😀 İ K ß",
    "a\r\nb\nb\n\n \n \nb\r\nb",
    "x" * 70_000,
    "ha " * 3000,
    generate_text(-1, 40_000),
]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words_of(text: str | None) -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return split_words((text or "").encode().lower().decode())


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a documents DataFrame with IDs starting at 0, spread over three partitions."""
    return make_df(spark, DOCUMENTS_SCHEMA, enumerate(texts)).repartition(3, "doc_id")


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``COLLIDING_COLUMNS``, with its own name as the value."""
    return df.withColumns({name: lit(name) for name in COLLIDING_COLUMNS})


def assert_columns_preserved(result_df: DataFrame, input_df: DataFrame) -> None:
    """Assert that the result has the same columns as the input and that the colliding columns keep their values."""
    assert result_df.columns == input_df.columns
    assert {
        tuple(row[name] for name in COLLIDING_COLUMNS) for row in result_df.collect()
    } == {tuple(COLLIDING_COLUMNS)}
