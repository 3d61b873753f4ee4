"""Small synthetic corpora, plus edge-case rows and columns that every operator must handle."""

import os
import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CLASHING_COLUMNS = [
    *[
        "document",
        "row",
        "row_key",
        "text_hash",
        "kept",
        "score",
        "lang_pred",
        "size",
        "start",
        "slot",
        "block",
    ],
    *[
        "id",
        "piece",
        "offset",
        "shard",
        "salt",
        "chunk",
        "spans",
        "toxic",
        "payload",
        "vector",
        "a.b",
    ],
]

# Covers a null id; null, empty and whitespace-only text; a duplicate row; and an id shared by two different texts.
EDGE_CASE_ROWS = [
    (None, "a text without an id of its own"),
    (-7, None),
    (-6, ""),
    (-5, " \t\r\n\x0b\x0c "),
    (-4, "the very same row comes twice over"),
    (-4, "the very same row comes twice over"),
    (-3, "one of two texts under one id"),
    (-3, "É é ß İ 😀 non\u00a0breaking \x00 text"),
]


def random_words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    """Generate ``count`` random words of up to about twenty bytes each."""
    return [
        f"w{word_id}" * (1 + word_id % 4)
        for word_id in rng.choices(range(vocabulary), k=count)
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns named after the operators' internal columns to test for name collisions."""
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def make_documents_df(
    spark: SparkSession, rows: Sequence[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text``, any ``extra_schema`` columns and the clashing columns."""
    return with_clashing_columns(
        spark.createDataFrame(rows, f"doc_id long, text string{extra_schema}").coalesce(
            3
        )
    )


def get_tokenizer_path(name: str) -> str:
    """Return the path to the named public tokenizer."""
    return f"{os.environ['TOKENIZER_DIR']}/{name}.json"


def sort_rows(rows: Sequence[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of `tests.comparing.to_sorted_tuples`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
