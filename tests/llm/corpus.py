"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

# Names that the operators use for their output and intermediate columns.
CLASHING_COLUMNS = (
    "block bucket component_id document id lang_pred lang_score n_tokens n_words node part row_no score secrets "
    "seeds text_md5 toxic toxicity word dotted.name"
).split()


def generate_text(num_words: int, seed: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


# Null, empty, blank and very long texts, a duplicate row, a duplicate id, and null ids.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n"),
    (903, "Twice the SAME row"),
    (903, "Twice the SAME row"),
    (903, "the same id with another text"),
    (None, "no id at all"),
    (None, None),
    (904, "Ünï cödé 日本語 😀 \x00 <s> ▁ İ"),
    (905, generate_text(120_000, seed=905)),
    (906, "x" * 70_000),
]


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a DataFrame from the rows, with extra columns to expose column name collisions in operators."""
    return make_df(spark, schema, rows).select(
        "*", *(F.lit("extra").alias(name) for name in CLASHING_COLUMNS)
    )


def tokenize(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())
