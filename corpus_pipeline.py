"""Pipeline that turns raw documents into a training batch plan.

Each stage consumes the previous stage's output. All stages except the last preserve the input columns, including
any extra ones, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.llm.decontamination import drop_contaminated
from siftwell.llm.jaccard_join import JaccardJoin
from siftwell.llm.language import identify_language, train_language_model
from siftwell.llm.packing import plan_batches
from siftwell.llm.queries import CONTEXT_TOKENS, default_tokenizer
from siftwell.llm.secret_scan import redact_secrets, train_secret_tagger
from siftwell.llm.tasks import materialize_and_free_shuffle
from siftwell.llm.token_counts import count_tokens
from siftwell.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.65


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or scores below the language confidence threshold.

    ``lang`` is only a training label and may be null. If all labels are null, any text containing a letter is kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored_df = identify_language(
        docs.select("text", F.struct("*").alias("document")), model
    )
    return scored_df.filter(F.col("lang_score") >= MIN_LANGUAGE_SCORE).select(
        "document.*"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest id per cluster. Texts without words are kept."""
    return JaccardJoin().deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram, or an entire shorter item, with the benchmark. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars``. No rows are dropped, and null texts stay null."""
    return redact_secrets(docs, train_secret_tagger(docs)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document's sequences a bucket, batch and slot. Null or empty texts are included but unassigned."""
    return plan_batches(count_tokens(docs, default_tokenizer()), CONTEXT_TOKENS)


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", remove_secrets),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_free_shuffle(stage(spark, docs, sf_dir))
    return docs
