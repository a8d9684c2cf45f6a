"""Queries that run each operator on a full table in a corpus directory, using production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.llm.class_lm import score_texts, train_class_model
from siftwell.llm.decontamination import find_contamination
from siftwell.llm.jaccard_join import JaccardJoin
from siftwell.llm.language import identify_language, train_language_model
from siftwell.llm.main_text import extract_main_text, train_block_classifier
from siftwell.llm.neighbours import NeighbourIndex
from siftwell.llm.packing import plan_batches
from siftwell.llm.secret_scan import (
    PATTERNS,
    CRF_KIND,
    scan_secrets,
    train_secret_tagger,
)
from siftwell.llm.token_counts import count_tokens
from siftwell.llm.toxicity import learn_lexicon, score_toxicity
from siftwell.sources.tables import read_table

CONTEXT_TOKENS = 4096


def default_tokenizer() -> str:
    """Return the path to the 32,000-piece BPE model in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def held_out(num_folds: int) -> Column:
    """Flag documents in the holdout fold, one of ``num_folds``. Documents with a null ID are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(2)
        .alias("held_out")
    )


def token_counts(
    spark: SparkSession, sf_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents that exceed the context length."""
    token_counts_df = count_tokens(
        read_table(spark, sf_dir, "documents"), model_path or default_tokenizer()
    )
    return token_counts_df.selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def training_batches(
    spark: SparkSession, sf_dir: str, model_path: str | None = None
) -> DataFrame:
    """Split documents into sequences and assign each sequence a length bucket, batch and slot."""
    token_counts_df = count_tokens(
        read_table(spark, sf_dir, "documents"), model_path or default_tokenizer()
    )
    return plan_batches(token_counts_df, CONTEXT_TOKENS)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page, and its length."""
    pages_df = read_table(spark, sf_dir, "pages")
    extracted_df = extract_main_text(pages_df, train_block_classifier(pages_df))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using a model trained on three quarters of the documents."""
    documents_df = read_table(spark, sf_dir, "documents")
    predictions_df = identify_language(
        documents_df, train_language_model(documents_df.filter(~held_out(4)))
    )
    return predictions_df.select(
        "doc_id", held_out(4), "lang_pred", F.col("lang_score").alias("score")
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str, k: int = 20) -> DataFrame:
    """Find the ``k`` nearest neighbours of every 20th vector in the full table, with recall against brute force."""
    vectors_df = read_table(spark, sf_dir, "embeddings")
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    index = NeighbourIndex(vectors_df)
    calibration = index.calibrate(queries_df, k)
    return index.search(queries_df, k, calibration.candidates).withColumn(
        "sample_recall", F.lit(calibration.recall)
    )


def document_toxicity(
    spark: SparkSession, sf_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document's toxicity using a lexicon learned from the labels of three quarters of the documents."""
    documents_df = read_table(spark, sf_dir, "documents")
    lexicon = learn_lexicon(
        documents_df, read_table(spark, sf_dir, "labels").filter(~held_out(4))
    )
    score = F.col("toxicity")
    return score_toxicity(documents_df, lexicon).select(
        "doc_id",
        held_out(4),
        score.alias("score"),
        (score >= threshold).cast("int").alias("predicted"),
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each document with the minimum ID in its connected component of exact and near duplicates."""
    return JaccardJoin().components(read_table(spark, sf_dir, "documents"))


def near_duplicate_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the exact and near duplicates of each document."""
    return JaccardJoin().link_counts(read_table(spark, sf_dir, "documents"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a SHA-256 digest of the spans matched by regex."""

    def format_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    documents_df = read_table(spark, sf_dir, "documents")
    regex_spans_expr = f"filter(secrets, span -> span.kind != '{CRF_KIND}')"
    return scan_secrets(documents_df, train_secret_tagger(documents_df)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERNS
        ),
        f"sha2({format_spans_sql(regex_spans_expr)}, 256) AS base_sha256",
        f"{format_spans_sql('secrets')} AS spans",
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with class-based and unigram language models trained on six sevenths of the documents."""
    documents_df = read_table(spark, sf_dir, "documents")
    model = train_class_model(documents_df.filter(~held_out(7)))
    return score_texts(documents_df, model).select(
        "doc_id",
        held_out(7),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, and hash the matching item IDs."""
    overlap_df = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return overlap_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )
