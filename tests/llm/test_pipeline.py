"""Test each stage of the corpus pipeline. The test rows and the password in them are synthetic."""

import pytest

import corpus_pipeline
from siftwell.session import materialize
from tests.comparison import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def iter_stage_outputs(spark, docs_df, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        yield docs_df


def test_each_stage_filters_or_redacts_expected_rows(spark, corpus_dir, corpus):
    def sample_text(language, offset):
        words = [
            word
            for word in " ".join(corpus.text[corpus.lang == language]).split()
            if word.isalpha()
        ]
        return " ".join(words[offset::40][:200])

    benchmark_text = spark.read.parquet(f"{corpus_dir}/benchmark.parquet").first().text
    rows = [
        (1, sample_text("en", 0), "en"),
        (2, sample_text("de", 0), "de"),
        (2, sample_text("de", 0), "de"),
        (3, sample_text("de", 1), None),
        (4, "12345 !!!", "en"),
        (5, None, "en"),
        (6, sample_text("en", 0) + " and more", "en"),
        (7, f"{sample_text('en', 2)} {benchmark_text}", "en"),
        (8, f"{sample_text('en', 3)} password=sesame123", "en"),
    ]
    docs_df = make_documents(spark, [(*row, None, 0) for row in rows], SCHEMA)
    *stage_dfs, plan_df = iter_stage_outputs(spark, docs_df, corpus_dir)

    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    ids_per_stage = [
        sorted(row.doc_id for row in df.collect()) for df in (*stage_dfs, plan_df)
    ]
    assert ids_per_stage == [
        [1, 2, 2, 3, 6, 7, 8],
        [1, 2, 3, 7, 8],
        [1, 2, 3, 8],
        [1, 2, 3, 8],
        [1, 2, 3, 8],
    ]
    expected_texts = [
        sample_text("en", 0),
        sample_text("de", 0),
        sample_text("de", 1),
        f"{sample_text('en', 3)} [REDACTED]",
    ]
    assert_rows_equal(
        stage_dfs[-1].select("text", "n_chars"),
        [(text, len(text)) for text in expected_texts],
    )


@pytest.mark.parametrize(
    ("name", "rows_left"),
    [
        ("language_id", 7),
        ("near_duplicates", 10),
        ("decontamination", 11),
        ("secrets", 11),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, corpus_dir, name, rows_left):
    docs_df = make_documents(
        spark, [(*row, None, None, None) for row in EDGE_CASE_ROWS], SCHEMA
    )
    assert (
        len(dict(corpus_pipeline.STAGES)[name](spark, docs_df, corpus_dir).collect())
        == rows_left
    )


def test_batch_plan_includes_every_edge_case_row(spark, corpus_dir):
    plan_df = corpus_pipeline.pack_into_batches(
        spark, make_documents(spark, EDGE_CASE_ROWS), corpus_dir
    ).where("part = 0")
    assert_rows_equal(
        plan_df.selectExpr("doc_id", "batch_id IS NULL"),
        [(doc_id, not text) for doc_id, text in EDGE_CASE_ROWS],
    )


def test_each_stage_handles_empty_input(spark, corpus_dir):
    assert all(
        df.isEmpty()
        for df in iter_stage_outputs(
            spark, make_documents(spark, [], SCHEMA), corpus_dir
        )
    )


def test_pipeline_packs_most_of_sample_corpus(spark, corpus_dir, corpus):
    packed_docs = corpus.loc[
        corpus_pipeline.run(spark, corpus_dir).toPandas().doc_id.unique()
    ]
    assert packed_docs.text.is_unique and 0.85 < len(packed_docs) / len(corpus) < 0.95
