"""Test the command-line interface for the corpus operators."""

import pytest
from pyspark.errors import AnalysisException

from siftwell.llm import queries
from siftwell.llm.cli import main
from tests.comparison import assert_rows_equal, collect_rows


def test_job_writes_result_and_refuses_to_overwrite_output(spark, corpus_dir, tmp_path):
    output_dir = str(tmp_path / "counts")
    main(
        [
            "token-counts",
            corpus_dir,
            output_dir,
            "--tokenizer",
            queries.default_tokenizer(),
        ],
        spark,
    )
    with pytest.raises(AnalysisException, match="already exists"):
        main(["token-counts", corpus_dir, output_dir], spark)
    assert_rows_equal(
        spark.read.parquet(output_dir),
        collect_rows(queries.token_counts(spark, corpus_dir)),
    )


def test_help_includes_job_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "page-texts The main text of every web page" in " ".join(
        capsys.readouterr().out.split()
    )
