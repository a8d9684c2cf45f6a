"""The command line of the corpus operators: apply one to a folder of tables and store its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from siftwell.llm import queries
from siftwell.session import build_session

_TOKENIZING_JOBS = queries.token_counts, queries.training_batches
_JOBS = (
    *_TOKENIZING_JOBS,
    queries.page_texts,
    queries.document_languages,
    queries.nearest_neighbours,
    queries.document_toxicity,
    queries.near_duplicate_components,
    queries.near_duplicate_links,
    queries.document_secrets,
    queries.language_model_scores,
    queries.benchmark_contamination,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job. If the output directory already exists, fail without modifying it."""
    options = vars(_build_parser().parse_args(argv))
    job, corpus_dir, output_dir = (
        options.pop(name) for name in ("job", "corpus", "output")
    )
    job(spark or build_session(), corpus_dir, **options).write.parquet(output_dir)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m siftwell.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("corpus", help="the folder with the input tables")
        subparser.add_argument("output", help="a new folder for the result")
        if job in _TOKENIZING_JOBS:
            subparser.add_argument(
                "--tokenizer",
                dest="model_path",
                help="a SentencePiece .model or a tokenizer .json",
            )
    return parser
