"""``python -m spendloom.llm QUERY --data FOLDER --out FOLDER`` writes a corpus query's result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from spendloom.llm import queries
from spendloom.session import build_session

QUERIES = (
    queries.token_counts,
    queries.source_mix,
    queries.quality_scores,
    queries.personal_data,
    queries.quality_verdicts,
    queries.page_texts,
    queries.similar_documents,
    queries.nearest_vectors,
    queries.piece_ids,
    queries.repeated_substrings,
    queries.phrase_collocations,
    queries.benchmark_matches,
    queries.near_copy_components,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="spendloom.llm", description="Prepare text for training language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data",
            required=True,
            metavar="FOLDER",
            help="the folder of the corpus's tables",
        )
        subparser.add_argument(
            "--out", required=True, metavar="FOLDER", help="a new folder for the result"
        )
    args = parser.parse_args(argv)
    args.query(
        SparkSession.getActiveSession() or build_session(), args.data
    ).write.parquet(args.out)


if __name__ == "__main__":
    main()
