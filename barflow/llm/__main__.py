"""Run a corpus query: ``python -m barflow.llm QUERY --inputs TABLES [--output RESULT]``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from barflow.llm import queries
from barflow.session import create_session_builder, staging

QUERIES = {
    query.__name__: query
    for query in (
        queries.page_texts,
        queries.predicted_languages,
        queries.rule_verdicts,
        queries.quality_scores,
        queries.near_duplicate_groups,
        queries.removed_repeats,
        queries.document_fingerprints,
        queries.chat_transcripts,
        queries.source_mix,
        queries.packed_pieces,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="barflow.llm", description="Run a query over a folder of corpus tables."
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "--inputs", required=True, help="the folder of the Parquet tables"
    )
    parser.add_argument(
        "--output",
        help="write the whole result to this new folder instead of showing its first rows",
    )
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or create_session_builder().getOrCreate()
    with staging(spark):
        result_df = QUERIES[args.query](spark, args.inputs)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show()


if __name__ == "__main__":
    main()
