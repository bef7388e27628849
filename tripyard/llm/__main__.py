"""`python -m tripyard.llm QUERY DATASET OUTPUT` runs one corpus operator and writes its result."""

import argparse
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tripyard.llm import queries
from tripyard.session import build_session, build_local_session

type Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    query.__name__: query
    for query in (
        queries.url_filter,
        queries.toxicity,
        queries.lm_scores,
        queries.line_dedup,
        queries.jaccard_join,
        queries.decontamination,
        queries.source_mixing,
        queries.token_counts,
        queries.token_files,
        queries.nearest_neighbours,
    )
}


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    offered: Mapping[str, Query] = QUERIES,
) -> None:
    """Parse the command-line arguments, run the selected query and write its result as Parquet."""
    parser = argparse.ArgumentParser(description="Corpus preparation on Spark.")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in offered.items():
        subparser = subparsers.add_parser(name, help=query.__doc__.replace("%", "%%"))
        subparser.add_argument("dataset", help="the folder that holds the tables")
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    spark = spark or (
        build_local_session(args.local) if args.local else build_session()
    )
    offered[args.query](spark, args.dataset).write.parquet(args.output)


if __name__ == "__main__":
    main()
