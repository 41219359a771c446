"""``python -m tallyhouse.llm QUERY --tables FOLDER --output FOLDER`` runs one of the predefined corpus queries."""

from argparse import ArgumentParser, RawTextHelpFormatter
from collections.abc import Sequence

from tallyhouse.llm.queries import QUERIES
from tallyhouse.plans.scratch import scratch_scope
from tallyhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query, write its result as Parquet, and clean up its intermediate data."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    query_help = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in queries_by_name.items()
    )
    parser = ArgumentParser(
        prog="python -m tallyhouse.llm", formatter_class=RawTextHelpFormatter
    )
    parser.add_argument(
        "query", choices=queries_by_name, metavar="QUERY", help=query_help
    )
    parser.add_argument(
        "--tables", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session()
    with scratch_scope(spark):
        queries_by_name[args.query](spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
