"""Run one corpus query: `python -m tillstream.llm QUERY DATA_DIR OUTPUT_DIR`, or the same via spark-submit."""

import argparse
from collections.abc import Sequence

from tillstream.llm.queries import QUERIES
from tillstream.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tillstream.llm", description="Apply a corpus operator to a data folder."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument(
            "output_dir", help="a new folder for the result, as Parquet"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(args.query.__name__), args.data_dir).write.parquet(
        args.output_dir
    )


if __name__ == "__main__":
    main()
