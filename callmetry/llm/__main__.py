"""Run a corpus operator on a data directory: ``python -m callmetry.llm NAME DATA_DIR OUT_DIR``."""

import argparse
import inspect
from collections.abc import Sequence

from callmetry.cli import get_module_queries, run_and_store_query
from callmetry.llm import queries
from callmetry.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query, write ``results/NAME`` under the output directory, and show the first rows."""
    parser = argparse.ArgumentParser(
        prog="callmetry.llm", description="Prepare training data."
    )
    parser.add_argument("--master", help="a Spark master such as local[8]")
    commands = parser.add_subparsers(required=True, metavar="name")
    for name, query in get_module_queries(queries).items():
        command = commands.add_parser(name, help=inspect.getdoc(query).splitlines()[0])
        command.set_defaults(query=query)
        command.add_argument("data_dir")
        command.add_argument("output_dir")
    args = parser.parse_args(argv)
    run_and_store_query(
        build_session(args.master), args.query, args.data_dir, args.output_dir
    ).show()


if __name__ == "__main__":
    main()
