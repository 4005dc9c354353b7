"""Run a corpus query over a folder of the standard tables and store its result."""

import argparse
import inspect
from collections.abc import Sequence

from sievemill.llm import queries
from sievemill.llm.storage import temporary_tables
from sievemill.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name.replace("_", "-"): query
        for name, query in functions
        if query.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(prog="sievemill.llm", description=__doc__)
    parser.add_argument("query", choices=list(queries_by_name))
    parser.add_argument("tables", help="folder of the standard Parquet tables")
    parser.add_argument("output", help="new folder for the result, as Parquet")
    args = parser.parse_args(argv)

    spark = get_session()
    with temporary_tables(spark):
        queries_by_name[args.query](spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
