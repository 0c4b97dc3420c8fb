"""Apply one corpus operator to a data directory: ``python -m barhouse.llm NAME DATA OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from barhouse.llm.queries import QUERIES
from barhouse.session import get_session


def main(arguments: Sequence[str] | None = None) -> None:
    """Write a query's whole result to a new Parquet folder."""
    parser = argparse.ArgumentParser(
        prog="barhouse.llm",
        description=main.__doc__,
        epilog="\n".join(f"{name}: {query.__doc__}" for name, query in QUERIES.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument("data_dir", help="folder of input tables")
    parser.add_argument("output_dir")
    args = parser.parse_args(arguments)
    result_df = QUERIES[args.name](get_session(args.name), args.data_dir)
    result_df.write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
