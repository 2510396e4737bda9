"""Run one corpus query over a folder of tables."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from ratehouse.llm import queries
from ratehouse.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser("python -m ratehouse.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("data_dir", help="folder of the corpus tables")
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    QUERIES[args.query](build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
