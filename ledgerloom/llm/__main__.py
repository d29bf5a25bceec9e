"""Run one corpus query over a folder of Parquet tables and save its result."""

import argparse
import inspect
from collections.abc import Sequence

from ledgerloom.llm import queries
from ledgerloom.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.quality_verdicts,
        queries.near_duplicates,
        queries.repeated_passages,
        queries.personal_data,
        queries.secret_spans,
        queries.url_verdicts,
        queries.nearest_vectors,
        queries.token_round_trip,
        queries.packed_pieces,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    query_help = "\n".join(
        f"{name:20}{inspect.getdoc(query)}" for name, query in QUERIES.items()
    )
    parser = argparse.ArgumentParser(
        "python -m ledgerloom.llm",
        description=__doc__,
        epilog=query_help,
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, pages.parquet or embeddings.parquet",
    )
    parser.add_argument("output_dir", help="a new folder for the result")
    args = parser.parse_args(argv)
    QUERIES[args.name](build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
