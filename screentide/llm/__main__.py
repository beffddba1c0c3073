"""Run a corpus query on a data directory. See `python -m screentide.llm --help`."""

import argparse
import inspect
from collections.abc import Sequence

from screentide.llm import queries
from screentide.session import build_session
from screentide.sources.parquet import save_parquet

_QUERIES = (
    queries.embedding_duplicates,
    queries.rule_verdicts,
    queries.quality_scores,
    queries.simhash_groups,
    queries.source_mix,
    queries.bpe_round_trip,
    queries.archived_pages,
    queries.formatted_chats,
    queries.repeated_passages,
    queries.stored_tokens,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and save its result as Parquet. Fail if the output path already exists."""
    parser = argparse.ArgumentParser(
        "screentide.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in _QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=inspect.getdoc(query))
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", dest="data_dir", required=True, help="folder of the tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        if "target" in inspect.signature(query).parameters:
            subparser.add_argument(
                "--target", help="new folder for the files that it writes"
            )
    options = vars(parser.parse_args(argv))
    query = options.pop("query")
    output_path = options.pop("output")
    save_parquet(query(build_session(), **options), output_path)


if __name__ == "__main__":
    main()
