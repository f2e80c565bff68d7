"""Apply one corpus operator to the tables of a data folder, and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from buyerlens.llm import queries
from buyerlens.session import build_session

COMMANDS = (
    queries.lattice_likelihood,
    queries.warc_round_trip,
    queries.token_counts,
    queries.nearest_embeddings,
    queries.packed_sequences,
    queries.main_texts,
    queries.quality_scores,
    queries.corpus_languages,
    queries.benchmark_contamination,
    queries.near_duplicate_groups,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser("buyerlens.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for query in COMMANDS:
        command = subparsers.add_parser(
            query.__name__, help=inspect.getdoc(query).partition("\n")[0]
        )
        command.set_defaults(query=query)
        command.add_argument("data_dir")
        command.add_argument("result", help="a location that does not exist yet")
        for option in list(inspect.signature(query).parameters)[2:]:
            command.add_argument(f"--{option.replace('_', '-')}")
    options = vars(parser.parse_args(argv))
    query = options.pop("query")
    output_path = options.pop("result")
    query(build_session(), **options).write.parquet(output_path)


if __name__ == "__main__":
    main()
