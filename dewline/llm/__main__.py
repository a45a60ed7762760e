"""Command-line interface for running a corpus operator on a directory of tables."""

from __future__ import annotations

import argparse

from dewline.llm import queries
from dewline.session import build_session

_JOBS = (
    queries.embedding_duplicates,
    queries.secret_spans,
    queries.minhash_duplicates,
    queries.deduplicated_lines,
    queries.quality_scores,
    queries.url_verdicts,
    queries.toxicity_scores,
    queries.warc_round_trip,
    queries.source_mix,
    queries.benchmark_overlap,
)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="dewline.llm", description="Text corpus jobs on Spark."
    )
    parser.add_argument("--master", help="Spark master; default: as spark-submit says")
    commands = parser.add_subparsers(required=True, metavar="job")
    for job in _JOBS:
        command = commands.add_parser(job.__name__, help=job.__doc__.replace("%", "%%"))
        command.add_argument(
            "--data", required=True, help="folder with the corpus tables"
        )
        command.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        command.set_defaults(job=job)
    options = parser.parse_args(argv)
    options.job(build_session(options.master), options.data).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
