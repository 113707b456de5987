"""Command-line interface for corpus jobs: ``python -m playmart.llm <job> <dataset> <output>``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from playmart.llm import jobs
from playmart.session import build_session

JOBS = (
    jobs.quality_verdicts,
    jobs.quality_rule_ablations,
    jobs.quality_scores,
    jobs.personal_data_spans,
    jobs.near_duplicates,
    jobs.license_labels,
    jobs.token_round_trip,
    jobs.packed_pieces,
    jobs.document_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its full result as Parquet."""
    parser = argparse.ArgumentParser(prog="playmart.llm")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("dataset", help="a folder with documents.parquet")
        subparser.add_argument("output", help="a new folder for the result as Parquet")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.dataset).write.parquet(args.output)


if __name__ == "__main__":
    main()
