"""Score, scan, deduplicate, encode, search or shard a corpus of documents."""

import argparse
import inspect
from collections.abc import Sequence

from studymart.llm import queries
from studymart.session import build_session

JOBS = (
    queries.shard_placement,
    queries.paragraph_token_counts,
    queries.secret_findings,
    queries.near_duplicate_classes,
    queries.quality_scores,
    queries.bpe_round_trip,
    queries.nearest_embeddings,
    queries.toxicity_scores,
    queries.benchmark_contamination,
    queries.license_findings,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its full result as Parquet."""
    parser = argparse.ArgumentParser(prog="studymart.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        subparser.add_argument("corpus", help="the folder of <table>.parquet")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.corpus).write.parquet(args.output)
