"""Run one corpus operator with its production settings on a directory of input tables."""

from argparse import ArgumentParser
from collections.abc import Sequence

from kerbside.llm import queries
from kerbside.session import get_session

JOBS = (
    queries.language_id,
    queries.quality_rules,
    queries.quality_scores,
    queries.similarity_components,
    queries.substring_dedup,
    queries.benchmark_leaks,
    queries.pii_surrogates,
    queries.formatted_chats,
    queries.chat_digests,
    queries.source_mix,
    queries.shard_assignment,
    queries.text_likelihoods,
    queries.hard_negatives,
    queries.spelling_variants,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, run the job and write its result."""
    parser = ArgumentParser(prog="python -m kerbside.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(
            job.__name__, help=summary, description=job.__doc__
        )
        command.add_argument("data_dir", help="folder with the corpus tables")
        command.add_argument("output", help="new Parquet folder for the result")
        command.set_defaults(job=job)
    options = parser.parse_args(argv)
    options.job(get_session(), options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
