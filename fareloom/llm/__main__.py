"""CLI entry point: ``python -m fareloom.llm <job> <source> <target>``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from fareloom.llm import queries
from fareloom.session import get_session

JOBS = {
    job.__name__: job
    for job in (
        queries.toxicity_scores,
        queries.deduplicated_lines,
        queries.deduplicated_bytes,
        queries.simhash_groups,
        queries.embedding_groups,
        queries.benchmark_overlap,
        queries.personal_data_spans,
        queries.bpe_round_trip,
        queries.stored_tokens,
        queries.archived_pages,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job over a corpus folder and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        "fareloom.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.add_argument("source", help="the folder that holds the corpus tables")
        command.add_argument("target", help="a new folder for the result")
        if "output" in inspect.signature(job).parameters:
            command.add_argument(
                "--output", help="a new folder for the files that the job stores"
            )

    options = vars(parser.parse_args(argv))
    job = JOBS[options.pop("job")]
    target = options.pop("target")
    job(spark or get_session(), **options).write.parquet(target)


if __name__ == "__main__":
    main()
