"""CLI entry point for the corpus jobs: ``python -m riskloom.llm JOB --input DATA --output OUT``."""

import argparse
from collections.abc import Sequence
from inspect import signature

from riskloom.llm import jobs
from riskloom.runtime import build_session
from riskloom.sources import files

JOBS = (
    jobs.page_texts,
    jobs.document_languages,
    jobs.rule_verdicts,
    jobs.quality_scores,
    jobs.exact_copies,
    jobs.near_copies,
    jobs.source_mix,
    jobs.token_counts,
    jobs.token_round_trip,
    jobs.document_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="riskloom.llm", description="Prepare training text on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        command = subparsers.add_parser(
            job.__name__, help=job.__doc__.split(".")[0], description=job.__doc__
        )
        command.add_argument(
            "--input", required=True, help="folder with the input tables"
        )
        command.add_argument(
            "--output",
            required=True,
            help="folder for the table result, and any other output",
        )
        command.add_argument(
            "--master", help="Spark master; by default that of spark-submit"
        )
        command.set_defaults(job=job)
    args = parser.parse_args(argv)
    job_kwargs = (
        {"out_dir": args.output} if "out_dir" in signature(args.job).parameters else {}
    )
    spark = build_session(master=args.master)
    result_path = f"{args.output}/result"
    if files.exists(spark, result_path):
        parser.error(f"{result_path} exists already; name another output folder")
    args.job(spark, args.input, **job_kwargs).write.parquet(result_path)
    spark.read.parquet(result_path).show()


if __name__ == "__main__":
    main()
