"""CLI entry point: ``python -m riskloom list | describe | run | stage | decide | explain | publish | deploy``."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace
from inspect import getdoc, signature

from pyspark.sql import SparkSession

from riskloom.catalog import JOBS
from riskloom.functions.decisions import FRAUD_CUTOFF
from riskloom.models import bundles
from riskloom.models.boosting import Boosting
from riskloom.models.training import Recipe
from riskloom.plans.releases import publish
from riskloom.plans.stages import STAGE_INPUTS, ModelSettings, Stages
from riskloom.runtime import build_session
from riskloom.schema import MissingInputError
from riskloom.sources.csv_raw import MalformedCsvError
from riskloom.sources.csv_records import HeaderError
from riskloom.sources.tables import read_table, write_table


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Payment-fraud analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")
    describe = subparsers.add_parser("describe", help="explain a job and its result")
    run = subparsers.add_parser(
        "run", help="run a job and store its result in OUTPUT/result"
    )
    stage = subparsers.add_parser(
        "stage",
        help="run one stage of run_all_stages from the output of earlier ones, or all",
    )
    decide = subparsers.add_parser(
        "decide", help="decide on new raw payments with what run_all_stages learned"
    )
    explain = subparsers.add_parser(
        "explain", help="print the reasons of that run's trees for chosen raw payments"
    )
    release = subparsers.add_parser(
        "publish", help="write that run's models to OUTPUT as a bundle"
    )
    deploy = subparsers.add_parser(
        "deploy", help="make the saved-model jobs on INPUT use a bundle"
    )

    for command in (describe, run):
        command.add_argument("job", choices=JOBS, metavar="JOB")
    for command in (decide, explain, release):
        command.add_argument("run_dir", metavar="RUN", help="output folder of that run")
    stage.add_argument("stage", choices=[*STAGE_INPUTS, "all"])
    decide.add_argument(
        "--reasons",
        action="store_true",
        help="store decisions with reasons, and JSON explanations",
    )
    explain.add_argument(
        "ids", metavar="ID", type=int, nargs="+", help="a transaction id"
    )
    explain.add_argument(
        "--threshold",
        type=float,
        default=FRAUD_CUTOFF,
        help="probability above which it is fraud",
    )
    deploy.add_argument("bundle", metavar="BUNDLE")
    for command in (run, stage):
        command.add_argument(
            "--tree-partitions",
            type=int,
            default=Boosting.partitions,
            help="tasks that fit trees",
        )
        command.add_argument(
            "--network-width",
            type=int,
            default=Recipe.width,
            help="fewest tasks for a network",
        )
    for command in (stage, decide, explain):
        command.add_argument(
            "--payments", default="payments", help="name or path of the raw payments"
        )
        command.add_argument(
            "--identity",
            default="payment_identity",
            help="name or path of their identity rows",
        )
    for command in (run, stage, decide, explain, deploy):
        command.add_argument(
            "--input", required=True, help="folder with the input tables"
        )
    for command in (run, stage, decide, release):
        command.add_argument(
            "--output", required=True, help="folder for everything that is written"
        )
    for command in (run, stage, decide, explain, release, deploy):
        command.add_argument(
            "--master", help="Spark master; by default that of spark-submit"
        )
    return parser


def _with_task_counts[Settings: (Boosting, Recipe, ModelSettings)](
    settings: Settings, args: argparse.Namespace
) -> Settings:
    """Return a copy of the training settings with the task counts from the CLI arguments."""
    if isinstance(settings, Boosting):
        return replace(settings, partitions=args.tree_partitions)
    if isinstance(settings, Recipe):
        return replace(settings, width=args.network_width)
    return ModelSettings(
        **{
            model: _with_task_counts(config, args)
            for model, config in vars(settings).items()
        }
    )


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    parameters = signature(job).parameters
    options = {
        name: _with_task_counts(parameters[name].default, args)
        for name in ("settings", "models")
        if name in parameters
    }
    if "out_dir" in parameters:
        options["out_dir"] = args.output
    write_table(job(spark, args.input, **options), f"{args.output}/result").show()


def _run_stage(spark: SparkSession, args: argparse.Namespace) -> None:
    pipeline = Stages(
        spark,
        args.input,
        args.output,
        _with_task_counts(ModelSettings(), args),
        args.payments,
        args.identity,
    )
    if args.stage == "all":
        pipeline.run_all()
    else:
        pipeline.run(args.stage)


def _run_inference(spark: SparkSession, args: argparse.Namespace) -> None:
    pipeline = Stages(spark, args.input, args.run_dir)
    raw_dfs = [
        read_table(spark, args.input, name) for name in (args.payments, args.identity)
    ]
    if args.command == "explain":
        print(
            *pipeline.explain(*raw_dfs, args.ids, args.threshold).toJSON().collect(),
            sep="\n",
        )
    elif args.reasons:
        pipeline.score(*raw_dfs, args.output).show()
    else:
        write_table(pipeline.decide(*raw_dfs), f"{args.output}/result").show()


_COMMANDS = {
    "run": _run_job,
    "stage": _run_stage,
    "decide": _run_inference,
    "explain": _run_inference,
    "publish": lambda spark, args: publish(
        Stages(spark, args.run_dir, args.run_dir), args.output
    ),
    "deploy": lambda spark, args: bundles.deploy(spark, args.bundle, args.input),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:30} {job.__doc__.splitlines()[0]}")
        return
    if args.command == "describe":
        print(getdoc(JOBS[args.job]))
        return

    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    try:
        _COMMANDS[args.command](build_session(master=args.master), args)
    except (MissingInputError, HeaderError, MalformedCsvError) as error:
        parser.exit(1, f"riskloom: {error}\n")


if __name__ == "__main__":
    main()
