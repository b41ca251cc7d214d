"""Restaurant review analytics on Apache Spark."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aftertaste.plans import catalog
from aftertaste.plans.analysis import analyze_files
from aftertaste.plans.sentiment import predict_texts, train_from_files
from aftertaste.session import build_session
from aftertaste.sinks.search import SearchCluster
from aftertaste.sources.files import read_word_list


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in catalog.jobs().items():
            print(f"{name:32} {catalog.summary(job)}")
        return
    if args.command == "run":
        unsupported = set(_get_job_options(args)) - set(
            catalog.parameters(catalog.jobs()[args.job])
        )
        if unsupported:
            parser.error(f"{args.job} takes no {' or '.join(sorted(unsupported))}")
    result_df = args.action(build_session(args.master), args)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=80)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return catalog.jobs()[args.job](spark, args.data, **_get_job_options(args))


def _analyze(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.search_host:
        cluster = SearchCluster(args.search_host, args.search_port)
    else:
        cluster = SearchCluster.from_session(spark)
    input_paths = (
        args.businesses,
        args.reviews,
        args.positive_words,
        args.negative_words,
    )
    return analyze_files(spark, *input_paths, args.output, cluster)


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    stop_words = read_word_list(spark, args.stop_words) if args.stop_words else None
    return train_from_files(spark, args.reviews, args.model, stop_words)


def _predict(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return predict_texts(spark, args.model, args.text or spark.read.parquet(args.table))


def _get_job_options(args: argparse.Namespace) -> dict[str, str]:
    options = {"output_dir": args.output, "model_path": args.model}
    return {name: value for name, value in options.items() if value is not None}


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="Spark master URL, if spark-submit does not give one"
    )
    common.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print"
    )
    common.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )

    parser = argparse.ArgumentParser(prog="aftertaste", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run = subparsers.add_parser(
        "run", parents=[common], help="run a job on a folder of tables"
    )
    run.add_argument("job", choices=catalog.jobs(), metavar="JOB")
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument("--output", help="folder to publish to; without it, a trial run")
    run.add_argument("--model", help="folder of the saved classifier")
    run.set_defaults(action=_run_job)

    analyze = subparsers.add_parser(
        "analyze", parents=[common], help="publish the three reports"
    )
    analyze.add_argument(
        "--businesses", required=True, help="JSON Lines file or folder"
    )
    analyze.add_argument("--reviews", required=True, help="JSON Lines file or folder")
    analyze.add_argument(
        "--positive-words", required=True, help="text file, one word per line"
    )
    analyze.add_argument(
        "--negative-words", required=True, help="text file, one word per line"
    )
    analyze.add_argument("--output", required=True, help="folder to publish to")
    analyze.add_argument(
        "--search-host", help="also send the reports to this search cluster"
    )
    analyze.add_argument("--search-port", type=int, default=SearchCluster.port)
    analyze.set_defaults(action=_analyze)

    train = subparsers.add_parser(
        "train", parents=[common], help="fit and save the classifier"
    )
    train.add_argument("--reviews", required=True, help="JSON Lines file or folder")
    train.add_argument(
        "--model", required=True, help="folder to save the classifier in"
    )
    train.add_argument(
        "--stop-words", help="text file, one word per line; default: Spark's list"
    )
    train.set_defaults(action=_train)

    predict = subparsers.add_parser("predict", parents=[common], help="score texts")
    predict.add_argument(
        "--model", required=True, help="folder of the saved classifier"
    )
    input_group = predict.add_mutually_exclusive_group(required=True)
    input_group.add_argument(
        "--text", action="append", help="a text to score; may be repeated"
    )
    input_group.add_argument("--table", help="Parquet table with a text column")
    predict.set_defaults(action=_predict)
    return parser
