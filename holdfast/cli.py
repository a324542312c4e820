"""Command-line interface. See ``python -m holdfast --help``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast import plans, streaming
from holdfast.errors import ConstraintError, NotEnoughDataError, SchemaError
from holdfast.plans import ingest, reporting, scoring, training, tuning
from holdfast.session import build_session
from holdfast.streaming.runner import StreamRun
from holdfast.streaming.scoring import score_arriving_files
from holdfast.telecom.schema import BOOSTED_STUDY
from holdfast.telecom.workspace import OUTPUT_SETTING, Workspace


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find all public functions that return a DataFrame and require only ``spark`` and ``data_dir``."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                signature = inspect.signature(function)
                required = [
                    p.name
                    for p in signature.parameters.values()
                    if p.default is p.empty
                ]
                if (
                    required == ["spark", "data_dir"]
                    and signature.return_annotation is DataFrame
                    and name[0] != "_"
                ):
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    settings = dict(setting.split("=", 1) for setting in arguments.conf)
    return build_session(
        arguments.master, settings | {OUTPUT_SETTING: arguments.output}
    )


def _list(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    job = discover_jobs()[arguments.job]
    job_params = inspect.signature(job).parameters
    if arguments.strict and "strict" not in job_params:
        raise SystemExit(f"{arguments.job} has no strict mode.")
    workspace = Workspace(_create_session(arguments), arguments.data)
    stream_run = StreamRun(
        workspace.output(arguments.job), poll_interval=arguments.poll
    )
    options = {"strict": arguments.strict, "run": stream_run}
    result_df = job(
        workspace.spark,
        arguments.data,
        **{name: options[name] for name in options if name in job_params},
    )
    workspace.publish(f"results/{arguments.job}", rows=result_df)["rows"].show(
        arguments.show, truncate=40
    )


def _load(arguments: argparse.Namespace) -> None:
    data_dir = ingest.load_deliveries(
        _create_session(arguments), arguments.input, arguments.output
    )
    print(f"Loaded the tables. To use them, pass --data {data_dir}")


def _tune(arguments: argparse.Namespace) -> None:
    spark = _create_session(arguments)
    tune_fn = {"boosted": tuning.tune_boosted, "neural": tuning.tune_neural}[
        arguments.family
    ]
    trials = tune_fn(
        spark,
        arguments.data,
        **({"trials": arguments.trials} if arguments.trials else {}),
    )
    trials.filter("is_best").show(truncate=False, vertical=True)


def _train(arguments: argparse.Namespace) -> None:
    spark = _create_session(arguments)
    trials = (
        tuning.trial_log(Workspace(spark, arguments.data), BOOSTED_STUDY).read()
        if arguments.tuned
        else None
    )
    model = training.train_model(
        spark, arguments.data, save=arguments.save, trials=trials
    )
    save_status = (
        f"saved under {arguments.output}/train_final_model"
        if arguments.save
        else "not saved"
    )
    print(f"Trained {model.stages[-1].ensemble.getNumTrees} trees, {save_status}.")


def _score(arguments: argparse.Namespace) -> None:
    spark = _create_session(arguments)
    if arguments.incremental or arguments.poll:
        stream_run = StreamRun(arguments.output, poll_interval=arguments.poll)
        log = score_arriving_files(
            spark, arguments.input, arguments.model, stream_run, arguments.format
        )
        predictions = log.read("predictions")
    else:
        predictions = scoring.score_files(
            spark, arguments.input, arguments.model, arguments.output, arguments.format
        )
    predictions.groupBy("status", "prediction").count().orderBy(
        "status", "prediction"
    ).show()


def _report(arguments: argparse.Namespace) -> None:
    summary = reporting.report_on_model(
        _create_session(arguments), arguments.data, arguments.model, arguments.output
    )
    summary.orderBy("split", "threshold_pct").show()


def _work_lists(arguments: argparse.Namespace) -> None:
    paths = arguments.input, arguments.model, arguments.output
    scoring.build_work_lists(
        _create_session(arguments), *paths, arguments.format
    ).groupBy("tier").count().show()


def _build_parser() -> argparse.ArgumentParser:
    spark_options = argparse.ArgumentParser(add_help=False)
    spark_options.add_argument(
        "--output", required=True, help="folder in which results are published"
    )
    spark_options.add_argument(
        "--master",
        help="Spark master, if spark-submit or spark-defaults.conf names none",
    )
    spark_options.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    data_options = argparse.ArgumentParser(add_help=False, parents=[spark_options])
    data_options.add_argument(
        "--data", required=True, help="folder that holds the <table>.parquet inputs"
    )
    model_options = argparse.ArgumentParser(add_help=False)
    model_options.add_argument(
        "--model", required=True, help="folder in which `train` saved the model"
    )
    file_options = argparse.ArgumentParser(
        add_help=False, parents=[spark_options, model_options]
    )
    file_options.add_argument(
        "--input", required=True, help="file or folder of customers"
    )
    file_options.add_argument("--format", choices=["csv", "parquet"], default="csv")
    poll_help = (
        'keep a stream running and look for new files this often, such as "1 minute"'
    )

    parser = argparse.ArgumentParser(
        prog="holdfast", description="Customer churn analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="list the jobs").set_defaults(command=_list)

    run = commands.add_parser(
        "run", parents=[data_options], help="run one job and publish its result"
    )
    run.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )
    run.add_argument(
        "--strict",
        action="store_true",
        help="fail on violations instead of reporting them",
    )
    run.add_argument("--poll", help=poll_help)
    run.set_defaults(command=_run)

    load = commands.add_parser(
        "load",
        parents=[spark_options],
        help="build the stored tables from delivered CSV files",
    )
    load.add_argument(
        "--input",
        required=True,
        help="folder with a subfolder per table and one named census",
    )
    load.set_defaults(command=_load)

    tune = commands.add_parser(
        "tune", parents=[data_options], help="start or resume a parameter search"
    )
    tune.add_argument("family", choices=["boosted", "neural"])
    tune.add_argument(
        "--trials", type=int, help="how many new trials the log should hold in the end"
    )
    tune.set_defaults(command=_tune)

    train = commands.add_parser(
        "train", parents=[data_options], help="train the production model"
    )
    train.add_argument("--save", action=argparse.BooleanOptionalAction, default=True)
    train.add_argument(
        "--tuned",
        action="store_true",
        help="take the parameters from the log of `tune boosted`",
    )
    train.set_defaults(command=_train)

    report = commands.add_parser(
        "report",
        parents=[data_options, model_options],
        help="write a saved model's test report",
    )
    report.set_defaults(command=_report)

    work_lists = commands.add_parser(
        "work-lists", parents=[file_options], help="turn customer files into work lists"
    )
    work_lists.set_defaults(command=_work_lists)

    score = commands.add_parser(
        "score", parents=[file_options], help="score customer files with a saved model"
    )
    score.add_argument(
        "--incremental",
        action="store_true",
        help="score only the files that earlier runs have not",
    )
    score.add_argument("--poll", help=poll_help)
    score.set_defaults(command=_score)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except (
        ConstraintError,
        FileNotFoundError,
        NotEnoughDataError,
        SchemaError,
    ) as error:
        raise SystemExit(f"holdfast: {error}") from error
