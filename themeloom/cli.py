"""The command line: cluster a corpus, or run any job on a folder of tables."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from themeloom import plans, streaming
from themeloom.clustering.methods import METHODS
from themeloom.plans.reports import cluster_corpus
from themeloom.runtime import build_session
from themeloom.sources.tables import write_table

MAX_NUMBER = 2**31 - 1


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return public `plans` and `streaming` functions that take (spark, data_dir), keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _positive_number(text: str) -> int:
    if text.isascii() and text.isdigit() and 1 <= int(text) <= MAX_NUMBER:
        return int(text)
    raise argparse.ArgumentTypeError(
        f"{text!r} is not a whole number from 1 to {MAX_NUMBER}"
    )


def _cluster(args: argparse.Namespace) -> None:
    spark = build_session(f"themeloom cluster {args.method}")
    report = cluster_corpus(
        spark,
        args.corpus,
        args.method,
        args.clusters,
        args.iterations,
        args.out,
        args.seed,
    )
    report.summary.orderBy("cluster_id").show(truncate=False)
    print(f"report written to {report.path}")


def _run(args: argparse.Namespace) -> None:
    job = discover_jobs()[args.job]
    options = (
        {"out_dir": args.out} if "out_dir" in inspect.signature(job).parameters else {}
    )
    result = job(build_session(f"themeloom {args.job}"), args.data_dir, **options)
    if args.out:
        result = write_table(result, f"{args.out}/result")
    result.show()


def _list(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="themeloom", description=__doc__)
    commands = parser.add_subparsers(required=True)

    cluster = commands.add_parser(
        "cluster", help="cluster a corpus and write its JSON report"
    )
    cluster.add_argument(
        "corpus", help="text files with one review per line, or a .parquet table"
    )
    cluster.add_argument(
        "method",
        choices=METHODS,
        help="W: K-Means on word counts, T: K-Means on TF-IDF, K: k-means||, "
        "B: bisecting K-Means, G: Gaussian mixture",
    )
    cluster.add_argument(
        "clusters", type=_positive_number, help="the number of clusters"
    )
    cluster.add_argument(
        "iterations", type=_positive_number, help="the most iterations to run"
    )
    cluster.add_argument(
        "--out", default=".", help="the folder for the report (default: here)"
    )
    cluster.add_argument(
        "--seed", type=int, help="default: 20181031 for W and T, else 42"
    )
    cluster.set_defaults(command=_cluster)

    run = commands.add_parser("run", help="run one job on a folder of input tables")
    run.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="a name that `jobs` lists"
    )
    run.add_argument("data_dir", help="the folder with the input tables")
    run.add_argument(
        "--out", help="the folder for the job's files and its table `result`"
    )
    run.set_defaults(command=_run)

    commands.add_parser("jobs", help="list the jobs").set_defaults(command=_list)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Validate the arguments before starting Spark, then run the selected command."""
    args = _build_parser().parse_args(argv)
    args.command(args)
