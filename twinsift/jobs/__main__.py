"""CLI for the built-in jobs. Run ``python -m twinsift.jobs --help`` to list them."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from twinsift.jobs import (
    blocking,
    clustering,
    ensemble,
    graph,
    learning,
    matching,
    plugins,
    records,
    reporting,
    review,
    runs,
    streams,
)
from twinsift.plans.run_log import LOG_FORMAT
from twinsift.session import build_session
from twinsift.sources.outputs import Outputs

JOB_MODULES = (
    runs,
    plugins,
    records,
    matching,
    graph,
    blocking,
    ensemble,
    review,
    clustering,
    learning,
    reporting,
    streams,
)


def discover_jobs() -> dict[str, Callable]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, write its result DataFrame and print the output path."""
    parser = argparse.ArgumentParser(
        prog="python -m twinsift.jobs", description="Run a job on the vendor tables."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        subparser.add_argument("data_dir", help="the folder that holds the tables")
        subparser.add_argument("output_dir", help="the root of the job's outputs")
        subparser.add_argument(
            "--master",
            help="the Spark master, such as local[8]; leave out under spark-submit",
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)

    logging.basicConfig(format=LOG_FORMAT)
    spark = build_session(args.master)
    writes_files = "output_dir" in inspect.signature(args.job).parameters
    result_df = args.job(
        spark, args.data_dir, *([args.output_dir] if writes_files else [])
    )
    outputs = Outputs(spark, f"{args.job.__name__}_result", args.output_dir)
    outputs.table(result_df, args.job.__name__)
    outputs.publish()
    print(outputs.path(args.job.__name__))


if __name__ == "__main__":
    main()
