"""Command-line entry point: ``python -m twinsift settings.toml``."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace

from twinsift.plans.full_run import resolve
from twinsift.plans.learned_runs import score_feed, train_model
from twinsift.plans.payload_review import review_file
from twinsift.plans.run_log import LOG_FORMAT
from twinsift.session import build_session
from twinsift.settings_file import load_settings

# Each step takes a SparkSession and the settings, and returns its output path.
STEPS = {
    "resolve": lambda spark, settings: resolve(spark, settings).output_folder,
    "review": review_file,
    "train": train_model,
    "score": lambda spark, settings: score_feed(spark, settings)[1],
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the full pipeline or a single step from a settings file and print the output path."""
    parser = argparse.ArgumentParser(
        prog="twinsift", description="Find the duplicate records in a table."
    )
    parser.add_argument("settings", help="a TOML, YAML or JSON settings file")
    parser.add_argument(
        "--step",
        choices=STEPS,
        default="resolve",
        help="all steps (resolve), or only this one",
    )
    parser.add_argument(
        "--output", help="the output folder, in place of the one in the settings"
    )
    parser.add_argument(
        "--master",
        help="the Spark master, such as local[8]; leave out under spark-submit",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="fills in ${NAME} there",
    )
    args = parser.parse_args(argv)

    logging.basicConfig(format=LOG_FORMAT)
    settings = load_settings(
        args.settings, dict(entry.partition("=")[::2] for entry in args.set)
    )
    settings = replace(settings, output_folder=args.output or settings.output_folder)
    print(STEPS[args.step](build_session(args.master), settings))


if __name__ == "__main__":
    main()
