"""Command-line interface: ``python -m shelfcast profile | clean | train | run | score``."""

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shelfcast.models.catalog import FAMILIES
from shelfcast.operators.splitting import VALIDATION_SHARE
from shelfcast.plans.cleaning import clean_csv_folder, load_cleaned_splits
from shelfcast.plans.profiles import profile_csv_folder
from shelfcast.plans.submission import (
    score_csv_folder,
    score_raw_table,
    submit_csv_folder,
)
from shelfcast.plans.training import score_table, train_and_predict, train_from_csv
from shelfcast.session import start_session
from shelfcast.sources.csv_lines import TEST, TRAIN
from shelfcast.sources.csv_tables import read_plain_csv
from shelfcast.sources.files import list_names
from shelfcast.sources.versions import Versions

RAW_FILES_HELP = (
    "folder of CSV files; those whose name starts with 'train' are labelled"
)


def _get_training_options(args: argparse.Namespace) -> dict:
    option_names = (
        "model",
        "validation_share",
        "grid",
        "rank_features",
        "select_features",
    )
    return {name: getattr(args, name) for name in option_names}


def profile(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Report the damage and the gaps in raw CSV files, and which columns could explain the gaps."""
    return {"reports": profile_csv_folder(spark, args.input, args.output)}


def clean(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Turn raw CSV files into imputed, all-numeric train and test tables."""
    splits = clean_csv_folder(
        spark, args.input, args.output, share_codes=args.share_codes
    )
    return {
        name: {"folder": split.folder, "fills": split.report()["fills"]}
        for name, split in splits.items()
    }


def train(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Tune and fit a model on cleaned tables, and predict both of them."""
    if args.test:
        result = train_from_csv(
            spark, args.input, args.test, args.output, **_get_training_options(args)
        )
    else:
        splits = load_cleaned_splits(spark, args.input)
        split_dfs = splits[TRAIN].table(), splits[TEST].table()
        result = train_and_predict(
            *split_dfs, args.output, **_get_training_options(args)
        )
    return {"folder": result.folder, **result.report()}


def run(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Clean and train in one go, and write predictions under the original identifiers."""
    result = submit_csv_folder(
        spark, args.input, args.output, **_get_training_options(args)
    )
    return {"folder": result.folder, **result.report()}


def score(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Predict CSV files or a Parquet table with a saved model."""
    is_csv = any(".csv" in name.lower() for name in list_names(spark, args.input))
    if is_csv and args.raw:
        score_csv_folder(spark, args.input, args.models, args.model, args.output)
    else:
        input_df = (
            read_plain_csv(spark, args.input)
            if is_csv
            else spark.read.parquet(args.input)
        )
        score_fn = score_raw_table if args.raw else score_table
        score_fn(input_df, args.models, args.model, args.output)
    return {"folder": Versions(spark, args.output).latest()}


def _build_parser() -> argparse.ArgumentParser:
    model_options = argparse.ArgumentParser(add_help=False)
    model_options.add_argument(
        "--model",
        default="ridge",
        help=f"one of {', '.join(FAMILIES)} (default: %(default)s)",
    )
    train_options = argparse.ArgumentParser(add_help=False, parents=[model_options])
    train_options.add_argument(
        "--validation-share",
        type=float,
        default=VALIDATION_SHARE,
        help="share of rows to tune on",
    )
    train_options.add_argument(
        "--grid", type=json.loads, help='settings to search, such as {"alpha": [1, 10]}'
    )
    train_options.add_argument(
        "--rank-features", action="store_true", help="report the four feature rankings"
    )
    train_options.add_argument(
        "--select-features",
        action="store_true",
        help="train on the ranked features only",
    )

    parser = argparse.ArgumentParser(
        prog="shelfcast", description="From messy retail tables to sales predictions."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        job, input_help: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__, parents=parents
        )
        subparser.add_argument("input", help=input_help)
        subparser.add_argument(
            "output", help="location to publish at; it is created if missing"
        )
        subparser.set_defaults(job=job)
        return subparser

    add_command(profile, RAW_FILES_HELP)
    add_command(clean, RAW_FILES_HELP).add_argument(
        "--share-codes", action="store_true", help="code test like train"
    )
    train_parser = add_command(
        train,
        "output location of the clean command, or a numeric CSV table with --test",
        train_options,
    )
    train_parser.add_argument(
        "--test",
        help="numeric CSV table to predict; the target is the input's last column",
    )
    add_command(run, RAW_FILES_HELP, train_options)
    score_parser = add_command(
        score,
        "a .csv file, a folder of them, or a Parquet table with row_id",
        model_options,
    )
    score_parser.add_argument(
        "--models", required=True, help="output location of the train or run command"
    )
    score_parser.add_argument(
        "--raw",
        action="store_true",
        help="first fill and code the rows as the run command learned",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and print a JSON summary of its output."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        summary = args.job(start_session(), args)
    except (ValueError, FileNotFoundError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    print(json.dumps(summary, indent=2))


if __name__ == "__main__":
    main()
