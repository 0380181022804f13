"""Submitted entry points of the two jobs, with their execution modes.

Reply-strategy modes: ``optimized`` and ``optimizedWithoutPartitioning`` count
every listing row (aggregate first, then join); ``basic`` counts each distinct
(gmap_id, state) listing once, as a join-first plan does. Category modes:
``optimized`` writes the mean as a two-decimal string; ``basic`` counts each
distinct listing once and writes the full double under the header
``business suggestion``. Both modes of a job share one Spark plan shape; the
partitioning is left to Spark and adaptive execution.

Run with spark-submit (the output folder must not exist yet)::

    spark-submit --py-files reviewlens.zip reviewlens/plans/submit.py \\
        reply-strategy optimized --data /data/reviews --output /results/reply-strategy

``--reviews-json`` and ``--businesses-json`` name raw NDJSON files or folders to read
in place of the two tables, such as what ``prepare_reviews`` writes.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reviewlens.plans.categories import category_suggestions, write_category_table
from reviewlens.plans.inputs import Inputs
from reviewlens.plans.reply_strategy import reply_strategy_ratings, write_strategy_table
from reviewlens.sources.storage import ensure_distinct, run_folder

REPLY_STRATEGY_MODES = ("basic", "optimizedWithoutPartitioning", "optimized")
CATEGORY_MODES = ("basic", "optimized")

REPLY_STRATEGY_USAGE = (
    "reply-strategy takes exactly one mode: "
    "basic (each distinct listing state counts once), "
    "optimizedWithoutPartitioning or optimized (every listing row counts)."
)

CATEGORY_USAGE = (
    "category takes exactly one mode: "
    "basic (each distinct listing counts once, full-precision mean) or "
    "optimized (every listing row counts, mean with two decimals)."
)


class UsageError(ValueError):
    """A job was called with a missing, extra or unknown mode."""


def _mode(args: Sequence[str], modes: Sequence[str], usage: str) -> str:
    if len(args) != 1 or args[0] not in modes:
        raise UsageError(f"usage: {usage} Got: {' '.join(args) or 'no mode'}.")
    return args[0]


def run_reply_strategy(
    spark: SparkSession, args: Sequence[str], data_dir: str, output: str, **json_files: str | None
) -> DataFrame:
    """Validate the mode, run the job and write one headed CSV file to ``output``.

    ``reviews_json`` and ``businesses_json`` replace the tables (see ``Inputs``).
    """
    mode = _mode(args, REPLY_STRATEGY_MODES, REPLY_STRATEGY_USAGE)
    inputs = Inputs(spark, data_dir, **json_files)
    ensure_distinct(output, *inputs.locations())
    result = reply_strategy_ratings(
        inputs.reviews(), inputs.businesses(), inputs.states(), dedupe_businesses=mode == "basic"
    )
    return write_strategy_table(result, output)


def run_category(
    spark: SparkSession, args: Sequence[str], data_dir: str, output: str, **json_files: str | None
) -> DataFrame:
    """Validate the mode, run the job and write one headed CSV file to ``output``.

    ``reviews_json`` and ``businesses_json`` replace the tables (see ``Inputs``).
    """
    mode = _mode(args, CATEGORY_MODES, CATEGORY_USAGE)
    inputs = Inputs(spark, data_dir, **json_files)
    ensure_distinct(output, *inputs.locations())
    if mode == "optimized":
        result = category_suggestions(
            inputs.reviews(), inputs.businesses(), inputs.states(), formatted=True
        )
    else:
        result = category_suggestions(
            inputs.reviews(), inputs.businesses(), inputs.states(), dedupe_businesses=True
        ).withColumnRenamed("business_suggestion", "business suggestion")
    return write_category_table(result, output)


def run_reply_strategy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reply-strategy entry point in its default mode, ``optimized``."""
    return run_reply_strategy(spark, ["optimized"], data_dir, run_folder(spark, "reply_strategy_job"))


def run_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category entry point in its default mode, ``optimized``."""
    return run_category(spark, ["optimized"], data_dir, run_folder(spark, "category_job"))


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reviewlens.plans.submit")
    parser.add_argument("job", choices=["reply-strategy", "category"])
    parser.add_argument("mode", nargs="*")
    parser.add_argument("--data", required=True, help="folder with the input tables")
    parser.add_argument("--output", required=True, help="folder for the CSV result")
    parser.add_argument("--reviews-json", help="NDJSON reviews to read in place of the table")
    parser.add_argument("--businesses-json", help="NDJSON listings to read in place of the table")
    ns = parser.parse_args(argv)
    usage = REPLY_STRATEGY_USAGE if ns.job == "reply-strategy" else CATEGORY_USAGE
    modes = REPLY_STRATEGY_MODES if ns.job == "reply-strategy" else CATEGORY_MODES
    try:
        _mode(ns.mode, modes, usage)
    except UsageError as err:
        print(err, file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"reviewlens {ns.job}").getOrCreate()
    run = run_reply_strategy if ns.job == "reply-strategy" else run_category
    run(
        spark,
        ns.mode,
        ns.data,
        ns.output,
        reviews_json=ns.reviews_json,
        businesses_json=ns.businesses_json,
    )
    return 0


if __name__ == "__main__":
    sys.exit(main())
