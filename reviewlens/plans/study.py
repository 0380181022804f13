"""The whole study from raw NDJSON files, in one submitted run.

Old reviews are cut off first, and both jobs then read the prepared file::

    spark-submit --py-files reviewlens.zip reviewlens/plans/study.py \\
        --reviews /raw/reviews.json --businesses /raw/businesses.json \\
        --data /data/reviews --output /results/study
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators.metrics import reply_sums
from reviewlens.operators.prepare import studied_rated_reviews
from reviewlens.plans.categories import category_suggestions, write_category_table
from reviewlens.plans.inputs import Inputs
from reviewlens.plans.preparation import prepare_reviews, save_reviews
from reviewlens.plans.reply_strategy import reply_strategy_ratings, write_strategy_table
from reviewlens.sources.storage import ensure_distinct


def run_study(inputs: Inputs, output: str) -> DataFrame:
    """Write the prepared reviews and both result tables; return the category table.

    ``output`` receives ``prepared_reviews`` (NDJSON), ``reply_strategy`` and
    ``categories`` (one headed CSV file each). Lines that are not one complete JSON
    object add nothing.

    Both jobs start from the same sums per business and year and from the same four
    fields of the listings. These are persisted, so each file is parsed once for both;
    on disk, which leaves the executors' memory to the joins.
    """
    ensure_distinct(output, *inputs.locations())
    reviews = save_reviews(prepare_reviews([inputs.reviews()]), f"{output}/prepared_reviews")
    states = inputs.states()
    sums = reply_sums(studied_rated_reviews(reviews)).persist(StorageLevel.DISK_ONLY)
    businesses = inputs.businesses().select("gmap_id", "address", "category", "price")
    businesses = businesses.persist(StorageLevel.DISK_ONLY)
    try:
        write_strategy_table(
            reply_strategy_ratings(reviews, businesses, states), f"{output}/reply_strategy"
        )
        return write_category_table(
            category_suggestions(reviews, businesses, states), f"{output}/categories"
        )
    finally:
        sums.unpersist()
        businesses.unpersist()


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reviewlens.plans.study")
    parser.add_argument("--reviews", required=True, help="raw NDJSON reviews, a file or folder")
    parser.add_argument("--businesses", required=True, help="raw NDJSON listings")
    parser.add_argument("--data", required=True, help="folder with the study_states table")
    parser.add_argument("--output", required=True, help="new folder for the results")
    ns = parser.parse_args(argv)
    spark = SparkSession.builder.appName("reviewlens study").getOrCreate()
    run_study(Inputs(spark, ns.data, ns.reviews, ns.businesses), ns.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
