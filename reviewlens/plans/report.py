"""The points of every chart, for the states and categories a reader selects.

Reads the two saved result tables, so a new selection needs no new run of the jobs::

    spark-submit --py-files reviewlens.zip reviewlens/plans/report.py \\
        --strategy-results /results/study/reply_strategy \\
        --category-results /results/study/categories \\
        --state WA --state AL --category Cafe --output /results/charts
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.plans import reference_sql
from reviewlens.plans.categories import category_suggestions, write_category_table
from reviewlens.plans.inputs import Inputs
from reviewlens.plans.reply_strategy import reply_strategy_ratings, write_strategy_table
from reviewlens.sources.results import read_category_results, read_strategy_results
from reviewlens.sources.sinks import write_parquet
from reviewlens.sources.storage import run_folder

POINT_KEYS = {
    "category": "string",
    "state": "string",
    "price": "string",
    "response_strategy": "string",
    "year": "int",
}


def _points(rows: DataFrame, chart: str, *keys: str) -> DataFrame:
    """One row per chart point: the unweighted mean of the saved rows behind it."""

    def key(name: str, kind: str) -> Column:
        return F.col(name) if name in keys else F.lit(None).cast(kind).alias(name)

    means = rows.groupBy(*keys).agg(F.avg("avg_rating").alias("avg_rating"))
    return means.select(
        F.lit(chart).alias("chart"), *[key(n, k) for n, k in POINT_KEYS.items()], "avg_rating"
    )


def results_report(
    strategy_results: DataFrame,
    category_results: DataFrame,
    states: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """(chart, category, state, price, response_strategy, year, avg_rating).

    ``states`` selects within the strategy trend alone, by default all of them.
    ``categories`` selects within the other charts, by default the first category.
    Unknown values give no rows; keys that a chart does not use are null.
    """
    if states is not None:
        strategy_results = strategy_results.where(F.col("state").isin(list(states)))
    if categories is None:
        categories = [category_results.agg(F.min("category")).first()[0]]
    chosen = category_results.where(F.col("category").isin(list(categories)))
    return (
        _points(strategy_results, "strategy_trend", "state", "year", "response_strategy")
        .unionByName(
            _points(
                chosen.where(F.col("price") != ""), "state_price_matrix", "category", "state", "price"
            )
        )
        .unionByName(_points(chosen, "category_trend", "category", "year"))
        .unionByName(_points(chosen, "state_ratings", "category", "state"))
    )


def run_results_report_job(
    spark: SparkSession,
    data_dir: str,
    states: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Run and save both jobs, then report from the saved tables.

    The states default to those under study.
    """
    inputs = Inputs(spark, data_dir)
    studied = inputs.states()
    tables = (inputs.reviews(), inputs.businesses(), studied)
    root = run_folder(spark, "results_report")
    write_strategy_table(reply_strategy_ratings(*tables), f"{root}/reply_strategy")
    write_category_table(category_suggestions(*tables), f"{root}/categories")
    return results_report(
        read_strategy_results(spark, f"{root}/reply_strategy"),
        read_category_results(spark, f"{root}/categories"),
        [code for _, code in studied] if states is None else states,
        categories,
    )


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reviewlens.plans.report")
    parser.add_argument("--strategy-results", required=True, help="saved reply-strategy table")
    parser.add_argument("--category-results", required=True, help="saved category table")
    parser.add_argument("--state", action="append", help="state code; repeat for more")
    parser.add_argument("--category", action="append", help="category; repeat for more")
    parser.add_argument("--output", required=True, help="new folder for the points as Parquet")
    ns = parser.parse_args(argv)
    spark = SparkSession.builder.appName("reviewlens report").getOrCreate()
    points = results_report(
        read_strategy_results(spark, ns.strategy_results),
        read_category_results(spark, ns.category_results),
        ns.state,
        ns.category,
    )
    write_parquet(points, ns.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())


# The report over the five states and the first category, as reference SQL.
RESULTS_REPORT_SQL = f"""
WITH strategies AS ({reference_sql.strategy_table()}),
every AS ({reference_sql.category_table()}),
chosen AS (SELECT * FROM every WHERE category = (SELECT min(category) FROM every))
SELECT 'strategy_trend' AS chart, NULL::VARCHAR AS category, state, NULL::VARCHAR AS price,
       response_strategy, year, avg(avg_rating) AS avg_rating
FROM strategies WHERE state IN (SELECT state_code FROM study_states)
GROUP BY state, response_strategy, year
UNION ALL
SELECT 'state_price_matrix', category, state, price, NULL, NULL, avg(avg_rating)
FROM chosen WHERE price <> '' GROUP BY category, state, price
UNION ALL
SELECT 'category_trend', category, NULL, NULL, NULL, year, avg(avg_rating)
FROM chosen GROUP BY category, year
UNION ALL
SELECT 'state_ratings', category, state, NULL, NULL, NULL, avg(avg_rating)
FROM chosen GROUP BY category, state"""
