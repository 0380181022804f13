"""The input tables, stored as one Parquet data set per table in a folder.

``reviews`` and ``businesses`` hold the raw layouts (see ``schemas``);
``review_lines`` and ``business_lines`` hold newly delivered NDJSON shards, one
text line per row; ``study_states`` lists the states under study.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.sources.schemas import BUSINESS_COLUMNS, REVIEW_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_reviews_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw merged reviews, in the raw column order."""
    return read_table(spark, data_dir, "reviews").select(*REVIEW_COLUMNS)


def read_businesses_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw business metadata, in the raw column order."""
    return read_table(spark, data_dir, "businesses").select(*BUSINESS_COLUMNS)


def read_study_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "study_states")


def read_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_lines").select("line_id", "shard", "line")


def read_business_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "business_lines").select("line_id", "shard", "line")
