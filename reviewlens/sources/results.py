"""Loading written job results back for reporting.

The reply-strategy table is loaded leniently: a number that does not parse
becomes null, a year such as ``2016.0`` is truncated to 2016, and rows with any
null column are dropped. The category table is loaded strictly, by column
position: a bad number fails the read instead of turning into null, either label
header (``business suggestion`` or ``business_suggestion``) is accepted, and an
empty price band stays an empty string.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.sources.schemas import CATEGORY_RESULT_SCHEMA
from reviewlens.sources.sinks import CSV_NULL_MARKER_ON_READ


def read_strategy_results(spark: SparkSession, path: str) -> DataFrame:
    raw = spark.read.option("header", True).option("multiLine", True).csv(path)
    typed = raw.select(
        F.col("year").try_cast("double").try_cast("int").alias("year"),
        F.col("state").cast("string").alias("state"),
        F.col("response_strategy").cast("string").alias("response_strategy"),
        F.col("avg_rating").try_cast("double").alias("avg_rating"),
    )
    # A mean of NaN is a value; only nulls drop a row.
    return typed.where(reduce(and_, (F.col(c).isNotNull() for c in typed.columns)))


def read_category_results(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(CATEGORY_RESULT_SCHEMA)
        .option("header", True)
        .option("enforceSchema", True)
        .option("nullValue", CSV_NULL_MARKER_ON_READ)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .csv(path)
    )
