"""Streaming jobs over review files and shard lines.

Every job takes a ``source`` (a folder or glob of Parquet files, read in file
order as they arrive) and a ``root`` folder that holds its checkpoint and its
output tables. Calling a job again with the same ``root`` resumes where the last
run stopped. The default trigger processes everything available and then stops;
``max_files_per_trigger`` splits that work into several micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.operators.alerts import alert_reviews, poor_review_alerts
from reviewlens.operators.enrich import (
    attach_categories,
    attach_states,
    listing_states,
    priced_listing_categories,
)
from reviewlens.operators.metrics import (
    category_summary,
    reply_metrics_from_sums,
    reply_sums,
    strategy_summary,
)
from reviewlens.operators.prepare import raw_review_columns, reviews_after, studied_rated_reviews
from reviewlens.sources.ndjson import parse_lines
from reviewlens.sources.schemas import RAW_REVIEW_SCHEMA, REVIEW_COLUMNS, SHARD_LINES_SCHEMA
from reviewlens.streaming.tables import (
    BATCH_COLUMN,
    YearTable,
    materialize,
    read_or_empty,
    write_batch_partition,
)

States = list[tuple[str, str]]

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("gmap_id", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("avg_rating", T.DoubleType()),
        T.StructField("response_rate", T.DoubleType()),
        T.StructField("avg_response_hours", T.DoubleType()),
        T.StructField("response_strategy", T.StringType()),
    ]
)

STRATEGY_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("state", T.StringType()),
        T.StructField("response_strategy", T.StringType()),
        T.StructField("avg_rating", T.DoubleType()),
        T.StructField("n_businesses", T.LongType()),
    ]
)

CATEGORY_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("avg_rating", T.DoubleType()),
        T.StructField("business_suggestion", T.StringType()),
    ]
)


ALERTS_SCHEMA = T.StructType(
    [
        T.StructField("gmap_id", T.StringType()),
        T.StructField("start_time", T.LongType()),
        T.StructField("end_time", T.LongType()),
        T.StructField("n_reviews", T.LongType()),
        T.StructField("avg_rating", T.DoubleType()),
    ]
)


def review_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw reviews arriving as Parquet files under ``source``."""
    reader = spark.readStream.schema(RAW_REVIEW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source).select(*REVIEW_COLUMNS)


def line_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """(line_id, shard, line) rows arriving as Parquet files under ``source``."""
    reader = spark.readStream.schema(SHARD_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source).select("line_id", "shard", "line")


def _run_available(stream: DataFrame, root: str, process: Callable[[DataFrame, int], None]) -> None:
    """Process all available input in micro-batches, then stop."""
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def metrics_table(root: str) -> YearTable:
    """The table of business-year metrics."""
    return YearTable(f"{root}/business_years", METRICS_SCHEMA)


def stream_business_year_reply_metrics(
    spark: SparkSession,
    source: str,
    root: str,
    max_files_per_trigger: int | None = None,
    on_batch: Callable[[DataFrame, int], None] | None = None,
) -> DataFrame:
    """Upsert per business-year reply metrics as reviews arrive.

    The running sums live in the state store; each micro-batch receives the new
    totals of the business-years it touched and replaces them in the keyed table.
    ``on_batch`` runs after that with all metrics of the years that were touched.
    """
    table = metrics_table(root)
    sums = reply_sums(studied_rated_reviews(review_stream(spark, source, max_files_per_trigger)))

    def process(batch: DataFrame, batch_id: int) -> None:
        # The batch is read several times; keep it so that the stateful aggregation
        # runs once per micro-batch.
        batch = batch.persist()
        try:
            years = table.merge(reply_metrics_from_sums(batch), "gmap_id", batch_id)
            if on_batch is not None:
                on_batch(table.current(batch.sparkSession, batch_id, years), batch_id)
        finally:
            batch.unpersist()

    _run_available(sums, root, process)
    return table.current(spark)


def stream_reply_strategy_ratings(
    spark: SparkSession,
    source: str,
    businesses: DataFrame,
    states: States,
    root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the reply-strategy table (with counts) current as reviews arrive.

    After each upsert, only the years the batch touched are recomputed, from the
    business-year table joined with the static listings, and replace those years
    in the result table.
    """
    result = YearTable(f"{root}/result", STRATEGY_SCHEMA)
    located_listings = materialize(listing_states(businesses, states), f"{root}/listings")

    def refresh(metrics: DataFrame, batch_id: int) -> None:
        located = attach_states(metrics, located_listings)
        result.replace(strategy_summary(located, with_count=True), batch_id)

    stream_business_year_reply_metrics(spark, source, root, max_files_per_trigger, refresh)
    return result.current(spark)


def stream_category_suggestions(
    spark: SparkSession,
    source: str,
    businesses: DataFrame,
    states: States,
    root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the category table current as reviews arrive (same scheme as above)."""
    result = YearTable(f"{root}/result", CATEGORY_SCHEMA)
    listings = materialize(priced_listing_categories(businesses, states), f"{root}/listings")

    def refresh(metrics: DataFrame, batch_id: int) -> None:
        yearly = metrics.select("gmap_id", "year", "avg_rating")
        result.replace(category_summary(attach_categories(yearly, listings)), batch_id)

    stream_business_year_reply_metrics(spark, source, root, max_files_per_trigger, refresh)
    return result.current(spark)


def stream_poor_review_alerts(
    spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the table of runs of poor reviews current as reviews arrive.

    A late review may extend, join or split old alerts, so the few fields that alerts need
    are kept of every review. A micro-batch works out the alerts of its own businesses
    anew and takes over those of all others. Alerts are few, so each batch writes them
    whole, and readers open the newest file only.
    """
    reviews, alerts = f"{root}/reviews", f"{root}/alerts"
    kept = T.StructType(
        [T.StructField("gmap_id", T.StringType()), T.StructField("time", T.LongType())]
        + [T.StructField("rating", T.DoubleType()), T.StructField("digest", T.StringType())]
        + [T.StructField(BATCH_COLUMN, T.LongType())]
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        write_batch_partition(alert_reviews(batch), reviews, batch_id)
        seen = read_or_empty(session, kept, reviews).where(F.col(BATCH_COLUMN) <= batch_id)
        touched = seen.where(F.col(BATCH_COLUMN) == batch_id).select("gmap_id").distinct()
        current = poor_review_alerts(seen.join(touched, "gmap_id", "left_semi"))
        before = read_or_empty(session, ALERTS_SCHEMA, f"{alerts}/{BATCH_COLUMN}={batch_id - 1}")
        others = before.join(touched, "gmap_id", "left_anti")
        # Without any alert there is no file, which reads as an empty table.
        write_batch_partition(current.select(*ALERTS_SCHEMA.fieldNames()).unionByName(others), alerts, batch_id)

    _run_available(review_stream(spark, source, max_files_per_trigger), root, process)
    last = read_or_empty(spark, kept, reviews).agg(F.max(BATCH_COLUMN)).first()[0]
    return read_or_empty(spark, ALERTS_SCHEMA, f"{alerts}/{BATCH_COLUMN}={last}")


def stream_prepare_reviews(
    spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append studied reviews to an NDJSON folder as review files arrive.

    The file sink commits each micro-batch once, so a restart neither skips nor
    repeats rows.
    """
    prepared = raw_review_columns(reviews_after(review_stream(spark, source, max_files_per_trigger)))
    query = (
        prepared.writeStream.format("json")
        .outputMode("append")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start(f"{root}/reviews")
    )
    query.awaitTermination()
    return spark.read.schema(RAW_REVIEW_SCHEMA).json(f"{root}/reviews")


def stream_review_shard_ingest(
    spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parse review shard lines as they arrive.

    Clean rows go to ``root/store`` (line_id, shard and the raw review fields)
    and corrupt lines to ``root/quarantine`` (line_id, shard, line). Each batch
    replaces only its own partition in both folders.
    """
    store, quarantine = f"{root}/store", f"{root}/quarantine"

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch, RAW_REVIEW_SCHEMA, keep_line=True).persist()
        try:
            write_batch_partition(
                parsed.where(~F.col("corrupt")).select("line_id", "shard", *REVIEW_COLUMNS),
                store,
                batch_id,
            )
            write_batch_partition(
                parsed.where(F.col("corrupt")).select("line_id", "shard", "line"),
                quarantine,
                batch_id,
            )
        finally:
            parsed.unpersist()

    _run_available(line_stream(spark, source, max_files_per_trigger), root, process)
    layout = T.StructType(
        [T.StructField("line_id", T.LongType()), T.StructField("shard", T.StringType())]
        + RAW_REVIEW_SCHEMA.fields
        + [T.StructField(BATCH_COLUMN, T.LongType())]
    )
    return read_or_empty(spark, layout, store).drop(BATCH_COLUMN)


def quarantined_shard_lines(spark: SparkSession, root: str) -> DataFrame:
    """The corrupt lines quarantined by ``stream_review_shard_ingest``."""
    layout = T.StructType(SHARD_LINES_SCHEMA.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    return read_or_empty(spark, layout, f"{root}/quarantine").drop(BATCH_COLUMN)
