"""Tables by year that micro-batches keep current.

A micro-batch writes the years it touches whole, under its own number, and a short list of
which batch wrote each year last. The next batch and every reader start from such a list,
so they open the newest files of each year and no others, however long the stream runs. A
retried batch replaces only what it wrote before, and reads only what earlier ones wrote.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "batch_id"


def write_batch_partition(rows: DataFrame, path: str, batch_id: int, *partition_by: str) -> None:
    """Write ``rows`` as partition ``batch_id=<batch_id>`` of the table at ``path``.

    ``partition_by`` divides that partition further. Dynamic partition overwrite
    replaces only what an earlier attempt of the same micro-batch can have written;
    every other partition is left alone.
    """
    (
        rows.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN, *partition_by)
        .parquet(path)
    )


def read_or_empty(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one before any batch wrote it."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def materialize(df: DataFrame, folder: str) -> DataFrame:
    """``df`` written once to a new sub-folder of ``folder`` and read from there.

    Static inputs of a stream are prepared once per run, so micro-batches share
    them instead of recomputing them.
    """
    path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class YearTable:
    """A table with a ``year`` column, as micro-batches have left it."""

    def __init__(self, path: str, schema: T.StructType):
        self.path, self.schema = path.rstrip("/"), schema

    def _newest(self, spark: SparkSession, batch_id: int | None) -> dict[int, int]:
        """The batch that wrote each year last, as of a batch or, with None, the latest."""
        if batch_id is None:
            layout = T.StructType([T.StructField(BATCH_COLUMN, T.LongType())])
            batch_id = read_or_empty(spark, layout, f"{self.path}/years").agg(F.max(BATCH_COLUMN)).first()[0]
        if batch_id is None or batch_id < 0:
            return {}
        listed = spark.read.schema("year int, batch long").parquet(f"{self.path}/years/{BATCH_COLUMN}={batch_id}")
        return {year: batch for year, batch in listed.collect()}

    def current(
        self, spark: SparkSession, batch_id: int | None = None, years: Collection[int] | None = None
    ) -> DataFrame:
        """The rows of all or some years, as of a batch or the latest one."""
        folders = [
            f"{self.path}/rows/{BATCH_COLUMN}={batch}/year={year}"
            for year, batch in self._newest(spark, batch_id).items()
            if years is None or year in years
        ]
        if not folders:
            return spark.createDataFrame([], self.schema)
        reader = spark.read.schema(self.schema).option("basePath", f"{self.path}/rows")
        return reader.parquet(*folders).select(*self.schema.fieldNames())

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Make ``rows`` the only ones of the years that they belong to."""
        write_batch_partition(rows.select(*self.schema.fieldNames()), f"{self.path}/rows", batch_id, "year")
        year = T.StructType([T.StructField("year", T.IntegerType())])
        found = read_or_empty(rows.sparkSession, year, f"{self.path}/rows/{BATCH_COLUMN}={batch_id}")
        self._list(rows.sparkSession, [year for (year,) in found.distinct().collect()], batch_id)

    def merge(self, rows: DataFrame, key: str, batch_id: int) -> list[int]:
        """Put ``rows`` in the place of those with the same key and year; returns the years."""
        spark = rows.sparkSession
        years = [year for (year,) in rows.select("year").distinct().collect()]
        rows = rows.select(*self.schema.fieldNames())
        if self._newest(spark, batch_id - 1).keys() & set(years):
            before = self.current(spark, batch_id - 1, years)
            rows = rows.unionByName(before.join(rows.select(key, "year"), [key, "year"], "left_anti"))
        # One file for each year, or several for a large one.
        write_batch_partition(rows.hint("rebalance", "year"), f"{self.path}/rows", batch_id, "year")
        self._list(spark, years, batch_id)
        return years

    def _list(self, spark: SparkSession, years: list[int], batch_id: int) -> None:
        """Note that a batch has written these years. It comes last, so that no one reads half a year."""
        newest = self._newest(spark, batch_id - 1) | dict.fromkeys(years, batch_id)
        listed = spark.createDataFrame(sorted(newest.items()), "year int, batch long").coalesce(1)
        write_batch_partition(listed, f"{self.path}/years", batch_id)
