"""Writers for results, prepared data sets and quarantines.

Every writer creates a new folder and fails if the path already exists: a run
never removes or replaces data it did not write itself. Jobs that run from a data
folder write to a fresh folder per run (see ``storage.run_folder``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Null is written as an empty unquoted field and an empty string as "" (Spark's
# defaults). Reading with a marker that no text has as the null value keeps the two apart.
CSV_NULL_MARKER_ON_READ = "\x01"


NEW_FOLDER = "errorifexists"


def write_single_csv(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """Write a new folder ``path`` holding one headed CSV part file.

    White space at either end of a value is kept: categories such as ``Cafe ``
    and ``Cafe`` are different groups.

    Only the final, already aggregated rows move to one task; the work before
    stays parallel.
    """
    out = df.repartition(1)
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    (
        out.write.mode(NEW_FOLDER)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_written_csv(df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Read a file written by ``write_single_csv`` back with its types."""
    return (
        df.sparkSession.read.schema(schema)
        .option("header", True)
        .option("nullValue", CSV_NULL_MARKER_ON_READ)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_ndjson(df: DataFrame, path: str, mode: str = NEW_FOLDER) -> None:
    """Save rows as NDJSON, readable again with the matching raw schema."""
    df.write.mode(mode).option("ignoreNullFields", True).json(path)


def write_parquet(df: DataFrame, path: str, mode: str = NEW_FOLDER) -> None:
    df.write.mode(mode).parquet(path)
