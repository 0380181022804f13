"""NDJSON review and business files, and delivered shards of NDJSON lines.

Files are scanned with a fixed schema, never inferred. Shard lines are parsed with
the same schema by ``from_json`` in permissive mode: a value of the wrong type
becomes null for that field only and marks the line corrupt; a line that is not a
JSON object gives nulls in every field and is corrupt too. Missing keys, JSON
nulls and unknown keys are fine. Empty and white-space lines give no row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.sources.schemas import RAW_BUSINESS_SCHEMA, RAW_REVIEW_SCHEMA

_CORRUPT = "_corrupt_record"
_BLANK_LINE = r"^\s*$"
_ENDS_WITH_OBJECT = r"\}\s*$"


def read_reviews_json(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Scan NDJSON review files (local or object storage) with the raw schema."""
    return spark.read.schema(RAW_REVIEW_SCHEMA).json(paths)


def read_businesses_json(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Scan NDJSON business metadata files with the raw fifteen-field schema."""
    return spark.read.schema(RAW_BUSINESS_SCHEMA).json(paths)


def read_whole_objects(
    spark: SparkSession, paths: str | Sequence[str], schema: T.StructType
) -> DataFrame:
    """Scan NDJSON files of unknown origin: a damaged line gives nulls in every field.

    Spark's own JSON source would keep the first record of two glued ones.
    """
    lines = spark.read.text(paths).select(
        F.lit(None).cast("long").alias("line_id"),
        F.lit(None).cast("string").alias("shard"),
        F.col("value").alias("line"),
    )
    return parse_lines(lines, schema).select(*schema.fieldNames())


def parse_lines(lines: DataFrame, schema: T.StructType, keep_line: bool = False) -> DataFrame:
    """Parse (line_id, shard, line) rows into ``schema`` plus a ``corrupt`` flag.

    Beyond what the JSON reader flags, two cases are corrupt too: a line with
    text after its object (not one complete JSON object: every field null), and
    a quoted special number other than NaN, Infinity, +Infinity and -Infinity
    for a number field (that field null). With ``keep_line`` the raw text stays as a ``line`` column.
    """
    with_corrupt = T.StructType(schema.fields + [T.StructField(_CORRUPT, T.StringType())])
    parsed = F.from_json(
        F.col("line"),
        with_corrupt,
        {
            "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": _CORRUPT,
            "allowSingleQuotes": "false",
        },
    )
    # The reader stops after the first object; in brackets, a second one is an error.
    values = F.json_array_length(F.concat(F.lit("["), F.col("line"), F.lit("]")))
    whole_object = F.regexp_like(F.col("line"), F.lit(_ENDS_WITH_OBJECT)) & (
        F.coalesce(values, F.lit(0)) == 1
    )
    odd_numbers = {
        f.name: _odd_special_number(f.name) for f in schema.fields if isinstance(f.dataType, T.DoubleType)
    }

    def field(f: T.StructField):
        value = F.when(whole_object, F.col("j." + f.name))
        if f.name in odd_numbers:
            value = F.when(~odd_numbers[f.name], value)
        return value.alias(f.name)

    flagged = F.col("j." + _CORRUPT).isNotNull() | ~whole_object
    for odd in odd_numbers.values():
        flagged = flagged | odd
    return (
        lines.where(~F.regexp_like(F.col("line"), F.lit(_BLANK_LINE)))
        .select("line_id", "shard", "line", parsed.alias("j"))
        .select(
            "line_id",
            "shard",
            *[field(f) for f in schema.fields],
            *([F.col("line")] if keep_line else []),
            flagged.alias("corrupt"),
        )
    )


def _odd_special_number(name: str):
    """True when a parsed special value came from a quoted spelling other than
    NaN, Infinity, +Infinity or -Infinity (such as "+INF")."""
    value = F.col("j." + name)
    special = F.isnan(value) | (F.abs(value) == F.lit(float("inf")))
    raw = F.get_json_object(F.col("line"), f"$.{name}")
    return F.coalesce(
        F.when(special, ~raw.isin("NaN", "Infinity", "+Infinity", "-Infinity")), F.lit(False)
    )


def parse_review_lines(lines: DataFrame) -> DataFrame:
    """Shard lines as raw reviews: line_id, shard, the eight fields, corrupt."""
    return parse_lines(lines, RAW_REVIEW_SCHEMA)


def parse_business_lines(lines: DataFrame) -> DataFrame:
    """Shard lines as raw businesses: line_id, shard, the fifteen fields, corrupt."""
    return parse_lines(lines, RAW_BUSINESS_SCHEMA)


def corrupt_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """The (line_id, shard, line) rows whose line does not parse cleanly."""
    return parse_lines(lines, schema, keep_line=True).where("corrupt").select("line_id", "shard", "line")
