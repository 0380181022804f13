"""Fixed schemas of the raw inputs and of the written job results.

The raw review and business layouts are the NDJSON layouts the data arrives in.
Every field is nullable: a JSON reader cannot enforce a required field, so
required-field checks are separate operators (see ``operators.quality``).
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("time", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("text", T.StringType()),
        T.StructField("pics", T.ArrayType(T.StringType())),
        T.StructField(
            "resp",
            T.StructType(
                [T.StructField("time", T.LongType()), T.StructField("text", T.StringType())]
            ),
        ),
        T.StructField("gmap_id", T.StringType()),
    ]
)

RAW_BUSINESS_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("gmap_id", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("category", T.ArrayType(T.StringType())),
        T.StructField("avg_rating", T.DoubleType()),
        T.StructField("num_of_reviews", T.IntegerType()),
        T.StructField("price", T.StringType()),
        T.StructField("hours", T.ArrayType(T.ArrayType(T.StringType()))),
        T.StructField("MISC", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
        T.StructField("state", T.StringType()),
        T.StructField("relative_results", T.ArrayType(T.StringType())),
        T.StructField("url", T.StringType()),
    ]
)

REVIEW_COLUMNS = [f.name for f in RAW_REVIEW_SCHEMA.fields]
BUSINESS_COLUMNS = [f.name for f in RAW_BUSINESS_SCHEMA.fields]

# Raw shard tables: one delivered NDJSON text line per row.
SHARD_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("shard", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

# Written results of the two jobs, used to read the CSV files back with types.
STRATEGY_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("state", T.StringType()),
        T.StructField("response_strategy", T.StringType()),
        T.StructField("avg_rating", T.DoubleType()),
    ]
)

STRATEGY_COUNT_RESULT_SCHEMA = T.StructType(
    STRATEGY_RESULT_SCHEMA.fields + [T.StructField("n_businesses", T.LongType())]
)

CATEGORY_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("avg_rating", T.DoubleType()),
        T.StructField("business_suggestion", T.StringType()),
    ]
)

CATEGORY_FORMATTED_RESULT_SCHEMA = T.StructType(
    [
        f if f.name != "avg_rating" else T.StructField("avg_rating", T.StringType())
        for f in CATEGORY_RESULT_SCHEMA.fields
    ]
)
