"""From raw documents to training sequences, in five stages.

Each stage takes what the one before has kept. Its result is written as Parquet to the
cluster's shared folder and read again, so that a lost executor repeats one stage at most.
The first stage numbers the rows, and verdicts hold for rows and not for ids, which may be
missing or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import exact_dedup, near_duplicates, packing, quality, suffix_dedup
from reviewlens.sources.storage import run_folder
from reviewlens.sources.tables import read_table


#: Numbers each row. Numbers rise with the ids, and a missing id is the lowest.
ROW = "row_number"


def numbered(documents: DataFrame) -> DataFrame:
    """``documents`` with the column ROW."""
    in_order = documents.withColumn(ROW, F.monotonically_increasing_id()).orderBy("doc_id", ROW)
    return in_order.withColumn(ROW, F.monotonically_increasing_id())


def without(documents: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose row is not among ``dropped``."""
    return documents.join(dropped.select(ROW), ROW, "left_anti").select(documents.columns)


def keep_good_texts(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject, and number the others."""
    rows = documents.select("doc_id", "text", "lang", F.struct("*").alias("row"))
    judged = quality.judge_quality(rows, read_table(spark, data_dir, "labels"))
    return numbered(judged.where("kept").select("row.*"))


def keep_distinct_texts(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Of identical texts, keep the document with the largest id."""
    return without(documents, exact_dedup.exact_duplicates(documents, ROW).where("NOT kept"))


def keep_one_of_near_duplicates(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the lowest id."""
    groups = near_duplicates.near_duplicate_groups(documents, ROW)
    return without(documents, groups.where(F.col(ROW) != F.col("group_id")))


def drop_repeated_strings(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Remove long strings that an earlier document, or the same one before, has too."""
    kept = suffix_dedup.remove_repeated_strings(documents, ROW, whole_characters=True).withColumn(
        "text", F.col("kept").cast("string")
    )
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in documents.columns))


def pack(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Place the tokens of all documents in training sequences."""
    return packing.pack_documents(documents)


STAGES = [
    ("quality rules", keep_good_texts),
    ("exact dedup", keep_distinct_texts),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("suffix-array dedup", drop_repeated_strings),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequences made of the table ``documents`` in ``data_dir``."""
    folder = run_folder(spark, "corpus-pipeline")
    documents = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, documents, data_dir).write.parquet(f"{folder}/{number}")
        documents = spark.read.parquet(f"{folder}/{number}")
    return documents
