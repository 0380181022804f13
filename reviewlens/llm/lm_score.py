"""Scoring documents by a Stupid Backoff bigram model of the corpus they belong to.

A word's score is its relative frequency after its predecessor, or a discounted frequency
of the word alone if no other document has the pair. What a document says itself does not
vouch for it. Every word and every pair has a count of its own. Words that make up a fixed share of the corpus are few, however large it is, and
are numbered and looked up directly. Each document's pairs are shuffled once: by their
rarer word, where they are counted and meet that word's count, or as a pair of numbers. A
pair of two rarer words goes to both, as only its count tells whose frequency is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.text import blocks, mix, prefix_hashes, span_hashes, utf8, words
from reviewlens.sources.storage import run_folder
from reviewlens.sources.tables import read_table

#: A word is numbered if it is at least this share of all words.
SHARES = 1 << 18
BACKOFF = 0.4

#: The start of a text, as a predecessor; the numbers of words follow.
_START = 0
_COUNT = "word long, times long"


def _hashed_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, which are negative and even, and rows of all words."""
    data, offsets = utf8(batch.column("text"))
    start, end, row = words(data, offsets)
    hashed = span_hashes(prefix_hashes(data), start, end).view(np.int64)
    return (hashed | -(2**63)) & ~1, row


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs, and how many texts start."""
    for batch in blocks(batches, "text"):
        word, row = _hashed_words(batch)
        starts = np.full(np.count_nonzero(np.diff(row, prepend=-1)), _START)
        word, count = np.unique(np.concatenate([word, starts]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(count)], ["word", "times"])


def _pairs(batches: Iterator[pa.RecordBatch], numbered: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document's distinct pairs, as the place to count them and what is left of them.

    ``numbered`` has the words 1, 2 and so on; ``size`` is one more than their number.
    ``place`` is both numbers, with nothing left, or else the hash of a word without one.
    ``other`` is then the number of the word after it, or ``size`` more than that of the
    word before it. If neither has a number, it is a hash: even after, odd before it.
    """
    size, order = len(numbered) + 1, np.argsort(numbered)
    known, number = numbered[order], np.append(order, 0) + 1
    for batch in blocks(batches, "text"):
        word, row = _hashed_words(batch)
        at = np.searchsorted(known, word)
        word = np.where(np.append(known, 0)[at] == word, number[at], word)
        before = np.concatenate([[_START], word[:-1]])[: len(word)]
        before[np.flatnonzero(np.diff(row, prepend=-1))] = _START

        place = np.where(before < 0, before, np.where(word < 0, word, before * size + word))
        other = np.where(before < 0, word, np.where(word < 0, before + size, 0))
        both = np.flatnonzero((before < 0) & (word < 0))
        place, other = np.concatenate([place, word[both]]), np.concatenate([other, before[both] | 1])
        row = np.concatenate([row, row[both]])
        key = mix(mix(mix(row) + place.view(np.uint64)) + other.view(np.uint64))
        _, at, times = np.unique(key, return_index=True, return_counts=True)
        # Equal places side by side, and the columns in this order, take the least room.
        by_place = np.lexsort((row[at], other[at], place[at]))
        at, times = at[by_place], times[by_place]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(other[at]),
                pa.array(place[at]),
                batch.column("id").take(pa.array(row[at])),
                pa.array(times),
            ],
            ["other", "place", "id", "times"],
        )


def backoff_scores(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document id with words: ``n_words``, ``log_score`` and ``mean_log_score``.

    Scores are natural logarithms. Documents without an id or without words have no row.
    Rows that repeat an id are documents of their own, whose scores are added up.
    """
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "word-counts")
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")
    ).where("id IS NOT NULL")
    texts.mapInArrow(_word_counts, _COUNT).groupBy("word").agg(
        F.sum("times").alias("times")
    ).write.parquet(folder)
    counts = spark.read.schema(_COUNT).parquet(folder)
    single = counts.where(F.col("word") != _START)
    total = single.agg(F.sum("times")).first()[0] or 1
    has_number = F.col("times") * SHARES >= total
    # Common words get low numbers, which take less room.
    entries = sorted(map(tuple, single.where(has_number).collect()), key=lambda e: (-e[1], e[0]))
    size = len(entries) + 1
    starts = counts.where(F.col("word") == _START).agg(F.sum("times")).first()[0] or 0
    numbers = spark.createDataFrame(
        [(_START, starts), *enumerate((n for _, n in entries), 1)], "number long, number_times long"
    )

    pairs = texts.mapInArrow(
        partial(_pairs, numbered=np.array([w for w, _ in entries], np.int64)),
        "other long, place long, id long, times long",
    )
    elsewhere = F.col("together") - F.col("times")
    again = elsewhere > 0
    # The word whose frequency counts, if it has a number: the one before if others have the pair.
    number = F.expr(
        f"""CASE WHEN place >= 0 THEN IF(together > times, place div {size}, place % {size})
        WHEN other >= {size} THEN IF(together > times, other - {size}, NULL)
        WHEN other >= 0 THEN IF(together > times, NULL, other) END"""
    )
    seen = F.coalesce("number_times", "place_times")
    return (
        pairs.repartition("place")
        .withColumn("together", F.sum("times").over(Window.partitionBy("place", "other")))
        .where((F.col("other") >= 0) | ((F.col("other") % 2 == 0) == again))
        .join(
            single.where(~has_number).select(F.col("word").alias("place"), F.col("times").alias("place_times")),
            "place",
            "left",
        )
        .withColumn("number", number)
        .join(F.broadcast(numbers), "number", "left")
        .withColumn("score", F.when(again, F.log(elsewhere / seen)).otherwise(F.log(BACKOFF * seen / total)))
        .groupBy("id")
        .agg(F.sum("times").alias("n_words"), F.sum(F.col("times") * F.col("score")).alias("log_score"))
        .withColumn("mean_log_score", F.col("log_score") / F.col("n_words"))
        .withColumnRenamed("id", id_column)
    )


def backoff_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all ``documents`` under the model of all of them."""
    return backoff_scores(read_table(spark, data_dir, "documents"))
