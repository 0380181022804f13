"""Best-fit packing: token sequences of a fixed length with as little padding as possible.

Documents are tokenised and cut into pieces that fit a sequence. Which piece goes where
is planned on the number of pieces of each length alone. That table has at most one row
per length, however large the corpus is. The longest length left opens a sequence. Its
gap is filled exactly, if single, pair or triple sums of lengths still available allow
it, and by the best-fitting length otherwise. A combination is used as often as its
lengths are available, so that the plan stays short. Pieces then look up their place
by their rank among the pieces of equal length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewlens.llm.encoding import StretchEncoder
from reviewlens.llm.text import LOWER, blocks, utf8, words
from reviewlens.sources.storage import run_folder
from reviewlens.sources.tables import read_table

SEQUENCE_TOKENS = 4096
#: Follows the tokens of every document.
END_OF_DOCUMENT = 1
#: Words that one call hands to the tokenizer.
WORDS_PER_CALL = 200

_BETWEEN = "\0"
_LETTER = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyz"))
_MARK = np.isin(np.arange(256), list(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"))
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"


@lru_cache(maxsize=2)
def _word_encoder(tokenizer_json: str) -> StretchEncoder:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    (mark,) = tokenizer.encode(_BETWEEN, add_special_tokens=False).ids

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words. Many are encoded in one call, with a mark after each."""
        ids, counts = [], []
        for start in range(0, len(texts), WORDS_PER_CALL):
            some = texts[start : start + WORDS_PER_CALL]
            joined = f" {_BETWEEN} ".join([*some, ""])
            if joined.count(_BETWEEN) > len(some):  # a word has the mark itself
                each = [tokenizer.encode(t, add_special_tokens=False).ids for t in some]
                ids += map(np.array, each)
                counts.append(list(map(len, each)))
                continue
            found = np.array(tokenizer.encode(joined, add_special_tokens=False).ids)
            marks = np.flatnonzero(found == mark)
            ids.append(np.delete(found, marks))
            counts.append(np.diff(marks, prepend=-1) - 1)
        return np.concatenate(ids), np.concatenate(counts)

    return StretchEncoder(encode)


def tokenizer_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of the parts of words that the tokenizer treats apart.

    It never joins an ASCII letter with an ASCII mark, apostrophes aside. A word with a
    comma is thus no new word.
    """
    start, end, _ = words(data, offsets)
    letter, mark = _LETTER[data], _MARK[data]
    breaks = np.flatnonzero(letter[:-1] & mark[1:] | mark[:-1] & letter[1:]) + 1
    breaks = breaks[~np.isin(breaks, offsets)]
    start, end = np.sort(np.concatenate([start, breaks])), np.sort(np.concatenate([end, breaks]))
    return start, end, np.searchsorted(offsets, start, "right") - 1


def _cut(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str, max_tokens: int
) -> Iterator[pa.RecordBatch]:
    encode, task = _word_encoder(tokenizer_json), TaskContext.get().partitionId()
    seen = np.zeros(max_tokens + 1, np.int64)
    for batch in blocks(batches, "text"):
        data, offsets = utf8(batch.column("text"))
        data = LOWER[data]  # as the tokenizer does
        start, end, owner = tokenizer_spans(data, offsets)
        ids, counts = encode(data, start, end)
        totals = np.bincount(owner, counts, minlength=batch.num_rows).astype(np.int64)
        ids = np.insert(ids, np.cumsum(totals), END_OF_DOCUMENT).astype("<u4")
        totals += 1
        pieces = -(-totals // max_tokens)
        row = np.repeat(np.arange(batch.num_rows), pieces)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = piece * max_tokens
        length = np.minimum(totals[row] - begin, max_tokens)
        at = (np.cumsum(totals) - totals)[row] + begin
        raw = memoryview(ids.tobytes())
        crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(at.tolist(), (at + length).tolist())]
        order = np.argsort(length, kind="stable")
        ranked = length[order]
        nth = np.empty(len(row), np.int64)
        nth[order] = seen[ranked] + np.arange(len(row)) - np.searchsorted(ranked, ranked)
        seen += np.bincount(length, minlength=len(seen))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").take(pa.array(row)),
                pa.array(piece, pa.int32()),
                pa.array(begin),
                pa.array(length),
                pa.array(crc, pa.int64()),
                pa.array(np.full(len(row), task), pa.int32()),
                pa.array(nth),
            ],
            ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"],
        )


def exact_fill(available: np.ndarray, gap: int) -> tuple[int, ...]:
    """One to three available lengths that add up to ``gap``, few and long ones first."""
    if available[gap] > 0:
        return (gap,)
    present = available[: gap + 1] > 0

    def pair(total: int) -> tuple[int, int] | None:
        longest = np.arange(total - 1, (total - 1) // 2, -1)
        hit = present[longest] & present[total - longest]
        hit &= (2 * longest != total) | (available[longest] > 1)
        return (int(longest[hit.argmax()]), int(total - longest[hit.argmax()])) if hit.any() else None

    if gap > 1 and (found := pair(gap)):
        return found
    for first in np.flatnonzero(present)[::-1].tolist():
        if gap - first > 1 and first * 3 >= gap and (found := pair(gap - first)):
            fill = (first, *found)
            if all(available[x] >= fill.count(x) for x in fill):
                return fill
    return ()


def plan_sequences(available: np.ndarray, size: int) -> np.ndarray:
    """Places for ``available[n]`` pieces of each length n.

    Rows (length, first rank, first sequence, offset): pieces of the length from this
    rank on, up to the length's next row, go to consecutive sequences at this offset.
    """
    left, used, sequence, rows = available.copy(), np.zeros(size + 1, np.int64), 0, []
    while left.any():
        combination, gap = [], size
        rest = left.copy()
        while gap and rest[: gap + 1].any():
            fill = exact_fill(rest, gap) if combination else ()
            fill = fill or (int(np.flatnonzero(rest[: gap + 1])[-1]),)
            for length in fill:
                rest[length] -= 1
                gap -= length
            combination += fill
        times = min(int(left[x]) // combination.count(x) for x in combination)
        offset = 0
        for length in combination:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            left[length] -= times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def _place(batches: Iterator[pa.RecordBatch], plan: np.ndarray) -> Iterator[pa.RecordBatch]:
    keys = plan[:, 0] << 44 | plan[:, 1]
    for batch in batches:
        rank = batch.column("nth").to_numpy() + batch.column("before").to_numpy()
        row = np.searchsorted(keys, batch.column("length").to_numpy() << 44 | rank, "right") - 1
        columns = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
        columns += [pa.array(plan[row, 2] + rank - plan[row, 1]), pa.array(plan[row, 3])]
        yield pa.RecordBatch.from_arrays(
            columns,
            ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
        )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    max_tokens: int = SEQUENCE_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per piece of a document with its place in a sequence.

    A document is the tokens of its text (strings of special tokens are ordinary text)
    and an end mark; null and empty texts are the end mark alone. Only longer ones than
    ``max_tokens`` are cut. Repeated rows, also of one id, are packed as often as they
    occur. Returns the id, ``piece`` and its ``start`` and ``length`` in the document,
    ``ids_crc32``, ``sequence_id`` and ``offset``.
    """
    tokenizer = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")
    cut = partial(_cut, tokenizer_json=tokenizer.read_text("utf-8"), max_tokens=max_tokens)
    spark = documents.sparkSession
    folder = run_folder(spark, "packing-pieces")
    documents.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.col(text_column).cast("string").alias("text"),
    ).mapInArrow(lambda batches: cut(batches), _PIECES).write.parquet(folder)
    pieces = spark.read.schema(_PIECES).parquet(folder)

    per_task = pieces.groupBy("length", "task").count()
    available = np.zeros(max_tokens + 1, np.int64)
    for length, count in per_task.groupBy("length").agg(F.sum("count")).collect():
        available[length] = count
    plan = plan_sequences(available, max_tokens)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select(
        "length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")
    )
    return (
        pieces.join(before, ["length", "task"])
        .mapInArrow(
            lambda batches: _place(batches, plan),
            "doc_id long, piece int, start long, length long, ids_crc32 long, "
            "sequence_id long, offset long",
        )
        .withColumnRenamed("doc_id", id_column)
    )


def packed_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` packed into training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"))
