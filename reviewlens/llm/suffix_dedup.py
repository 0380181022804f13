"""Removing long byte strings that a corpus has met before, by suffix arrays.

Where pieces of text may share a string, all their suffixes are sorted. Two-stage
sorting does little of that by comparison: only suffixes smaller than their successors
are sorted directly. The place of every other suffix follows from its successor's, in
one scan over the buckets of equal first bytes. Neighbours in the order that have a
long common prefix are repeats, and all but the earliest are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.repeats import Windows, covered, repeated_spans
from reviewlens.llm.text import blocks, utf8
from reviewlens.sources.tables import read_table

#: Length of the byte strings that may occur once only.
REPEAT_BYTES = 100
#: Bytes whose hashes choose the anchors of the search.
ANCHOR_BYTES = 20

_END = 0xFF  # never occurs in UTF-8


def _words(text: np.ndarray, depth: int) -> np.ndarray:
    """The eight bytes from each position on as a number that sorts like them."""
    padded = np.concatenate([text, np.zeros(depth + 8, np.uint8)]).astype(np.uint64)
    out = np.zeros(len(padded) - 7, np.uint64)
    for i in range(8):
        out = out << np.uint64(8) | padded[i : i + len(out)]
    return out


def _sort_directly(at: np.ndarray, eight: np.ndarray, depth: int) -> np.ndarray:
    """Positions sorted by the ``depth`` bytes that follow, eight bytes at a time."""
    order = np.argsort(eight[at])
    at = at[order]
    value = eight[at]
    group = np.concatenate([[0], np.cumsum(value[1:] != value[:-1])])
    for skip in range(8, depth, 8):
        alone = np.concatenate([[True], group[1:] != group[:-1], [True]])
        tied = np.flatnonzero(~(alone[1:] & alone[:-1]))
        if not len(tied):
            break
        value = eight[at[tied] + skip]
        order = np.lexsort((value, group[tied]))
        at[tied], value = at[tied[order]], value[order]
        new = np.zeros(len(at), np.int64)
        new[tied[1:]] = (value[1:] != value[:-1]) & (group[tied[1:]] == group[tied[:-1]])
        group = group + np.cumsum(new)
    return at


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, sorted by their first ``depth`` bytes at least."""
    n = len(text)
    if not n:
        return np.empty(0, np.int64)
    # A suffix compares with its successor like its first byte with the next other byte.
    change = np.flatnonzero(text[1:] != text[:-1]) + 1
    following = np.concatenate([change, [n]])[np.searchsorted(change, np.arange(n), "right")]
    direct = np.append(text, 0)[following] > text
    sorted_at = _sort_directly(np.flatnonzero(direct), _words(text, depth), depth)
    borders = np.searchsorted(text[sorted_at], np.arange(257))

    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([n - 1]))
    buckets = []
    for byte in range(256):
        scanned, fresh = [], waiting[byte]
        while fresh:  # runs of one byte are induced within their own bucket
            fresh = np.concatenate(fresh)
            scanned.append(fresh)
            before = fresh[fresh > 0] - 1
            before = before[text[before] == byte]
            fresh = [before] if len(before) else []
        scanned.append(sorted_at[borders[byte] : borders[byte + 1]])
        bucket = np.concatenate(scanned)
        buckets.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[text[before] > byte]
        first = text[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        for part in np.split(before, np.flatnonzero(first[1:] != first[:-1]) + 1) if len(before) else ():
            waiting[text[part[0]]].append(part)
    return np.concatenate(buckets)


def _runs(owner: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, start and end of the bytes covered by long strings with the given starts."""
    rank = np.lexsort((start, owner))
    owner, start = owner[rank], start[rank]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (start[1:] > start[:-1] + 1)
    last = np.append(new[1:], True)[: len(new)]
    return owner[new], start[new], start[last] + REPEAT_BYTES


def _repeats(table: pa.Table) -> pa.RecordBatch:
    """Spans of strings that an earlier piece, or an earlier part of one, has too.

    A piece with copies stands for all of them, so that each of its strings occurs again.
    """
    data, offsets = utf8(table.column("piece"))
    rows, depth = len(offsets) - 1, REPEAT_BYTES
    text = np.insert(data, offsets[1:], _END)
    offsets = offsets + np.arange(rows + 1)
    row = np.repeat(np.arange(rows), np.diff(offsets))
    order = suffix_array(text, depth)
    order = order[offsets[row[order] + 1] - 1 - order >= depth]

    eight = _words(text, depth)
    common = np.ones(max(len(order) - 1, 0), bool)
    for skip in [*range(0, depth - 8, 8), depth - 8]:
        value = eight[order + skip]
        common &= value[1:] == value[:-1]
    group = np.concatenate([[0], np.cumsum(~common)])[: len(order)]
    copied = table.column("content").is_valid().to_numpy()
    times = np.bincount(group, 1 + copied[row[order]])
    order, group = order[times[group] > 1], group[times[group] > 1]

    at, piece = order - offsets[row[order]], row[order]
    ids = table.column("id").to_numpy()[piece]
    start = table.column("start").to_numpy()[piece] + at
    rank = np.lexsort((start, ids, group))
    # Rows that repeat an id bring the same place again, which is no repeat of itself.
    first = rank[np.searchsorted(group[rank], group)]
    again = (ids != ids[first]) | (start != start[first])
    ids, start, end = _runs(ids[again], start[again])
    piece, begin, stop = _runs(piece[copied[piece]], at[copied[piece]])
    none = pa.nulls(len(ids), pa.int64()), pa.nulls(len(piece), pa.int64())
    content = table.column("content").combine_chunks().take(pa.array(piece))
    return pa.RecordBatch.from_arrays(
        [
            pa.concat_arrays([pa.array(ids), none[1]]),
            pa.concat_arrays([none[0], content]),
            pa.array(np.concatenate([start, begin]), pa.int32()),
            pa.array(np.concatenate([end, stop]), pa.int32()),
        ],
        ["id", "content", "start", "end"],
    )


def _kept_bytes(
    batches: Iterator[pa.RecordBatch], whole_characters: bool
) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, "text"):
        data, offsets = utf8(batch.column("text"))
        row = np.repeat(
            np.arange(batch.num_rows), batch.column("spans").value_lengths().fill_null(0).to_numpy()
        )
        spans = batch.column("spans").flatten()
        limit = offsets[row + 1]
        gone = covered(
            np.minimum(offsets[row] + spans.field("start").to_numpy(), limit),
            np.minimum(offsets[row] + spans.field("end").to_numpy(), limit),
            len(data),
        )
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        inner = offsets[(offsets > 0) & (offsets < len(data))]
        begins[inner] = gone[inner]
        removed, runs = (np.concatenate([[0], np.cumsum(x)])[offsets] for x in (gone, begins))
        if whole_characters and gone.any():
            character = np.cumsum(data & 0xC0 != 0x80)
            cut = np.zeros(int(character[-1]) + 1, bool)
            cut[character[gone]] = True
            gone = cut[character]
        kept = data[~gone].tobytes()
        at = (offsets - np.concatenate([[0], np.cumsum(gone)])[offsets]).tolist()
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("row"),
                pa.array(np.diff(offsets)),
                pa.array(np.diff(removed)),
                pa.array(np.diff(runs)),
                pa.array([kept[a:b] for a, b in zip(at, at[1:])], pa.binary()),
            ],
            ["row", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def remove_repeated_strings(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    whole_characters: bool = False,
) -> DataFrame:
    """``documents`` without the bytes of long strings that occur earlier.

    Each byte goes that is covered by a string of REPEAT_BYTES bytes which also starts
    earlier: in a document of smaller id, or before in the same one. Strings are judged
    on the input. The result has all columns in ``row`` and adds ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed runs) and the bytes ``kept``. These may begin or end
    within a character, unless ``whole_characters`` drops the rest of such ones. A null text is empty. Ids are expected to name one text;
    repeated rows get equal results, and rows without an id are kept whole.
    """
    # Both joins below ask for this same exchange, so that texts are shuffled once.
    rows = documents.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(text_column).cast("string").alias("text"),
        F.struct(*(c for c in documents.columns if c != text_column)).alias("row"),
    )
    windows = Windows(REPEAT_BYTES, ANCHOR_BYTES)
    spans = (
        repeated_spans(rows.select("id", "text"), windows, _repeats)
        .groupBy("id")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )
    row_type = rows.schema["row"].dataType.simpleString()
    return rows.join(spans, "id", "left").mapInArrow(
        partial(_kept_bytes, whole_characters=whole_characters),
        f"row {row_type}, n_bytes long, n_removed long, n_spans long, kept binary",
    )


def repeated_strings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document, as sizes and a digest."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_strings(documents).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
