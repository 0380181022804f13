"""Removing long word passages that another document has had before, by automata.

Passages that recur among documents are confirmed first. The work is sharded by the
anchors of the passages. Each shard compiles its recurring windows of words into an
Aho-Corasick automaton, through which the shard's share of all documents streams, so
that every occurrence is found by its words and not by a hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.repeats import Windows, covered, repeated_spans
from reviewlens.llm.text import (
    blocks,
    per_row,
    prefix_hashes,
    ragged_take,
    span_hashes,
    utf8,
    words,
)
from reviewlens.sources.tables import read_table

#: Length of the passages that may occur in one document only.
PASSAGE_WORDS = 50
#: Words whose hashes choose the anchors of the search.
ANCHOR_WORDS = 3
#: Passages that one automaton holds at most.
AUTOMATON_PASSAGES = 10_000


def _recurring(table: pa.Table, length: int) -> pa.RecordBatch:
    """Spans of passages that a document of smaller id has too.

    A piece with copies is a recurring passage as a whole. In different pieces, those
    windows recur that at least two documents have.
    """
    data, offsets = utf8(table.column("piece"))
    start, end, row = words(data, offsets)
    codes, word = np.unique(span_hashes(prefix_hashes(data), start, end), return_inverse=True)
    ids, begin = table.column("id").to_numpy(), table.column("start").to_numpy()
    content = table.column("content").combine_chunks()
    copied = np.flatnonzero(content.is_valid().to_numpy(zero_copy_only=False))
    offsets = np.searchsorted(row, np.arange(len(ids) + 1))

    # Confirm: keep the windows that at least two documents have.
    at = np.arange(max(len(word) - length + 1, 0))
    at = at[row[at] == row[at + length - 1]]
    _, kind = np.unique(span_hashes(prefix_hashes(codes[word]), at, at + length), return_inverse=True)
    order = np.lexsort((ids[row[at]], kind))
    new = np.append(True, kind[order][1:] != kind[order][:-1]) if len(order) else np.empty(0, bool)
    lowest = ids[row[at[order[new]]]]
    highest = ids[row[at[order[np.append(new[1:], True)]]]] if len(order) else lowest
    recur = lowest < highest
    passages = np.concatenate([at[order[new]][recur], offsets[copied]])
    sizes = np.concatenate([np.full(recur.sum(), length), np.diff(offsets)[copied]])
    earliest = np.concatenate([lowest[recur], ids[copied]])

    # Locate: stream all pieces through the automata, with 0 between two pieces.
    word = (word + 1).tolist()
    stream = []
    for a, b in zip(offsets.tolist(), offsets[1:].tolist()):
        stream += word[a:b]
        stream.append(0)
    stream, ends, found = tuple(stream), [], []
    for shard in range(0, len(passages), AUTOMATON_PASSAGES):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
        some = slice(shard, shard + AUTOMATON_PASSAGES)
        for i, (a, n) in enumerate(zip(passages[some].tolist(), sizes[some].tolist()), shard):
            key = tuple(word[a : a + n])
            if key not in automaton:  # a piece may be one window, which has the smaller id
                automaton.add_word(key, i)
        automaton.make_automaton()
        for last, i in automaton.iter(stream):
            ends.append(last)
            found.append(i)
    ends, found = np.array(ends, np.int64), np.array(found, np.int64)
    piece = np.searchsorted(offsets[1:] + np.arange(1, len(ids) + 1), ends, "right")
    start = ends - piece - offsets[piece] - sizes[found] + 1
    later = ids[piece] > earliest[found]
    whole = (sizes[found] == np.diff(offsets)[piece]) & np.isin(piece, copied)
    return pa.RecordBatch.from_arrays(
        [
            pa.concat_arrays([pa.array(ids[piece[later]]), pa.nulls(int(whole.sum()), pa.int64())]),
            pa.concat_arrays([pa.nulls(int(later.sum()), pa.int64()), content.take(pa.array(piece[whole]))]),
            pa.array(np.concatenate([(begin[piece] + start)[later], start[whole]]), pa.int32()),
            pa.array(
                np.concatenate([(begin[piece] + start + sizes[found])[later], sizes[found][whole]]), pa.int32()
            ),
        ],
        ["id", "content", "start", "end"],
    )


def _kept_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, "text"):
        data, offsets = utf8(batch.column("text"))
        start, end, _ = words(data, offsets)
        offsets = np.searchsorted(start, offsets)
        spans = batch.column("spans").flatten()
        row = np.repeat(
            np.arange(batch.num_rows), batch.column("spans").value_lengths().fill_null(0).to_numpy()
        )
        gone = covered(
            np.minimum(offsets[row] + spans.field("start").to_numpy(), offsets[row + 1]),
            np.minimum(offsets[row] + spans.field("end").to_numpy(), offsets[row + 1]),
            len(start),
        )
        # Each kept word is copied with the byte after it, which becomes a space.
        size = np.where(gone, 0, end - start + 1)
        kept = np.flatnonzero(~gone)
        bounds = np.column_stack([start[kept], end[kept] + 1]).ravel()
        text = ragged_take(np.append(data, np.uint8(0)), bounds, 2 * np.arange(len(kept)))
        text[np.cumsum(size[kept]) - 1] = 0x20
        ends = np.concatenate([[0], np.cumsum(per_row(size, offsets))]).tolist()
        text = text.tobytes()
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("row"),
                pa.array(np.diff(offsets)),
                pa.array(per_row(gone, offsets)),
                pa.array([text[a : max(a, b - 1)].decode() for a, b in zip(ends, ends[1:])], pa.string()),
            ],
            ["row", "n_words", "n_removed", "kept"],
        )


def remove_recurring_passages(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``documents`` without the words of long passages that an earlier document has.

    A passage is PASSAGE_WORDS consecutive words; each word goes that lies in one which
    also starts in a document of smaller id. Passages are judged on the input. The result
    has all other columns in ``row`` and adds ``n_words``, ``n_removed`` and ``kept``, the
    remaining words joined by single spaces. A null text has no words. Ids are expected to
    name one text; repeated rows get equal results, and rows without an id are kept whole.
    """
    rows = documents.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(text_column).cast("string").alias("text"),
        F.struct(*(c for c in documents.columns if c != text_column)).alias("row"),
    )
    windows = Windows(PASSAGE_WORDS, ANCHOR_WORDS, of_words=True, within_document=False)
    spans = (
        repeated_spans(rows.select("id", "text"), windows, partial(_recurring, length=PASSAGE_WORDS))
        .groupBy("id")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )
    row_type = rows.schema["row"].dataType.simpleString()
    return rows.join(spans, "id", "left").mapInArrow(
        _kept_words, f"row {row_type}, n_words long, n_removed long, kept string"
    )


def recurring_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document, as word counts and a digest."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_recurring_passages(documents).select(
        "row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
