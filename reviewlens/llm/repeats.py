"""Finding the stretches of documents that repeat elsewhere in a corpus.

A window is a fixed number of consecutive bytes or words. Comparing all windows of a
corpus would move each byte many times over, so windows travel in pieces. Every short
run of items has a hash, and a window's anchor is the lowest one in it. Equal windows
have equal anchors wherever they lie, and neighbouring windows mostly share theirs, so
a document falls into few pieces of consecutive windows with one anchor. Only the
anchor, a hash and the position of a piece are shuffled. Pieces whose anchor occurs
once hold nothing that repeats. Of equal pieces, the text of the first is fetched. The
caller finds what repeats in those texts, which then holds for every copy of a piece.

A passage that very many documents share would give all of them the same anchors, also
where it borders on different text. So runs that are common in a sample rank behind all
others. Windows at such a border then have an anchor that is rare, and only windows from
within the passage have a common one. Those are equal, and are merged in shares first.
The sample changes how the work is spread, but never its result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.text import (
    blocks,
    mix,
    prefix_hashes,
    run_hashes,
    span_hashes,
    utf8,
    words,
)
from reviewlens.sources.storage import written

#: Windows of one piece at most; longer runs, as in monotonous text, are cut.
PIECE_WINDOWS = 256
#: Bytes of text that are compared at once, beyond which only one anchor's pieces go.
COMPARED_BYTES = 1 << 20
#: The sample that common runs are looked for in: about so many stretches of documents, and
#: the characters of each.
SAMPLE_STRETCHES, STRETCH = 4096, 1000
#: Times that a run is in the sample to be common, and how many common runs there are at most.
COMMON_TIMES, COMMON_RUNS = 4, 1 << 16
#: Shares in which the pieces of a common anchor are merged first.
SHARES = 256

_PIECES = "anchor long, content long, id long, start int, windows int, periodic boolean"
_TEXTS = "anchor long, content long, id long, start int, piece binary"
#: Spans in a document, or from the start of each later copy of the piece with that content.
SPANS = "id long, content long, start int, end int"


class CommonRuns:
    """Hashes of runs that many documents have."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes.astype(np.uint64) >> np.uint64(1))
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.hashes >> np.uint64(41)] = True

    def last(self, runs: np.ndarray) -> np.ndarray:
        """The hashes in an order that has common runs last, with the highest bit set."""
        runs = runs >> np.uint64(1)
        if len(self.hashes):
            at = np.flatnonzero(self.maybe[runs >> np.uint64(41)])
            place = np.minimum(np.searchsorted(self.hashes, runs[at]), len(self.hashes) - 1)
            runs[at[self.hashes[place] == runs[at]]] |= np.uint64(1 << 63)
        return runs


@dataclass(frozen=True)
class Windows:
    """``length`` consecutive bytes or words; anchors are runs of ``run`` of them."""

    length: int
    run: int
    of_words: bool = False
    #: Whether a repeat of an earlier part of the same document counts.
    within_document: bool = True

    def items(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Each item's start and end byte, and the rows' offsets in items."""
        if not self.of_words:
            return np.arange(len(data)), np.arange(1, len(data) + 1), offsets
        start, end, _ = words(data, offsets)
        return start, end, np.searchsorted(start, offsets)

    def codes(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A number for each item, equal for equal ones, and the rows' offsets in items."""
        start, end, offsets = self.items(data, offsets)
        return span_hashes(prefix_hashes(data), start, end) if self.of_words else data, offsets

    def pieces(
        self, codes: np.ndarray, offsets: np.ndarray, common: CommonRuns
    ) -> tuple[np.ndarray, ...]:
        """Row, first item, number of windows, anchor and content hash of each piece.

        Last comes whether a piece has its anchor twice, so that windows may repeat in it.
        """
        n = len(codes) - self.length + 1
        if n <= 0:
            return (np.empty(0, np.int64),) * 5 + (np.empty(0, bool),)
        prefix = prefix_hashes(codes)
        runs, size, span = common.last(run_hashes(codes, self.run)), 1, self.length - self.run + 1
        lowest = runs
        while 2 * size <= span:
            lowest, size = np.minimum(lowest[:-size], lowest[size:]), 2 * size
        lowest = np.minimum(lowest[:n], lowest[span - size : span - size + n])

        room = np.repeat(offsets[1:], np.diff(offsets))[:n] - np.arange(n) >= self.length
        begins = room.copy()
        begins[1:] &= (lowest[1:] != lowest[:-1]) | ~room[:-1]
        start = np.flatnonzero(begins)
        ends = room.copy()
        ends[:-1] &= begins[1:] | ~room[1:]
        count = np.flatnonzero(ends) + 1 - start
        parts = -(-count // PIECE_WINDOWS)
        part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        start = np.repeat(start, parts) + part * PIECE_WINDOWS
        count = np.minimum(np.repeat(count, parts) - part * PIECE_WINDOWS, PIECE_WINDOWS)
        row = np.searchsorted(offsets, start, "right") - 1
        content = span_hashes(prefix, start, start + count + self.length - 1)
        content, anchor = mix(content + count.astype(np.uint64)), lowest[start]
        periodic = np.zeros(len(start), bool)
        if self.within_document and len(start):
            inside = count + span - 1
            ends = np.cumsum(inside)
            at = np.arange(ends[-1]) + np.repeat(start - ends + inside, inside)
            hits = np.add.reduceat(runs[at] == np.repeat(anchor, inside), ends - inside, dtype=np.int64)
            periodic = hits > 1
        return row, start - offsets[row], count, anchor, content, periodic


def _common(batches: Iterator[pa.RecordBatch], windows: Windows) -> Iterator[pa.RecordBatch]:
    runs = [np.empty(0, np.uint64)]
    for batch in blocks(batches, "text"):
        codes, _ = windows.codes(*utf8(batch.column("text")))
        runs.append(run_hashes(codes, windows.run))
    found, times = np.unique(np.concatenate(runs), return_counts=True)
    most = np.argsort(-times, kind="stable")[:COMMON_RUNS]
    most = most[times[most] >= COMMON_TIMES]
    yield pa.RecordBatch.from_arrays([pa.array(found[most].view(np.int64))], ["run"])


def common_runs(texts: DataFrame, windows: Windows) -> np.ndarray:
    """Hashes of the runs that are common in a sample of bounded size."""
    rows = max(texts.count(), 1)
    stretch = f"substring(text, 1 + int(rand(1) * greatest(length(text) - {STRETCH}, 0)), {STRETCH})"
    sample = texts.sample(min(1.0, SAMPLE_STRETCHES / rows), seed=1).select(F.expr(stretch).alias("text"))
    found = sample.repartition(1).mapInArrow(lambda batches: _common(batches, windows), "run long")
    return np.array([r["run"] for r in found.collect()], np.int64).view(np.uint64)


def _cut(
    batches: Iterator[pa.RecordBatch], windows: Windows, hashes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    common = CommonRuns(hashes)
    for batch in blocks(batches, "text"):
        codes, offsets = windows.codes(*utf8(batch.column("text")))
        row, first, count, anchor, content, periodic = windows.pieces(codes, offsets, common)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(anchor.view(np.int64)),
                pa.array(content.view(np.int64)),
                batch.column("id").take(pa.array(row)),
                pa.array(first, pa.int32()),
                pa.array(count, pa.int32()),
                pa.array(periodic),
            ],
            ["anchor", "content", "id", "start", "windows", "periodic"],
        )


def _fetch(batches: Iterator[pa.RecordBatch], windows: Windows) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, "text"):
        data, offsets = utf8(batch.column("text"))
        start, end, offsets = windows.items(data, offsets)
        raw, wanted = data.tobytes(), batch.column("pieces")
        row = np.repeat(np.arange(batch.num_rows), wanted.value_lengths().to_numpy())
        fields = {f.name: wanted.flatten().field(f.name) for f in wanted.type.value_type}
        first = fields["start"].to_numpy()
        begin = offsets[row] + first
        last = begin + fields["windows"].to_numpy() + windows.length - 2
        pieces = [raw[a:b] for a, b in zip(start[begin].tolist(), end[last].tolist())]
        yield pa.RecordBatch.from_arrays(
            [
                fields["anchor"],
                fields["content"],
                batch.column("id").take(pa.array(row)),
                fields["start"],
                pa.array(pieces, pa.binary()),
            ],
            ["anchor", "content", "id", "start", "piece"],
        )


def _compare(
    batches: Iterator[pa.RecordBatch], find: Callable[[pa.Table], pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hand on rows, sorted by anchor, in parts that never split an anchor's pieces."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size < COMPARED_BYTES:
            continue
        table = pa.Table.from_batches(held)
        anchor = table.column("anchor").to_numpy()
        cut = int(np.searchsorted(anchor, anchor[-1]))
        if cut:
            yield find(table.slice(0, cut))
            held = table.slice(cut).combine_chunks().to_batches()
            size = sum(b.nbytes for b in held)
    if held:
        yield find(pa.Table.from_batches(held))


def _judged(pieces: DataFrame, windows: Windows, *group: str) -> DataFrame:
    """Which pieces are a copy of an earlier one in their group, and which have later copies.

    ``alone`` are those with neither, whose anchor is in no other piece of the group and
    only once in their own, so that nothing in them repeats there.
    """
    equal = (
        Window.partitionBy(*group, "content")
        .orderBy("id", "start")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    place = F.struct("id", "start") if windows.within_document else F.col("id")
    return (
        pieces.withColumn("first", F.first(place).over(equal))
        .withColumn("last", F.last(place).over(equal))
        .withColumn("copied", F.max("copied").over(equal) | (F.col("first") < F.col("last")))
        .withColumn("lowest", F.min("content").over(Window.partitionBy(*group)))
        .withColumn("highest", F.max("content").over(Window.partitionBy(*group)))
        .withColumn("copy", place > F.col("first"))
        .withColumn("alone", F.expr("NOT copied AND NOT periodic AND lowest = highest"))
        .select("anchor", "content", "id", "start", "windows", "periodic", "copied", "copy", "alone")
    )


def repeated_spans(
    texts: DataFrame, windows: Windows, find: Callable[[pa.Table], pa.RecordBatch]
) -> DataFrame:
    """Items covered by a window that also starts earlier, as (id, start, end) in items.

    ``texts`` has ``id`` and ``text``; earlier means a smaller id or, if the windows say
    so, an earlier start in the same document. ``find`` gets pieces (anchor, content, id,
    start, piece), where ``content`` is null unless the piece has later copies. It returns
    SPANS: those of the pieces themselves, by id, and those of their later copies, by
    content. Spans may overlap. Rows without an id take no part.
    """
    texts = texts.where("id IS NOT NULL")
    hashes = common_runs(texts, windows)
    share = F.when(F.col("anchor") < 0, F.pmod(F.xxhash64("id", "start"), F.lit(SHARES))).otherwise(0)
    pieces = (
        texts.mapInArrow(lambda batches: _cut(batches, windows, hashes), _PIECES)
        .withColumn("copied", F.lit(False))
        .withColumn("share", share)
    )
    pieces = _judged(pieces, windows, "anchor", "share").where("anchor < 0 OR NOT alone")
    pieces = written(pieces, "repeated-pieces")
    firsts = _judged(pieces.where("anchor < 0 AND NOT copy"), windows, "anchor").where("NOT alone")
    pieces = pieces.where("anchor >= 0 OR copy").unionByName(firsts)

    wanted = pieces.where("NOT copy").groupBy("id").agg(
        F.collect_set(
            F.struct("anchor", F.when(F.col("copied"), F.col("content")).alias("content"), "start", "windows")
        ).alias("pieces")
    )
    found = (
        texts.join(wanted, "id")
        .mapInArrow(lambda batches: _fetch(batches, windows), _TEXTS)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(lambda batches: _compare(batches, find), SPANS)
    )
    found = written(found, "repeats")
    in_copies = found.where("content IS NOT NULL").select(
        "content", F.col("start").alias("from"), F.col("end").alias("to")
    )
    copies = pieces.where("copy").select("content", "id", "start").join(in_copies.distinct(), "content")
    return found.where("content IS NULL").select("id", "start", "end").unionByName(
        copies.select("id", (F.col("start") + F.col("from")).alias("start"), (F.col("start") + F.col("to")).alias("end"))
    )


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` items lie in any span."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, np.minimum(starts, size), 1)
    np.add.at(change, np.minimum(ends, size), -1)
    return np.cumsum(change[:-1]) > 0
