"""Exact duplicates: documents whose whole normalised texts are identical.

Grace hash deduplication. Every map task first merges the equal texts of a batch,
so a text shared by a third of all rows crosses the shuffle once per batch and not
once per row. The texts are then partitioned by hash. Each task keeps distinct
texts in an open-addressing table that compares complete contents; texts that find
the table full go to spill files by their next hash digit, and each file is treated
the same way until all are settled. Spill files are private to the task attempt, so
a lost executor costs no more than a new attempt.
"""

from __future__ import annotations

import hashlib
import struct
import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.text import LOWER, blocks, utf8
from reviewlens.sources.tables import read_table

#: Bytes of text that one task's table holds before further texts are spilled.
TABLE_BYTES = 32 << 20
#: Spill files that a full table deals its overflow to.
FANOUT = 16

_HEAD = struct.Struct("<qqqI")
#: Stands for a null id, which is smaller than every other id.
_NO_ID = -(2**63)

Record = tuple[int, int, int, bytes]


def normalised(column: pa.Array) -> Iterator[bytes]:
    """Each row's text in UTF-8 with A-Z in lower case; null is empty."""
    data, offsets = utf8(column)
    data = LOWER[data].tobytes()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        yield data[start:end]


class ContentTable:
    """Open addressing with linear probing; entries are equal only if their contents are."""

    def __init__(self, max_bytes: int):
        self.max_bytes, self.used_bytes = max_bytes, 0
        self.slots = np.full(1024, -1, np.int64)
        self.entries: list[list] = []

    def _slot(self, key: int, content: bytes) -> int:
        size = len(self.slots)
        at = key % size
        while (found := self.slots[at]) >= 0:
            entry = self.entries[found]
            if entry[0] == key and entry[3] == content:
                break
            at = (at + 1) % size
        return at

    def add(self, record: Record) -> bool:
        """Merge or insert a record; false if it is new and the table is full."""
        key, keep, count, content = record
        at = self._slot(key, content)
        if (found := self.slots[at]) >= 0:
            entry = self.entries[found]
            entry[1] = max(entry[1], keep)
            entry[2] += count
            return True
        if self.entries and self.used_bytes + len(content) > self.max_bytes:
            return False
        self.slots[at] = len(self.entries)
        self.entries.append([key, keep, count, content])
        self.used_bytes += len(content) + 200
        if 2 * len(self.entries) > len(self.slots):
            self.slots = np.full(2 * len(self.slots), -1, np.int64)
            for i, entry in enumerate(self.entries):
                self.slots[self._slot(entry[0], entry[3])] = i
        return True


def _read(file) -> Iterator[Record]:
    file.seek(0)
    while head := file.read(_HEAD.size):
        key, keep, count, size = _HEAD.unpack(head)
        yield key, keep, count, file.read(size)


def distinct_contents(
    records: Iterable[Record], max_bytes: int = TABLE_BYTES, depth: int = 0
) -> Iterator[list]:
    """Merge records (hash, largest id, rows, content) of equal content.

    The first content always fits, so every level settles at least one and the
    recursion ends even if all hashes agree.
    """
    table, spilled = ContentTable(max_bytes), {}
    for record in records:
        if not table.add(record):
            digit = record[0] // FANOUT**depth % FANOUT
            if digit not in spilled:
                spilled[digit] = tempfile.TemporaryFile()
            spilled[digit].write(_HEAD.pack(*record[:3], len(record[3])) + record[3])
    yield from table.entries
    del table
    while spilled:
        with spilled.popitem()[1] as file:
            yield from distinct_contents(_read(file), max_bytes, depth + 1)


def _merged_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, "text"):
        groups: dict[bytes, list] = {}
        ids = batch.column("id").fill_null(_NO_ID).to_pylist()
        for i, content in zip(ids, normalised(batch.column("text"))):
            group = groups.setdefault(content, [i, 0])
            group[0] = max(group[0], i)
            group[1] += 1
        keys = [int.from_bytes(hashlib.sha256(c).digest()[:7], "little") for c in groups]
        keep, rows = zip(*groups.values())
        yield pa.RecordBatch.from_pydict(
            {"key": keys, "keep": keep, "rows": rows, "content": pa.array(groups, pa.binary())}
        )


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records = (
        tuple(x.as_py() for x in row)
        for batch in batches
        for row in zip(*(batch.column(c) for c in ("key", "keep", "rows", "content")))
    )
    rows: list[tuple] = []

    def batch() -> pa.RecordBatch:
        sha, keep, size = zip(*rows)
        keep = [None if k == _NO_ID else k for k in keep]
        return pa.RecordBatch.from_arrays(
            [pa.array(sha), pa.array(keep, pa.int64()), pa.array(size, pa.int64())],
            ["text_sha256", "keep_id", "group_size"],
        )

    for _, keep, count, content in distinct_contents(records):
        rows.append((hashlib.sha256(content).hexdigest(), keep, count))
        if len(rows) == 10_000:
            yield batch()
            rows.clear()
    if rows:
        yield batch()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, "text"):
        sha = [hashlib.sha256(c).hexdigest() for c in normalised(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sha)], ["id", "text_sha256"])


def exact_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with the group of identical texts it belongs to.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. Of
    each group the largest id stays. Returns the id column, ``keep_id`` (the id that
    stays), ``group_size`` (rows), ``kept`` and ``text_sha256``. Rows that repeat an
    id with the same text count in the group and share the verdict; a null id stays
    only if its group has no other. An empty table gives no rows; other columns are
    not read.
    """
    rows = documents.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")
    )
    groups = (
        rows.mapInArrow(_merged_batches, "key long, keep long, rows long, content binary")
        .repartition("key")
        .mapInArrow(_settled, "text_sha256 string, keep_id long, group_size long")
    )
    return (
        rows.mapInArrow(_digests, "id long, text_sha256 string")
        .join(groups, "text_sha256")
        .select(
            F.col("id").alias(id_column),
            "keep_id",
            "group_size",
            F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
        )
    )


def exact_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical texts over all of ``documents``."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
