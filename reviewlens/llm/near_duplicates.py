"""Near duplicates: all pairs of texts whose word n-gram sets have a high Jaccard similarity.

Identical word sequences are one text with many copies. Each text gets MinHash values,
and texts that agree in any band of four meet in a bucket. A pair is judged in the first
bucket it shares. Its MinHash values are compared a few at a time. Once the posterior
probability that the pair reaches the threshold falls below a tolerance, it is dropped.
What is left is verified on the n-grams themselves. Buckets hand on how many links each
text has and a spanning forest of them, never the pairs; a large bucket is compared in
blocks, by several tasks. Groups are the connected components of the links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.quality import binomial_tail
from reviewlens.llm.text import (
    blocks,
    mix,
    prefix_hashes,
    span_hashes,
    utf8,
    words,
)
from reviewlens.sources.storage import run_folder
from reviewlens.sources.tables import read_table

NGRAM_WORDS = 5
SIMILARITY = 0.8
#: MinHash values, of 16 bits each, and how many make a band. A pair at the threshold
#: shares none of the bands with probability (1 - 0.8**4)**32, which is 5e-8.
HASHES, BAND = 128, 4
#: A pair is dropped if it reaches the threshold with less than this probability.
TOLERANCE = 1e-7
#: Values compared between two looks at the probability.
STEP = 16
#: Texts of one bucket that are compared as one block.
BLOCK_TEXTS = 1000
#: Pairs whose values are held at once.
PAIRS = 1 << 18

_SKETCH = "id long, words_a long, words_b long, sketch binary"
_MEETING = "band int, bucket long, left int, right int"
_SEEDS = np.random.default_rng(7).integers(1, 2**32, (2, HASHES), np.uint32) | np.uint32(1)


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each row's n-grams, the rows' offsets in them, and two hashes of all words.

    A text of fewer words than an n-gram has all its words as its only one.
    """
    start, end, _ = words(data, offsets)
    codes = span_hashes(prefix_hashes(data), start, end)
    offsets = np.searchsorted(start, offsets)
    count = np.diff(offsets)
    grams = np.where(count > 0, np.maximum(count - NGRAM_WORDS + 1, 1), 0)
    ends = np.concatenate([[0], np.cumsum(grams)])
    at = np.arange(ends[-1]) - np.repeat(ends[:-1] - offsets[:-1], grams)
    last = np.minimum(at + NGRAM_WORDS, np.repeat(offsets[1:], grams))
    prefix = prefix_hashes(codes)
    whole = [span_hashes(p, offsets[:-1], offsets[1:]) for p in (prefix, prefix_hashes(mix(codes)))]
    return span_hashes(prefix, at, last), ends, np.array(whole)


def min_hashes(grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Low 16 bits of the lowest value of each hash function, for rows that are not empty."""
    low, out = grams.astype(np.uint32), np.empty((len(offsets) - 1, HASHES), np.uint16)
    for i, (flip, factor) in enumerate(_SEEDS.T):
        out[:, i] = np.minimum.reduceat((low ^ flip) * factor, offsets[:-1]).astype(np.uint16)
    return out


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, "text"):
        grams, offsets, whole = shingles(*utf8(batch.column("text")))
        filled = np.flatnonzero(np.diff(offsets))
        if len(filled):
            values = min_hashes(grams, np.append(offsets[filled], len(grams)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(filled)),
                    *(pa.array(w[filled].view(np.int64)) for w in whole),
                    pa.array([v.tobytes() for v in values], pa.binary()),
                ],
                ["id", "words_a", "words_b", "sketch"],
            )


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bands = HASHES // BAND
    for batch in batches:
        if batch.num_rows:
            buckets = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.int64)
            row = pa.array(np.repeat(np.arange(batch.num_rows), bands))
            band = np.tile(np.arange(bands), batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(band, pa.int32()), pa.array(buckets), batch.column("id").take(row)],
                ["band", "bucket", "id"],
            )


def fewest_matches(similarity: float, tolerance: float) -> dict[int, int]:
    """Matches among the first n values that a pair needs to stay, for each look.

    Before any look all similarities are equally likely, so that after m matches of n
    the similarity has a Beta(m + 1, n - m + 1) distribution.
    """
    return {
        n: next(m for m in range(n + 1) if binomial_tail(m, n + 1, similarity) >= tolerance)
        for n in range(STEP, HASHES + 1, STEP)
    }


def candidates(
    sketch: np.ndarray, sides: np.ndarray | None, band: int, needed: dict[int, int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows that may reach the threshold and share no band before this one.

    ``sides`` is 0 for the rows of the left block and 1 for those of the right one. None
    stands for a single block, which is compared with itself.
    """
    bands = sketch.view(np.uint64)
    left = right = np.arange(len(sketch))
    if sides is not None:
        left, right = np.flatnonzero(sides == 0), np.flatnonzero(sides == 1)
    some = max(1, PAIRS // max(len(right), 1))
    for start in range(0, len(left), some):
        a, b = (x.ravel() for x in np.meshgrid(left[start : start + some], right, indexing="ij"))
        if sides is None:
            a, b = a[a < b], b[a < b]
        matches = np.zeros(len(a), np.int16)
        for n, fewest in needed.items():
            matches += (sketch[a, n - STEP : n] == sketch[b, n - STEP : n]).sum(1, dtype=np.int16)
            stay = matches >= fewest
            a, b, matches = a[stay], b[stay], matches[stay]
        new = ~(bands[a, :band] == bands[b, :band]).any(1)
        yield a[new], b[new]


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.Table]]:
    """The rows of each meeting of texts, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        key = np.column_stack([batch.column(c).to_numpy() for c in ("band", "bucket", "left", "right")])
        starts = np.flatnonzero((key[1:] != key[:-1]).any(1)) + 1
        for a, b in zip([0, *starts.tolist()], [*starts.tolist(), len(key)]):
            if held and held[0][0] != tuple(key[a]):
                yield held[0][0], pa.Table.from_batches([x for _, x in held])
                held = []
            if b > a:
                held.append((tuple(key[a]), batch.slice(a, b - a)))
    if held:
        yield held[0][0], pa.Table.from_batches([x for _, x in held])


def _sketches(table: pa.Table, key: tuple) -> tuple[np.ndarray, np.ndarray | None]:
    sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint16)
    _, _, left, right = key
    sides = None if left == right else (table.column("block").to_numpy() != left).astype(int)
    return sketch.reshape(-1, HASHES), sides


def _needed(batches: Iterator[pa.RecordBatch], needed: dict[int, int]) -> Iterator[pa.RecordBatch]:
    """The texts of each meeting that have a candidate there."""
    for key, table in _meetings(batches):
        sketch, sides = _sketches(table, key)
        useful = np.zeros(len(sketch), bool)
        for a, b in candidates(sketch, sides, int(key[0]), needed):
            useful[a] = useful[b] = True
        if useful.any():
            yield from table.filter(pa.array(useful)).combine_chunks().to_batches()


def _attach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each meeting of a text, with the hashes of its n-grams."""
    for batch in blocks(batches, "text"):
        grams, offsets, _ = shingles(*utf8(batch.column("text")))
        sets = [np.unique(grams[a:b]).tobytes() for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
        row = np.repeat(np.arange(batch.num_rows), batch.column("meetings").value_lengths().to_numpy())
        meetings = batch.column("meetings").flatten()
        names = [f.name for f in meetings.type]
        for start in range(0, len(row), 256):
            some = row[start : start + 256]
            part = meetings.slice(start, len(some))
            yield pa.RecordBatch.from_arrays(
                [part.field(n) for n in names]
                + [batch.column("id").take(pa.array(some)), pa.array([sets[i] for i in some], pa.binary())],
                [*names, "id", "grams"],
            )


def _verified(sets: list[np.ndarray], a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """Which pairs reach the similarity, by the exact sizes of their sets' intersections."""
    used, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    size = np.array([len(sets[i]) for i in used])
    _, gram, count = np.unique(
        np.concatenate([sets[i] for i in used]), return_inverse=True, return_counts=True
    )
    # Only n-grams of several texts can be shared; each is a bit of a text's row.
    number = np.cumsum(count > 1) - 1
    row, shared = np.repeat(np.arange(len(used)), size), count[gram] > 1
    bits = np.zeros((len(used), max(int(number[-1]), 0) // 64 + 1), np.uint64)
    column = number[gram[shared]]
    np.bitwise_or.at(bits, (row[shared], column // 64), np.uint64(1) << (column % 64).astype(np.uint64))
    a, b, both = place[: len(a)], place[len(a) :], np.empty(len(a), np.int64)
    some = max(1, (8 << 20) // (8 * bits.shape[1]))
    for start in range(0, len(a), some):
        part = slice(start, start + some)
        both[part] = np.bitwise_count(bits[a[part]] & bits[b[part]]).sum(1, dtype=np.int64)
    return both >= similarity * (size[a] + size[b] - both) - 1e-9


def _links(
    batches: Iterator[pa.RecordBatch], needed: dict[int, int], similarity: float
) -> Iterator[pa.RecordBatch]:
    """Number of links of each text of a meeting, and its tree in their spanning forest."""
    for key, table in _meetings(batches):
        sketch, sides = _sketches(table, key)
        ids = table.column("id").to_numpy()
        sets = [np.frombuffer(g, np.uint64) for g in table.column("grams").to_pylist()]
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for a, b in candidates(sketch, sides, int(key[0]), needed):
            if not len(a):
                continue
            real = _verified(sets, a, b, similarity)
            a, b = a[real], b[real]
            links += np.bincount(a, minlength=len(ids)) + np.bincount(b, minlength=len(ids))
            while (root[a] != root[b]).any():
                low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
                np.minimum.at(root, high, low)
                while (root != root[root]).any():
                    root = root[root]
        linked = links > 0
        if linked.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[linked]), pa.array(ids[root[linked]]), pa.array(links[linked])],
                ["id", "root", "links"],
            )


def connected_groups(edges: DataFrame) -> DataFrame:
    """(id, group) for every end of an edge (a, b); the group is its component's lowest id.

    Each round gives a vertex the lowest label of its neighbours, and then that label's
    own label, so that long chains shrink by halves. Rounds are written to the shared
    folder, which keeps the plan short and survives lost executors.
    """
    spark = edges.sparkSession
    folder = run_folder(spark, "connected-groups")
    edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).where(
        "a <> b"
    ).distinct().write.parquet(f"{folder}/edges")
    edges = spark.read.schema("a long, b long").parquet(f"{folder}/edges")
    labels = edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("label")).select(
        "id", F.least("id", "label").alias("group"), F.lit(True).alias("changed")
    )
    for round_number in range(1_000_000):
        labels.write.parquet(f"{folder}/{round_number}")
        labels = spark.read.schema("id long, group long, changed boolean").parquet(
            f"{folder}/{round_number}"
        )
        if labels.where("changed").isEmpty():
            break
        near = (
            edges.join(labels.select(F.col("id").alias("b"), F.col("group").alias("near")), "b")
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("near").alias("near"))
        )
        jump = labels.select(F.col("id").alias("near"), F.col("group").alias("far"))
        labels = (
            labels.join(near, "id")
            .withColumn("near", F.least("group", "near"))
            .join(jump, "near")
            .select("id", F.col("far").alias("group"), (F.col("far") < F.col("group")).alias("changed"))
        )
    return labels.select("id", "group")


def near_duplicate_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: float = SIMILARITY,
) -> DataFrame:
    """One row per document: its group of near duplicates and its number of links.

    Two texts are linked if the sets of their n-grams of NGRAM_WORDS words have a Jaccard
    similarity of at least ``similarity``. ``group_id`` is the lowest id that links lead to,
    ``text_id`` the lowest id with the same words, and ``n_links`` the number of other
    texts that this one is linked to. A document without words, or without an id, is in no
    group: its ``group_id`` is its own id. Repeated rows are copies.
    """
    spark = documents.sparkSession
    folder, needed = run_folder(spark, "near-duplicates"), fewest_matches(similarity, TOLERANCE)
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")
    )
    known = texts.where("id IS NOT NULL")
    known.mapInArrow(_sketch, _SKETCH).write.parquet(f"{folder}/sketches")
    sketches = spark.read.schema(_SKETCH).parquet(f"{folder}/sketches")
    distinct = sketches.groupBy("words_a", "words_b").agg(F.min("id").alias("text_id"))
    same_words = ["words_a", "words_b"]
    members = sketches.drop("sketch").join(distinct, same_words).select("id", "text_id")
    only = sketches.join(distinct.select("text_id").withColumnRenamed("text_id", "id"), "id").dropDuplicates(["id"])

    in_bands = only.mapInArrow(_bands, "band int, bucket long, id long")
    shared = (
        in_bands.groupBy("band", "bucket")
        .agg(F.count("*").alias("texts"))
        .where("texts > 1")
        .withColumn("blocks", F.ceil(F.col("texts") / BLOCK_TEXTS).cast("int"))
    )
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    places = (
        in_bands.join(shared, ["band", "bucket"])
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .select("band", "bucket", "id", "block", other)
        .select(
            "id",
            F.struct(
                "band",
                "bucket",
                F.least("block", "other").alias("left"),
                F.greatest("block", "other").alias("right"),
                "block",
            ).alias("meeting"),
        )
    )
    keys = ["band", "bucket", "left", "right"]

    def by_meeting(rows: DataFrame, work: Callable, schema: str) -> DataFrame:
        return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(work, schema)

    useful = by_meeting(
        places.join(only.select("id", "sketch"), "id").select("id", "meeting.*", "sketch"),
        partial(_needed, needed=needed),
        f"id long, {_MEETING}, block int, sketch binary",
    )
    meetings = useful.groupBy("id").agg(
        F.collect_list(F.struct(*keys, "block", "sketch")).alias("meetings")
    )
    by_meeting(
        known.join(meetings, "id").mapInArrow(
            _attach, f"{_MEETING}, block int, sketch binary, id long, grams binary"
        ),
        partial(_links, needed=needed, similarity=similarity),
        "id long, root long, links long",
    ).write.parquet(f"{folder}/links")
    links = spark.read.schema("id long, root long, links long").parquet(f"{folder}/links")
    groups = connected_groups(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    linked = links.groupBy("id").agg(F.sum("links").alias("n_links")).join(groups, "id")
    members = members.dropDuplicates(["id"]).join(
        linked.withColumnRenamed("id", "text_id"), "text_id", "left"
    )
    return texts.select("id").join(members, "id", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("group", "text_id", "id").alias("group_id"),
        F.coalesce("text_id", "id").alias("text_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near duplicates over all of ``documents``."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
