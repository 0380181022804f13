"""A Merkle manifest of a table: one digest for all rows, and a proof for each of them.

Every group of rows is a binary hash tree over its rows in the order of their ids, and the
trees' roots are the leaves of one more tree. To place the rows, no ids are sorted. Each
group has a bitmap of its ids, of which only words with ids are stored, together with how
many rows come before each word. A row's place is that number plus the bits below its own.
Rows then fall into slots of blocks of 1024 neighbours by their places alone. A block is
reduced to one node, and blocks of such nodes again, until one is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from reviewlens.sources.storage import written
from reviewlens.sources.tables import read_table

#: Levels of a tree that one block of slots reduces, and its number of slots.
BLOCK_LEVELS = 10
BLOCK = 1 << BLOCK_LEVELS
#: Ids of one bitmap word, as a power of two, and how many words one step of the count of
#: earlier rows sorts at most, likewise. Four such steps span all 64-bit ids.
WORD_BITS, STEP_BITS, STEPS = 6, 16, 4
#: What a table of documents is proven by.
DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

#: A proof has a part for each level, from the leaf up: where the sibling is, and its digest.
LEFT, RIGHT, ALONE = "<", ">", "="


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the values, each with its length in bytes before it; ``-`` stands for null."""
    return F.sha2(
        F.concat(
            *(
                F.when(c.isNull(), "-").otherwise(F.concat_ws(":", F.octet_length(c.cast("string")), c.cast("string")))
                for c in columns
            )
        ),
        256,
    )


def _parent(*digests: str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def levels_of(digests: list[str], full: bool) -> Iterator[list[str]]:
    """Each level of a block, from its slots up to its only node.

    ``full`` is for blocks with neighbours, which take part in all BLOCK_LEVELS levels.
    """
    yield digests
    for _ in range(BLOCK_LEVELS):
        if len(digests) == 1 and not full:
            break
        digests = [_parent(*digests[i : i + 2]) for i in range(0, len(digests), 2)]
        yield digests


@F.arrow_udf(StringType())
def _block_top(digests: pa.Array, full: pa.Array) -> pa.Array:
    return pa.array(
        [list(levels_of(d, f))[-1][0] for d, f in zip(digests.to_pylist(), full.to_pylist())], pa.string()
    )


def slot_proofs(digests: list[str], full: bool, above: str) -> list[str]:
    """The proof of each slot of a block whose own node has the proof ``above``."""
    parts = [[] for _ in digests]
    for height, level in enumerate(list(levels_of(digests, full))[:-1]):
        for slot, proof in enumerate(parts):
            other = slot >> height ^ 1
            if other < len(level):
                proof.append((LEFT if other % 2 == 0 else RIGHT) + level[other])
            else:
                proof.append(ALONE)
    return ["".join(p) + above for p in parts]


@F.arrow_udf(ArrayType(StringType()))
def _proofs(digests: pa.Array, full: pa.Array, above: pa.Array) -> pa.Array:
    rows = zip(digests.to_pylist(), full.to_pylist(), above.to_pylist())
    return pa.array([slot_proofs(*r) for r in rows], pa.list_(pa.string()))


@F.arrow_udf(StringType())
def fold_proof(leaf: pa.Array, proof: pa.Array) -> pa.Array:
    """The root that follows from a leaf and its proof; it is the true one if neither was changed."""
    roots = []
    for digest, rest in zip(leaf.to_pylist(), proof.to_pylist()):
        at = 0
        while at < len(rest):
            side, sibling = rest[at], rest[at + 1 : at + 65]
            if side == ALONE:
                digest, at = _parent(digest), at + 1
            else:
                digest = _parent(sibling, digest) if side == LEFT else _parent(digest, sibling)
                at += 65
        roots.append(digest)
    return pa.array(roots, pa.string())


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf up."""
    return F.sha2(F.translate(proof, LEFT + RIGHT + ALONE, ""), 256)


def _with_rows_before(counts: DataFrame, step: int = 1) -> DataFrame:
    """``counts`` (tree, word, rows) with the rows of all lower words of the tree, ``before``.

    Words are summed among those with equal high bits, and these by a further step, so
    that no task sorts more than 2**STEP_BITS of one tree.
    """
    counts = counts.withColumn("high", F.shiftright("word", STEP_BITS) if step < STEPS else F.lit(0).cast("long"))
    lower = Window.partitionBy("tree", "high").orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("rows").over(lower), F.lit(0)))
    if step < STEPS:
        above = counts.groupBy("tree", F.col("high").alias("word")).agg(F.sum("rows").alias("rows"))
        above = _with_rows_before(above, step + 1).select("tree", F.col("word").alias("high"), F.col("before").alias("more"))
        counts = counts.join(above, ["tree", "high"]).withColumn("before", F.col("before") + F.col("more")).drop("more")
    return counts.drop("high")


def placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, id, digest, row) with each one's ``place`` in its tree and the tree's size."""
    bit, lower_bits = (
        F.expr(f"shiftleft({n}L, cast(id & {2**WORD_BITS - 1} AS int))") for n in (1, -1)
    )
    leaves = leaves.withColumn("word", F.shiftright("id", WORD_BITS))
    words = leaves.groupBy("tree", "word").agg(F.bit_or(bit).alias("bits"), F.count("*").alias("rows"))
    words = written(words, "manifest-bitmap")
    totals = words.groupBy("tree").agg(F.sum("rows").alias("size"))
    words = words.join(_with_rows_before(words.select("tree", "word", "rows")).drop("rows"), ["tree", "word"])
    single = F.col("rows") == F.bit_count("bits")
    by_rank = leaves.join(words.where(single), ["tree", "word"]).withColumn(
        "place", F.col("before") + F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(lower_bits)))
    )
    # Only where an id is repeated must rows be sorted.
    in_word = Window.partitionBy("tree", "word").orderBy("id", "digest")
    by_order = leaves.join(words.where(~single), ["tree", "word"]).withColumn(
        "place", F.col("before") + F.row_number().over(in_word) - 1
    )
    return by_rank.unionByName(by_order).join(totals, "tree").select("tree", "size", "place", "digest", "row")


def _built(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of each stage, from the leaves up, and every tree's root (tree, digest)."""
    stages, biggest = [], None
    while biggest is None or biggest > 1:
        blocks = written(
            nodes.groupBy("tree", "size", F.shiftright("place", BLOCK_LEVELS).alias("block"))
            .agg(F.sort_array(F.collect_list(F.struct("place", "digest", "row"))).alias("slots"))
            .withColumn("full", F.col("size") > BLOCK),
            "manifest-blocks",
        )
        stages.append(blocks)
        nodes = blocks.select(
            "tree",
            F.ceil(F.col("size") / BLOCK).alias("size"),
            F.col("block").alias("place"),
            _block_top("slots.digest", "full").alias("digest"),
            F.lit(None).cast("int").alias("row"),
        )
        biggest = nodes.agg(F.max("size")).first()[0] or 0
    return stages, nodes.select("tree", "digest")


def _proven(stages: list[DataFrame], above: DataFrame) -> DataFrame:
    """(tree, place, digest, row, proof) of all leaves; ``above`` has their trees' own proofs."""
    above = above.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(stages):
        nodes = (
            blocks.join(above, ["tree", "block"])
            .withColumn("proofs", _proofs("slots.digest", "full", "proof"))
            .select("tree", F.explode(F.arrays_zip("slots", "proofs")).alias("slot"))
            .select("tree", "slot.slots.*", F.col("slot.proofs").alias("proof"))
        )
        above = nodes.select("tree", F.col("place").alias("block"), "proof")
    return nodes


def merkle_manifest(
    rows: DataFrame, digest: Column, id_column: str = "doc_id", group_column: str = "lang"
) -> DataFrame:
    """``row``, all columns of ``rows``, with its ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``digest`` is computed once per row; the columns should be few and short, as they are
    carried along. Each value of the group column has a tree, in which rows ascend by id,
    and the trees ascend by that value; nulls come first. Rows that repeat an id follow
    each other by their digests. An empty table has no rows and no root. Groups are
    expected to be far fewer than rows, as one task puts their names in order.
    """
    leaves = written(
        rows.select(
            F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit("")).alias("tree"),
            F.coalesce(F.col(id_column).cast("long"), F.lit(-(2**63))).alias("id"),
            digest.alias("digest"),
            F.struct("*").alias("row"),
        ),
        "manifest-leaves",
    )
    stages, subroots = _built(placed(leaves))
    subroots = written(subroots, "manifest-groups")
    in_order = subroots.select(
        F.lit("").alias("tree"),
        F.lit(subroots.count()).cast("long").alias("size"),
        (F.row_number().over(Window.orderBy("tree")) - 1).cast("long").alias("place"),
        "digest",
        F.struct("tree", F.col("digest").alias("subroot")).alias("row"),
    )
    top_stages, top = _built(in_order)
    root = top.first()
    groups = _proven(top_stages, top.select("tree", F.lit("").alias("proof")))
    proven = _proven(stages, groups.select("row.tree", "proof"))
    return proven.join(subroots.select("tree", F.col("digest").alias("subroot")), "tree").select(
        "row", F.col("digest").alias("leaf"), "subroot", F.lit(root and root["digest"]).alias("root"), "proof"
    )


def tamper_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of ``documents``, tried on a copy in which every seventh row or so was changed.

    A changed row has one character more in ``n_chars`` than it had when the manifest was made.
    """
    documents = read_table(spark, data_dir, "documents")
    columns = {c: F.col(c) for c in DOCUMENT_COLUMNS}
    changed = (F.crc32(F.col("doc_id").cast("string")) % 7 == 0) & F.col("n_chars").isNotNull()
    other = row_digest(*(columns | {"n_chars": F.col("n_chars") + 1}).values())
    manifest = merkle_manifest(
        documents.select("doc_id", "lang", row_digest(*columns.values()).alias("leaf"), F.when(changed, other).alias("found")),
        F.col("leaf"),
    )
    folded = fold_proof(F.coalesce("row.found", "leaf"), F.col("proof"))
    return manifest.select(
        "row.doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
