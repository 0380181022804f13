"""The manifest against hash trees built in plain Python."""

import hashlib
import random

import pytest

from reviewlens.llm import manifest
from pyspark.sql import functions as F


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The root of a list of digests, and each one's siblings from the bottom up."""
    siblings, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for i, place in enumerate(at):
            siblings[i] += [leaves[j] for j in (place ^ 1,) if j < len(leaves)]
            at[i] = place // 2
        leaves = [sha(*leaves[i : i + 2]) for i in range(0, len(leaves), 2)]
    return leaves[0], siblings


def expected(rows):
    """{(id, leaf): (subroot, root, digest of the siblings)} of rows (id, lang, text)."""
    groups = {}
    for i, lang, text in rows:
        leaf = sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, lang, text)))
        groups.setdefault(lang, []).append((i is not None, i or 0, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf for *_, leaf in sorted(groups[g])]) for g in names}
    root, above = tree([trees[g][0] for g in names])
    return sorted(
        (leaf, trees[g][0], root, sha(*siblings, *up))
        for g, up in zip(names, above)
        for (*_, leaf), siblings in zip(sorted(groups[g]), trees[g][1])
    )


def proven(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = manifest.merkle_manifest(table, manifest.row_digest(F.col("doc_id"), F.col("lang"), F.col("text")))
    folded = manifest.fold_proof(F.col("leaf"), F.col("proof"))
    return found.select(
        "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")), (folded == F.col("root")).alias("true")
    ).collect()


ODD = [
    (None, None, None), (None, None, "x"), (7, None, ""), (7, "", "é"), (7, "", "a"), (7, "", "a"), (-5, "", "b"),
    (2**63 - 1, "ü", "c"), (1, "z", "d"), (-(2**62), "z", None), (0, "z", "e"), (64, "z", "f"), (2**40, "z", "g"),
]


@pytest.mark.parametrize("size", [0, 1, 3, 2100])
def test_trees_match_plain_ones(spark, size):
    rng = random.Random(size)
    many = [(i, "many", None) for i in rng.sample(range(10_000), size)]
    rows = (ODD if size != 1 else []) + many
    found = proven(spark, rows)
    assert sorted(tuple(r)[:4] for r in found) == expected(rows)
    assert all(r["true"] for r in found)


def test_empty_table(spark):
    assert proven(spark, []) == []


def test_changed_rows_are_found(spark, sf0001):
    rows = manifest.tamper_check_job(spark, sf0001).collect()
    assert {r["verified"] for r in rows} == {True, False}
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in rows)
