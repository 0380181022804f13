"""Small documents for the corpus operators, all of them made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SPACE = "[^\x20\x09-\x0D]+"


def alternating(a: str, b: str, size: int) -> list[str]:
    """The Thue-Morse sequence of two symbols, which weak hashes confuse with its opposite."""
    return [(a, b)[i.bit_count() % 2] for i in range(size)]


def odd_texts() -> list[str | None]:
    """Copies, near copies and shared passages among null, empty and strange texts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(300)]

    def prose(n: int) -> str:
        return " ".join(rng.choices(vocabulary, k=n))

    base, shared = prose(200), prose(70)
    edited = base.split()
    edited[100] = "changed"
    return [
        None, "", "   \n\t ", base, base.upper(), base, " ".join(edited),
        f"{prose(30)} {shared} {prose(20)}", f"{shared}\n{prose(60)}", f"{prose(5)} {shared}",
        "word " * 400, "a" * 500, "é" * 300, prose(3000), "日本語 テスト 👩‍👩‍👧", "one", "one", "don't, stop!!",
        "\x00 \x85 x  y", None,
    ]


def documents(spark: SparkSession, texts: list[str | None] | None = None) -> DataFrame:
    """Rows with columns whose names the operators use themselves."""
    texts = odd_texts() if texts is None else texts
    rows = [(i, t, "xx" if i % 2 else None, None, "mine") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, id long, kept string")
