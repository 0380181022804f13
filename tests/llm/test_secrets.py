"""The combined automaton against Python's regular expressions. All secrets are made up."""

import hashlib
import random
import re

import numpy as np
import pytest

from reviewlens.llm import secrets
from tests.llm.corpus import documents, odd_texts

ASSIGN = """(password|passwd|secret|token|api_?key)["']?\\x20*[:=]\\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PLAIN = {
    "assign": (re.compile(ASSIGN, re.IGNORECASE | re.ASCII), lambda m: len(m[2]) >= 8),
    "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
    "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 32),
}
PARTS = [
    "password", "passwd", "SECRET", "Token", "api_key", "apikey", '"', "'", " ", "  ", ":", "=", "==", "AKIA", "A", "B9",
    "0", "deadbeef" * 4, "deadbeef" * 3, "abcdefg", "abcdefgh", "é", "日", ",", "\n", "AKIAAKIA12345678", ".", "token=secret",
]


def expected(text):
    order = list(PLAIN)
    return sorted(
        (m.start(), order.index(kind), kind, m.end())
        for kind, (pattern, enough) in PLAIN.items()
        for m in pattern.finditer(text or "")
        if enough(m)
    )


def test_base_rules_match_regular_expressions(spark):
    rng = random.Random(4)
    texts = odd_texts() + ["".join(rng.choices(PARTS, k=rng.randint(1, 40))) for _ in range(2000)]
    found = documents(spark, texts).select("doc_id", secrets.find_secrets("text", secrets.BASE_RULES).alias("found"))
    rows = {r["doc_id"]: [(s["start"], s["kind"], s["end"]) for s in r["found"]] for r in found.collect()}
    assert rows == {i: [(s, k, e) for s, _, k, e in expected(t)] for i, t in enumerate(texts)}
    assert sum(map(len, rows.values())) > 1000


def test_more_rules_leave_the_base_ones_as_they_are(spark):
    token, name = "ghp_" + "x1" * 18, "https://me:secret9@host"
    text = f"é {token} {name} -----BEGIN RSA PRIVATE KEY----- password: {'a' * 9}"
    both = [
        documents(spark, [text]).select(secrets.find_secrets("text", rules).alias("found")).first()["found"]
        for rules in (secrets.BASE_RULES, secrets.RULES)
    ]
    assert set(both[0]) < set(both[1])
    assert [text[s["start"] : s["end"]] for s in both[1]] == [
        token, "https://me:secret9@", "-----BEGIN RSA PRIVATE KEY-----", f"password: {'a' * 9}",
    ]


@pytest.mark.parametrize("expression", ["a|bc", "(ab?)+c", "[a-c]{3,}d", "a(b|c)*", "x?y*z", "(a|ab)(c|bcd)"])
def test_expressions(expression):
    rng, rule = random.Random(expression), secrets.Rule("test", "", expression, 0)
    for _ in range(300):
        text = "".join(rng.choices("abcdxyz", k=12))
        ends = [max((e for e in range(s + 1, 13) if re.fullmatch(expression, text[s:e])), default=0) for s in range(12)]
        plain, at = [], 0
        while at < 12:
            if ends[at]:
                plain.append((0, at, ends[at]))
            at = max(ends[at], at + 1)
        assert list(secrets.matches(np.frombuffer(text.encode(), np.uint8), (rule,))) == plain


def test_digests_of_all_documents(spark, sf0001):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = secrets.secrets_job(spark, sf0001).collect()
    assert {r["doc_id"] for r in rows} == texts.keys()
    for r in rows:
        base = expected(texts[r["doc_id"]])
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(k == kind for _, _, k, _ in base) for kind in PLAIN]
        listed = ",".join(f"{k}:{s}:{e}" for s, _, k, e in base)
        assert r["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert set(listed.split(",")) <= set(r["spans"].split(","))


def test_empty_table(spark):
    assert documents(spark).limit(0).select(secrets.find_secrets("text")).collect() == []
