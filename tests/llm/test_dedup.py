"""Deduplication against brute-force versions."""

import re
from collections import defaultdict

import numpy as np
import pytest

from reviewlens.llm import exact_dedup, near_duplicates, phrase_dedup, suffix_dedup
from tests.llm.corpus import SPACE, documents, odd_texts


def covered(size, starts, length):
    gone = [False] * size
    for s in starts:
        gone[s : s + length] = [True] * length
    return gone


def test_exact_duplicates(spark):
    rows = exact_dedup.exact_duplicates(documents(spark)).collect()
    groups = defaultdict(list)
    for i, text in enumerate(odd_texts()):
        groups[re.sub("[A-Z]", lambda m: m[0].lower(), text or "")].append(i)
    expected = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in rows} == expected


def test_full_tables_spill_and_lose_nothing():
    records = [(7, i % 50, 1, b"same hash %d" % (i % 50)) for i in range(200)]
    found = list(exact_dedup.distinct_contents(records, max_bytes=900))
    assert sorted((c, n) for _, _, n, c in found) == sorted({(r[3], 4) for r in records})


@pytest.mark.parametrize("letters", [1, 2, 20])
def test_suffix_array(letters):
    text = np.random.default_rng(letters).integers(65, 65 + letters, 700).astype(np.uint8)
    raw = text.tobytes()
    assert suffix_dedup.suffix_array(text, 800).tolist() == sorted(range(700), key=lambda i: raw[i:])


def test_repeated_strings(spark):
    seen, expected, size = set(), {}, suffix_dedup.REPEAT_BYTES
    for i, text in enumerate(odd_texts()):
        raw, again = (text or "").encode(), []
        for a in range(len(raw) - size + 1):
            if raw[a : a + size] in seen:
                again.append(a)
            seen.add(raw[a : a + size])
        gone = covered(len(raw), again, size)
        expected[i] = bytes(b for b, g in zip(raw, gone) if not g)
    rows = suffix_dedup.remove_repeated_strings(documents(spark)).collect()
    assert {r["row"]["doc_id"]: bytes(r["kept"]) for r in rows} == expected
    assert {r["row"]["kept"] for r in rows} == {"mine"}
    whole = suffix_dedup.remove_repeated_strings(documents(spark), whole_characters=True).collect()
    assert all(bytes(r["kept"]).decode() is not None for r in whole)


def test_strings_of_repeated_rows_are_kept_once_met(spark):
    rng = np.random.default_rng(1)
    a, b, c, d, shared = ("".join(map(chr, rng.integers(97, 123, 300))) for _ in range(5))
    once = documents(spark, [a + shared + b, c + shared + d])
    expected = {r["row"]["doc_id"]: r["kept"] for r in suffix_dedup.remove_repeated_strings(once).collect()}
    assert expected == {0: (a + shared + b).encode(), 1: (c + d).encode()}
    rows = suffix_dedup.remove_repeated_strings(once.union(once)).collect()
    assert sorted((r["row"]["doc_id"], r["kept"]) for r in rows) == sorted([*expected.items()] * 2)


def test_recurring_passages(spark):
    first, expected, size = {}, {}, phrase_dedup.PASSAGE_WORDS
    for i, text in enumerate(odd_texts()):
        words = re.findall(SPACE, text or "")
        starts = [
            a for a in range(len(words) - size + 1) if first.setdefault(tuple(words[a : a + size]), i) < i
        ]
        gone = covered(len(words), starts, size)
        expected[i] = " ".join(w for w, g in zip(words, gone) if not g)
    rows = phrase_dedup.remove_recurring_passages(documents(spark)).collect()
    assert {r["row"]["doc_id"]: r["kept"] for r in rows} == expected


@pytest.mark.parametrize("block", [1000, 2])
def test_near_duplicates(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
    texts = odd_texts()
    base = texts[3].split()
    texts += [" ".join([*base[:i], "new", *base[i:]]) for i in (20, 90, 150)]
    texts += [" ".join(base[:170]), " ".join(base[:150])]
    words = [tuple(re.findall(SPACE, t or "")) for t in texts]
    sets = {
        w: {w[i : i + 5] for i in range(max(len(w) - 4, 1))} for w in dict.fromkeys(words) if w
    }
    links = {
        w: sum(v != w and len(s & t) >= 0.8 * len(s | t) for v, t in sets.items()) for w, s in sets.items()
    }
    rows = near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()
    assert {r["doc_id"]: r["n_links"] for r in rows} == {i: links.get(w, 0) for i, w in enumerate(words)}
    group = {r["doc_id"]: r["group_id"] for r in rows}
    assert group[3] == group[5] == group[6] == group[len(odd_texts())] == 3
    assert (group[0], group[1], group[13]) == (0, 1, 13)


def test_empty_tables(spark):
    none = documents(spark).limit(0)
    for result in (
        exact_dedup.exact_duplicates(none),
        suffix_dedup.remove_repeated_strings(none),
        phrase_dedup.remove_recurring_passages(none),
        near_duplicates.near_duplicate_groups(none),
    ):
        assert result.collect() == []


def shared_passage(n):
    """Documents with one passage between different words, made up for the test."""
    rng = np.random.default_rng(3)
    passage = " ".join("".join(map(chr, rng.integers(97, 123, 5))) for _ in range(80))
    around = ["".join(map(chr, x)) for x in rng.integers(97, 123, (2 * n, 300))]
    split = [" ".join(a[i : i + 5] for i in range(0, 300, 5)) for a in around]
    return passage, [f"{a}  {passage}  {b}" for a, b in zip(split[::2], split[1::2])]


def test_common_passages_are_spread(spark, monkeypatch):
    passage, texts = shared_passage(3000)
    seen = spark.sparkContext.accumulator(0)
    for module, name, remove in (
        (suffix_dedup, "_repeats", suffix_dedup.remove_repeated_strings),
        (phrase_dedup, "_recurring", phrase_dedup.remove_recurring_passages),
    ):
        find = getattr(module, name)

        def counted(table, find=find, **options):
            anchors = table.column("anchor").to_numpy()
            if len(anchors) and np.unique(anchors, return_counts=True)[1].max() > len(texts) / 3:
                seen.add(1)
            return find(table, **options)

        monkeypatch.setattr(module, name, counted)
        rows = {r["row"]["doc_id"]: r for r in remove(documents(spark, texts)).collect()}
        assert rows[0]["n_removed"] == 0
        least = 80 if module is phrase_dedup else len(passage)
        assert all(least <= rows[i]["n_removed"] <= least + 20 for i in range(1, len(texts)))
    assert seen.value == 0


@pytest.mark.parametrize(
    "module, name, remove",
    [
        (suffix_dedup, "_repeats", suffix_dedup.remove_repeated_strings),
        (phrase_dedup, "_recurring", phrase_dedup.remove_recurring_passages),
    ],
)
def test_nothing_is_removed_but_what_the_finder_locates(spark, monkeypatch, module, name, remove):
    find = getattr(module, name)
    monkeypatch.setattr(module, name, lambda table, **options: find(table.slice(0, 0), **options))
    assert {r["n_removed"] for r in remove(documents(spark)).collect()} == {0}
