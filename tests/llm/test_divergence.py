"""The comparison of sources against one that goes through every term of every pair."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from reviewlens.llm import divergence

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(rows):
    documents, times, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups.add((lang, source))
        documents[lang].update(set(terms))
        times[lang, source].update(terms)
    out = []
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in documents[lang].items() if n >= 10]
        sources = sorted(s for g, s in groups if g == lang)
        counts = {s: times[lang, s] for s in sources} | {None: sum((times[lang, s] for s in sources), Counter())}
        p = {}
        for s, count in counts.items():
            n = sum(count[t] for t in kept)
            p[s] = {t: 1 + 10**9 * (count[t] + 2) // (n + 2 * len(kept)) for t in kept}

        def f(a, b, t):
            return (p[a][t] - p[b][t]) ** 2 // (p[a][t] + p[b][t])

        for s in sources:
            pairs = [(-sum(f(s, o, t) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-f(s, None, t), t.encode()) for t in kept if counts[s][t] and p[s][t] > p[None][t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                out += [(lang, s, part, i.decode(), -v, rank) for rank, (v, i) in enumerate(items, 1)]
    return sorted(out)


def compared(spark, rows):
    table = spark.createDataFrame([(*r, "own") for r in rows], "text string, lang string, source string, term string")
    return sorted(map(tuple, divergence.source_divergence(table).collect()))


def test_all_pairs_and_terms(spark):
    rng = random.Random(6)
    vocabulary = [rng.choice(["Word", "été", "日本", "x"]) + chr(97 + i % 26) * (i // 26 + 1) for i in range(120)]
    rows = [
        (
            rng.choice([" ", "1", "_", "\n"]).join(vocabulary[int(rng.paretovariate(0.5)) % 120] for _ in range(rng.randint(0, 60))),
            rng.choice(["en", "en", None, "fr"]),
            rng.choice(["a", "a", "a", "b", "c", None, "é"]),
        )
        for _ in range(300)
    ]
    rows += [(None, "en", "empty"), ("rare words", "xx", "only"), ("other words", "xx", "two"), ("", "yy", "alone")]
    assert compared(spark, rows) == expected(rows)


def test_empty_table(spark):
    assert compared(spark, []) == []


def test_multiplicities_of_shared_paths():
    paths = [(0, (1, 2)), (0, (1, 2, 3)), (0, (1, 3)), (0, (2,)), (1, (2, 3))]
    starts = np.cumsum([0, *(len(p) for _, p in paths)])
    items = np.array([[i] for _, p in paths for i in p])
    nodes, times = divergence.path_tree(np.array([t for t, _ in paths]), starts, items, np.array([5, 1, 2, 4, 8]))
    assert nodes.tolist() == [0, 1, 4, 6, 7, 8, 9]
    assert times.tolist() == [8, 6, 1, 2, 4, 8, 8]
