"""State resolution against a plain-Python reading of the three rules."""

import random
import re

from pyspark.sql import functions as F

from reviewlens.functions.states import resolution_rule, resolve_state, zip_state

STATES = [
    ("Alabama", "AL"),
    ("Mississippi", "MS"),
    ("New Hampshire", "NH"),
    ("New Mexico", "NM"),
    ("Washington", "WA"),
]
NAME_TO_CODE = dict(STATES)
CODES = set(NAME_TO_CODE.values())

ZIP = re.compile(r",[ \t\n\x0b\f\r]*([A-Z]{2})[ \t\n\x0b\f\r]+[0-9]{5}")


def _is_word_char(ch: str) -> bool:
    return ch == "_" or ch.isalpha() or ch.isdecimal()


def _leftmost_word(address: str, words) -> str | None:
    best = None
    for w in words:
        start = 0
        while True:
            i = address.find(w, start)
            if i < 0:
                break
            before = address[i - 1] if i > 0 else ""
            after = address[i + len(w)] if i + len(w) < len(address) else ""
            if not (before and _is_word_char(before)) and not (after and _is_word_char(after)):
                if best is None or i < best[0]:
                    best = (i, w)
                break
            start = i + 1
    return None if best is None else best[1]


def python_rules(address):
    if address is None:
        return "Unknown", "Unknown", "no address"
    m = ZIP.search(address)
    zip_code = m.group(1) if m else None
    name = _leftmost_word(address, NAME_TO_CODE)
    code = _leftmost_word(address, CODES)
    if zip_code:
        candidate, rule = zip_code, "zip"
    elif name:
        candidate, rule = NAME_TO_CODE[name], "name"
    elif code:
        candidate, rule = code, "code"
    else:
        candidate, rule = None, "none"
    state = candidate if candidate in CODES else "Unknown"
    return (zip_code or "Unknown"), state, rule


# Address pieces made up for the test.
PIECES = [
    "Main St", "12 Oak Ave", "Mobile", "Selma", "Tacoma", "Biloxi", "Taos", "Keene",
    "Washington", "Washingtonia", "New Mexico", "New  Mexico", "New Hampshire", "Alabama",
    "Mississippi", "AL", "MS", "NH", "NM", "WA", "CA", "TX", "al", "wa", "ÉWA", "WAé", "_NM",
    "NM2", "Café", "Zoë", "Müller", "東京", "Suite 5", "Route 66", "36602", "98402-1234",
    "New Hampshire Ave", "Washington St", "Grill", "",
]
SEPARATORS = [", ", ",", " ", ",  ", " , ", "\t", "-", "/"]


def _random_address(rnd: random.Random) -> str | None:
    if rnd.random() < 0.03:
        return None
    parts = []
    for _ in range(rnd.randint(1, 6)):
        parts.append(rnd.choice(PIECES))
        parts.append(rnd.choice(SEPARATORS))
    if rnd.random() < 0.5:
        parts += [rnd.choice(["AL", "WA", "CA", "NM", "al"]), rnd.choice([" ", "  ", "", "\t"]),
                  str(rnd.randint(0, 99999)).zfill(rnd.choice([4, 5]))]
    return "".join(parts)


def test_state_rules_match_python(spark):
    rnd = random.Random(11)
    addresses = [_random_address(rnd) for _ in range(3000)]
    df = spark.createDataFrame([(i, a) for i, a in enumerate(addresses)], "i int, address string")
    got = {
        r["i"]: (r["zip"], r["state"], r["rule"])
        for r in df.select(
            "i",
            zip_state(F.col("address")).alias("zip"),
            resolve_state(F.col("address"), STATES).alias("state"),
            resolution_rule(F.col("address"), STATES).alias("rule"),
        ).collect()
    }
    for i, address in enumerate(addresses):
        assert got[i] == python_rules(address), address
