"""Threshold and null cases of the column functions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reviewlens.functions.formatting import two_decimals
from reviewlens.functions.labels import business_suggestion, response_strategy
from reviewlens.functions.price import price_band, price_tier
from reviewlens.functions.states import resolve_state, zip_state
from reviewlens.functions.time import reply_delay_ms, seconds_timestamp, utc_year

STATES = [
    ("Alabama", "AL"),
    ("Mississippi", "MS"),
    ("New Hampshire", "NH"),
    ("New Mexico", "NM"),
    ("Washington", "WA"),
]

# Addresses made up for the test.
ADDRESSES = [
    ("Redbox, 865 Thomas Rd, Warrior, AL 35180", "AL", "AL"),
    ("Main St, AL", "Unknown", "AL"),
    ("Central Avenue, California", "Unknown", "Unknown"),
    ("Concord, New Hampshire", "Unknown", "NH"),
    ("Washington Grill, Fresno, CA 93650", "CA", "Unknown"),
    ("12 Washington St, Mobile AL", "Unknown", "WA"),
    ("Mississippi Ave, Alabama", "Unknown", "MS"),
    ("Depot, TX 75001, Mobile, AL 36602", "TX", "Unknown"),
    ("Mobile,AL 36602-1234", "AL", "AL"),
    ("mobile, al 36602", "Unknown", "Unknown"),
    ("WALMART", "Unknown", "Unknown"),
    ("Café Washingtoné, Seattle", "Unknown", "Unknown"),
    ("ÉWA street", "Unknown", "Unknown"),
    ("_NM_ road", "Unknown", "Unknown"),
    ("Route 66 NM", "Unknown", "NM"),
    ("Albuquerque, NM  87101", "NM", "NM"),
    (None, "Unknown", "Unknown"),
]


def test_state_resolution(spark):
    df = spark.createDataFrame([(a,) for a, _, _ in ADDRESSES], "address string")
    got = df.select(
        "address",
        zip_state(F.col("address")).alias("zip"),
        resolve_state(F.col("address"), STATES).alias("state"),
    ).collect()
    expected = {a: (z, s) for a, z, s in ADDRESSES}
    for row in got:
        assert (row["zip"], row["state"]) == expected[row["address"]], row["address"]


def test_times(spark):
    df = spark.createDataFrame([(1609459199999,), (-1500,), (1420070400000,), (None,)], "t long")
    rows = df.select(
        seconds_timestamp(F.col("t")).alias("ts"), utc_year(F.col("t")).alias("y")
    ).collect()
    as_utc = [r["ts"].replace(tzinfo=None) if r["ts"] else None for r in rows]
    assert as_utc[0] == dt.datetime(2020, 12, 31, 23, 59, 59)
    assert as_utc[1] == dt.datetime(1969, 12, 31, 23, 59, 59)
    assert [r["y"] for r in rows] == [2020, 1969, 2015, None]


def test_year_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        y = spark.range(1).select(utc_year(F.lit(1609459200000)).alias("y")).first()["y"]
        assert y == 2021
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_reply_delay(spark):
    df = spark.createDataFrame(
        [(1577880000999, 1578229199000), (1577880000000, 1577874600000), (5, None)], "t long, r long"
    )
    got = [r[0] for r in df.select(reply_delay_ms(F.col("t"), F.col("r"))).collect()]
    assert got == [349199000, -5400000, None]


def test_price_band_and_tier(spark):
    df = spark.createDataFrame([("$",), ("₩₩",), ("$$$$",), ("",), (None,), ("$$$$$",)], "p string")
    rows = df.select(price_band(F.col("p")).alias("b")).select(
        "b", price_tier(F.col("b")).alias("t")
    ).collect()
    assert [r["b"] for r in rows] == ["*", "**", "****", "", None, "*****"]
    assert [r["t"] for r in rows] == ["Low", "Medium", "Premium", "", None, "*****"]


@pytest.mark.parametrize(
    "rate,hours,label",
    [
        (0.5, 96.0, "Rapid and frequent"),
        (1.0, -1.0, "Rapid and frequent"),
        (0.5, 97.0, "Slow but frequent"),
        (0.49, 1.0, "Occasional"),
        (0.15, 500.0, "Occasional"),
        (0.149, 1.0, "Rare or none"),
        (0.0, float("inf"), "Rare or none"),
    ],
)
def test_response_strategy(spark, rate, hours, label):
    df = spark.createDataFrame([(rate, hours)], "r double, h double")
    assert df.select(response_strategy(F.col("r"), F.col("h"))).first()[0] == label


@pytest.mark.parametrize(
    "mean,label",
    [
        (2.0, "Not recommended"),
        (2.01, "Discreet"),
        (3.5, "Discreet"),
        (3.5000000000001, "Discreet"),
        (3.51, "Recommended"),
        (4.5, "Recommended"),
        (4.504, "Highly recommended"),
        (float("nan"), "Undefined"),
        (None, "Undefined"),
    ],
)
def test_business_suggestion(spark, mean, label):
    df = spark.createDataFrame([(mean,)], "m double")
    assert df.select(business_suggestion(F.col("m"))).first()[0] == label


def test_two_decimals(spark):
    df = spark.createDataFrame([(4.125,), (2.675,), (4.145,), (4.504,), (3.0,)], "m double")
    assert [r[0] for r in df.select(two_decimals(F.col("m"))).collect()] == [
        "4.13",
        "2.68",
        "4.15",
        "4.50",
        "3.00",
    ]


def test_two_decimals_match_half_up_on_shortest_form(spark):
    import random
    from decimal import ROUND_HALF_UP, Decimal

    rnd = random.Random(3)
    values = [round(rnd.uniform(1, 5), rnd.choice([3, 4, 6, 12])) for _ in range(2000)]
    values += [sum(rnd.choice([1.0, 2.0, 3.0, 4.0, 5.0]) for _ in range(k)) / k for k in range(1, 60)]
    df = spark.createDataFrame([(v,) for v in values], "m double")
    got = [r[0] for r in df.select(two_decimals(F.col("m"))).collect()]
    want = [str(Decimal(repr(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for v in values]
    assert got == want


def test_labels_match_python_rules_on_random_values(spark):
    import random

    rnd = random.Random(9)
    rates = [0.0, 0.15, 0.5, 1.0] + [rnd.random() for _ in range(500)]
    hours = [-5.0, 0.0, 96.0, 97.0, float("inf")] + [rnd.uniform(-10, 300) // 1 for _ in range(500)]
    pairs = [(rnd.choice(rates), rnd.choice(hours)) for _ in range(1500)]
    means = [2.0, 3.5, 4.5, float("nan")] + [rnd.uniform(1, 5) for _ in range(800)]

    def strategy(rate, h):
        if rate >= 0.5 and h <= 96:
            return "Rapid and frequent"
        if rate >= 0.5:
            return "Slow but frequent"
        return "Occasional" if rate >= 0.15 else "Rare or none"

    def suggestion(m):
        if m != m:
            return "Undefined"
        m = round(m, 9)
        if m <= 2.0:
            return "Not recommended"
        if m <= 3.5:
            return "Discreet"
        return "Recommended" if m <= 4.5 else "Highly recommended"

    df = spark.createDataFrame(pairs, "r double, h double")
    got = [r[0] for r in df.select(response_strategy(F.col("r"), F.col("h"))).collect()]
    assert got == [strategy(r, h) for r, h in pairs]
    mf = spark.createDataFrame([(m,) for m in means], "m double")
    got = [r[0] for r in mf.select(business_suggestion(F.col("m"))).collect()]
    assert got == [suggestion(m) for m in means]
