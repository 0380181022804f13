"""A small hand-checked data folder.

The listings and reviews below are made up for the tests. ``b2`` is listed twice
on purpose, ``b9`` is an orphan, and the last two reviews fall at or before the
2015 cutoff.
"""

from __future__ import annotations

import json
import os
import tempfile

from reviewlens.sources.ndjson import read_businesses_json, read_reviews_json

_REQUIRED = {"latitude": 1.0, "longitude": 2.0, "avg_rating": 4.0, "num_of_reviews": 1, "url": "u"}

BUSINESS_LINES = [
    {"gmap_id": "b1", "address": "Cafe One, 1 Oak St, Mobile, AL 36602", "category": ["Cafe", "Bakery"], "price": "$"},
    {"gmap_id": "b2", "address": "Cafe Two, 2 Elm St, Selma, AL 36701", "category": ["Cafe"], "price": "$"},
    {"gmap_id": "b2", "address": "Cafe Two, 2 Elm St, Selma, AL 36701", "category": ["Cafe"], "price": "$"},
    {"gmap_id": "b3", "address": "Pine Diner, Concord, New Hampshire", "category": ["Diner"], "price": "₩₩"},
    {"gmap_id": "b4", "address": "Washington Grill, Fresno, CA 93650", "category": ["Diner"], "price": "$$"},
    {"gmap_id": "b5", "address": "Mesa Tools, Route 9, NM", "category": ["Hardware"], "price": None},
    {"gmap_id": "b6", "address": None, "category": None, "price": "$$$"},
    {"gmap_id": "b7", "address": "Quiet Inn, 7 Fir Ln, Tacoma, WA 98402", "category": ["Hotel"], "price": "$$$$"},
]

REVIEW_LINES = [
    {"gmap_id": "b1", "user_id": "u1", "time": 1577880000000, "rating": 5, "resp": {"time": 1578229199000}, "text": "reply after 96h59m59s"},
    {"gmap_id": "b1", "user_id": "u2", "time": 1609459199999, "rating": 4, "text": "last ms of 2020"},
    {"gmap_id": "b1", "user_id": "u3", "time": 1609459200000, "rating": 3, "text": "first ms of 2021"},
    {"gmap_id": "b1", "user_id": None, "time": 1577880000000, "rating": None, "resp": {"time": 1577883600000}, "text": "unrated"},
    {"gmap_id": "b2", "user_id": "u1", "time": 1577880000000, "rating": 3, "resp": {"time": 1577883600000}, "text": "duplicated business"},
    {"gmap_id": "b3", "user_id": "u2", "time": 1577880000000, "rating": 2, "resp": {"time": 1578229200000}, "text": "reply after 97h"},
    {"gmap_id": "b4", "user_id": "u3", "time": 1577880000000, "rating": 5, "resp": {"time": 1577887200000}, "text": "one reply in three"},
    {"gmap_id": "b4", "user_id": "u1", "time": 1577880000000, "rating": 5},
    {"gmap_id": "b4", "user_id": "u2", "time": 1577880000000, "rating": 4},
    {"gmap_id": "b5", "user_id": "u3", "time": 1577880000000, "rating": 1, "text": "no price"},
    {"gmap_id": "b6", "user_id": "u4", "time": 1577880000000, "rating": 4, "resp": {"time": 1577874600000}, "text": "reply 90 min before"},
    {"gmap_id": "b9", "user_id": "u4", "time": 1577880000000, "rating": 5, "text": "orphan"},
    {"gmap_id": "b1", "user_id": "u5", "time": 1420070400000, "rating": 1, "text": "exactly at the cutoff"},
    {"gmap_id": "b1", "user_id": "u5", "time": None, "rating": 1, "text": "no time"},
]

STATES = [
    ("Alabama", "AL"),
    ("Mississippi", "MS"),
    ("New Hampshire", "NH"),
    ("New Mexico", "NM"),
    ("Washington", "WA"),
]


def write_fixture_folder(spark) -> str:
    """Write the fixture as a data folder of Parquet tables and return its path."""
    root = tempfile.mkdtemp(prefix="reviewlens-fixture-")
    raw = os.path.join(root, "raw")
    os.makedirs(raw)
    with open(os.path.join(raw, "businesses.json"), "w", encoding="utf-8") as fh:
        for line in BUSINESS_LINES:
            fh.write(json.dumps({**_REQUIRED, **line}, ensure_ascii=False) + "\n")
    with open(os.path.join(raw, "reviews.json"), "w", encoding="utf-8") as fh:
        for line in REVIEW_LINES:
            fh.write(json.dumps(line, ensure_ascii=False) + "\n")
    data = os.path.join(root, "data")
    read_businesses_json(spark, os.path.join(raw, "businesses.json")).coalesce(1).write.parquet(
        os.path.join(data, "businesses.parquet")
    )
    read_reviews_json(spark, os.path.join(raw, "reviews.json")).coalesce(1).write.parquet(
        os.path.join(data, "reviews.parquet")
    )
    spark.createDataFrame(STATES, "state_name string, state_code string").coalesce(1).write.parquet(
        os.path.join(data, "study_states.parquet")
    )
    return data
