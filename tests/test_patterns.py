"""Patterns over time and between businesses, against SQL and brute-force versions."""

import datetime
import itertools
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.operators import audience, graphs, levels, opening, overviews, places
from reviewlens.operators.enrich import business_states
from reviewlens.operators.prepare import studied_rated_reviews
from reviewlens.plans import patterns
from reviewlens.plans.inputs import Inputs
from tests.helpers import assert_matches_sql, folder_or_skip

CASES = [
    (patterns.reply_time_curves_job, patterns.REPLY_TIME_CURVES_SQL),
    (patterns.shared_reviewer_businesses_job, patterns.SHARED_REVIEWER_BUSINESSES_SQL),
    (patterns.same_place_businesses_job, patterns.SAME_PLACE_BUSINESSES_SQL),
    (patterns.review_bursts_job, patterns.REVIEW_BURSTS_SQL),
    (patterns.rating_subtotals_job, patterns.RATING_SUBTOTALS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    path = folder_or_skip(folder)
    assert_matches_sql(job(spark, path), path, sql)


def test_shared_reviewers_match_every_pair(spark, monkeypatch):
    kept, written = {}, audience.written

    def noted(df, name):
        kept[name] = dict(df.dtypes)
        return written(df, name)

    monkeypatch.setattr(audience, "written", noted)
    rng = np.random.default_rng(4)
    seen = {f"b{i}": {f"u{int(rng.exponential(25))}" for _ in range(int(rng.integers(1, 60)))} for i in range(50)}
    seen |= {"ten": {f"t{i}" for i in range(11)}, "percent": {"t9", "t10", *(f"p{i}" for i in range(9))}}
    expected = {}
    for a, b in itertools.combinations(sorted(seen), 2):
        n, together = len(seen[a] & seen[b]), len(seen[a] | seen[b])
        if n >= 2 and n * 10 >= together:
            expected[a, b] = (n, n / together)
    assert ("percent", "ten") in expected and len(expected) < 50 * 49 / 2
    rows = [(b, u, 1577880000000) for b, users in seen.items() for u in users] * 2
    found = audience.shared_reviewer_businesses(spark.createDataFrame(rows, "gmap_id string, user_id string, time long"))
    assert {(r["gmap_id_a"], r["gmap_id_b"]): (r["n_shared"], r["similarity"]) for r in found.collect()} == expected
    # Pairs are brought together and counted by numbers.
    assert "string" not in str(kept["audiences"])


def test_one_reviewer_in_common_by_chance_brings_no_pair_together(spark):
    audiences = {1: range(0, 15), 2: [0, *range(20, 34)], 3: [0, 1, 2, *range(40, 52)], 4: [100, 101], 5: [100, 101]}
    rows = [(business, len(seen), list(seen)) for business, seen in audiences.items()]
    found = audience._candidates(spark.createDataFrame(rows, "business long, size int, shared array<long>"))
    assert {(r["lesser"], r["greater"]) for r in found.collect()} == {(1, 3), (4, 5)}


def test_shared_reviewers_of_odd_rows(spark):
    day = 1577880000000
    rows = [(g, u, day) for g in ("a", "", None) for u in ("x", "", None)] * 2
    rows += [("late", "x", day), ("late", "", None), ("late", "", 0), ("one", "x", day)]
    found = audience.shared_reviewer_businesses(spark.createDataFrame(rows, "gmap_id string, user_id string, time long"))
    assert [tuple(r) for r in found.collect()] == [("", "a", 2, 1.0)]
    assert audience.shared_reviewer_businesses(spark.createDataFrame([], "gmap_id string, user_id string, time long")).isEmpty()


def cheapest_cut(months):
    """Tries every division of a few months of ratings."""
    best = None
    for k in range(len(months)):
        for cuts in itertools.combinations(range(1, len(months)), k):
            bounds = [0, *cuts, len(months)]
            parts = [np.concatenate(months[a:b]) for a, b in zip(bounds, bounds[1:])]
            cost = round(sum(((p - p.mean()) ** 2).sum() for p in parts) + levels.CHANGE_COST * k, 6)
            if best is None or (cost, k, cuts) < best:
                best = (cost, k, cuts)
    return list(best[2])


def test_changes_match_every_possible_cut(spark):
    rng, rows, expected = np.random.default_rng(2), [], {}
    for business in range(60):
        level, months = 5, []
        for month in range(1, 9):
            if rng.random() < 0.3:
                level = int(rng.integers(1, 6))
            months.append(np.clip(level + rng.integers(-1, 2, rng.integers(1, 6)), 1, 5).astype(float))
            at = datetime.datetime(2020, month, 1 + int(rng.integers(28)), tzinfo=datetime.UTC).timestamp()
            rows += [(f"b{business}", int(at * 1000), float(r)) for r in months[-1]]
        for cut in cheapest_cut(months):
            expected[f"b{business}", datetime.date(2020, cut + 1, 1)] = None
    rows += [("b0", 1577880000000, None), ("b0", 1577880000000, float("nan")), (None, 1577880000000, 1.0)]
    found = levels.rating_level_changes(spark.createDataFrame(rows, "gmap_id string, time long, rating double"))
    rows = found.collect()
    assert {(r["gmap_id"], r["month"]) for r in rows} == expected.keys()
    assert len(rows) > 30 and all(r["avg_before"] != r["avg_after"] for r in rows)


def plain_hours(hours):
    """Hours of the week at whose start one is open, minute by minute."""
    slots = set()
    for day, text in hours or []:
        text = re.sub(r"\s", "", text or "").upper().replace("–", "-")
        day = [d.upper() for d in opening.WEEKDAYS].index(day.upper())
        ranges = [(0, 1440)] if text == "OPEN24HOURS" else []
        for part in [] if text in ("", "CLOSED", "OPEN24HOURS") else text.split(","):
            match = re.fullmatch(r"(\d+)(?::(\d\d))?([AP]M)?-(\d+)(?::(\d\d))?([AP]M)", part)
            if not match:
                ranges = []
                break
            h, m, half, to_h, to_m, to_half = match.groups()
            start, end = (
                int(a) % 12 * 60 + int(b or 0) + 720 * (c == "PM") for a, b, c in ((h, m, half or to_half), (to_h, to_m, to_half))
            )
            ranges.append((start, end if end > start else end + 1440))
        slots |= {(day * 1440 + m) % 10080 // 60 for a, b in ranges for m in range(a, b) if m % 60 == 0}
    return slots


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_open_businesses_match_a_plain_count(spark, folder):
    path = folder_or_skip(folder)
    inputs = Inputs(spark, path)
    businesses = inputs.businesses().where("gmap_id IS NOT NULL")
    resolved = {r["address"]: r["state"] for r in business_states(businesses, inputs.states()).collect()}
    open_ids, rows = defaultdict(set), businesses.select("state", "gmap_id", "hours", "address").collect()
    for r in rows:
        if r["state"] not in opening.CLOSED_STATUSES:
            open_ids[resolved[r["address"]], None].add(r["gmap_id"])
            for slot in plain_hours(r["hours"]):
                open_ids[resolved[r["address"]], slot].add(r["gmap_id"])
    found = patterns.open_businesses_by_hour_job(spark, path).collect()
    assert len(found) == 168 * len({s for s, _ in open_ids})
    for r in found:
        slot = opening.WEEKDAYS.index(r["weekday"]) * 24 + r["hour"]
        assert r["n_open"] == len(open_ids[r["state"], slot]), r


def test_odd_opening_hours(spark):
    cases = {
        "9AM–5PM": range(9, 17), "11:30AM–2PM, 5–9PM": [12, 13, 17, 18, 19, 20], "open 24 hours": range(24),
        "Closed": [], "10PM-2AM": [22, 23, 24, 25], "9:10–9:50AM": [], "12–12AM": range(24), "13AM–2PM": [],
        "9AM–5PM, soon": [], "": [], None: [], "12PM–1PM": [12],
    }
    rows = [([["Monday", text]], [*hours]) for text, hours in cases.items()]
    rows += [([["Sunday", "11PM–1AM"]], [167, 0]), (None, []), ([["Funday", "9AM–5PM"]], []), ([["Monday"]], []), ([None], [])]
    table = spark.createDataFrame(rows, "hours array<array<string>>, expected array<long>")
    for r in table.select("hours", "expected", opening.open_hours(F.col("hours")).alias("found")).collect():
        assert r["found"] == r["expected"], r["hours"]


def test_standing_solves_its_equations(spark):
    rng = np.random.default_rng(9)
    rows = [(f"b{i}", [f"b{int(rng.exponential(8))}" for _ in range(int(rng.integers(0, 5)))] + [None]) for i in range(40)]
    rows += [("b1", ["only-named", "b1", "b2", "b2"]), (None, ["b3"]), ("b2", None), rows[5]]
    links = {(a, b) for a, to in rows if a for b in to or [] if b and a != b}
    ids = sorted({a for a, _ in rows if a} | {b for a, to in rows if a for b in to or [] if b})
    follow = np.full((len(ids), len(ids)), 1 / len(ids))
    for i, a in enumerate(ids):
        out = [ids.index(b) for x, b in links if x == a]
        if out:
            follow[:, i] = 0
            follow[out, i] = 1 / len(out)
    exact = np.linalg.solve(np.eye(len(ids)) - 0.85 * follow, np.full(len(ids), 0.15 / len(ids)))
    table = spark.createDataFrame(rows, "gmap_id string, relative_results array<string>")
    found = {r["gmap_id"]: r for r in graphs.related_business_standing(table).collect()}
    assert sorted(found) == ids
    for i, standing in zip(ids, exact):
        assert found[i]["standing"] == pytest.approx(standing, rel=1e-3)
        assert found[i]["n_named_by"] == sum(b == i for _, b in links)


def test_places_are_joined_over_several_steps(spark):
    name, step = "Long Café Name 12", 0.0008
    rows = [(f"b{i}", f"{name}{'!' * i}", 10.0, i * step) for i in range(5)]
    rows += [("far", name, 10.0, 1.0), ("other", "Something else", 10.0, 0.0), ("lost", name, None, 0.0), ("b9", "x", 0.0, 0.0)]
    rows += [("b9", name.upper(), 10.0, 5 * step), ("west", "date line", 0.0, 180.0), ("east", "Date-Line", 0.0, -180.0)]
    table = spark.createDataFrame(rows, "gmap_id string, name string, latitude double, longitude double")
    found = {r["gmap_id"]: (r["place_id"], r["n_ids"]) for r in places.same_place_businesses(table).collect()}
    assert found == {f"b{i}": ("b0", 6) for i in (0, 1, 2, 3, 4, 9)} | {
        "far": ("far", 1), "other": ("other", 1), "lost": ("lost", 1), "west": ("east", 2), "east": ("east", 2),
    }


def test_places_match_every_pair_of_listings(spark, monkeypatch):
    rng, pairs, connected_groups = np.random.default_rng(6), [], places.connected_groups

    def noted(edges):
        pairs.extend((r["a"], r["b"]) for r in edges.where("a <> b").collect())
        return connected_groups(edges)

    monkeypatch.setattr(places, "connected_groups", noted)
    rows = []
    for i, (lat, lon) in enumerate([(0.0, 180.0), (47.6, -122.3), (-33.9, 18.4), (89.999, 90.0)] * 60):
        lat, lon = lat + rng.uniform(-1e-3, 1e-3), lon + rng.uniform(-3e-3, 3e-3)
        rows.append((f"b{i:03}", "Same Name", float(lat), float((lon + 180) % 360 - 180)))
    places.same_place_businesses(spark.createDataFrame(rows, "gmap_id string, name string, latitude double, longitude double"))
    expected = []
    for (a, _, *here), (b, _, *there) in itertools.combinations(rows, 2):
        (lat, lon), (to_lat, to_lon) = np.radians(here), np.radians(there)
        h = np.sin((to_lat - lat) / 2) ** 2 + np.cos(lat) * np.cos(to_lat) * np.sin((to_lon - lon) / 2) ** 2
        if 2 * 6371 * np.arcsin(np.sqrt(h)) <= 0.1:
            expected.append((a, b))
    assert 500 < len(expected) < 240 * 239 / 4 and sorted(pairs) == expected


def test_names_are_compared_once(spark, monkeypatch):
    plans, written = [], graphs.written

    def noted(df, name):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return written(df, name)

    monkeypatch.setattr(graphs, "written", noted)
    rows = [("a", "Mill Street Café", 1.0, 1.0), ("b", "Mill Street Cafe", 1.0, 1.0), ("c", "Mill Street Café", 1.0, 1.0), ("d", None, 1.0, 1.0), (None, "Mill Street Cafe", 1.0, 1.0)]
    found = places.same_place_businesses(spark.createDataFrame(rows * 2, "gmap_id string, name string, latitude double, longitude double"))
    assert sum(plan.count("levenshtein(") for plan in plans) == 1
    assert sorted(map(tuple, found.collect())) == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)]


def test_listings_are_copied_to_cubes_within_reach_only(spark):
    rng = np.random.default_rng(7)
    points = rng.normal(size=(2000, 3))
    points /= np.linalg.norm(points, axis=1)[:, None]
    table = spark.createDataFrame([tuple(map(float, p)) for p in points], "x double, y double, z double")
    assert 2000 < places._in_cubes_within_reach(table).count() < 2000 * 6


def test_predictions_beat_the_mean(spark, sf001):
    rows = patterns.predicted_ratings_job(spark, sf001).collect()
    earlier = Inputs(spark, sf001).reviews().where(
        "gmap_id IS NOT NULL AND rating BETWEEN 1 AND 5 AND time > 1420070400000 AND time < 1609459200000"
    )
    mean = earlier.agg(F.avg("rating")).first()[0]
    assert len(rows) > 1000 and all(1 <= r["predicted_rating"] <= 5 for r in rows)
    error, plain = (sum((r["rating"] - p(r)) ** 2 for r in rows) for p in (lambda r: r["predicted_rating"], lambda r: mean))
    assert error < 0.88 * plain
    assert len({r["predicted_rating"] for r in rows if r["user_id"] is None and r["gmap_id"] == rows[0]["gmap_id"]}) <= 1


def test_delay_percentiles_are_near_the_true_ones(spark, sf001):
    inputs = Inputs(spark, sf001)
    states = defaultdict(set)
    for r in business_states(inputs.businesses(), inputs.states()).collect():
        states[r["gmap_id"]].add(r["state"])
    delays = defaultdict(list)
    for r in studied_rated_reviews(inputs.reviews()).where("reply_s IS NOT NULL").collect():
        for state in states[r["gmap_id"]]:
            delays[r["year"], state].append(max(r["reply_s"] - r["time_s"], 0) / 3600)
    rows = patterns.reply_delay_percentiles_job(spark, sf001).collect()
    assert {(r["year"], r["state"]): r["n_replies"] for r in rows} == {k: len(v) for k, v in delays.items()}
    for r in rows:
        known = np.sort(delays[r["year"], r["state"]])
        for name, share in overviews.REPLY_SHARES.items():
            low, high = (np.searchsorted(known, r[name], side) / len(known) for side in ("left", "right"))
            assert low - 0.03 <= share <= high + 0.03
