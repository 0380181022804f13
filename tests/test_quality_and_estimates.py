"""Quality checks, estimates and the bootstrap band against brute-force versions."""

import collections
import math
import os
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from reviewlens.operators import approx, quality, reports
from reviewlens.plans import categories, preparation, profiles
from reviewlens.plans.inputs import Inputs
from tests.helpers import data_root, folder_or_skip, spark_rows

CUTOFF = 1420070400000


def _table(folder, name):
    return pq.read_table(os.path.join(folder_or_skip(folder), f"{name}.parquet")).to_pylist()


def _freeze(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dict):
        return tuple((k, _freeze(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(_freeze(x) for x in v)
    return v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_review_violations_brute_force(spark, folder):
    rows = _table(folder, "reviews")
    expected = collections.Counter()
    for r in rows:
        v = [n for n, bad in (
            ("time", r["time"] is None),
            ("gmap_id", r["gmap_id"] is None),
            ("resp.time", r["resp"] is not None and r["resp"]["time"] is None),
        ) if bad]
        if v:
            expected[(r["user_id"], r["time"], r["gmap_id"], tuple(v))] += 1
    reviews = Inputs(spark, os.path.join(data_root(), folder)).reviews()
    got = collections.Counter(
        (r["user_id"], r["time"], r["gmap_id"], tuple(r["violations"]))
        for r in quality.review_required_violations(reviews).collect()
    )
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duplicate_review_rows_brute_force(spark, folder):
    counts = collections.Counter(_freeze(list(r.values())) for r in _table(folder, "reviews"))
    expected = {k: c for k, c in counts.items() if c >= 2}
    reviews = Inputs(spark, os.path.join(data_root(), folder)).reviews()
    got = {}
    for r in quality.duplicate_review_rows(reviews).collect():
        d = r.asDict(recursive=True)
        copies = d.pop("copies")
        got[_freeze(list(d.values()))] = copies
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duplicate_business_ids_brute_force(spark, folder):
    rows = _table(folder, "businesses")
    per_id = collections.defaultdict(list)
    for r in rows:
        if r["gmap_id"] is not None:
            per_id[r["gmap_id"]].append(_freeze(list(r.values())))
    expected = {k: (len(v), len(set(v))) for k, v in per_id.items() if len(v) > 1}
    got = {r[0]: (r[1], r[2]) for r in profiles.duplicate_business_ids_job(
        spark, os.path.join(data_root(), folder)).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_estimates_within_three_percent(spark, folder):
    path = os.path.join(data_root(), folder)
    reviews = [r for r in _table(folder, "reviews") if r["time"] is not None and r["time"] > CUTOFF]
    businesses = _table(folder, "businesses")

    def check(est, exact):
        if exact <= 100:
            assert est == exact
        else:
            assert abs(est - exact) <= 0.03 * exact

    exact_ids = len({b["gmap_id"] for b in businesses if b["gmap_id"] is not None})
    check(spark_rows(profiles.approx_distinct_businesses_job(spark, path))[0][0], exact_ids)

    users = [r["user_id"] for r in reviews if r["user_id"] is not None]
    est = spark_rows(profiles.approx_reviews_per_user_job(spark, path))[0][0]
    exact = len(users) / len(set(users))
    assert abs(est - exact) <= 0.03 * exact

    by_year = collections.defaultdict(lambda: [0, set(), set()])
    import datetime as dt

    for r in reviews:
        y = dt.datetime.fromtimestamp((r["time"] // 1000), dt.timezone.utc).year
        by_year[y][0] += 1
        if r["gmap_id"] is not None:
            by_year[y][1].add(r["gmap_id"])
        if r["user_id"] is not None:
            by_year[y][2].add(r["user_id"])
    got = {r[0]: r[1:] for r in spark_rows(profiles.approx_yearly_activity_job(spark, path))}
    assert set(got) == set(by_year)
    for year, (n, gids, uids) in by_year.items():
        assert got[year][0] == n
        check(got[year][1], len(gids))
        check(got[year][2], len(uids))


def test_small_distinct_counts_are_exact(spark):
    rnd = random.Random(7)
    for n in (1, 2, 17, 64, 100):
        ids = [f"0x{rnd.getrandbits(64):016x}:0x{rnd.getrandbits(64):016x}" for _ in range(n)]
        df = spark.createDataFrame([(i,) for i in ids * 3] + [(None,)], "gmap_id string")
        assert approx.approx_distinct_businesses(df).first()[0] == n


def _bootstrap(values, resamples=20000, seed=1):
    rng = np.random.default_rng(seed)
    v = np.array(values)
    means = v[rng.integers(0, len(v), size=(resamples, len(v)))].mean(axis=1)
    return np.percentile(means, 2.5), np.percentile(means, 97.5)


def test_bootstrap_band_brute_force(spark, sf001):
    inputs = Inputs(spark, sf001)
    q2 = categories.category_suggestions(inputs.reviews(), inputs.businesses(), inputs.states())
    rows = {(r[0], r[1]): r[2:] for r in spark_rows(reports.category_trend_interval(q2))}
    groups = collections.defaultdict(list)
    for r in q2.select("category", "year", "avg_rating").collect():
        groups[(r[0], r[1])].append(r[2])
    assert set(rows) == set(groups)
    checked = 0
    for key, values in groups.items():
        mean, lower, upper = rows[key]
        assert math.isclose(mean, sum(values) / len(values), rel_tol=1e-9)
        assert min(values) <= lower <= upper <= max(values)
        if len(values) == 1:
            assert lower == upper == values[0]
        elif len(values) >= 4:
            lo, hi = _bootstrap(values)
            assert abs(lower - lo) <= 0.05 * abs(lo)
            assert abs(upper - hi) <= 0.05 * abs(hi)
            checked += 1
    assert checked > 10
    again = {(r[0], r[1]): r[2:] for r in spark_rows(reports.category_trend_interval(q2))}
    assert again == rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_normalize_and_lookups_brute_force(spark, folder):
    path = os.path.join(data_root(), folder)
    reviews = _table(folder, "reviews")
    normalized = preparation.normalize_reviews_job(spark, path).collect()
    assert len(normalized) == len(reviews)

    def seconds(ms):
        return None if ms is None else int(ms / 1000) if ms >= 0 else -((-ms) // 1000)

    expected = collections.Counter(
        (r["gmap_id"], seconds(r["time"]), len(r["pics"] or []), r["resp"] is None,
         None if r["resp"] is None else seconds(r["resp"]["time"]))
        for r in reviews
    )

    got = collections.Counter(
        (r["gmap_id"], None if r["time"] is None else int(r["time"].timestamp()), len(r["pics"]),
         r["resp"] is None, None if r["resp"] is None or r["resp"]["time"] is None else int(r["resp"]["time"].timestamp()))
        for r in normalized
    )
    assert got == expected

    businesses = _table(folder, "businesses")
    listed = collections.Counter(b["gmap_id"] for b in businesses if b["gmap_id"] is not None)
    top_id = min(listed, key=lambda k: (-listed[k], k))
    assert profiles.business_by_id_job(spark, path).count() == listed[top_id]
    studied = [r for r in reviews if r["time"] is not None and r["time"] > CUTOFF]
    names = collections.Counter(r["name"] for r in studied if r["name"] is not None)
    top_name = min(names, key=lambda k: (-names[k], k))
    assert profiles.reviews_by_name_job(spark, path).count() == names[top_name]
    assert profiles.reviews_by_name_job(spark, path, name=top_name + " ").count() == 0
