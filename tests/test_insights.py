"""Follow-up analyses, the report and the study from raw files."""

import json
import os
import re

import numpy as np
import pytest

from reviewlens.operators import adjusted
from reviewlens.operators.adjusted import reviewer_adjusted_ratings
from reviewlens.operators.complaints import complaint_words
from reviewlens.operators.effects import reply_strategy_effect, student_two_sided
from reviewlens.operators.listings import current_business_listings, nearest_listing_states
from reviewlens.operators.metrics import business_year_ratings
from reviewlens.plans import categories, cli, insights, report, study, submit
from reviewlens.plans.inputs import Inputs
from reviewlens.sources.results import read_strategy_results
from reviewlens.sources.schemas import RAW_BUSINESS_SCHEMA, RAW_REVIEW_SCHEMA
from tests.fixture_tables import BUSINESS_LINES, REVIEW_LINES, STATES, write_fixture_folder
from tests.helpers import assert_matches_sql, assert_same_rows, folder_or_skip, spark_rows

CASES = [
    (insights.reply_habit_changes_job, insights.REPLY_HABIT_CHANGES_SQL),
    (insights.related_business_benchmark_job, insights.RELATED_BUSINESS_BENCHMARK_SQL),
    (insights.review_completeness_job, insights.REVIEW_COMPLETENESS_SQL),
    (insights.complaint_words_job, insights.COMPLAINT_WORDS_SQL),
    (insights.nearest_listing_states_job, insights.NEAREST_LISTING_STATES_SQL),
    (report.run_results_report_job, report.RESULTS_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    path = folder_or_skip(folder)
    assert_matches_sql(job(spark, path), path, sql)


def test_adjusted_ratings_match_a_dense_solution(spark):
    rng = np.random.default_rng(5)
    reviews = [
        (f"b{rng.integers(12)}", None if rng.random() < 0.1 else f"u{int(rng.exponential(6))}",
         1577880000000, float(rng.integers(1, 6)))
        for _ in range(400)
    ]
    reviews += [("b0", "u0", 1577880000000, None), ("b0", "u0", 1577880000000, float("nan")),
                (None, "u0", 1577880000000, 5.0), ("b99", "u0", 1420070400000, 5.0)]
    rows = [r for r in reviews[:400]]
    places = sorted({r[0] for r in rows})
    people = sorted({r[1] for r in rows if r[1]})
    design = np.zeros((len(rows), len(places) + len(people)))
    for i, (place, person, _, _) in enumerate(rows):
        design[i, places.index(place)] = 1
        if person:
            design[i, len(places) + people.index(person)] = 1
    stars = np.array([r[3] for r in rows])
    offsets = np.linalg.solve(
        design.T @ design + np.eye(design.shape[1]), design.T @ (stars - stars.mean())
    )
    df = spark.createDataFrame(reviews, "gmap_id string, user_id string, time long, rating double")
    found = {r["gmap_id"]: r["adjusted_rating"] for r in reviewer_adjusted_ratings(df).collect()}
    assert sorted(found) == places
    for i, place in enumerate(places):
        assert abs(found[place] - (stars.mean() + offsets[i])) <= 1e-4


def test_adjusted_ratings_without_reviews(spark):
    empty = spark.createDataFrame([], RAW_REVIEW_SCHEMA)
    assert reviewer_adjusted_ratings(empty).collect() == []


def test_adjusted_ratings_pass_numbers_instead_of_ids(spark, monkeypatch):
    kept, written = {}, adjusted.written

    def noted(df, name):
        kept[name] = dict(df.dtypes)
        return written(df, name)

    monkeypatch.setattr(adjusted, "written", noted)
    rows = [(f"b{i % 3}", f"u{i % 4}", 1577880000000, float(i % 5 + 1)) for i in range(12)]
    df = spark.createDataFrame(rows, "gmap_id string, user_id string, time long, rating double")
    assert reviewer_adjusted_ratings(df).count() == 3
    for name in ("linked-pairs", "rating-offsets"):
        assert "string" not in kept[name].values()


def test_words_are_not_counted_per_business(spark, sf0001):
    inputs = Inputs(spark, sf0001)
    plan = complaint_words(inputs.reviews(), inputs.businesses())._jdf.queryExecution().toString()
    keys = re.findall(r"HashAggregate\(keys=\[([^\]]*)\]", plan)
    assert any("word#" in k for k in keys)
    assert not any("word#" in k and "gmap_id#" in k for k in keys)


@pytest.mark.parametrize("freedom", [1.0, 2.5, 7.0, 120.0])
@pytest.mark.parametrize("t", [0.05, 1.0, 2.7, 9.0])
def test_student_tail_matches_integration(t, freedom):
    # With t = sqrt(v) * tan(angle), the density is a power of the cosine.
    def area(start):
        edges = np.linspace(start, np.pi / 2, 400_001)
        middles = (edges[1:] + edges[:-1]) / 2
        return np.sum(np.cos(middles) ** (freedom - 1)) * (edges[1] - edges[0])

    expected = area(np.arctan(t / np.sqrt(freedom))) / area(0.0)
    assert student_two_sided()(t * t, freedom) == pytest.approx(expected, rel=1e-5)


def test_strategy_effect_without_comparison(spark):
    metrics = spark.createDataFrame(
        [("a", 2020, 4.1, "Occasional"), ("b", 2020, 4.1, "Occasional"), ("c", 2020, 3.0, "Rare or none"),
         ("d", 2020, 3.0, "Rare or none"), ("e", 2021, 5.0, "Occasional"), ("f", 2020, float("nan"), "Occasional")],
        "gmap_id string, year int, avg_rating double, response_strategy string",
    )
    places = spark.createDataFrame([(g, "AL") for g in "abcdef"], "gmap_id string, state string")
    assert_same_rows(
        spark_rows(reply_strategy_effect(metrics, places)),
        [(2020, "AL", "Occasional", 2, 4.1, 2, 3.0, None), (2021, "AL", "Occasional", 1, 5.0, 0, None, None)],
    )


def test_current_listings_are_whole_rows_and_stable(spark):
    path = folder_or_skip("odd")
    businesses = Inputs(spark, path).businesses()
    once = current_business_listings(businesses)
    assert once.schema == businesses.schema
    rows = spark_rows(once)
    assert_same_rows(spark_rows(current_business_listings(once)), rows)
    shuffled = businesses.unionByName(businesses).repartition(5, "url")
    assert_same_rows(spark_rows(current_business_listings(shuffled)), rows)
    assert set(map(repr, rows)) <= set(map(repr, spark_rows(businesses)))


def test_nearest_state_across_the_date_line_and_far_away(spark):
    def place(gmap_id, address, latitude, longitude):
        row = dict.fromkeys(RAW_BUSINESS_SCHEMA.fieldNames())
        return row | {"gmap_id": gmap_id, "address": address, "latitude": latitude, "longitude": longitude}

    places = [
        place("east", "1 Oak St, Mobile, AL 36602", 10.0, 179.9),
        place("west", "2 Elm St, Tacoma, WA 98402", 10.0, 170.0),
        place("over", None, 10.0, -179.9),
        place("even", "Corner", 10.0, 174.95),
        place("far", "Harbour", -75.0, -10.0),
        place("same", "Mall", 10.0, 170.0),
        place("other", "3 Fir St, Fresno, CA 93650", 10.0, 170.0),
        place("lost", None, float("nan"), 170.0),
    ]
    df = spark.createDataFrame(places, RAW_BUSINESS_SCHEMA)
    found = {r["gmap_id"]: r for r in nearest_listing_states(df, STATES).collect()}
    assert {g: r["state"] for g, r in found.items()} == {
        "over": "AL", "even": "AL", "far": "AL", "same": "WA"
    }
    assert found["over"]["distance_km"] == pytest.approx(21.9, abs=0.1)
    assert found["same"]["distance_km"] == 0
    nowhere = nearest_listing_states(df.where("gmap_id = 'far'"), STATES).collect()
    assert [(r["state"], r["distance_km"]) for r in nowhere] == [(None, None)]


def _raw_files(folder):
    """The fixture as NDJSON, with damaged lines made up for the test."""
    damaged = ['{"gmap_id":"b1","time":1577880000000,"rating":1', "not json",
               '{"gmap_id":"b1","time":1577880000000,"rating":1}{"gmap_id":"b1"}']
    for name, rows in (("reviews", REVIEW_LINES), ("businesses", BUSINESS_LINES)):
        with open(os.path.join(folder, f"{name}.json"), "w", encoding="utf-8") as fh:
            fh.write("\n".join([json.dumps(r, ensure_ascii=False) for r in rows] + damaged))
    return os.path.join(folder, "reviews.json"), os.path.join(folder, "businesses.json")


def test_study_reads_raw_files_and_skips_damaged_lines(spark, tmp_folder):
    data = write_fixture_folder(spark)
    reviews, businesses = _raw_files(tmp_folder)
    output = f"{tmp_folder}/study"
    args = ["--reviews", reviews, "--businesses", businesses, "--data", data, "--output", output]
    assert study.main(args) == 0
    expected = submit.run_reply_strategy(spark, ["optimized"], data, f"{tmp_folder}/tables")
    assert_same_rows(
        spark_rows(read_strategy_results(spark, f"{output}/reply_strategy")), spark_rows(expected)
    )
    with pytest.raises(ValueError):
        study.run_study(Inputs(spark, data, reviews, businesses), tmp_folder)
    points = ["--strategy-results", f"{output}/reply_strategy", "--category-results", f"{output}/categories"]
    report.main([*points, "--state", "AL", "--category", "Cafe", "--category", "Cafe", "--output", f"{tmp_folder}/charts"])
    charts = spark.read.parquet(f"{tmp_folder}/charts")
    assert {(r["chart"], r["category"]) for r in charts.collect()} == {
        ("strategy_trend", None), ("state_price_matrix", "Cafe"), ("category_trend", "Cafe"), ("state_ratings", "Cafe")
    }


def test_both_jobs_of_the_study_share_what_they_read(spark, tmp_folder, monkeypatch):
    data = write_fixture_folder(spark)
    leaves = []

    def noting(write):
        def wrapped(result, path):
            found = result._jdf.queryExecution().withCachedData().collectLeaves()
            leaves.append([found.apply(i).nodeName() for i in range(found.size())])
            return write(result, path)

        return wrapped

    for name in ("write_strategy_table", "write_category_table"):
        monkeypatch.setattr(study, name, noting(getattr(study, name)))
    found = study.run_study(Inputs(spark, data, *_raw_files(tmp_folder)), f"{tmp_folder}/study")
    assert leaves == [["InMemoryRelation"] * 2] * 2
    assert_same_rows(spark_rows(found), spark_rows(categories.category_suggestions_job(spark, data)))


def test_yearly_ratings_of_odd_rows(spark):
    day = 1577880000000
    rows = [("a", day, 4.0), ("a", day, 4.0), ("a", day, None), ("b", day, float("nan")), ("b", day, 1.0),
            (None, day, 5.0), ("c", None, 5.0), ("c", 0, 5.0), ("", day, -0.0), ("d", day, None)]
    reviews = spark.createDataFrame(rows, "gmap_id string, time long, rating double").selectExpr(
        "*", "CAST(NULL AS struct<time: bigint, text: string>) AS resp"
    )
    assert_same_rows(spark_rows(business_year_ratings(reviews)), [("a", 2020, 4.0), ("b", 2020, "NaN"), ("", 2020, 0.0)])


def test_submitted_jobs_read_raw_files(spark, tmp_folder):
    data = write_fixture_folder(spark)
    reviews, businesses = _raw_files(tmp_folder)
    raw = ["--reviews-json", reviews, "--businesses-json", businesses]
    for job in ("reply-strategy", "category"):
        plain, files = f"{tmp_folder}/{job}-tables", f"{tmp_folder}/{job}-files"
        assert submit.main([job, "optimized", "--data", data, "--output", plain]) == 0
        assert submit.main([job, "optimized", "--data", data, "--output", files, *raw]) == 0
        read = [spark.read.option("header", True).csv(p) for p in (plain, files)]
        assert_same_rows(spark_rows(read[0]), spark_rows(read[1]))


def test_selections_on_the_command_line(spark, tmp_folder):
    data = write_fixture_folder(spark)

    def run(job, *selections):
        output = f"{tmp_folder}/{job}-{len(os.listdir(tmp_folder))}"
        cli.main([job, "--data", data, "--output", output, *selections])
        return spark.read.parquet(output)

    assert {r["category"] for r in run("category_trend", "--select", "categories=Cafe").collect()} == {"Cafe"}
    assert {r["state"] for r in run("strategy_trend", "--select", "state=AL").collect()} == {"AL"}
    assert run("state_ratings", "--select", "category=nothing").count() == 0
    assert run("business_by_id", "--select", "gmap_id=b2").count() == 2
    with pytest.raises(SystemExit):
        run("state_ratings", "--select", "colour=red")
