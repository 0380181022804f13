"""Round trips through NDJSON and CSV, and the one-column table operators."""

import math
import os

import pytest
from pyspark.sql import functions as F

from reviewlens.operators import columns
from reviewlens.plans.preparation import save_reviews
from reviewlens.sources.ndjson import read_reviews_json
from reviewlens.sources.results import read_category_results, read_strategy_results
from reviewlens.sources.schemas import CATEGORY_RESULT_SCHEMA, RAW_REVIEW_SCHEMA
from reviewlens.sources.sinks import write_single_csv

# Review rows made up for the test, including awkward values.
ODD_REVIEWS = [
    ("1", "Zoë  ", 1500000000123, float("nan"), " padded\n text ", [], {"time": None, "text": None}, "g1"),
    (None, None, 1500000000000, None, None, None, None, None),
    ("3", "x", -1500, 5.0, "", ["a", "b"], {"time": 1, "text": ""}, "g3"),
]


def _rows(df):
    out = []
    for r in df.collect():
        d = r.asDict(recursive=True)
        d["rating"] = "NaN" if isinstance(d["rating"], float) and math.isnan(d["rating"]) else d["rating"]
        out.append(tuple(sorted(d.items(), key=lambda kv: kv[0])))
    return sorted(out, key=repr)


def test_ndjson_round_trip_keeps_nulls_and_empties(spark, tmp_folder):
    df = spark.createDataFrame(ODD_REVIEWS, RAW_REVIEW_SCHEMA)
    back = save_reviews(df, tmp_folder + "/reviews", inputs=[tmp_folder + "/elsewhere"])
    assert _rows(back) == _rows(df)
    assert _rows(read_reviews_json(spark, tmp_folder + "/reviews")) == _rows(df)


def test_strategy_csv_is_read_leniently(spark, tmp_folder):
    path = tmp_folder + "/q1"
    os.makedirs(path)
    with open(path + "/part-0.csv", "w", encoding="utf-8") as fh:
        fh.write("year,state,response_strategy,avg_rating\n")
        fh.write("2016.0,AL,Occasional,3.5\n2017,AL,Occasional,oops\n,MS,Occasional,1.0\n2018,NH,Rare or none,4.25\n")
    rows = sorted(tuple(r) for r in read_strategy_results(spark, path).collect())
    assert rows == [(2016, "AL", "Occasional", 3.5), (2018, "NH", "Rare or none", 4.25)]


def test_category_csv_keeps_empty_bands_and_fails_on_bad_numbers(spark, tmp_folder):
    df = spark.createDataFrame(
        [
            ("Cafe ", "AL", "", 2020, 4.125, "Recommended"),
            ("Cafe", "WA", "**", 2021, 2.0, "Not recommended"),
            ('Bar, "Grill"\nand more', "NH", "*", 2019, 3.0, "Discreet"),
        ],
        CATEGORY_RESULT_SCHEMA,
    )
    write_single_csv(df, tmp_folder + "/q2", ["category"])
    back = sorted(tuple(r) for r in read_category_results(spark, tmp_folder + "/q2").collect())
    assert back == sorted(tuple(r) for r in df.collect())
    bad = df.withColumn("avg_rating", F.lit("high"))
    write_single_csv(bad, tmp_folder + "/bad", [])
    with pytest.raises(Exception):
        read_category_results(spark, tmp_folder + "/bad").collect()


def test_column_operators(spark):
    df = spark.createDataFrame(
        [("Cafe, Mobile, AL 36602", "$$", 1609459199999, 0.5, 96.0, 4.504, ["a", "b"])],
        "address string, price string, time long, response_rate double, avg_response_hours double, "
        "avg_rating double, category array<string>",
    )
    states = [("Alabama", "AL")]
    out = columns.with_formatted_rating(
        columns.with_suggestion(
            columns.with_response_strategy(
                columns.with_price_band(columns.with_state(columns.with_zip_state(columns.with_year(df)), states))
            )
        )
    ).first()
    assert (out["year"], out["zip_state"], out["us_state"], out["price_band"]) == (2020, "AL", "AL", "**")
    assert (out["response_strategy"], out["business_suggestion"], out["avg_rating"]) == (
        "Rapid and frequent",
        "Highly recommended",
        "4.50",
    )
    assert columns.explode_categories(df).count() == 2
    assert sorted(tuple(r) for r in columns.null_counts(df, ["price", "time"]).collect()) == [
        ("price", 0),
        ("time", 0),
    ]


def test_cli_knows_every_job_and_runs_one(spark, sf0001, tmp_folder):
    from reviewlens.plans import cli

    jobs = cli.available_jobs()
    assert {"reply_strategy_ratings", "category_suggestions", "stream_prepare_reviews", "run_category"} <= set(jobs)
    assert cli.main(["distinct_businesses", "--data", sf0001, "--output", tmp_folder + "/out"]) == 0
    assert spark.read.parquet(tmp_folder + "/out").count() == 1


def test_sampling_by_keys_and_by_rows(spark):
    from reviewlens.operators.prepare import sample_reviews

    rows = spark.range(20000).selectExpr(
        "cast(id % 997 as string) as gmap_id", "cast(id as string) as user_id", "id as time"
    )
    keyed = sample_reviews(rows, 0.05)
    n = keyed.count()
    assert 800 <= n <= 1200
    assert keyed.repartition(5).count() == n
    assert sample_reviews(rows.repartition(3), 0.05).exceptAll(keyed).count() == 0
    assert 800 <= sample_reviews(rows, 0.05, keys=None).count() <= 1200


def test_sample_rule_matches_python_md5(spark):
    import hashlib
    import random

    from reviewlens.functions.sampling import in_sample

    rnd = random.Random(5)
    # Ids made up for the test; some keys are null.
    rows = [
        (
            None if rnd.random() < 0.1 else f"0x{rnd.getrandbits(64):016x}:0x{rnd.getrandbits(64):016x}",
            None if rnd.random() < 0.1 else str(rnd.getrandbits(70)),
            rnd.randint(1420070400001, 1633046400000),
        )
        for _ in range(3000)
    ]
    df = spark.createDataFrame(rows, "gmap_id string, user_id string, time long")
    got = [
        r[0]
        for r in df.select(
            in_sample(42, 0.05, [F.col("gmap_id"), F.col("user_id"), F.col("time")]).alias("keep")
        ).collect()
    ]

    def keep(g, u, t):
        text = "|".join(["42"] + [str(x) for x in (g, u, t) if x is not None])
        return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:8], 16) < 0.05 * 2**32

    assert got == [keep(*r) for r in rows]
    assert 100 <= sum(got) <= 200


def test_outputs_never_overlap_inputs():
    from reviewlens.sources.storage import ensure_distinct

    ensure_distinct("/out/run-1", "/data/reviews.parquet", "/data/businesses.parquet")
    for output, source in [
        ("/data/reviews.parquet", "/data/reviews.parquet"),
        ("/data", "/data/reviews.parquet"),
        ("/data/reviews.parquet/new", "/data/reviews.parquet/"),
    ]:
        with pytest.raises(ValueError):
            ensure_distinct(output, source)


def test_writers_refuse_existing_folders(spark, tmp_folder):
    from reviewlens.sources.sinks import write_ndjson, write_parquet

    df = spark.range(3)
    write_parquet(df, tmp_folder + "/p")
    with pytest.raises(Exception):
        write_parquet(df, tmp_folder + "/p")
    with pytest.raises(Exception):
        write_ndjson(df, tmp_folder + "/p")
    assert spark.read.parquet(tmp_folder + "/p").count() == 3


def test_cli_rejects_root_for_batch_jobs(sf0001):
    from reviewlens.plans import cli

    with pytest.raises(SystemExit):
        cli.main(["distinct_businesses", "--data", sf0001, "--root", "/tmp/never"])


def test_prepare_reviews_merges_shards_and_samples(spark, sf0001):
    from reviewlens.plans.inputs import Inputs
    from reviewlens.plans.preparation import prepare_reviews

    reviews = Inputs(spark, sf0001).reviews()
    one = prepare_reviews([reviews]).count()
    both = prepare_reviews([reviews, reviews]).count()
    assert both == 2 * one
    sampled = prepare_reviews([reviews, reviews], fraction=0.05)
    # Equal rows are kept or dropped together, so the doubled sample is even.
    assert sampled.count() == 2 * prepare_reviews([reviews], fraction=0.05).count()
    assert sampled.where("time <= 1420070400000 OR time IS NULL").count() == 0
