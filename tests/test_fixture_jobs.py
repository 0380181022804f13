"""Hand-derived results of the jobs on the small fixture folder."""

import pytest

from reviewlens.plans import categories, profiles, reply_strategy, streams, submit
from tests.fixture_tables import write_fixture_folder
from tests.helpers import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def folder(spark):
    return write_fixture_folder(spark)


Q1 = [
    (2020, "AL", "Rapid and frequent", 3.5, 3),
    (2020, "NH", "Slow but frequent", 2.0, 1),
    (2020, "NM", "Rare or none", 1.0, 1),
    (2020, "Unknown", "Occasional", 14 / 3, 1),
    (2020, "Unknown", "Rapid and frequent", 4.0, 1),
    (2021, "AL", "Rare or none", 3.0, 1),
]

Q2 = [
    ("Bakery", "AL", "*", 2020, 4.5, "Recommended"),
    ("Bakery", "AL", "*", 2021, 3.0, "Discreet"),
    ("Cafe", "AL", "*", 2020, 3.5, "Discreet"),
    ("Cafe", "AL", "*", 2021, 3.0, "Discreet"),
    ("Diner", "NH", "**", 2020, 2.0, "Not recommended"),
    ("Diner", "Unknown", "**", 2020, 14 / 3, "Highly recommended"),
]


def test_reply_strategy_with_counts(spark, folder):
    assert_same_rows(spark_rows(reply_strategy.reply_strategy_business_counts_job(spark, folder)), Q1)


def test_reply_strategy_without_counts(spark, folder):
    assert_same_rows(
        spark_rows(reply_strategy.reply_strategy_ratings_job(spark, folder)), [r[:4] for r in Q1]
    )


def test_reply_strategy_dedup(spark, folder):
    expected = [(2020, "AL", "Rapid and frequent", 3.75, 2)] + Q1[1:]
    assert_same_rows(spark_rows(reply_strategy.reply_strategy_ratings_dedup_job(spark, folder)), expected)


def test_categories(spark, folder):
    assert_same_rows(spark_rows(categories.category_suggestions_job(spark, folder)), Q2)


def test_categories_dedup(spark, folder):
    expected = list(Q2)
    expected[2] = ("Cafe", "AL", "*", 2020, 3.75, "Recommended")
    assert_same_rows(spark_rows(categories.category_suggestions_dedup_job(spark, folder)), expected)


def test_categories_formatted(spark, folder):
    rows = spark_rows(categories.category_suggestions_formatted_job(spark, folder))
    expected = [r[:4] + (f"{r[4]:.2f}" if r[4] != 14 / 3 else "4.67", r[5]) for r in Q2]
    assert_same_rows(rows, expected)


def test_streams_match_batch(spark, folder):
    assert_same_rows(spark_rows(streams.stream_reply_strategy_ratings_job(spark, folder)), Q1)
    assert_same_rows(spark_rows(streams.stream_category_suggestions_job(spark, folder)), Q2)


def test_submit_modes(spark, folder, tmp_folder):
    basic = submit.run_reply_strategy(spark, ["basic"], folder, tmp_folder + "/q1")
    assert_same_rows(
        spark_rows(basic), [(2020, "AL", "Rapid and frequent", 3.75)] + [r[:4] for r in Q1[1:]]
    )
    cat = submit.run_category(spark, ["basic"], folder, tmp_folder + "/q2")
    assert cat.columns[-1] == "business suggestion"
    assert len(cat.collect()) == len(Q2)
    for bad in ([], ["fast"], ["basic", "optimized"]):
        with pytest.raises(submit.UsageError, match="usage"):
            submit.run_reply_strategy(spark, bad, folder, tmp_folder + "/never")
    with pytest.raises(submit.UsageError):
        submit.run_category(spark, ["optimizedWithoutPartitioning"], folder, tmp_folder + "/never")
    assert submit.main(["category", "--data", folder, "--output", tmp_folder + "/none"]) == 2


def test_profiles(spark, folder):
    def one(job):
        return spark_rows(job(spark, folder))

    assert one(profiles.distinct_businesses_job) == [(7,)]
    assert_same_rows(
        one(profiles.missing_value_counts_job),
        [("rating", 1), ("user_id", 1), ("price", 1), ("address", 1)],
    )
    assert one(profiles.reviews_per_user_job) == [(11 / 4,)]
    assert one(profiles.reviews_per_business_job) == [(12 / 7,)]
    assert one(profiles.overall_response_rate_job) == [(50.0,)]
    assert_same_rows(
        one(profiles.businesses_per_zip_state_job),
        [("AL", 3), ("CA", 1), ("WA", 1), ("Unknown", 3)],
    )
    assert one(profiles.state_coverage_job) == [(1, 4, 2)]
    assert [r[0] for r in one(profiles.unresolved_addresses_job)] == ["b4"]
    assert one(profiles.approx_distinct_businesses_job) == [(7,)]
    assert one(profiles.business_by_id_job)[0][2] == "b2"


def test_reports(spark, folder):
    from reviewlens.operators import reports

    q2 = categories.category_suggestions(
        *[t(spark, folder) for t in (_reviews, _businesses)], _states(spark, folder)
    )
    assert spark_rows(reports.list_categories(q2)) == [("Bakery",), ("Cafe",), ("Diner",)]
    assert_same_rows(
        spark_rows(reports.state_price_matrix(q2, "Diner")),
        [("Diner", "NH", None, 2.0, None, None), ("Diner", "Unknown", None, 14 / 3, None, None)],
    )
    assert spark_rows(reports.category_trend(q2, ["Cafe"])) == [("Cafe", 2020, 3.5), ("Cafe", 2021, 3.0)]
    assert spark_rows(reports.category_trend(q2, ["Nothing"])) == []
    assert_same_rows(
        spark_rows(reports.state_ratings(q2, "Bakery")), [("Bakery", "AL", 3.75)]
    )
    tiers = {r[2] for r in spark_rows(reports.with_price_tier(q2))}
    assert tiers == {"Low", "Medium"}
    q1 = reply_strategy.reply_strategy_ratings(
        _reviews(spark, folder), _businesses(spark, folder), _states(spark, folder)
    )
    assert spark_rows(reports.strategy_trend(q1, "AL")) == [
        ("AL", 2020, "Rapid and frequent", 3.5),
        ("AL", 2021, "Rare or none", 3.0),
    ]
    assert spark_rows(reports.strategy_trend(q1, "TX")) == []


def _reviews(spark, folder):
    from reviewlens.plans.inputs import Inputs

    return Inputs(spark, folder).reviews()


def _businesses(spark, folder):
    from reviewlens.plans.inputs import Inputs

    return Inputs(spark, folder).businesses()


def _states(spark, folder):
    from reviewlens.plans.inputs import Inputs

    return Inputs(spark, folder).states()
