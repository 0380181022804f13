"""Properties of the two jobs that hold for any input."""

import pytest
from pyspark.sql import functions as F

from reviewlens.plans import categories, reply_strategy
from reviewlens.plans.inputs import Inputs
from tests.helpers import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    i = Inputs(spark, sf0001)
    return i.reviews(), i.businesses(), i.states()


def _both(reviews, businesses, states, **options):
    return (
        spark_rows(reply_strategy.reply_strategy_ratings(reviews, businesses, states, with_count=True, **options)),
        spark_rows(categories.category_suggestions(reviews, businesses, states, **options)),
    )


def test_row_order_and_partitioning_change_nothing(tables):
    reviews, businesses, states = tables
    base = _both(reviews, businesses, states)
    shuffled = _both(
        reviews.repartition(7).orderBy(F.rand(3)), businesses.repartition(3).orderBy(F.rand(5)), states
    )
    for a, b in zip(base, shuffled):
        assert_same_rows(a, b)


def test_repeating_one_business_reviews_changes_nothing(tables):
    reviews, businesses, states = tables
    busiest = (
        reviews.where(F.col("gmap_id").isNotNull()).groupBy("gmap_id").count().orderBy(F.desc("count")).first()[0]
    )
    repeated = reviews.unionByName(reviews.where(F.col("gmap_id") == busiest))
    for a, b in zip(_both(reviews, businesses, states), _both(repeated, businesses, states)):
        assert_same_rows(a, b)


def test_dedupe_is_neutral_when_listings_are_unique(tables):
    reviews, businesses, states = tables
    unique = businesses.dropDuplicates(["gmap_id"])
    plain = _both(reviews, unique, states)
    deduped = _both(reviews, unique, states, dedupe_businesses=True)
    for a, b in zip(plain, deduped):
        assert_same_rows(a, b)


def test_repeated_listing_rows_count_again_unless_deduped(tables):
    reviews, businesses, states = tables
    doubled = businesses.unionByName(businesses)
    counts = {r[:3]: r[4] for r in _both(reviews, businesses, states)[0]}
    doubled_counts = {r[:3]: r[4] for r in _both(reviews, doubled, states)[0]}
    assert doubled_counts == {k: 2 * v for k, v in counts.items()}
    assert_same_rows(
        _both(reviews, doubled, states, dedupe_businesses=True)[1],
        _both(reviews, businesses, states, dedupe_businesses=True)[1],
    )
