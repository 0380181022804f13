"""Streaming jobs over reviews arriving in several files, with a restart."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from reviewlens.operators.alerts import alert_reviews, poor_review_alerts
from reviewlens.plans import categories, preparation, reply_strategy, streams
from reviewlens.plans.inputs import Inputs
from reviewlens.sources.schemas import RAW_BUSINESS_SCHEMA, RAW_REVIEW_SCHEMA
from reviewlens.streaming import jobs
from reviewlens.streaming.tables import YearTable
from tests.helpers import assert_same_rows, spark_rows, sql_rows


def split_table(src: str, dest: str, parts: int) -> list[str]:
    """Cut a Parquet table into ``parts`` files in stored order; return their paths."""
    table = pq.read_table(src)
    size = -(-table.num_rows // parts)
    os.makedirs(dest, exist_ok=True)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def arrivals(sf001):
    """Reviews split into four files; the first two 'arrive' before the restart."""
    staging = tempfile.mkdtemp(prefix="reviewlens-arrivals-")
    return split_table(os.path.join(sf001, "reviews.parquet"), staging, 4)


def _arrive(parts, source, names):
    """Make files appear in a source folder, in order."""
    for p in names:
        os.link(p, os.path.join(source, os.path.basename(p)))


def test_reply_strategy_stream_survives_restart(spark, sf001, arrivals, tmp_folder):
    source = tempfile.mkdtemp(prefix="reviewlens-source-")
    inputs = Inputs(spark, sf001)
    root = tmp_folder + "/stream"
    _arrive(arrivals, source, arrivals[:2])
    first = jobs.stream_reply_strategy_ratings(
        spark, source, inputs.businesses(), inputs.states(), root, max_files_per_trigger=1
    ).count()
    assert first > 0
    _arrive(arrivals, source, arrivals[2:])
    result = jobs.stream_reply_strategy_ratings(
        spark, source, inputs.businesses(), inputs.states(), root, max_files_per_trigger=1
    )
    assert_same_rows(spark_rows(result), sql_rows(sf001, reply_strategy.REPLY_STRATEGY_BUSINESS_COUNTS_SQL))
    metrics = jobs.metrics_table(root).current(spark)
    assert_same_rows(spark_rows(metrics), sql_rows(sf001, reply_strategy.BUSINESS_YEAR_REPLY_METRICS_SQL))


def test_category_stream_in_several_batches(spark, sf001, arrivals, tmp_folder):
    source = tempfile.mkdtemp(prefix="reviewlens-source-")
    _arrive(arrivals, source, arrivals)
    inputs = Inputs(spark, sf001)
    result = jobs.stream_category_suggestions(
        spark, source, inputs.businesses(), inputs.states(), tmp_folder + "/cat", max_files_per_trigger=1
    )
    assert_same_rows(spark_rows(result), sql_rows(sf001, categories.CATEGORY_SUGGESTIONS_SQL))


def test_alert_stream_in_several_batches_and_runs(spark, sf001, arrivals, tmp_folder):
    source, root = tempfile.mkdtemp(prefix="reviewlens-source-"), tmp_folder + "/alerts"
    # The last quarter comes first, so that most reviews are late.
    for names in ([arrivals[3], arrivals[0]], arrivals[1:3]):
        _arrive(arrivals, source, names)
        result = jobs.stream_poor_review_alerts(spark, source, root, max_files_per_trigger=1)
    assert_same_rows(spark_rows(result), sql_rows(sf001, streams.POOR_REVIEW_ALERTS_SQL))
    assert result.count() > 0


def test_alerts_count_repeats_once_and_allow_30_days(spark, tmp_folder):
    day, start = 86_400_000, 1_600_000_000_000
    times = [("a", 0, 1.0), ("a", 0, 1.0), ("a", 30, 2.0), ("a", 60, 1.0), ("b", 0, 1.0), ("b", 31, 1.0), ("b", 32, 1.0)]
    times += [("c", 0, 1.0), ("c", 1, 2.0), ("c", 2, 5.0), ("c", 2, 1.0), ("c", 3, 2.0), ("c", 4, 2.0)]
    rows = [(f"u{i if r != times[i - 1] else i - 1}", None, start + r[1] * day, r[2], None, None, None, r[0]) for i, r in enumerate(times)]
    reviews = spark.createDataFrame(rows, RAW_REVIEW_SCHEMA)
    found = {(r["gmap_id"], r["start_time"], r["end_time"], r["n_reviews"]) for r in poor_review_alerts(alert_reviews(reviews)).collect()}
    assert found == {("a", start, start + 60 * day, 3), ("c", start, start + 2 * day, 3)}


def test_prepare_stream_writes_each_row_once(spark, sf001, arrivals, tmp_folder):
    source = tempfile.mkdtemp(prefix="reviewlens-source-")
    root = tmp_folder + "/prep"
    _arrive(arrivals, source, arrivals[:3])
    jobs.stream_prepare_reviews(spark, source, root, max_files_per_trigger=2)
    _arrive(arrivals, source, arrivals[3:])
    result = jobs.stream_prepare_reviews(spark, source, root)
    assert_same_rows(spark_rows(result), sql_rows(sf001, preparation.PREPARE_REVIEWS_SQL))


def test_retried_batches_replace_their_own_rows(spark, tmp_folder):
    table = YearTable(tmp_folder + "/t", spark.createDataFrame([], "k string, year int, v long").schema)

    def rows(*values):
        return spark.createDataFrame(values, table.schema)

    def now(batch=None, years=None):
        return sorted(tuple(r) for r in table.current(spark, batch, years).collect())

    assert now() == []
    first = [("a", 2020, 1), ("a", 2021, 1), ("b", 2020, 1)]
    assert sorted(table.merge(rows(*first), "k", 0)) == [2020, 2021]
    # An attempt that stops after its first files leaves nothing that a reader meets.
    rows(("x", 2020, 9)).write.partitionBy("year").parquet(f"{table.path}/rows/batch_id=1")
    assert now() == first
    for _ in range(2):
        assert table.merge(rows(("a", 2020, 2)), "k", 1) == [2020]
    assert now() == [("a", 2020, 2), ("a", 2021, 1), ("b", 2020, 1)]
    assert now(0) == first
    assert now(years=[2021]) == [("a", 2021, 1)]
    table.replace(rows(("c", 2021, 3)), 2)
    assert now() == [("a", 2020, 2), ("b", 2020, 1), ("c", 2021, 3)]


def test_streams_over_an_empty_source(spark, tmp_folder):
    source = tempfile.mkdtemp(prefix="reviewlens-source-")
    businesses = spark.createDataFrame([], RAW_BUSINESS_SCHEMA)
    result = jobs.stream_reply_strategy_ratings(spark, source, businesses, [], tmp_folder + "/q1")
    assert result.count() == 0 and result.columns[-1] == "n_businesses"
    assert jobs.stream_business_year_reply_metrics(spark, source, tmp_folder + "/m").count() == 0
    assert jobs.stream_review_shard_ingest(spark, source, tmp_folder + "/lines").count() == 0
    assert jobs.quarantined_shard_lines(spark, tmp_folder + "/lines").count() == 0


def test_only_the_newest_files_of_a_year_are_opened(spark, tmp_folder):
    table = YearTable(tmp_folder + "/years", spark.createDataFrame([], "k string, year int, v long").schema)
    expected = {}
    for batch in range(6):
        rows = [(f"k{batch % 4}", 2015 + batch % 3, batch), ("k9", 2020, 10 * batch)]
        expected |= {r[:2]: r[2] for r in rows}
        table.merge(spark.createDataFrame(rows, table.schema), "k", batch)
        assert {(k, y): v for k, y, v in table.current(spark).collect()} == expected
    opened = {path.split("/rows/")[1].rsplit("/", 1)[0] for path in table.current(spark).inputFiles()}
    assert opened == {"batch_id=3/year=2015", "batch_id=4/year=2016", "batch_id=5/year=2017", "batch_id=5/year=2020"}


def test_stream_job_resumes_with_a_fixed_root(spark, sf0001, tmp_folder):
    from reviewlens.plans import streams

    root = tmp_folder + "/fixed"
    first = streams.stream_prepare_reviews_job(spark, sf0001, root=root).count()
    again = streams.stream_prepare_reviews_job(spark, sf0001, root=root).count()
    assert first == again > 0
