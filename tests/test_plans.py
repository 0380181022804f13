"""Plan shape of the two jobs: pruned scans, pushed filters, aggregate first."""

import re

from reviewlens.plans import categories, reply_strategy
from reviewlens.plans.inputs import Inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _jobs(spark, folder):
    i = Inputs(spark, folder)
    return (
        reply_strategy.reply_strategy_ratings(i.reviews(), i.businesses(), i.states()),
        categories.category_suggestions(i.reviews(), i.businesses(), i.states()),
    )


def test_review_scan_reads_only_needed_fields(spark, sf001):
    q1, q2 = _jobs(spark, sf001)
    for df, fields in ((q1, {"time", "rating", "resp", "gmap_id"}), (q2, {"time", "rating", "gmap_id"})):
        plan = _plan(df)
        schemas = re.findall(r"ReadSchema: struct<([^\n]*)>", plan) or re.findall(
            r"ReadSchema: (struct<[^\]]*>)", plan
        )
        review_scan = [s for s in schemas if "rating" in s]
        assert review_scan, plan
        assert "text" not in review_scan[0].replace("resp:struct<time:bigint>", "")
        assert "user_id" not in review_scan[0] and "pics" not in review_scan[0]
        assert "GreaterThan(time,1420070400000)" in plan


def test_no_python_in_the_jobs(spark, sf001):
    for df in _jobs(spark, sf001):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan and "ExistingRDD" not in plan


def test_reviews_are_aggregated_before_the_join(spark, sf001):
    for df in _jobs(spark, sf001):
        optimized = _optimized(df)
        join_at = optimized.index("Join Inner")
        first_aggregate_below_join = optimized.find("Aggregate [gmap_id", join_at)
        assert first_aggregate_below_join > join_at, optimized


def test_no_join_hints_in_the_jobs(spark, sf001):
    for df in _jobs(spark, sf001):
        analyzed = df._jdf.queryExecution().analyzed().toString()
        assert "ResolvedHint" not in analyzed and "broadcast" not in analyzed.lower()


def test_jobs_switch_to_sort_merge_join_when_broadcast_is_off(spark, sf001):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        for df in _jobs(spark, sf001):
            plan = _plan(df)
            assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
            assert "BroadcastHashJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
