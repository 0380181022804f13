"""The two jobs and their variants against their reference SQL, on two folders."""

import pytest

from reviewlens.plans import categories, reply_strategy, submit
from tests.helpers import assert_matches_sql, folder_or_skip

CASES = [
    (reply_strategy.reply_strategy_ratings_job, reply_strategy.REPLY_STRATEGY_RATINGS_SQL),
    (reply_strategy.reply_strategy_business_counts_job, reply_strategy.REPLY_STRATEGY_BUSINESS_COUNTS_SQL),
    (reply_strategy.reply_strategy_ratings_dedup_job, reply_strategy.REPLY_STRATEGY_RATINGS_DEDUP_SQL),
    (submit.run_reply_strategy_job, reply_strategy.REPLY_STRATEGY_RATINGS_SQL),
    (categories.category_suggestions_job, categories.CATEGORY_SUGGESTIONS_SQL),
    (categories.category_suggestions_dedup_job, categories.CATEGORY_SUGGESTIONS_DEDUP_SQL),
    (categories.category_suggestions_formatted_job, categories.CATEGORY_SUGGESTIONS_FORMATTED_SQL),
    (submit.run_category_job, categories.CATEGORY_SUGGESTIONS_FORMATTED_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    path = folder_or_skip(folder)
    assert_matches_sql(job(spark, path), path, sql)
