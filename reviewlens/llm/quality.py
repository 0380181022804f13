"""Quality rules whose cutoffs are certified on labelled documents.

Fixed base rules reject texts that are too short or repeat themselves. What else is
rejected is decided by a score that grows with marks of machine-made junk. The score
is fitted on one fold of the labelled documents. Its cutoffs are chosen on the other
fold, separately per stratum (language): a cutoff is used only if an exact binomial
test shows that it rejects at most a given share of the good documents of the
stratum, with the error probability split over all strata. Cutoffs are tested from
the mildest on and testing stops at the first that fails, so that all certified
cutoffs hold together. A stratum with too few labels to certify any cutoff rejects
nothing beyond the base rules.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reviewlens.llm.text import (
    SPACE,
    cuts,
    mix,
    per_row,
    prefix_hashes,
    span_hashes,
    spans,
    utf8,
    words,
)
from reviewlens.sources.tables import read_table

#: Shortest text that passes, in words, and the share of repeated words that passes.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Good documents of a stratum that a cutoff may reject, and the probability that any
#: stratum's cutoff breaks this.
MAX_FALSE_REJECTIONS = 0.05
ERROR_PROBABILITY = 0.05
#: Labelled documents that the score is fitted on, at most.
FIT_ROWS = 20_000
#: The score, between 0 and 1, is compared with cutoffs in steps of 1 / SCORE_STEPS.
SCORE_STEPS = 1000

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_exclamations",
    "n_capitals",
)
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _repeats(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the distinct (row, hash) pair of each item, and how often each occurs."""
    _, kind, count = np.unique(
        mix(hashes + owner.astype(np.uint64) * np.uint64(0x632BE59BD9B4E019)),
        return_inverse=True,
        return_counts=True,
    )
    return kind, count


def _measure(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    rows = len(offsets) - 1
    start, end, owner = words(data, offsets)
    n_words = np.bincount(owner, minlength=rows)
    prefix = prefix_hashes(data)

    line_start, line_end, line_owner = spans(data != 0x0A, offsets)
    n_lines = np.bincount(line_owner, minlength=rows)
    filled = np.concatenate([[0], np.cumsum(~SPACE[data])])
    filled = filled[line_end] > filled[line_start]
    line_start, line_end, line_owner = line_start[filled], line_end[filled], line_owner[filled]
    kind, _ = _repeats(line_owner, span_hashes(prefix, line_start, line_end))
    distinct = np.zeros(len(kind), bool)
    distinct[np.unique(kind, return_index=True)[1]] = True
    n_dup_lines = np.bincount(line_owner[~distinct], minlength=rows)

    repeated = np.zeros(len(start), bool)
    if len(start) > 2:
        sequence = prefix_hashes(span_hashes(prefix, start, end))
        at = np.flatnonzero(owner[:-2] == owner[2:])
        kind, count = _repeats(owner[at], span_hashes(sequence, at, at + 3))
        at = at[count[kind] > 1]
        for i in range(3):
            repeated[at + i] = True
    return [
        n_words,
        per_row(~SPACE[data] & (data & 0xC0 != 0x80), offsets),
        per_row(_SYMBOLS[data], offsets),
        n_dup_lines,
        np.bincount(owner[repeated], minlength=rows),
        n_lines,
        per_row(data == ord("!"), offsets),
        per_row((data >= ord("A")) & (data <= ord("Z")), offsets),
    ]


@F.arrow_udf(StructType([StructField(m, LongType()) for m in MEASURES]))
def text_measures(texts: pa.Array) -> pa.Array:
    """Counts over each whole text, as named in MEASURES; all 0 for a null text."""
    data, offsets = utf8(texts)
    parts = [
        _measure(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        for a, b in cuts(offsets)
    ] or [[np.empty(0, np.int64)] * len(MEASURES)]
    columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*parts)]
    return pa.StructArray.from_arrays(columns, list(MEASURES))


def base_failed(measures: Column) -> Column:
    """Too few words, or too many of them in repeated three-word windows."""
    n = measures["n_words"]
    return (n < MIN_WORDS) | (100 * measures["n_repeat_words"] > MAX_REPEATED_PERCENT * n)


def _features(m: Column) -> list[Column]:
    def share(part: str, whole: str) -> Column:
        return m[part] / F.greatest(m[whole], F.lit(1))

    return [
        F.least(share("n_symbols", "n_words"), F.lit(2.0)),
        F.least(share("n_exclamations", "n_words"), F.lit(2.0)),
        share("n_capitals", "word_chars"),
        share("n_repeat_words", "n_words"),
        share("n_dup_lines", "n_lines"),
    ]


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights (constant last) of a ridge-penalised logistic regression, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    weights, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (y - p) - penalty * weights
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + np.diag(penalty), gradient)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return weights


def binomial_tail(k: int, n: int, rate: float) -> float:
    """Probability of at most k successes in n trials, summed exactly."""
    logs = [
        math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
        + i * math.log(rate) + (n - i) * math.log1p(-rate)
        for i in range(k + 1)
    ]
    top = max(logs)
    return min(1.0, math.exp(top) * math.fsum(math.exp(x - top) for x in logs))


def certified_cutoff(
    good: np.ndarray, bad: np.ndarray, max_rate: float, error: float
) -> int | None:
    """The certified cutoff with the fewest wrong verdicts; scores from it on are rejected.

    ``good`` and ``bad`` count the labelled documents of each score step. None if no
    cutoff can be certified.
    """
    total, rejected = int(good.sum()), np.cumsum(good[::-1])[::-1]
    missed, best = np.cumsum(bad) - bad, None
    for cutoff in range(len(good) - 1, 0, -1):
        k = int(rejected[cutoff])
        if total == 0 or k > max_rate * total or binomial_tail(k, total, max_rate) > error:
            break
        wrong = k + int(missed[cutoff])
        if best is None or wrong < best[0]:
            best = (wrong, cutoff)
    return best and best[1]


def judge_quality(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    stratum_column: str = "lang",
    max_false_rejections: float = MAX_FALSE_REJECTIONS,
    error_probability: float = ERROR_PROBABILITY,
) -> DataFrame:
    """``documents`` with three columns added: ``measures``, ``base_failed`` and ``kept``.

    ``labels`` has the id column and ``quality`` (1 good, 0 bad); rows with nulls and
    labels of unknown documents are ignored. A null or empty text has no words and
    fails the base rules. Documents without a stratum form their own. Verdicts depend
    on a row's text and stratum alone, so repeated rows get equal ones. Columns of
    ``documents`` with the added names are replaced.
    """
    stratum = F.coalesce(F.col(stratum_column).cast("string"), F.lit(""))
    quality = labels.groupBy(F.col(id_column).alias("_id")).agg(F.max("quality").alias("_quality"))
    labelled = (
        # Measured before the join, so that no text is shuffled however many labels there are.
        documents.select(
            F.col(id_column).alias("_id"), stratum.alias("_stratum"), text_measures(text_column).alias("_m")
        )
        .select(
            "_id", "_stratum", F.when(~base_failed(F.col("_m")), F.array(*_features(F.col("_m")))).alias("_x")
        )
        .join(quality.where("_id IS NOT NULL AND _quality IS NOT NULL"), "_id")
        .withColumn("_fold", F.pmod(F.xxhash64("_id"), F.lit(2)))
        .persist()
    )
    # Filters come after the stored rows, as before them they would measure each text again.
    judgeable = labelled.where("_x IS NOT NULL")
    sample = judgeable.where("_fold = 0").orderBy(F.xxhash64("_id", F.lit(1))).limit(FIT_ROWS)
    sample = sample.select("_x", "_quality").collect()
    cutoffs, score = {}, F.lit(0)
    if len({r[1] for r in sample}) == 2:
        weights = fit_logistic(
            np.array([r[0] for r in sample]), np.array([r[1] == 0 for r in sample], float)
        ).tolist()

        def steps(features: list[Column]) -> Column:
            z = reduce(lambda a, b: a + b, (x * w for x, w in zip(features, weights)))
            return F.floor(SCORE_STEPS / (1 + F.exp(-z - weights[-1]))).cast("int")

        score = steps(_features(F.col("measures")))
        counts: dict[str, np.ndarray] = {}
        for name, step, is_good, n in (
            judgeable.where("_fold = 1")
            .groupBy("_stratum", steps([F.col("_x")[i] for i in range(len(weights) - 1)]), F.col("_quality") > 0)
            .count()
            .collect()
        ):
            counts.setdefault(name, np.zeros((2, SCORE_STEPS + 1), int))[int(is_good), step] += n
        for name, (bad, good) in counts.items():
            cutoff = certified_cutoff(good, bad, max_false_rejections, error_probability / len(counts))
            if cutoff is not None:
                cutoffs[name] = cutoff
    labelled.unpersist()
    cutoff = F.lit(SCORE_STEPS + 1)
    for name, value in cutoffs.items():
        cutoff = F.when(stratum == name, value).otherwise(cutoff)
    judged = documents.withColumn("measures", text_measures(text_column))
    return judged.withColumn("base_failed", base_failed(F.col("measures"))).withColumn(
        "kept", ~F.col("base_failed") & (score < cutoff)
    )


def quality_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    judged = judge_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    measures = [F.col("measures")[m].alias(m) for m in MEASURES[:5]]
    return judged.select("doc_id", *measures, "base_failed", "kept")
