"""Lasting changes of a business's ratings, found as the best division of its months."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from reviewlens.functions.time import SECONDS_PER_DAY, epoch_seconds
from reviewlens.operators.prepare import reviews_after

#: What one more change must take off the squared deviations from the stretches' means.
CHANGE_COST = 10.0
#: Costs that agree to so many decimals are equal.
DECIMALS = 6


def best_cut(n: np.ndarray, total: np.ndarray, squares: np.ndarray) -> list[int]:
    """First months of the later stretches in the cheapest division of a business's months.

    Months come in order with their number of reviews, sum of ratings and sum of squares.
    Of equally cheap divisions, the one with fewer changes wins, then that with earlier ones.
    """
    sums = [np.concatenate([[0], np.cumsum(x)]) for x in (n, total, squares)]
    months = len(n)
    cost, changes, following = np.zeros(months + 1), np.zeros(months + 1), np.zeros(months, int)
    for start in range(months - 1, -1, -1):
        end = np.arange(start + 1, months + 1)
        count, rating, square = (s[end] - s[start] for s in sums)
        more = (end < months).astype(float)
        options = np.round(square - rating**2 / count + more * CHANGE_COST + cost[end], DECIMALS)
        later = changes[end] + more
        best = np.lexsort((end, later, options))[0]
        cost[start], changes[start], following[start] = options[best], later[best], end[best]
    cuts, at = [], int(following[0])
    while at < months:
        cuts.append(at)
        at = int(following[at])
    return cuts


_CHANGE = StructType(
    [
        StructField("month", IntegerType()),
        StructField("n_before", LongType()),
        StructField("avg_before", DoubleType()),
        StructField("n_after", LongType()),
        StructField("avg_after", DoubleType()),
    ]
)


@F.arrow_udf(ArrayType(_CHANGE))
def _changes(months: pa.Array) -> pa.Array:
    """The changes among each business's months, which are sorted structs of sums."""
    flat, out = months.flatten(), []
    month, n, total, squares = (flat.field(i).to_numpy(zero_copy_only=False) for i in range(4))
    ends = np.concatenate([[0], np.cumsum(months.value_lengths().to_numpy())]).tolist()
    for a, b in zip(ends, ends[1:]):
        bounds = [0, *best_cut(n[a:b], total[a:b], squares[a:b]), b - a]
        parts = [(int(n[a + i : a + j].sum()), total[a + i : a + j].sum()) for i, j in zip(bounds, bounds[1:])]
        out.append(
            [
                (int(month[a + at]), before[0], before[1] / before[0], after[0], after[1] / after[0])
                for at, before, after in zip(bounds[1:], parts, parts[1:])
            ]
        )
    kinds = [pa.int32(), pa.int64(), pa.float64(), pa.int64(), pa.float64()]
    return pa.array(out, pa.list_(pa.struct([(f.name, k) for f, k in zip(_CHANGE, kinds)])))


def rating_level_changes(reviews: DataFrame) -> DataFrame:
    """(gmap_id, month, n_before, avg_before, n_after, avg_after) per lasting change.

    Reviews are summed by month first, so that a business is a short list however many
    reviews it has. Businesses whose ratings vary less than one change costs have none.
    """
    day = F.date_from_unix_date(F.floor(epoch_seconds(F.col("time")) / SECONDS_PER_DAY).cast("int"))
    monthly = (
        reviews_after(reviews)
        .where("gmap_id IS NOT NULL AND rating BETWEEN 1 AND 5")
        .groupBy("gmap_id", F.unix_date(F.trunc(day, "month")).alias("month"))
        .agg(
            F.count("*").alias("n"),
            F.sum("rating").alias("total"),
            F.sum(F.col("rating") * F.col("rating")).alias("squares"),
        )
    )
    spread = F.sum("squares") - F.sum("total") * F.sum("total") / F.sum("n")
    return (
        monthly.groupBy("gmap_id")
        .agg(F.sort_array(F.collect_list(F.struct("month", "n", "total", "squares"))).alias("months"), spread.alias("spread"))
        .where(F.col("spread") > CHANGE_COST)
        .select("gmap_id", F.inline(_changes("months")))
        .withColumn("month", F.date_from_unix_date("month"))
    )
