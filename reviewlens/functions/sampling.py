"""Reproducible, partition-independent row sampling.

``DataFrame.sample`` depends on the partitioning of its input. Here a row is kept
when the first eight hex digits of the MD5 digest of ``seed|key1|key2|...`` (null
keys left out with their separator), read as an unsigned 32-bit number, fall
below ``fraction * 2**32``. Rows with equal keys are kept or dropped together,
and the choice is the same on any cluster and in any SQL engine with MD5.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def sample_bucket(seed: int, keys: Sequence[Column]) -> Column:
    """The 32-bit number a row's keys hash to."""
    text = F.concat_ws("|", F.lit(str(seed)), *[k.cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def in_sample(seed: int, fraction: float, keys: Sequence[Column]) -> Column:
    """True for the rows that belong to the sample."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie between 0 and 1")
    return sample_bucket(seed, keys).cast("double") < F.lit(fraction * 2.0**32)
