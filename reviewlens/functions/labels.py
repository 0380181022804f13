"""Labels assigned to business-years and to category groups.

The first matching rule wins. Thresholds are arguments; the defaults are the
project's published thresholds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reply strategies, from most to least responsive.
RAPID_AND_FREQUENT = "Rapid and frequent"
SLOW_BUT_FREQUENT = "Slow but frequent"
OCCASIONAL = "Occasional"
RARE_OR_NONE = "Rare or none"

# Recommendations, from worst to best, plus the label for an undefined mean.
NOT_RECOMMENDED = "Not recommended"
DISCREET = "Discreet"
RECOMMENDED = "Recommended"
HIGHLY_RECOMMENDED = "Highly recommended"
UNDEFINED = "Undefined"


def response_strategy(
    response_rate: Column,
    response_hours: Column,
    frequent_rate: float = 0.5,
    rapid_hours: float = 96,
    occasional_rate: float = 0.15,
) -> Column:
    """Reply strategy of a business-year from its reply share and mean delay."""
    return (
        F.when((response_rate >= frequent_rate) & (response_hours <= rapid_hours), RAPID_AND_FREQUENT)
        .when(response_rate >= frequent_rate, SLOW_BUT_FREQUENT)
        .when(response_rate >= occasional_rate, OCCASIONAL)
        .otherwise(RARE_OR_NONE)
    )


def business_suggestion(
    avg_rating: Column,
    not_recommended_max: float = 2.0,
    discreet_max: float = 3.5,
    recommended_max: float = 4.5,
    decimals: int = 9,
) -> Column:
    """Recommendation for a mean rating.

    The mean is rounded to ``decimals`` places first, so summation order cannot
    push a mean that is exactly on a threshold over it. NaN and null are tested
    first because NaN compares above every number in Spark SQL.
    """
    rounded = F.round(avg_rating, decimals)
    return (
        F.when(rounded.isNull() | F.isnan(rounded), UNDEFINED)
        .when(rounded <= not_recommended_max, NOT_RECOMMENDED)
        .when(rounded <= discreet_max, DISCREET)
        .when(rounded <= recommended_max, RECOMMENDED)
        .otherwise(HIGHLY_RECOMMENDED)
    )
