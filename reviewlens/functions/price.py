"""Price bands and tiers.

A listing's price is a run of currency symbols (``$$``, ``₩₩``). The band folds
every currency into one symbol per level, counting Unicode code points, so
``$$`` and ``₩₩`` share the band ``**``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BAND_SYMBOL = "*"

# Names of the one- to four-symbol bands in the reports; other bands keep their symbols.
PRICE_TIERS = {"*": "Low", "**": "Medium", "***": "High", "****": "Premium"}


def price_band(price: Column, symbol: str = BAND_SYMBOL) -> Column:
    """``symbol`` repeated once per character of ``price``; null stays null."""
    return F.repeat(F.lit(symbol), F.length(price))


def price_tier(band: Column, tiers: dict[str, str] | None = None) -> Column:
    """Tier name of a band; a band without a name passes through unchanged."""
    tiers = PRICE_TIERS if tiers is None else tiers
    names = F.create_map(*[F.lit(x) for pair in tiers.items() for x in pair])
    return F.coalesce(F.try_element_at(names, band), band)
