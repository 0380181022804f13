"""Resolving the US state of a business from its free-text address.

Three rules are tried in order, and the first one that matches anywhere in the
address wins, at its leftmost match (case-sensitive):

1. a comma, optional white space, two capital letters, white space and five
   digits (``..., Mobile, AL 36602``) gives the two letters;
2. a whole-word state name from the studied list gives its code;
3. a whole-word state code from the studied list.

The studied list is applied after the winner is chosen, so a ZIP-form ``CA``
resolves to ``Unknown`` instead of falling through to rule 2. No match and a
null address also give ``Unknown``; the result is never null.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN_STATE = "Unknown"

# Rule 1: two capitals between a comma and a five-digit ZIP code.
ZIP_STATE_PATTERN = r",\s*([A-Z]{2})\s+\d{5}"

# A whole word is not preceded or followed by a letter (accented letters
# included), a decimal digit or an underscore.
_WORD_BEFORE = r"(?<![\p{L}\p{Nd}_])"
_WORD_AFTER = r"(?![\p{L}\p{Nd}_])"


def _first_match(address: Column, pattern: str) -> Column:
    """Leftmost match of ``pattern``, or null when there is none."""
    return F.regexp_substr(address, F.lit(pattern))


def _zip_code(address: Column) -> Column:
    return F.nullif(F.regexp_extract(address, ZIP_STATE_PATTERN, 1), F.lit(""))


def _lookup(pairs: list[tuple[str, str]]) -> Column:
    return F.create_map(*[F.lit(x) for pair in pairs for x in pair])


def whole_word_pattern(words: list[str]) -> str:
    """Regex matching any of ``words`` as a whole word, captured as group 1."""
    alternatives = "|".join(re.escape(w) for w in words)
    return f"{_WORD_BEFORE}({alternatives}){_WORD_AFTER}"


def zip_state(address: Column) -> Column:
    """Rule 1 alone, with no state list: the ZIP-form code or ``Unknown``."""
    return F.coalesce(_zip_code(address), F.lit(UNKNOWN_STATE))


def resolve_state(address: Column, states: list[tuple[str, str]]) -> Column:
    """All three rules, limited to ``states``, a list of (name, code) pairs.

    Each regular expression runs at most once per address, and a later rule
    runs only when the earlier ones found nothing.
    """
    names = [name for name, _ in states]
    codes = [code for _, code in states]
    candidate = F.coalesce(
        _zip_code(address),
        F.try_element_at(_lookup(states), _first_match(address, whole_word_pattern(names))),
        _first_match(address, whole_word_pattern(codes)),
    )
    studied = _lookup([(code, code) for code in codes])
    return F.coalesce(F.try_element_at(studied, candidate), F.lit(UNKNOWN_STATE))


def resolution_rule(address: Column, states: list[tuple[str, str]]) -> Column:
    """Which rule decides an address: ``zip``, ``name``, ``code``, ``none`` or ``no address``."""
    names = [name for name, _ in states]
    codes = [code for _, code in states]
    return (
        F.when(address.isNull(), F.lit("no address"))
        .when(_zip_code(address).isNotNull(), F.lit("zip"))
        .when(_first_match(address, whole_word_pattern(names)).isNotNull(), F.lit("name"))
        .when(_first_match(address, whole_word_pattern(codes)).isNotNull(), F.lit("code"))
        .otherwise(F.lit("none"))
    )


def state_pairs(study_states: DataFrame) -> list[tuple[str, str]]:
    """Read the (state_name, state_code) list.

    It names the states of a study, a short list by definition, and becomes
    literals inside the resolving expression.
    """
    rows = (
        study_states.select("state_name", "state_code")
        .where(F.col("state_name").isNotNull() & F.col("state_code").isNotNull())
        .distinct()
        .collect()
    )
    return sorted(((r["state_name"], r["state_code"]) for r in rows), key=lambda p: (p[1], p[0]))
