"""Column expressions used across the operators.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid star values: half steps from 0.5 to 5.0.
RATING_SCALE = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_literal(c, sep: str = "|") -> Column:
    """Split a string on a literal separator, keeping empty tokens.

    ``split`` takes a regular expression, so the separator is escaped; an
    unescaped pipe would split between every character.  Nothing is
    trimmed, an empty string gives one empty token and null gives null.
    """
    return F.split(col(c), re.escape(sep), -1)


def token_count(arr) -> Column:
    """Number of elements, repeats included; 0 for a null list."""
    return F.coalesce(F.array_size(col(arr)), F.lit(0))


def indicator_map(arr) -> Column:
    """Map from each distinct non-null element to 1.0; null for a null list.

    Nulls and repeats are dropped first, because a map cannot hold a null
    key or the same key twice.
    """
    distinct = F.array_distinct(F.array_compact(col(arr)))
    return F.map_from_entries(F.transform(distinct, lambda x: F.struct(x, F.lit(1.0))))


def flag(arr, term: str) -> Column:
    """1.0 if ``term`` is an element of the list (exact match), else 0.0."""
    return F.coalesce(F.array_contains(col(arr), F.lit(term)).cast("double"), F.lit(0.0))


def equals_flag(c, term: str) -> Column:
    """1.0 when the value equals ``term`` exactly, else 0.0 (null included)."""
    return F.when(col(c) == F.lit(term), F.lit(1.0)).otherwise(F.lit(0.0))


def hash_bucket(key, seed: int = 1234, buckets: int = 100) -> Column:
    """Repeatable bucket of a key: first 8 hex digits of md5('seed:key') mod buckets.

    Depends only on the key and the seed, never on partitioning or order,
    and is easy to reproduce in any SQL engine with md5.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col(key).cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets))


def release_year(title) -> Column:
    """Year of a final '(dddd)' in a title, trailing white space ignored; null if none."""
    trimmed = F.regexp_replace(col(title), r"\s+$", "")
    year = F.regexp_extract(trimmed, r"\(([0-9]{4})\)$", 1)
    return F.when(year != "", year.cast("int"))


def utc_month_start(ts) -> Column:
    """First instant (UTC) of the calendar month of a timestamp, whatever the session time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / 86400).cast("int"))
    return F.timestamp_seconds(F.unix_date(F.trunc(day, "month")).cast("bigint") * 86400)


def utc_year(ts) -> Column:
    """Calendar year (UTC) of a timestamp, whatever the session time zone."""
    return F.year(F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / 86400).cast("int")))


def valid_rating(rating) -> Column:
    """True for a half-step value from 0.5 to 5.0, false otherwise (null too)."""
    return F.coalesce(col(rating).isin(*RATING_SCALE), F.lit(False))


def round_half_up(numerator, denominator, scale: int = 2, factor: int = 100) -> Column:
    """factor * numerator / denominator, for whole numbers, rounded half up once.

    Whole-number division keeps ties exact (1/32 gives 3.125, which rounds
    to 3.13), which binary doubles and repeated rounding cannot promise.
    """
    twice = 2 * factor * 10 ** scale * col(numerator).cast("bigint") + col(denominator)
    steps = F.call_function("div", twice, 2 * col(denominator).cast("bigint"))
    return steps / F.lit(10 ** scale)
