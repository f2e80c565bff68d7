"""Column expressions for text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    lpad,
    min_by,
    regexp_replace,
    struct,
    trim,
    unhex,
    when,
    xxhash64,
)


def normalise_text(text: Column | str, allowed_chars: str = "a-z0-9 ") -> Column:
    """Trim spaces, lowercase, then remove characters outside the regex class ``allowed_chars``.

    The result is not trimmed again, so removing a leading symbol can leave a leading space.
    """
    # Each match is a run of allowed characters followed by one disallowed character. On Java 17,
    # this is eight times as fast as searching for the negated class.
    return regexp_replace(lower(trim(text)), rf"(?s)\G([{allowed_chars}]*+).", "$1")


def row_hash(columns: Sequence[str | Column]) -> Column:
    """Return a 128-bit hash of ``columns`` by concatenating two differently seeded hashes.

    Each value is hashed separately, so delimiters inside a value cannot cause collisions.
    """
    hashes = [lpad(F.hex(xxhash64(lit(seed), *columns)), 16, "0") for seed in (1, 2)]
    return unhex(concat(*hashes))


def weighted_mode(value: Column, count: Column) -> Column:
    """Return the non-null value with the highest count in a group.

    Ties resolve to the smallest value by code point.
    """
    return min_by(value, when(value.isNotNull(), struct(-count, value)))
