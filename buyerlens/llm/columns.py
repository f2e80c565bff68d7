"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    make_valid_utf8,
    regexp_extract,
    translate,
    xxhash64,
)

_HOST_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"


def sanitise_text(text: str | Column) -> Column:
    """Convert a column to valid UTF-8, replacing nulls with empty strings."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def row_key(id_column: str, text_column: str) -> Column:
    """Build a compact, non-null key from a row's id and a hash of its text."""
    return concat_ws(":", col(id_column).cast("string"), xxhash64(text_column))


def in_fold(id_column: str, n_folds: int, fold: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``n_folds`` is ``fold``. False for null ids."""
    checksum = crc32(col(id_column).cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def extract_host(url: str | Column) -> Column:
    """Extract the lowercase host from a URL or bare hostname, or an empty string if it has none."""
    return ascii_lower(regexp_extract(sanitise_text(url), _HOST_PATTERN, 1))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
