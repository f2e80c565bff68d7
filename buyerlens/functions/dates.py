"""Strict invoice timestamp parsing and date helpers, all independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, lpad, regexp_replace, to_date

STANDARD_FORMAT = "M/d/yy H:mm"

# Maps each supported timestamp format to a regex and a replacement that puts fields in ISO order.
_FORMAT_PATTERNS = {
    STANDARD_FORMAT: (r"(\d\d?)/(\d\d?)/(\d\d) (\d\d?:\d\d)", "20$3-$1-$2 $4"),
    "M/d/yyyy H:mm": (r"(\d\d?)/(\d\d?)/(?!0000)(\d{4}) (\d\d?:\d\d)", "$3-$1-$2 $4"),
    "yyyy-MM-dd HH:mm:ss": (r"(?!0000)(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)", "$1"),
}

SUPPORTED_FORMATS = tuple(_FORMAT_PATTERNS)


def parse_timestamp(
    text: Column | str, formats: Sequence[str] = (STANDARD_FORMAT,)
) -> Column:
    """Parse text as ``timestamp_ntz`` using the first format that fully matches, or return null.

    ``try_to_timestamp`` would apply the session time zone and shift timestamps that fall in a
    daylight-saving gap. Reordering the fields and casting avoids this, and still rejects invalid
    dates and times.
    """
    unknown = [fmt for fmt in formats if fmt not in _FORMAT_PATTERNS]
    if unknown:
        raise ValueError(
            f"unknown date formats {unknown}; choose from {list(SUPPORTED_FORMATS)}"
        )
    return coalesce(
        *[_parse_with_pattern(text, *_FORMAT_PATTERNS[fmt]) for fmt in formats]
    )


def _parse_with_pattern(text: Column | str, pattern: str, replacement: str) -> Column:
    # Non-matching text falls through to `.*`, leaving the capture groups empty, and casts to null.
    reordered = regexp_replace(text, rf"(?s)\A(?:{pattern}\z|.*)", replacement)
    return reordered.try_cast("timestamp_ntz")


def day_of(timestamp: Column | str) -> Column:
    """Return the date of a ``timestamp_ntz``."""
    return to_date(timestamp)


def month_of(timestamp: Column | str) -> Column:
    """Return the month of a ``timestamp_ntz`` as ``yyyy-MM``."""
    year = F.year(timestamp).cast("string")
    month = F.month(timestamp).cast("string")
    return concat(lpad(year, 4, "0"), lit("-"), lpad(month, 2, "0"))
