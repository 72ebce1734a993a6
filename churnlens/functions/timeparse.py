"""Strict parsing of date and time text into ``timestamp_ntz``.

Rule: strip surrounding white space; accept ``YYYY-MM-DD`` optionally followed
by a space or ``T`` and ``HH:MM:SS`` with optional fractional seconds. The value
must be a real calendar date and clock time. Anything else (other orders such
as ``31/12/2024``, words, empty text) becomes null. No zone shift is applied:
the wall-clock value is kept. A date alone means midnight.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layout of date text, after trimming.
DATE_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?$"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space stripped from both ends of date text.
WHITE_SPACE = " \t\n\r\f\u000b"


def _trimmed(c: Column | str) -> Column:
    return F.btrim(_as_col(c), F.lit(WHITE_SPACE))


def parse_time(c: Column | str) -> Column:
    """Parse text to ``timestamp_ntz``; unreadable or impossible values give null.

    A column that is already a timestamp is returned as ``timestamp_ntz``
    unchanged in wall-clock value, so cleaned layers can be parsed again.
    """
    text = _trimmed(_as_col(c).cast("string"))
    return F.when(text.rlike(DATE_TEXT_PATTERN),
                  F.translate(text, "T", " ").try_cast("timestamp_ntz"))


def parses(c: Column | str) -> Column:
    """True when the text parses under :func:`parse_time`."""
    return parse_time(c).isNotNull()
