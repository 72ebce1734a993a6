"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from churnlens.functions.timeparse import DATE_TEXT_PATTERN, parse_time, parses
from churnlens.functions.values import flag_int, nan_to_null, ratio_or_zero

__all__ = ["DATE_TEXT_PATTERN", "parse_time", "parses", "flag_int", "nan_to_null",
           "ratio_or_zero"]
