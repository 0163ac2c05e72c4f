"""Column expressions shared by the queries (all JVM-side, codegen friendly)."""

from pitwall.functions.casts import (
    ISO_INSTANT_PATTERN,
    instant,
    integral_number,
    lenient_bool,
    lenient_double,
    whole_number,
    typed,
)
from pitwall.functions.text import gap_seconds, laps_behind, seconds_between

__all__ = [
    "ISO_INSTANT_PATTERN",
    "instant",
    "integral_number",
    "lenient_bool",
    "lenient_double",
    "whole_number",
    "typed",
    "gap_seconds",
    "laps_behind",
    "seconds_between",
]
