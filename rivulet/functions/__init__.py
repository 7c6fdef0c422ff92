"""Column helpers that reproduce record-level string and number semantics.

All helpers build native Spark expressions, so they stay inside whole-stage
code generation and never round-trip through Python.
"""

from rivulet.functions.strings import (
    double_text,
    java_split,
    reading_text,
    starts_with,
    string_hash_code,
    trim_blanks,
    utf16_length,
)
from rivulet.functions.numbers import int32, int32_remainder
from rivulet.functions.time import event_time

__all__ = [
    "double_text",
    "event_time",
    "int32",
    "int32_remainder",
    "java_split",
    "reading_text",
    "starts_with",
    "string_hash_code",
    "trim_blanks",
    "utf16_length",
]
