"""Column expressions shared by the operators."""

from downline.functions.columns import (
    GENERATION_CODES, KNOWN_CODES, age_state, publish_state, generation_of_code,
    strip_whitespace, null_safe_equal,
)

__all__ = [
    "GENERATION_CODES", "KNOWN_CODES", "age_state", "publish_state", "generation_of_code",
    "strip_whitespace", "null_safe_equal",
]
