"""Column expressions shared by every operator."""

from feedwright.functions.text import (
    WHITESPACE,
    as_text,
    colour_key,
    name_norm,
    name_norm_col,
    pct,
    quote_name,
    strip,
)

__all__ = [
    "WHITESPACE",
    "as_text",
    "colour_key",
    "name_norm",
    "name_norm_col",
    "pct",
    "quote_name",
    "strip",
]
