"""Text column functions: tokenising, trimming and delimited-line splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_SPACE = " \t\n\x0b\f\r"

# Separators between words: runs of commas or ASCII whitespace.
WORD_SEPARATORS = r"[,\x20\t\n\x0B\f\r]+"

# Separators between fields of a lookup-file line: runs of ASCII whitespace or commas.
FIELD_SEPARATORS = WORD_SEPARATORS


def trim_ascii(c: Column) -> Column:
    """Trim leading and trailing ASCII whitespace only (not Unicode spaces)."""
    return F.trim(c, F.lit(ASCII_SPACE))


def split_tokens(line: Column, separators: str = WORD_SEPARATORS) -> Column:
    """Array of the non-empty tokens of ``line`` between separator runs."""
    parts = F.split(line, separators, -1)
    return F.filter(parts, lambda t: F.length(t) > 0)


def split_fields(line: Column, delimiter: str = ",") -> Column:
    """Split on every delimiter, keeping empty fields (no quoting rules)."""
    return F.split(line, _literal_pattern(delimiter), -1)


def _literal_pattern(delimiter: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in delimiter)


def digits_int(text: Column, type_name: str = "int", signed: bool = True) -> Column:
    """Integer from ASCII digits (optionally with a leading '-'); null otherwise."""
    pattern = r"\A-?[0-9]+\z" if signed else r"\A[0-9]+\z"
    return F.when(text.rlike(pattern), text.try_cast(type_name))


def non_empty(c: Column) -> Column:
    """True for a non-null, non-empty string."""
    return F.coalesce(F.length(c) > 0, F.lit(False))


def matches(c: Column, pattern: str) -> Column:
    """True when the whole string matches ``pattern`` (not just a part of it)."""
    return c.rlike(f"\\A(?:{pattern})\\z")


def differs(a: Column, b: Column) -> Column:
    """Inequality that treats null as a value: null differs from 'x' and
    equals null, so rows with nulls are kept rather than dropped."""
    return ~a.eqNullSafe(b)
