"""Positional fields of delimited lines, picked without splitting the whole line.

Quotes are not honoured and every separator splits, so field i is the text
between separator i and i+1. `substring_index` works on the UTF-8 bytes and
stops after the wanted separator, so a record with a multi-kilobyte free-text
tail costs no more than a short one, and no array of pieces is allocated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def field(line: Column | str, i: int, sep: str = ",") -> Column:
    """Field `i` (0-based) of `line`; only meaningful where has_fields(line, i + 1)."""
    return F.substring_index(F.substring_index(_col(line), sep, i + 1), sep, -1)


def has_fields(line: Column | str, n: int, sep: str = ",") -> Column:
    """True when `line` splits into at least `n` fields, i.e. holds n - 1 separators."""
    if n <= 1:
        return _col(line).isNotNull()
    return F.octet_length(F.substring_index(_col(line), sep, n - 1)) < F.octet_length(_col(line))


def field_count(line: Column | str, sep: str = ",") -> Column:
    """Number of fields: separators plus one (an empty line has one field)."""
    stripped = F.replace(_col(line), F.lit(sep), F.lit(""))
    return ((F.char_length(_col(line)) - F.char_length(stripped)) / len(sep) + 1).cast("int")
