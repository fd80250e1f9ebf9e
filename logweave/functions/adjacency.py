"""Adjacency lines `src: dst dst ...` as column expressions.

A usable line is a decimal source id, optional spaces, a colon, then zero or
more decimal target ids separated by runs of spaces; leading zeros are allowed
(`007` is 7) and every id must fit in BIGINT. Anything else is unusable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A usable adjacency line: digits, optional spaces, a colon, then digits and spaces only.
LINE_SHAPE = r"^ *[0-9]+ *:[ 0-9]*\z"
# Ids of at most 18 digits always fit in BIGINT; longer runs need an exact range check.
LONG_DIGITS = r"[0-9]{19}"


def link_source(line: Column) -> Column:
    """The source id (BIGINT), null when the line does not start with one that fits."""
    return F.regexp_extract(line, r"^ *([0-9]+)", 1).try_cast("bigint")


def link_targets(line: Column) -> Column:
    """The target ids after the first colon, as ARRAY<BIGINT> (null elements for ids that do not fit)."""
    rest = F.trim(line.substr(F.instr(line, ":") + 1, F.length(line)))
    tokens = F.filter(F.split(rest, " +"), lambda t: t != "")
    return F.transform(tokens, lambda t: t.try_cast("bigint"))


def is_usable_link_line(line: Column, targets: Column | None = None) -> Column:
    """Shape check, then an exact BIGINT range check only where a long digit run occurs; never null."""
    targets = link_targets(line) if targets is None else targets
    in_range = F.when(~line.rlike(LONG_DIGITS), F.lit(True)).otherwise(
        link_source(line).isNotNull() & F.forall(targets, lambda t: t.isNotNull()))
    return F.coalesce(line.rlike(LINE_SHAPE) & in_range, F.lit(False))
