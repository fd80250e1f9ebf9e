"""Name folding: Unicode NFC, surrounding white space removed, then upper-cased."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WHITE = " \t\r\n"


@F.pandas_udf(T.StringType())
def nfc(texts: pd.Series) -> pd.Series:
    """Unicode NFC composition; Spark SQL has no built-in for it."""
    return texts.map(lambda s: s if s is None or s.isascii() else unicodedata.normalize("NFC", s))


def fold_name(name: Column | str) -> Column:
    """NFC, then trim space/tab/CR/LF, then full Unicode upper-casing (JVM side).

    The NFC step runs in Python, so callers apply this to distinct names after
    pre-aggregating, never to every input row, and use fold_ascii_name for
    names that are plain ASCII.
    """
    name = F.col(name) if isinstance(name, str) else name
    return F.upper(F.btrim(nfc(name), F.lit(_WHITE)))


def fold_ascii_name(name: Column | str) -> Column:
    """fold_name for ASCII text, which is already in NFC: all on the JVM."""
    name = F.col(name) if isinstance(name, str) else name
    return F.upper(F.btrim(name, F.lit(_WHITE)))


def is_ascii(name: Column | str) -> Column:
    """True for text made only of ASCII characters (and for null, which needs no folding)."""
    name = F.col(name) if isinstance(name, str) else name
    return F.coalesce(~name.rlike("[^\\x00-\\x7F]"), F.lit(True))
