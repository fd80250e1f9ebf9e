"""Find benchmark passages in documents, and drop the documents or cut the passages.

A benchmark item is taken apart into windows of consecutive normalised words.
The windows go to every task as a hash set; each document's windows are hashed
in one vectorized pass, and only those whose hash is in the set are compared
word by word. A benchmark too large for one set is taken in several blocks.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Digits, letters and everything beyond ASCII, after A-Z is lower-cased.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

#: Characters of benchmark text sent to every task at once.
BLOCK_CHARS = 4_000_000

HITS = "struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<bigint>>"
STEP = np.uint64(0x9E3779B97F4A7C15)


def normal_words(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


def _run_hashes(ids: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of `length` ids from `starts`."""
    total = np.zeros(len(starts), "u8")
    for i in range(length):
        total = (total + ids[starts + i]) * STEP
    return total ^ (total >> np.uint64(32))


class WindowSet:
    """The windows of benchmark items, by length, with the ids of the items that hold them."""

    def __init__(self, items: list[tuple], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.windows: dict[int, dict[tuple, set]] = defaultdict(lambda: defaultdict(set))
        for item_id, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in normal_words(text)]
            length = min(window, len(ids))
            for i in range(len(ids) - length + 1 if ids else 0):
                self.windows[length][tuple(ids[i:i + length])].add(item_id)
        self.hashes = {n: np.sort(_run_hashes(np.array(list(known), "u8").ravel(), np.arange(len(known)) * n, n))
                       for n, known in self.windows.items()}

    def scan(self, text: str | None, spans: list[int], items: list[str]) -> tuple[int, int, list[str], list[int]]:
        """Word count, hit words, items found and hit stretches [from, to, from, to ...), added to earlier ones."""
        words = normal_words(text)
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(0)), "u8", len(words))
        strange = np.append(0, np.cumsum(ids == 0))  # words that no item holds
        edges, found = np.zeros(len(words) + 1, "i8"), set(items)
        np.add.at(edges, np.array(spans[::2], "i8"), 1)
        np.add.at(edges, np.array(spans[1::2], "i8"), -1)
        for length, hashes in self.hashes.items():
            starts = np.flatnonzero(strange[length:] == strange[:-length])
            hashed = _run_hashes(ids, starts, length)
            near = hashes[np.minimum(np.searchsorted(hashes, hashed), len(hashes) - 1)] == hashed
            for at in starts[near]:
                holders = self.windows[length].get(tuple(ids[at:at + length].tolist()))
                if holders is not None:
                    edges[at] += 1
                    edges[at + length] -= 1
                    found |= holders
        hit = np.concatenate(([False], np.cumsum(edges[:-1]) > 0, [False]))
        return len(words), int(hit.sum()), sorted(found - {None}), np.flatnonzero(hit[1:] != hit[:-1]).tolist()


def _scanner(items: Broadcast, window: int) -> Callable[..., Column]:
    def scan(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        known = WindowSet(items.value, window)
        for texts, spans, found in batches:
            yield pd.DataFrame([known.scan(t, list(s), list(f)) for t, s, f in zip(texts, spans, found)],
                               columns=["n_words", "n_hit", "items", "spans"])

    return F.pandas_udf(scan, HITS).asNondeterministic()


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", window: int = 13,
                   item_col: str = "item_id", item_text_col: str = "text", block_chars: int = BLOCK_CHARS) -> Column:
    """A column over `docs`: n_words, n_hit, items (ids as sorted strings) and spans of hit words.

    A window is `window` consecutive words of an item, or all words of a shorter
    one. A word of a document is hit if any occurrence of a window covers it.
    Null texts have no words; items without words match nothing, and hits of an
    item without an id count although it cannot be named.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("id"), F.col(item_text_col).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // block_chars
    hits = F.struct(F.lit(0).alias("n_words"), F.lit(0).alias("n_hit"), F.array().cast("array<string>").alias("items"),
                    F.array().cast("array<bigint>").alias("spans"))
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        sent = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in rows.collect()])

        hits = _scanner(sent, window)(F.col(text_col), hits["spans"], hits["items"])
    return hits


def is_contaminated(hits: Column, percent: int = 5) -> Column:
    """Whether hit words make up at least `percent` of the document's words."""
    return (hits["n_hit"] > 0) & (100 * hits["n_hit"] >= percent * hits["n_words"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, percent: int = 5, **settings) -> DataFrame:
    """`docs` without its contaminated documents; settings are those of `benchmark_hits`."""
    hits = benchmark_hits(docs, benchmark, **settings)
    return (docs.select(F.struct(*docs.columns).alias("row"), hits.alias("hits"))
            .filter(~is_contaminated(F.col("hits"), percent)).select("row.*"))


@F.pandas_udf(StringType())
def _without_spans(texts: pd.Series, spans: pd.Series) -> pd.Series:
    def cut(text, spans):
        if text is None or not len(spans):
            return text
        raw, kept, at = text.encode("utf-8", "surrogatepass"), [], 0
        places = [m.span() for m in WORD.finditer(raw.lower())]
        for first, end in zip(spans[::2], spans[1::2]):
            kept.append(raw[at:places[first][0]])
            at = places[end - 1][1]
        return b"".join([*kept, raw[at:]]).decode("utf-8", "surrogatepass")
    return pd.Series([cut(t, s) for t, s in zip(texts, spans)], dtype=object)


def cut_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **settings) -> DataFrame:
    """All of `docs`, with the hit stretches cut out of their texts."""
    hits = benchmark_hits(docs, benchmark, text_col=text_col, **settings)
    rows = docs.select(F.struct(*docs.columns).alias("row"), hits.alias("hits"))
    return rows.select(*[_without_spans(F.col("row")[c], F.col("hits.spans")).alias(c) if c == text_col
                         else F.col("row")[c].alias(c) for c in docs.columns])
