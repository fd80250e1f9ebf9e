"""Quality scores from a generalised additive model of text statistics, with pairwise terms.

The model is a sum of lookup tables: one over the bins of each statistic, and one
over the bins of each of a few pairs of statistics. Shallow trees are boosted in
turn on one statistic at a time, each adding a small step to that statistic's
table, so every table can be read and checked on its own. A text is scored by
finding its bins and adding up their entries.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from logweave.llm.samples import labelled_texts

STATISTICS = ("characters", "words", "word_length", "distinct_words", "top_word", "repeated_next", "sentence_words",
              "line_words", "symbols", "bars", "digits", "capitals", "marks", "odd_endings", "links", "top_pair",
              "short_lines", "vowels")
LINK = re.compile(r"https?://|www\.")

#: Character classes of bytes: 1 letter, 2 capital, 3 digit, 4 sentence mark, 5 bar, 6 other ASCII symbol, 7 space, 8 vowel.
KINDS = np.full(256, 1, "u1")
for kind, characters in ((2, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"), (3, "0123456789"), (4, ".,;:?'\"()-"), (5, "|"),
                         (6, "!#$%&*+/<=>@[\\]^_`{}~"), (7, " \t\n\r\v\f"), (8, "aeiouy")):
    KINDS[list(characters.encode())] = kind


def text_statistics(text: str | None) -> list[float]:
    """The values of STATISTICS over the whole text; a null text counts as empty."""
    text = text or ""
    words, lines = text.split(), text.splitlines() or [""]
    if not words:
        return [float(len(text))] + [0.0] * (len(STATISTICS) - 1)
    raw = text.encode("utf-8", "surrogatepass")
    kinds = np.bincount(KINDS[np.frombuffer(raw, "u1")], minlength=9) / len(raw)
    n, counts = len(words), Counter(words)
    pairs = Counter(zip(words, words[1:]))
    return [
        float(len(text)), float(n), (len(text) - n + 1) / n, len(counts) / n ** 0.8, max(counts.values()) / n,
        sum(map(str.__eq__, words, words[1:])) / n, n / (1 + text.count(". ") + text.count(".\n")), n / len(lines),
        kinds[6], kinds[5], kinds[3], kinds[2], kinds[4], sum(not w[-1].isalnum() for w in words) / n,
        len(LINK.findall(text)) / n, max(pairs.values(), default=0) / n, sum(len(x) < 30 for x in lines) / len(lines),
        kinds[8],
    ]


@dataclass
class AdditiveModel:
    """bias + a table entry for each statistic's bin + an entry for each pair's two bins."""

    edges: list[np.ndarray]
    tables: list[np.ndarray]
    bias: float = 0.0
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, values: np.ndarray) -> np.ndarray:
        """Bins of a (rows, statistics) array."""
        return np.array([np.searchsorted(e, v, side="right") for e, v in zip(self.edges, values.T)])

    def margins(self, bins: np.ndarray) -> np.ndarray:
        single = sum(table[b] for table, b in zip(self.tables, bins))
        return self.bias + single + sum(table[bins[i], bins[j]] for (i, j), table in self.pairs.items())

    def score(self, values: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(self.bins(values)), -30, 30)))


def _tree_step(slope: np.ndarray, bend: np.ndarray, leaves: int = 3, least: float = 1.0) -> np.ndarray:
    """Newton steps of a shallow tree over ordered bins, as one value for each bin."""
    cuts, slopes, bends = [0, len(slope)], np.append(0, np.cumsum(slope)), np.append(0, np.cumsum(bend))
    worth = lambda a, b: (slopes[b] - slopes[a]) ** 2 / (bends[b] - bends[a] + least)
    for _ in range(leaves - 1):
        best = max(((worth(a, c) + worth(c, b) - worth(a, b), c) for a, b in zip(cuts, cuts[1:])
                    for c in range(a + 1, b)), default=(0, None))
        if best[0] <= 1e-9:
            break
        cuts = sorted([*cuts, best[1]])
    out = np.zeros(len(slope))
    for a, b in zip(cuts, cuts[1:]):
        out[a:b] = -(slopes[b] - slopes[a]) / (bends[b] - bends[a] + least)
    return out


def _pair_step(slope: np.ndarray, bend: np.ndarray, least: float = 1.0) -> tuple[float, np.ndarray]:
    """The best cut of a grid into four quadrants: its worth and the Newton step of each cell."""
    s, h = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (slope, bend))
    inner = (slice(1, -1), slice(1, -1))
    corner = lambda x: (x[inner], x[1:-1, -1:] - x[inner], x[-1:, 1:-1] - x[inner],
                        x[-1, -1] - x[1:-1, -1:] - x[-1:, 1:-1] + x[inner])
    gains = sum(a ** 2 / (b + least) for a, b in zip(corner(s), corner(h)))
    i, j = np.unravel_index(np.argmax(gains), gains.shape)
    out = np.zeros(slope.shape)
    for rows in (slice(0, i + 1), slice(i + 1, None)):
        for columns in (slice(0, j + 1), slice(j + 1, None)):
            out[rows, columns] = -slope[rows, columns].sum() / (bend[rows, columns].sum() + least)
    return float(gains[i, j]), out


def fit(values: np.ndarray, labels: np.ndarray, bins: int = 24, rounds: int = 150, pairs: int = 6,
        rate: float = 0.15) -> AdditiveModel:
    """Boost the single tables in turn, then those of the pairs that explain most of what is left."""
    width = values.shape[1]
    edges = [np.unique(np.quantile(v, np.linspace(0, 1, bins + 1)[1:-1])) if len(v) else np.zeros(0) for v in values.T]
    model = AdditiveModel(edges, [np.zeros(len(e) + 1) for e in edges])
    mean = (labels.sum() + 0.5) / (len(labels) + 1)
    model.bias = float(np.log(mean / (1 - mean)))
    if len(labels) == 0 or labels.min() == labels.max():
        return model
    at = model.bins(values)
    margin = np.full(len(labels), model.bias)

    def sums(cell: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        likely = 1 / (1 + np.exp(-margin))
        return np.bincount(cell, likely - labels, size), np.bincount(cell, likely * (1 - likely), size)

    for _ in range(rounds):
        for i in range(width):
            step = rate * _tree_step(*sums(at[i], len(model.tables[i])))
            model.tables[i] += step
            margin += step[at[i]]

    def grid(i: int, j: int) -> tuple[float, np.ndarray]:
        shape = len(model.tables[i]), len(model.tables[j])
        if min(shape) < 2:
            return 0.0, np.zeros(shape)
        return _pair_step(*(x.reshape(shape) for x in sums(at[i] * shape[1] + at[j], shape[0] * shape[1])))

    chosen = sorted(combinations(range(width), 2), key=lambda ij: -grid(*ij)[0])[:pairs]
    model.pairs = {(i, j): np.zeros((len(model.tables[i]), len(model.tables[j]))) for i, j in chosen}
    for _ in range(rounds // 3):
        for (i, j), table in model.pairs.items():
            step = rate * grid(i, j)[1]
            table += step
            margin += step[at[i], at[j]]
    return model


@F.pandas_udf(ArrayType(DoubleType()))
def _statistics(texts: pd.Series) -> pd.Series:
    return pd.Series([text_statistics(t) for t in texts], dtype=object)


def train_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", sample_rows: int = 20_000,
                  id_col: str = "doc_id", text_col: str = "text") -> AdditiveModel:
    """Learn from about `sample_rows` labelled rows (0 or 1; null: unlabelled).

    Tasks turn whole texts into a few numbers, and only these reach the driver.
    Without labels of both kinds, every text gets the labels' mean.
    """
    rows = (labelled_texts(docs, labels, label_col, sample_rows, id_col, text_col)
            .select(_statistics("text").alias("values"), "label").toPandas())
    values = np.array([list(v) for v in rows["values"]], "f8").reshape(-1, len(STATISTICS))
    return fit(values, rows["label"].to_numpy("f8"))


def quality_score(docs: DataFrame, model: AdditiveModel, text_col: str = "text") -> Column:
    """A column over `docs`: how likely the text is good, from 0 to 1. A null text scores like an empty one."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.array([text_statistics(t) for t in texts]).reshape(-1, len(STATISTICS))
            yield pd.Series(sent.value.score(values), dtype="float64")
    return F.pandas_udf(score, "double").asNondeterministic()(F.col(text_col))
