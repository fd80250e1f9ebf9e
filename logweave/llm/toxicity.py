"""Toxicity scores from a factorization machine over hashed terms.

The machine adds a weight for each term of a text and a weight for each pair of
terms, the latter as the inner product of two short factor vectors. So a term
that is harmless alone can count when it stands with another, which a sum of
single weights cannot express.
"""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from logweave.llm.samples import labelled_texts

TERM = re.compile(r"\w+")
STEMS = (4, 5, 6)
HASH_BITS = 20


def term_hashes(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the words of the whole text, lower-cased, and of how longer ones begin.

    Beginnings make the forms of an inflected word share a term.
    """
    terms = set(TERM.findall((text or "").lower()))
    for length in STEMS:
        terms |= {t[:length] + "~" for t in terms if len(t) > length and t[-1] != "~"}
    hashed = {zlib.crc32(t.encode("utf-8", "surrogatepass")) & ((1 << HASH_BITS) - 1) for t in terms}
    return np.array(sorted(hashed), "i4")


@dataclass
class FactorizationMachine:
    """bias + sum of w[i] + sum over pairs of v[i] . v[j], over the terms present."""

    terms: np.ndarray  # sorted hashes that have weights; others count nothing
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, hashes: np.ndarray) -> float:
        at = np.searchsorted(self.terms, hashes)
        at = at[self.terms[np.minimum(at, len(self.terms) - 1)] == hashes] if len(self.terms) else at[:0]
        v = self.factors[at]
        margin = self.bias + self.weights[at].sum() + 0.5 * ((v.sum(0) ** 2).sum() - (v ** 2).sum())
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def informative_terms(rows: list[np.ndarray], labels: np.ndarray, most: int, min_rows: int = 5) -> np.ndarray:
    """The `most` hashes whose presence says most about the label, by the chi-squared statistic."""
    seen, toxic = np.zeros(1 << HASH_BITS), np.zeros(1 << HASH_BITS)
    for row, label in zip(rows, labels):
        seen[row] += 1
        toxic[row] += label
    n, rate = len(rows), labels.mean()
    gap = (toxic - seen * rate) ** 2 / np.maximum(seen * rate * (1 - rate) * (1 - seen / (n + 1)), 1e-9)
    gap[seen < min_rows] = 0
    best = np.argsort(-gap, kind="stable")[:most]
    return np.sort(best[gap[best] > 4]).astype("i4")


def fit(rows: list[np.ndarray], labels: np.ndarray, terms: int = 1_000, rank: int = 4, steps: int = 300,
        penalty: float = 1e-4, seed: int = 0) -> FactorizationMachine:
    """Fit by gradient descent (Adam) on the logistic loss; texts with the same terms count once."""
    once = {r.tobytes(): i for i, r in enumerate(rows)}
    rows, labels = [rows[i] for i in once.values()], labels[list(once.values())].astype("f8")
    if not len(labels) or labels.min() == labels.max():
        even = (labels.sum() + 0.5) / (len(labels) + 1)
        return FactorizationMachine(np.zeros(0, "i4"), float(np.log(even / (1 - even))), np.zeros(0), np.zeros((0, rank)))
    known = informative_terms(rows, labels, terms)
    x = np.array([np.isin(known, r, assume_unique=True) for r in rows], "f4")
    rate = labels.mean()
    # The bias, each term's weight and its factors, in one table.
    table = np.concatenate((np.zeros((len(known), 1)), np.random.default_rng(seed).normal(0, 0.05, (len(known), rank))),
                           axis=1).astype("f4")
    bias, mean, square = np.log(rate / (1 - rate)), 0.0, 0.0
    for step in range(1, steps + 1):
        sums = x @ table
        v = table[:, 1:]
        margin = bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(1) - x @ (v ** 2).sum(1))
        error = ((1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) / len(labels)).astype("f4")
        single = x.T @ error
        pairs = x.T @ (error[:, None] * sums[:, 1:]) - v * single[:, None]
        slope = np.concatenate((single[:, None], pairs), axis=1) + penalty * table
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        table -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
        bias -= 0.5 * error.sum()
    return FactorizationMachine(known, float(bias), table[:, 0].astype("f8"), table[:, 1:].astype("f8"))


@F.pandas_udf(BinaryType())
def _hashed(texts: pd.Series) -> pd.Series:
    """Hashes as bytes, which the driver holds without an object for each number."""
    return pd.Series([term_hashes(t).tobytes() for t in texts], dtype=object)


def train_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", sample_rows: int = 10_000,
                   id_col: str = "doc_id", text_col: str = "text") -> FactorizationMachine:
    """Learn from about `sample_rows` labelled rows (0 or 1; null: unlabelled).

    Tasks turn whole texts into term hashes, and only these reach the driver.
    Without labels of both kinds, every text gets the labels' mean.
    """
    rows = (labelled_texts(docs, labels, label_col, sample_rows, id_col, text_col)
            .select(_hashed("text").alias("terms"), "label").collect())
    return fit([np.frombuffer(r["terms"], "i4") for r in rows], np.array([r["label"] for r in rows], "f8"))


def toxicity_score(docs: DataFrame, model: FactorizationMachine, text_col: str = "text") -> Column:
    """A column over `docs`: how likely the text is toxic, from 0 to 1. A null text scores like an empty one."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([sent.value.score(term_hashes(t)) for t in texts], dtype="float64")
    return F.pandas_udf(score, "double").asNondeterministic()(F.col(text_col))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, text_col: str = "text",
               **settings) -> DataFrame:
    """`docs` without texts that score `threshold` or more; settings are those of `train_toxicity`."""
    model = train_toxicity(docs, labels, text_col=text_col, **settings)
    return (docs.select(F.struct(*docs.columns).alias("row"), toxicity_score(docs, model, text_col).alias("score"))
            .filter(F.col("score") < threshold).select("row.*"))
