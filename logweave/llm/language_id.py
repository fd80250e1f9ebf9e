"""Language labels for every word of a text, from a linear-chain conditional random field.

Texts switch languages. The field scores each word by its letter n-grams (those
at a word's edges serve as affixes) and by whether it is a known frequent word,
and learns how likely a language follows another. Forward-backward passes turn
this into each word's label probabilities; a text's language is the one with the
largest share of its words.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.session import checkpoint_root

UNKNOWN = "und"
WORD = re.compile(r"[^\W\d_]+")
BITS = 18
STEP = np.uint64(0x9E3779B97F4A7C15)

#: Words that one forward-backward pass takes on together, and words of a training sequence.
PASS_WORDS, SEQUENCE_WORDS = 1_000_000, 64
CACHED_WORDS = 300_000


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _slots(values: np.ndarray) -> np.ndarray:
    return ((values * STEP) >> np.uint64(64 - BITS)).astype("i4")


def word_features(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature slots of a text's words: (n-gram slots, where each word's begin, word slots).

    A word is a run of letters, lower-cased. Each letter gives the n-grams of two,
    three and four characters around it, where the word's edge is a character too.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "u4")
    codes = np.concatenate(([0, 0], np.where(_letters()[codes], codes, 0), [0])).astype("u8")
    codes = codes[np.concatenate(([True], (codes[1:] > 0) | (codes[:-1] > 0)))]
    at = np.flatnonzero(codes)
    if not len(at):
        return np.zeros((0, 3), "i4"), np.zeros(0, "i8"), np.zeros(0, "i4")
    before, here, after = codes[at - 1], codes[at], codes[at + 1]
    second = np.where(before > 0, codes[at - 2], 0)
    shift = np.uint64(21)
    two = (before << shift) + here + np.uint64(1)
    three = (two << shift) + after
    grams = np.stack((_slots(two), _slots(three ^ (three >> np.uint64(29))), _slots(three * STEP + second)), axis=1)
    starts = np.flatnonzero(before == 0)
    place = np.arange(len(at)) - np.repeat(starts, np.diff(np.append(starts, len(at))))
    words = np.add.reduceat((here + np.uint64(7)) * (STEP ** (place.astype("u8") + np.uint64(1))), starts)
    return grams, starts, _slots(words ^ (words >> np.uint64(31)))


def _scaled(rows: np.ndarray) -> np.ndarray:
    return rows / (rows @ np.ones((rows.shape[1], 1), rows.dtype))


def forward_backward(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages, each row scaled to sum 1, for sequences laid end to end.

    `scores` has a row of label weights for each word and `moves[i, j]` the weight
    of label j after i. All sequences advance together, the longest first.
    """
    begins = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = begins[order], lengths[order]
    running = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")  # longer than t
    ahead, back = np.empty_like(scores), np.empty_like(scores)
    for t, n in enumerate(running):
        now = scores[begins[:n] + t]
        message = _scaled(now if t == 0 else (message[:n] @ moves) * now)
        ahead[begins[:n] + t] = message
    message = np.ones((len(lengths), scores.shape[1]), scores.dtype) / scores.shape[1]
    for t in range(len(running) - 1, -1, -1):
        if t + 1 < len(running):
            n = running[t + 1]
            message[:n] = _scaled((message[:n] * scores[begins[:n] + t + 1]) @ moves.T)
        back[begins[:running[t]] + t] = message[:running[t]]
    return ahead, back


@dataclass
class LanguageField:
    """Weights of each n-gram slot and known word for each label, and of each move between labels."""

    labels: list[str]
    grams: np.ndarray
    words: np.ndarray
    moves: np.ndarray

    def scores(self, grams: np.ndarray, starts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Label weights of each word, the largest being 1."""
        if not len(starts):
            return np.zeros((0, len(self.labels)), "f4")
        total = np.add.reduceat(self.grams[grams].sum(1), starts) + self.words[words]
        return np.exp(np.maximum(total - total.max(1, keepdims=True), -30))

    def shares(self, texts: list[str | None]) -> Iterator[np.ndarray | None]:
        """For each text, the expected share of its words in each language; None without letters."""
        known, waiting, words = KnownWords(), [], 0
        for text in texts:
            waiting.append(known.places(text))
            words += len(waiting[-1])
            if words > PASS_WORDS:
                yield from self._shares(known, waiting)
                waiting, words = [], 0
                if len(known) > CACHED_WORDS:
                    known = KnownWords()
        yield from self._shares(known, waiting)

    def _shares(self, known: "KnownWords", texts: list[np.ndarray]) -> Iterator[np.ndarray | None]:
        """The same for texts given as places of known words."""
        table = known.scores(self)
        filled = [places for places in texts if len(places)]
        if filled:
            lengths = np.array([len(places) for places in filled])
            ahead, back = forward_backward(table[np.concatenate(filled)], lengths, np.exp(self.moves))
            likely = _scaled(ahead * back)
            sums = np.add.reduceat(likely, np.concatenate(([0], np.cumsum(lengths)[:-1])), dtype="f8")
            found = iter(sums / lengths[:, None])
        for places in texts:
            yield next(found) if len(places) else None


class KnownWords(dict):
    """Places of the words met so far, so that each is scored once; -1 for one without letters."""

    def __init__(self) -> None:
        super().__init__()
        self.words: list[str] = []
        self.scored: list[np.ndarray] = []

    def __missing__(self, word: str) -> int:
        place = len(self.words)
        if word.isalpha():
            self.words.append(word)
        else:  # numerals such as a raised two pass for word characters, but are no letters
            letters = "".join(filter(str.isalpha, word))
            place = self[letters] if letters else -1
        self[word] = place
        return place

    def places(self, text: str | None) -> np.ndarray:
        words = WORD.findall((text or "").lower())
        found = np.fromiter(map(self.__getitem__, words), "i4", len(words))
        return found[found >= 0] if len(found) and found.min() < 0 else found

    def scores(self, field: LanguageField) -> np.ndarray:
        new = self.words[sum(map(len, self.scored)):]
        self.scored = [np.concatenate((*self.scored, field.scores(*word_features(" ".join(new)))))]
        return self.scored[0]


def fit(texts: list[str], languages: list[str], passes: int = 3, rate: float = 0.1, seed: int = 0) -> LanguageField:
    """Learn by stochastic gradient on the likelihood of word labels.

    The texts are cut into pieces of a few to some dozen words, and pieces of
    different texts are joined, so that the field sees switches between languages.
    """
    labels = sorted(set(languages))
    k, rng = len(labels), np.random.default_rng(seed)
    model = LanguageField(labels, np.zeros((1 << BITS, k), "f4"), np.zeros((1 << BITS, k), "f4"), np.zeros((k, k), "f4"))
    pieces = []
    for text, language in zip(texts, languages):
        grams, starts, words = word_features(text)
        ends, at = np.append(starts, len(grams)), 0
        while at < len(starts):
            to = min(len(starts), at + int(rng.integers(3, 60)))
            pieces.append((grams[ends[at]:ends[to]], starts[at:to] - ends[at], words[at:to], labels.index(language)))
            at = to
    counts = np.bincount(np.concatenate([p[2] for p in pieces] or [np.zeros(0, "i4")]), minlength=1 << BITS)
    for turn in range(passes):
        order = rng.permutation(len(pieces))
        for first in range(0, len(order), 512):
            batch = [pieces[i] for i in order[first:first + 512]]
            shift = np.cumsum([0, *(len(p[0]) for p in batch)])
            grams, words = (np.concatenate([p[i] for p in batch]) for i in (0, 2))
            starts = np.concatenate([p[1] + s for p, s in zip(batch, shift)])
            truth = np.repeat([p[3] for p in batch], [len(p[2]) for p in batch])
            lengths = np.full(-(-len(words) // SEQUENCE_WORDS), SEQUENCE_WORDS)
            lengths[-1] = len(words) - lengths[:-1].sum()
            scores, moves = model.scores(grams, starts, words), np.exp(model.moves)
            ahead, back = forward_backward(scores, lengths, moves)
            likely = _scaled(ahead * back)
            likely[np.arange(len(truth)), truth] -= 1

            inner = np.ones(len(words), bool)
            inner[np.cumsum(lengths) - 1] = False
            left = np.flatnonzero(inner)
            pairs = ahead[left][:, :, None] * moves * (scores[left + 1] * back[left + 1])[:, None, :]
            pairs /= pairs.sum((1, 2), keepdims=True)
            seen = np.bincount(truth[left] * k + truth[left + 1], minlength=k * k).reshape(k, k)
            model.moves -= (rate * 5 * (pairs.sum(0) - seen) / max(1, len(left))).astype("f4")

            step = rate / (1 + turn)
            of_letter = np.repeat(likely, np.diff(np.append(starts, len(grams))), axis=0)
            known = counts[words] >= 5  # rarer words are left to their n-grams
            for label in range(k):
                for column in grams.T:
                    model.grams[:, label] -= step * np.bincount(column, of_letter[:, label], 1 << BITS).clip(-20, 20)
                model.words[:, label] -= step * np.bincount(words[known], likely[known, label], 1 << BITS).clip(-20, 20)
    return model


def train_language_field(docs: DataFrame, sample_passages: int = 1_500, least_passages: int = 30, passage_chars: int = 20_000,
                         text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> LanguageField:
    """Learn from passages of texts with a known language.

    Texts count by their passages of at most `passage_chars` characters. Every
    language gives an equal number, about `sample_passages` in all and at least about
    `least_passages` each, or all that it has. So a language is learned however rare
    it is, and long texts take part in full.
    """
    checkpoint_root(docs.sparkSession)
    known = docs.filter(F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"),
        F.ceil(F.length(text_col) / passage_chars).cast("int").alias("passages"))
    passages = known.groupBy("lang").agg(F.sum("passages").alias("in_all")).checkpoint()
    wanted = max(least_passages, sample_passages // max(1, passages.count()))
    # The draw takes in the id, so that copies of one text are not drawn together.
    draw = F.shiftrightunsigned(F.xxhash64("id", F.col("first"), "passages"), 33) / F.lit(float(1 << 31))
    rows = (known.join(passages, "lang").withColumn("first", F.explode(F.sequence(F.lit(0), F.col("passages") - 1)))
            .filter(draw < wanted / F.col("in_all"))
            .select("lang", F.substring("text", F.col("first") * passage_chars + 1, F.lit(passage_chars)).alias("text"))).collect()
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])


def predict_language(docs: DataFrame, model: LanguageField, text_col: str = "text") -> Column:
    """A column over `docs`: struct of `lang`, one of the learned languages, and `share` of the words in it.

    A null text, and one without letters, has language `und` and share 0, as has
    every text if nothing was learned.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        field = sent.value
        for texts in batches:
            shares = field.shares(texts) if field.labels else [None] * len(texts)
            yield pd.DataFrame([(UNKNOWN, 0.0) if s is None else (field.labels[int(s.argmax())], float(s.max()))
                                for s in shares], columns=["lang", "share"])
    return F.pandas_udf(predict, "lang string, share double").asNondeterministic()(F.col(text_col))
