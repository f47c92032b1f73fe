"""Language identification with hashed subword embeddings.

A text is the average of the embeddings of its subwords: runs of two to four
characters inside words, word borders included, hashed into a fixed table. A
linear softmax over that average gives a probability per language. Embeddings
and softmax are trained together by stochastic gradient descent in numpy on a
bounded sample of labelled rows; a temperature fitted on held-back rows makes
the probabilities honest, and texts whose best language stays less likely than
``min_confidence`` are rejected. Subwords that the sample lacks have zero
embeddings, so text in an unknown script gets equal probabilities and is
rejected too.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanlake.llm.sampling import label_sample
from chanlake.llm.words import chunks

UNKNOWN = "und"
SUBWORD_SIZES = (2, 3, 4)
TABLE_BITS = 16
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, itself if it is a letter, else 0."""
    points = np.arange(0x110000, dtype=np.uint32)
    points[[not chr(p).isalpha() for p in range(0x110000)]] = 0
    return points


def subwords(texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each subword size, the table slots of all subwords and the rows they stand in."""
    lowered = ["\n" + (t or "").lower() for t in texts]
    row_ends = np.cumsum([len(t) for t in lowered])
    points = np.frombuffer("".join([*lowered, "\n"]).encode("utf-32-le", "surrogatepass"), np.uint32)
    points = _letters()[np.minimum(points, 0x10FFFF)]
    letter = points > 0
    for size in SUBWORD_SIZES:
        n = len(points) - size + 1
        if n <= 0:
            continue
        inside = letter[1 : 1 + n].copy() if size > 2 else letter[:n] | letter[1 : 1 + n]
        for k in range(2, size - 1):
            inside &= letter[k : k + n]
        at = np.flatnonzero(inside)
        key = np.full(len(at), size, np.uint32)
        for k in range(size):
            key = (key ^ points[at + k]) * _MULTIPLIERS[k]
            key ^= key >> np.uint32(15)
        yield key >> np.uint32(32 - TABLE_BITS), np.searchsorted(row_ends, at, "right")


def _slot_counts(texts: pd.Series) -> pd.Series:
    """Per text, its slots and their counts, as the bytes of an unsigned 32-bit array."""
    out = []
    for text in texts:
        slots, counts = np.unique(np.concatenate([s for s, _ in subwords([text])] or [[]]), return_counts=True)
        out.append(np.concatenate([slots, counts]).astype(np.uint32).tobytes())
    return pd.Series(out, dtype=object)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted identifier. ``scores``: each slot's contribution to each language's logit."""

    languages: tuple[str, ...]
    scores: np.ndarray
    temperature: float
    min_confidence: float

    def probabilities(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Per text, the language probabilities and whether it has a letter at all."""
        logits = np.zeros((len(texts), len(self.languages)))
        seen = np.zeros(len(texts))
        for start, end in chunks(texts, 1 << 19):
            for slots, rows in subwords(texts[start:end]):
                first = np.flatnonzero(np.diff(rows, prepend=-1))
                if len(first):
                    own = rows[first] + start
                    seen[own] += np.diff(first, append=len(rows))
                    for k, column in enumerate(self.scores):
                        logits[own, k] += np.add.reduceat(column[slots], first)
        return _softmax(logits / np.maximum(seen, 1)[:, None] / self.temperature), seen > 0

    def predict(self, text: Column) -> Column:
        """Struct of ``lang``, ``score`` (its probability) and ``rejected`` for whole texts.

        A null text and one without letters have language ``und``, score 0 and
        are rejected. Equal probabilities go to the language first in order.
        """

        @F.pandas_udf("lang string, score double, rejected boolean")
        def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                p, lettered = self.probabilities(texts.tolist())
                best = p.argmax(axis=1)
                score = np.where(lettered, p[np.arange(len(p)), best], 0.0)
                lang = np.where(lettered, np.array(self.languages, object)[best], UNKNOWN)
                yield pd.DataFrame({"lang": lang, "score": score, "rejected": score < self.min_confidence})

        return identify(text)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit_language_model(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    rows_per_language: int = 400,
    dimensions: int = 16,
    epochs: int = 12,
    min_confidence: float = 0.5,
    seed: int = 3,
) -> LanguageModel:
    """Fits on about ``rows_per_language`` rows of each language, a fifth of them for calibration.

    Rows without text or language are ignored. With no labelled row at all,
    every text is rejected as ``und``.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).filter(F.col("text").isNotNull())
    sample, counts = label_sample(rows, "lang", rows_per_language)
    languages = tuple(sorted(counts))
    if not languages:
        return LanguageModel((UNKNOWN,), np.zeros((1, 1 << TABLE_BITS), np.float32), 1.0, 2.0)
    slots_of = F.pandas_udf(_slot_counts, "binary")
    examples = [(languages.index(r[0]), np.frombuffer(r[1], np.uint32)) for r in sample.select("lang", slots_of("text")).collect()]
    examples = [(y, *np.split(x, 2)) for y, x in examples if len(x)]
    rng = np.random.default_rng(seed)
    rng.shuffle(examples)
    held_back, training = examples[: len(examples) // 5], examples[len(examples) // 5 :]
    table = np.zeros((1 << TABLE_BITS, dimensions), np.float32)
    softmax = rng.normal(0, 1, (dimensions, len(languages))).astype(np.float32)
    for epoch in range(epochs):
        rate = 1 - epoch / epochs
        for i in rng.permutation(len(training)):
            y, slots, counts_ = training[i]
            share = (counts_ / counts_.sum()).astype(np.float32)
            average = share @ table[slots]
            error = _softmax((average @ softmax)[None])[0]
            error[y] -= 1
            table[slots] -= 20 * rate * share[:, None] * (softmax @ error)
            softmax -= 0.1 * rate * np.outer(average, error)
    scores = np.ascontiguousarray((table @ softmax).T)
    return LanguageModel(languages, scores, _temperature(scores, held_back), min_confidence)


def _temperature(scores: np.ndarray, held_back: list) -> float:
    """The divisor of the logits under which the held-back labels are most likely.

    One more wrong answer than was seen is assumed, so that a faultless sample
    does not make the model certain.
    """
    if not held_back:
        return 1.0
    logits = np.array([scores[:, slots] @ (n / n.sum()) for _, slots, n in held_back])
    labels = [y for y, _, _ in held_back]
    doubt = 1 / (len(labels) + 2)

    def loss(t: float) -> float:
        p = np.log(_softmax(logits / t) + 1e-12)
        return -float((1 - doubt) * p[np.arange(len(labels)), labels].mean() + doubt * p.mean())

    return float(min(np.geomspace(0.1, 10, 41), key=loss))
