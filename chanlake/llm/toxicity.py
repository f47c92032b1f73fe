"""Toxicity by multiple-instance learning over sentences.

A document is a bag of sentences. Each sentence has its own probability, from
the summed weights of its words and word stems; a document is toxic if any sentence is, so its
probability is the noisy-or 1 - prod(1 - p). Only documents are labelled: the
weights are fitted by gradient descent through the noisy-or, which leaves the
blame with the sentences that explain the label. The same weights then point
out the offending sentences.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanlake.llm.sampling import label_sample
from chanlake.llm.words import chunks, hash_words, letter_words
from chanlake.sources.workspace import materialize

TABLE_BITS = 20
BATCH = 64
STEM_BYTES = 4
_SENTENCE = re.compile(r"[^.!?\n]+[.!?\n]*")


def _sentences(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots of words and stems, the first word of each sentence, and the row of each sentence."""
    hashes, rows, numbers = hash_words([(t or "").lower() for t in texts], letter_words(), STEM_BYTES)
    first = np.flatnonzero(np.diff(rows, prepend=-1) | np.diff(numbers, prepend=-1))
    return (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int32), first, rows[first]


def _bags(texts: pd.Series) -> pd.DataFrame:
    parts = [_sentences([t]) for t in texts]
    return pd.DataFrame(
        {"words": [w.tobytes() for w, _, _ in parts], "starts": [s.astype(np.int32).tobytes() for _, s, _ in parts]}
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Word weights by table slot, and the bias of every sentence."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        """Each whole text's probability of being toxic."""
        clean = np.zeros(len(texts))  # minus the logarithm of the chance that no sentence is toxic
        for start, end in chunks(texts):
            words, first, rows = _sentences(texts[start:end])
            if len(first):
                z = np.add.reduceat(self.weights[words], first).astype(float) + self.bias
                clean[start:end] += np.bincount(rows, np.logaddexp(0, z), end - start)
        return -np.expm1(-clean)

    def score(self, text: Column) -> Column:
        """Probability from 0 to 1; null, empty and wordless texts have 0."""

        @F.pandas_udf("double")
        def noisy_or(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series(self.scores(texts.tolist()))

        return noisy_or(text)

    def offending_sentences(self, text: Column, threshold: float = 0.5) -> Column:
        """The sentences at or over ``threshold``, in order: start (in characters), sentence, score."""

        @F.pandas_udf("array<struct<start: int, sentence: string, score: double>>")
        def locate(texts: pd.Series) -> pd.Series:
            out = []
            for text_ in texts:
                spans = [(m.start(), m.group()) for m in _SENTENCE.finditer(text_ or "")]
                found = zip(spans, self.scores([s for _, s in spans]), strict=True)
                out.append([{"start": at, "sentence": s, "score": float(p)} for (at, s), p in found if p >= threshold])
            return pd.Series(out, dtype=object)

        return locate(text)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    text: str = "text",
    toxic: str = "toxic",
    id_: str = "doc_id",
    rows_per_label: int = 6000,
    min_documents: int = 3,
    epochs: int = 10,
    rate: float = 1.0,
    seed: int = 5,
) -> ToxicityModel:
    """Fits on about ``rows_per_label`` toxic and as many clean rows, weighted to their true shares.

    ``labels`` name documents by id. The sample is drawn from them alone, and only
    then are its texts fetched. Words in fewer than ``min_documents`` of them keep
    weight 0. Labels other than 0 and 1 and documents without text are ignored; with
    labels of one kind only, every text gets about that kind's score.
    """
    known = labels.select(F.col(id_).alias("labelled"), F.col(toxic).cast("int").alias("toxic")).filter("toxic in (0, 1)")
    sample, counts = label_sample(known, "toxic", rows_per_label)
    if len(counts) < 2:
        return ToxicityModel(np.zeros(1 << TABLE_BITS, np.float32), 20.0 if 1 in counts else -20.0)
    # Once written, the sample is known to be small, and the join leaves the texts where they are.
    texts = documents.select(F.col(id_).alias("labelled"), F.col(text).alias("text")).filter("text is not null")
    sample = texts.join(materialize(documents.sparkSession, sample, "labelled_sample"), "labelled")
    bag = F.pandas_udf(_bags, "words binary, starts binary")
    found = [(r[0], np.frombuffer(r[1].words, np.int32), np.frombuffer(r[1].starts, np.int32)) for r in sample.select("toxic", bag("text")).collect()]
    found = [x for x in found if len(x[1])]
    documents = np.zeros(1 << TABLE_BITS, np.int32)
    for _, words, _ in found:
        documents[np.unique(words)] += 1
    known = np.flatnonzero(documents >= min_documents)
    column = np.full(1 << TABLE_BITS, -1, np.int32)
    column[known] = np.arange(len(known))
    drawn = np.maximum(np.bincount([y for y, _, _ in found], minlength=2), 1)
    importance = np.array([counts[y] / drawn[y] for y in (0, 1)]) * len(found) / (counts[0] + counts[1])
    rng = np.random.default_rng(seed)
    rng.shuffle(found)
    batches = [_batch(found[i : i + BATCH], column) for i in range(0, len(found), BATCH)]
    weights, bias = np.zeros(len(known)), -7.0
    for _ in range(epochs):
        for b in rng.permutation(len(batches)):
            labels, owner, words, sentence = batches[b]
            z = np.bincount(sentence, weights[words], len(owner)) + bias
            total = np.bincount(owner, np.logaddexp(0, z), len(labels))
            pull = np.where(labels == 1, -1 / np.expm1(np.clip(total, 0.02, 50)), 1.0) * importance[labels]
            slope = pull[owner] * np.exp(-np.logaddexp(0, -z))
            change = np.bincount(words, slope[sentence], len(known))
            weights -= rate * np.clip(change, -1, 1)
            bias -= 0.01 * float(np.clip(slope.sum(), -1, 1))
    table = np.zeros(1 << TABLE_BITS, np.float32)
    table[known] = weights
    return ToxicityModel(table, bias)


def _batch(documents: list, column: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Labels, each sentence's document, and the known words with their sentences."""
    owner, words, sentence, at = [], [], [], 0
    for i, (_, slots, starts) in enumerate(documents):
        owner.append(np.full(len(starts), i))
        sentence.append(np.repeat(np.arange(len(starts)), np.diff(starts, append=len(slots))) + at)
        words.append(column[slots])
        at += len(starts)
    words, sentence = np.concatenate(words), np.concatenate(sentence)
    return np.array([y for y, _, _ in documents]), np.concatenate(owner), words[words >= 0], sentence[words >= 0]
