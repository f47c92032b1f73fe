"""Scoring documents by masked pseudo-likelihood.

A small network predicts every word from the two words on either side; the sum
of the logarithms of these conditional probabilities scores a document. Text
that reads like the corpus scores high per word; shuffled or garbled text scores
low. The network predicts word classes: the most frequent words each have their
own, and all others share classes by their endings. A word's probability is its
class's times its share of the class, from a vocabulary of every word that the
corpus holds ``LEAST_COUNT`` times or more. Rarer and unknown words share what is
left of their class by their spelling: each byte's probability after the one
before it. So the vocabulary grows with the corpus. The network is trained
in numpy on every word of all documents. Their word classes are dealt anew to
tasks of about ``TASK_WORDS`` words, so how the documents are partitioned does not
change how many steps a task makes. In each of ``ROUNDS`` rounds, every task trains
from the same start on its next share of words, and the results are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanlake.llm.words import BLOCK_BYTES, WORD, chunks, hash_words, letter_words
from chanlake.sources.workspace import materialize

FREQUENT_WORDS = 127
ENDINGS = 64
LEAST_COUNT = 3
CLASSES = 1 + FREQUENT_WORDS + ENDINGS  # class 0 stands outside the document
OFFSETS = (-2, -1, 1, 2)
WIDTH = 16
BATCH = 512
ROUNDS = 4
TASK_WORDS = 1 << 21
PIECE = 1 << 14
_SHAPES = {"inputs": (len(OFFSETS), CLASSES, WIDTH), "outputs": (WIDTH, CLASSES), "bias": (1, CLASSES)}
_SIZES = [int(np.prod(s)) for s in _SHAPES.values()]


def _ending_class(endings: np.ndarray) -> np.ndarray:
    return 1 + FREQUENT_WORDS + (endings % np.uint64(ENDINGS)).astype(np.int64)


def word_classes(texts: Sequence[str | None], frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The class of every word, the first place of each text, and the words' hashes.

    ``frequent`` holds sorted word hashes. Each text is framed by places of
    class 0, as many as the window reaches.
    """
    hashes, rows, _ = hash_words(texts, letter_words(), -2)
    words, classes = hashes[::2], _ending_class(hashes[1::2])
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
        classes = np.where(frequent[at] == words, 1 + at, classes)
    margin = max(OFFSETS)
    rows = rows[::2]
    framed = np.zeros(len(classes) + margin * (len(texts) + 1), np.int64)
    framed[np.arange(len(classes)) + margin * (rows + 1)] = classes
    return framed, np.searchsorted(rows, np.arange(len(texts))) + margin * (np.arange(len(texts)) + 1), words


def letter_pairs(texts: Sequence[str | None]) -> Iterator[np.ndarray]:
    """All pairs of adjacent bytes as 256 * first + second, in blocks.

    Bytes outside words count as 0, and A-Z as a-z.
    """
    letters = np.where(letter_words() == WORD, np.frombuffer(bytes(range(256)).lower(), np.uint8), 0).astype(np.uint16)
    data = np.frombuffer(b"\n".join([b"", *((t or "").encode("utf-8", "surrogatepass") for t in texts), b""]), np.uint8)
    for k in range(0, len(data) - 1, BLOCK_BYTES):
        block = letters[data[k : k + BLOCK_BYTES + 1]]
        yield block[:-1] * np.uint16(256) + block[1:]


@dataclass(frozen=True)
class Network:
    """The network's parameters, one flat array."""

    values: np.ndarray

    def parts(self) -> list[np.ndarray]:
        return [v.reshape(s) for v, s in zip(np.split(self.values, np.cumsum(_SIZES)[:-1]), _SHAPES.values(), strict=True)]

    def log_probabilities(self, classes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """For each place, the logarithm of its class's probability."""
        return self._forward(classes, at)[0]

    def _forward(self, classes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The log-probabilities, all classes' weights, their sums and the hidden layer."""
        inputs, outputs, bias = self.parts()
        hidden = np.tanh(sum(inputs[k].take(classes[at + o], axis=0) for k, o in enumerate(OFFSETS)))
        weights = hidden @ outputs
        weights += bias
        weights -= weights.max(axis=1, keepdims=True)
        own = weights[np.arange(len(at)), classes[at]]
        np.exp(weights, out=weights)
        total = weights @ np.ones((CLASSES, 1), weights.dtype)
        return own - np.log(total[:, 0]), weights, total, hidden

    def step(self, classes: np.ndarray, at: np.ndarray, rate: float) -> None:
        """One step of gradient descent on the words at these places."""
        _, error, total, hidden = self._forward(classes, at)
        inputs, outputs, bias = self.parts()
        error /= total
        error[np.arange(len(at)), classes[at]] -= 1
        back = ((error @ outputs.T) * (1 - hidden**2)).ravel()
        outputs -= rate / len(at) * (error.T @ hidden).T
        bias -= rate * error.mean(axis=0)
        for k, o in enumerate(OFFSETS):
            cells = classes[at + o].astype(np.int64)[:, None] * WIDTH + np.arange(WIDTH)
            inputs[k] -= rate / len(at) * np.bincount(cells.ravel(), back, CLASSES * WIDTH).reshape(CLASSES, WIDTH)


@dataclass(frozen=True)
class Vocabulary:
    """What the corpus's words are and how often they stand for their class."""

    frequent: np.ndarray  # sorted hashes of the words with a class of their own
    words: np.ndarray  # sorted hashes of all other words of the vocabulary
    shares: np.ndarray  # logarithm of each one's share of its class
    rest: np.ndarray  # by class, logarithm of the share of all words outside the vocabulary
    spelling: np.ndarray  # by pair of bytes, logarithm of the second's probability after the first

    def spelled(self, texts: Sequence[str | None]) -> np.ndarray:
        """Every word's log-probability by its spelling, its end included."""
        total, before, after = 0.0, [], []
        for pairs in letter_pairs(texts):
            steps = self.spelling[pairs]
            sums = np.cumsum(steps) + total
            total = sums[-1]
            first, last = np.flatnonzero((pairs > 0) & (pairs < 256)), np.flatnonzero((pairs > 0) & (pairs % 256 == 0))
            before.append(sums[first] - steps[first])
            after.append(sums[last])
        return np.concatenate(after) - np.concatenate(before)

    def within_class(self, texts: Sequence[str | None], words: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """The log-probability of each of the texts' words given its class."""
        shares = np.zeros(len(words))
        others = np.flatnonzero(classes > FREQUENT_WORDS)
        known = np.zeros(len(others), bool)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, words[others]), len(self.words) - 1)
            known = self.words[at] == words[others]
            shares[others[known]] = self.shares[at[known]]
        unknown = others[~known]
        if len(unknown):
            shares[unknown] = self.rest[classes[unknown]] + self.spelled(texts)[unknown]
        return shares


def read_vocabulary(documents: DataFrame) -> Vocabulary:
    """Counts all words and pairs of bytes of all documents (``text``).

    The driver receives the words of the vocabulary; rarer ones only as sums.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(1 << 16, np.int64)
        for batch in batches:
            rows = batch["text"].to_pylist()
            for start, end in chunks(rows):
                hashes, _, _ = hash_words(rows[start:end], letter_words(), -2)
                words, first, n = np.unique(hashes[::2], return_index=True, return_counts=True)
                yield counted(words.view(np.int64), _ending_class(hashes[1::2][first]), n)
                for block in letter_pairs(rows[start:end]):
                    pairs += np.bincount(block, minlength=len(pairs))
        yield counted(np.flatnonzero(pairs), np.zeros(np.count_nonzero(pairs), np.int64), pairs[pairs > 0])

    def counted(words: np.ndarray, classes: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(words), pa.array(classes), pa.array(n.astype(np.int64))], ["word", "class", "n"])

    # Pairs of bytes have class 0, which no word has.
    found = documents.mapInArrow(count, "word long, class long, n long").groupBy("word", "class").agg(F.sum("n").alias("n"))
    found = materialize(documents.sparkSession, found, "words")
    is_rare = (F.col("class") > 0) & (F.col("n") < LEAST_COUNT)
    totals = np.ones(CLASSES)  # one for words that the corpus does not hold
    for r in found.filter(is_rare).groupBy("class").agg(F.sum("n").alias("n")).collect():
        totals[r["class"]] += r.n
    rest = totals.copy()

    held = found.filter(~is_rare).toArrow()
    words, classes, n = (held[c].to_numpy() for c in ("word", "class", "n"))
    pairs = np.ones(1 << 16)
    pairs[words[classes == 0]] += n[classes == 0]
    pairs[0] = 0  # gaps after gaps
    spelling = np.log(np.maximum(pairs, 1)) - np.log(pairs.reshape(256, 256).sum(axis=1)).repeat(256)
    spelling[0] = 0

    words, classes, n = (x[classes > 0] for x in (words, classes, n))
    words = words.view(np.uint64)
    order = np.lexsort((words, -n))
    frequent, others = order[:FREQUENT_WORDS], order[FREQUENT_WORDS:]
    others = others[np.argsort(words[others])]
    totals += np.bincount(classes[others], n[others], CLASSES)
    shares = np.log(n[others] / totals[classes[others]])
    return Vocabulary(np.sort(words[frequent]), words[others], shares.astype(np.float32), np.log(rest / totals), spelling)


def fit(documents: DataFrame, text: str = "text", seed: int = 9) -> PseudoLikelihood:
    """Trains on every word of every document once.

    Null, empty and wordless texts teach nothing; without any words, the network
    stays as it started.
    """
    texts = documents.select(F.col(f"`{text}`").alias("text"))
    vocabulary = read_vocabulary(texts)
    pieces = _class_pieces(texts, vocabulary.frequent)
    tasks = -(-(pieces.agg(F.sum("words")).first()[0] or 1) // TASK_WORDS)
    start = np.random.default_rng(seed).normal(0, 0.1, sum(_SIZES)).astype(np.float32)
    start[-CLASSES:] = 0
    for round_ in range(ROUNDS):
        start = _train(pieces.repartition(tasks), start, round_)
    return PseudoLikelihood(vocabulary, Network(start))


def _class_pieces(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """The word classes of all texts in pieces of ``PIECE`` places, one byte each.

    Each piece also holds the places that its first and last words look at.
    """
    margin = max(OFFSETS)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["text"].to_pylist()
            for first, last in chunks(rows):
                classes = word_classes(rows[first:last], frequent)[0].astype(np.uint8)
                pieces = [classes[k - margin : k + PIECE + margin].tobytes() for k in range(margin, len(classes) - margin, PIECE)]
                words = [np.count_nonzero(np.frombuffer(p, np.uint8)[margin:-margin]) for p in pieces]
                yield pa.RecordBatch.from_arrays([pa.array(pieces, pa.binary()), pa.array(words, pa.int64())], ["classes", "words"])

    return materialize(texts.sparkSession, texts.mapInArrow(cut, "classes binary, words long").filter("words > 0"), "classes")


def _train(pieces: DataFrame, start: np.ndarray, round_: int) -> np.ndarray:
    """Every task's training from ``start``, averaged with the number of words as weight."""
    margin = max(OFFSETS)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, seen, rng = Network(start.copy()), 0, np.random.default_rng(round_)
        for batch in batches:
            places, held = [], batch["classes"].to_pylist()
            for piece, end in zip(held, np.cumsum([len(p) for p in held]), strict=True):
                words = np.flatnonzero(np.frombuffer(piece, np.uint8)[margin:-margin])
                places.append(words[round_::ROUNDS] + end - len(piece) + margin)
            if places:
                classes, at = np.frombuffer(b"".join(held), np.uint8), rng.permutation(np.concatenate(places))
                for k in range(0, len(at), BATCH):
                    network.step(classes, at[k : k + BATCH], 0.5)
                seen += len(at)
        if seen:
            n = len(network.values)
            columns = [pa.array(np.arange(n)), pa.array(network.values.astype(float) * seen), pa.array(np.full(n, seen))]
            yield pa.RecordBatch.from_arrays(columns, ["place", "value", "seen"])

    sums = pieces.mapInArrow(learn, "place long, value double, seen long").groupBy("place")
    means = sums.agg((F.sum("value") / F.sum("seen")).alias("value")).collect()
    out = start.copy()
    for r in means:
        out[r.place] = r.value
    return out


@dataclass(frozen=True)
class PseudoLikelihood:
    """A trained scorer."""

    vocabulary: Vocabulary
    network: Network

    def scores(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Per text, its summed log-probability and its number of words."""
        total, words = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
        for start, end in chunks(texts, 1 << 20):
            classes, first, hashes = word_classes(texts[start:end], self.vocabulary.frequent)
            at = np.flatnonzero(classes)
            shares = self.vocabulary.within_class(texts[start:end], hashes, classes[at])
            owner = np.searchsorted(first, at, "right") - 1
            for k in range(0, len(at), 4096):
                own = self.network.log_probabilities(classes, at[k : k + 4096])
                total[start:end] += np.bincount(owner[k : k + 4096], own + shares[k : k + 4096], end - start)
            words[start:end] = np.bincount(owner, minlength=end - start)
        return total, words

    def score(self, text: Column) -> Column:
        """Struct of ``n_words`` and ``log_likelihood`` of whole texts; both 0 without words."""

        @F.pandas_udf("n_words long, log_likelihood double")
        def summed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                total, words = self.scores(texts.tolist())
                yield pd.DataFrame({"n_words": words, "log_likelihood": total})

        return summed(text)
