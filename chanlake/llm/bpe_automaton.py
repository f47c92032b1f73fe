"""Word-level BPE as a deterministic automaton over tokens.

The automaton accepts exactly the token sequences that BPE produces. It starts
with one state and an arc for every character, and takes the merges in order of
rank, each adding one small gadget. For the merge of ``u`` and ``v`` into ``w``:

* after ``u`` the arc ``v`` is cut, since the two would have merged;
* wherever ``u`` may stand, an arc ``w`` is added, and it leads to where ``v`` led.

All arcs with one label lead to one state, so a state is named by the arc that
entered it, and a gadget is three numbers: its two parts and its rank. Whether
an arc leaves a state follows by undoing the gadgets from the newest; each
answer is kept in the transition table. A word has one path through the
automaton, and the labels of its arcs are its tokens.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from chanlake.llm.pieces import Memo, Splitter
from chanlake.llm.words import chunks

VOCABULARY_FILE = "word_bpe_49k.json"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""
QUICK_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+"""


def _byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte: itself, or the next one from U+0100 on."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class MergeAutomaton:
    """The automaton of a vocabulary (label to id) and its merges in order of rank; ``end`` closes a word's last label."""

    def __init__(self, vocabulary: dict[str, int], merges: Sequence[Sequence[str]], end: str) -> None:
        self.parts: dict[int, tuple[int, int]] = {}
        self.rank = dict.fromkeys(vocabulary.values(), -1)
        self.cut: dict[tuple[int, int], int] = {}
        for rank, (u, v) in enumerate(merges):
            pair, merged = (vocabulary[u], vocabulary[v]), vocabulary[u + v]
            self.parts[merged], self.rank[merged], self.cut[pair] = pair, rank, rank
        self.arcs = vocabulary
        self.longest: dict[str, int] = {}  # by their first two symbols, how long labels get
        for label in vocabulary:
            symbols = label.removesuffix(end) or label
            self.longest[symbols[:2]] = max(len(symbols), self.longest.get(symbols[:2], 1))
        self.transitions = Memo(self._leaves, 2_000_000)

    def _leaves(self, key: tuple[int, int]) -> bool:
        """Whether the state entered by arc ``x`` has an arc ``y``, by undoing gadgets from the newest."""
        x, y = key
        horizon = len(self.cut)
        while True:
            if self.cut.get((x, y), horizon) < horizon:
                return False
            x_rank, y_rank = self.rank[x], self.rank[y]
            if x_rank == y_rank == -1:
                return True
            horizon = max(x_rank, y_rank)
            if x_rank == horizon:
                x = self.parts[x][1]
            if y_rank == horizon:
                y = self.parts[y][0]
                if x_rank < horizon and self.cut.get((x, y)) == horizon:  # a merge of two equal parts pairs from the left
                    return False

    def path(self, symbols: str, end: str) -> list[int]:
        """The labels' ids along a word's only path; ``end`` marks its last symbol."""
        taken, starts, dead = [], [], set()
        at, n = 0, len(symbols)
        size = self.longest.get(symbols[:2], 1)
        while at < n:
            for stop in range(min(at + size, n), at, -1):
                arc = self.arcs.get(symbols[at:stop] + end if stop == n else symbols[at:stop])
                if arc is not None and (not taken or self.transitions[taken[-1], arc]) and (stop, arc) not in dead:
                    taken.append(arc)
                    starts.append(at)
                    at, size = stop, self.longest.get(symbols[stop : stop + 2], 1)
                    break
            else:  # no arc leads on from here: take a shorter one before
                dead.add((at, taken.pop()))
                size, at = at - starts[-1] - 1, starts.pop()
        return taken


class WordCodec:
    """Encodes and decodes texts with a vocabulary file whose words end in a mark."""

    def __init__(self, definition: str) -> None:
        content = json.loads(definition)
        model, self.end = content["model"], content["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        ordinary = {label: i for label, i in model["vocab"].items() if label not in self.special}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.automaton = MergeAutomaton(ordinary, merges, self.end)
        labels = {i: label for label, i in (ordinary | self.special).items()}
        self.labels = np.array([labels.get(i, "") for i in range(max(labels) + 1)], object)
        self.symbols = _byte_symbols()
        self.split = Splitter(PATTERN, QUICK_PATTERN)
        self.words = Memo(self._encode_word, 300_000)

    def _encode_word(self, word: str) -> bytes:
        symbols = "".join([self.symbols[b] for b in word.encode("utf-8", "replace")])
        return np.array(self.automaton.path(symbols, self.end), np.int32).tobytes()

    def _segments(self, text: str) -> Iterator[tuple[str, str]]:
        """Ordinary text and the special token after it, if any."""
        while True:
            at, mark = min(((text.find(m), m) for m in self.special if m in text), default=(-1, ""))
            if not mark:
                yield text, ""
                return
            yield text[:at], mark
            text = text[at + len(mark) :]

    def encode(self, text: str | None) -> np.ndarray:
        found = []
        for part, mark in self._segments(text or ""):
            # Capital sigma is lowered alike everywhere, also where a word ends.
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            found += map(self.words.__getitem__, self.split(plain))
            if mark:
                found.append(np.int32(self.special[mark]).tobytes())
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The labels of the arcs taken, parted by one space."""
        return " ".join(self.labels[ids])


@lru_cache(maxsize=1)
def word_codec(definition: str) -> WordCodec:
    """One compiled automaton per Python worker, kept from task to task."""
    return WordCodec(definition)


def read_definition(tokenizer_dir: str) -> str:
    """The vocabulary file, read where the job is planned; executors get it with the code."""
    with open(f"{tokenizer_dir}/{VOCABULARY_FILE}", encoding="utf-8") as file:
        return file.read()


def encode_and_decode(text: Column, definition: str) -> Column:
    """Struct of ``ids`` and the text ``decoded`` from them, for whole texts; null counts as empty."""

    @F.pandas_udf("ids array<int>, decoded string")
    def code(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = word_codec(definition)
        for batch in batches:
            texts = batch.tolist()
            for start, end in chunks(texts):
                ids = [codec.encode(t) for t in texts[start:end]]
                yield pd.DataFrame({"ids": ids, "decoded": [codec.decode(i) for i in ids]})

    return code(text)
