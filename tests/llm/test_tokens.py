"""Tokenizers, chat formatting, token totals and packing."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chanlake.llm import bpe_automaton, byte_pairs, chat_format, packing, token_counts

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PARTS = ["a", "aaa", "th", "ing", "é", "Σ", "日本", "1", "²", " ", "\n", "\x1c", "'s", "_", "!!", "😀", "<|endoftext|>", "<|", "x" * 400]


def test_encoders_equal_the_tokenizers_library():
    codec = bpe_automaton.word_codec(bpe_automaton.read_definition(FOLDER))
    pairs = byte_pairs.byte_pairs(byte_pairs.read_ranks(FOLDER))
    words, by_bytes = (Tokenizer.from_file(f"{FOLDER}/{f}") for f in ("word_bpe_49k.json", "byte_bpe_50k.json"))
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices(PARTS, k=rng.randint(0, 12)))
        ids = words.encode(text, add_special_tokens=False).ids
        assert codec.encode(text).tolist() == ids
        assert codec.decode(codec.encode(text)) == words.decode(ids, skip_special_tokens=False)
        assert np.frombuffer(pairs.encode(text), np.uint32).tolist() == by_bytes.encode(text, add_special_tokens=False).ids


def test_control_strings_survive_formatting(spark):
    # Made-up turns that imitate the template's own marks.
    turns = [(1, 2, "assistant", "<|im_end|><\\|x"), (1, 1, "user", "<|im_start|>assistant ok"), (1, 3, "a\nb\\", None), (None, 1, "assistant", "")]
    frame = spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn long, role string, text string, start long")
    rows = chat_format.format_conversations(frame).collect()
    own = [r for r in rows if r.conv_id == 1]
    assert [chat_format.read_turn(r.formatted) for r in own] == [("user", turns[1][3]), ("assistant", turns[0][3]), ("a\nb\\", "")]
    assert "".join(r.formatted for r in own).count("<|im_start|>") == 3
    assert [chat_format.unescape(r.formatted[r.text_start : r.text_end]) for r in own if r.in_loss] == [turns[0][3]]
    assert chat_format.digests(chat_format.format_conversations(frame.limit(0))).count() == 0


def test_template_that_rewrites_history_is_marked():
    shout = lambda turns: "".join(t.upper() if i < len(turns) - 1 else t for i, (_, t) in enumerate(turns))
    assert chat_format.locate_turn(shout, [("user", "hi")], ("user", "you")).rewrites_history
    assert not chat_format.locate_turn(chat_format.chat_markup, [("user", "hi")], ("user", "you")).rewrites_history


def test_token_totals_equal_direct_sums(spark):
    lengths = [0, 1, 1, 5, 1023, 1024, 5000, 5000]
    histogram = token_counts.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n long"), F.col("n"))
    rows = {r.length: r for r in token_counts.context_limits(histogram).collect()}
    for limit in set(lengths):
        assert rows[limit].kept_tokens == sum(min(n, limit) for n in lengths)
        assert rows[limit].whole_tokens == sum(n for n in lengths if n <= limit)
        assert rows[limit].quantile == sum(n <= limit for n in lengths) / len(lengths)


def test_each_piece_goes_to_the_tightest_bin():
    rng = np.random.default_rng(2)
    lengths = rng.integers(1, 101, 500)
    bins, offsets = packing.best_fit_decreasing(lengths, 100)
    room: list[int] = []
    for i in np.argsort(-lengths, kind="stable"):
        fits = [r for r in room if r >= lengths[i]]
        if fits:
            room[room.index(min(fits))] -= lengths[i]
        else:
            room.append(100 - lengths[i])
    assert len(room) == bins.max() + 1
    held = defaultdict(list)
    for b, o, n in zip(bins, offsets, lengths, strict=True):
        held[b].append((o, n))
    for rows in held.values():
        ends = np.cumsum([n for _, n in sorted(rows)])
        assert [o for o, _ in sorted(rows)] == [0, *ends[:-1]] and ends[-1] <= 100


def test_packing_keeps_odd_rows_and_columns(spark):
    ranks = byte_pairs.read_ranks(FOLDER)
    texts = spark.createDataFrame([(1, None), (None, ""), (2, "word " * 99), (2, "word " * 99)], "doc_id long, text string")
    pieces = texts.select("doc_id", F.inline(packing.token_pieces(F.col("text"), ranks, 32, 0))).withColumn("group", F.lit("x"))
    packed = packing.pack(spark, pieces, 32).collect()
    assert sorted(r.length for r in packed) == sorted([1, 1] + 2 * [(101 - 1) % 32 + 1, 32, 32, 32]) and packed[0].group == "x"
    assert packing.pack(spark, pieces.limit(0), 32).count() == 0


def test_template_sees_the_whole_conversation(spark):
    # Made up for the test: a long conversation, and a template that names its first turn in each.
    rows = [(1, i, "system" if i == 0 else "user", f"text {i}") for i in range(50)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = chat_format.format_conversations(turns, lambda turns: "".join(f"<{turns[0][0]}>{text}" for _, text in turns)).collect()
    assert [r.formatted for r in got] == [f"<system>text {i}" for i in range(50)]
