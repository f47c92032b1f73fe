"""Formatting conversations for training, with a loss mask found by rendering.

The chat template is a black box that renders a list of turns. Each turn's span
is found by rendering the conversation up to the turn before it and up to the
turn itself and comparing the two outputs: what the second adds is the turn. If
the first is not a prefix of the second, the template rewrites history, and no
mask over its output can be trusted; such turns are marked.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice, zip_longest
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

Turn = tuple[str, str]  # role and text
LOOKBACK = 32
TRAINED_ROLE = "assistant"

_CONTROL, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Puts a backslash into every control opening ``<|``, and one more where there are some."""
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def chat_markup(turns: Sequence[Turn]) -> str:
    """The default template: each turn between control marks, below its role."""
    heads = [escape(role.replace("\\", "\\\\").replace("\n", "\\n")) for role, _ in turns]
    return "".join(f"<|im_start|>{head}\n{escape(text)}<|im_end|>\n" for head, (_, text) in zip(heads, turns, strict=True))


def read_turn(formatted: str) -> Turn:
    """Role and text back from one turn of the default template."""
    head, text = _TURN.fullmatch(formatted).groups()
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(head))
    return role, unescape(text)


class Span(NamedTuple):
    formatted: str
    text_start: int
    text_end: int
    rewrites_history: bool


def locate_turn(render: Callable[[Sequence[Turn]], str], before: Sequence[Turn], turn: Turn) -> Span:
    """What ``turn`` adds after ``before``, and where its text lies in that.

    Two renderings with different one-letter texts first differ where the text
    starts; what follows the letter is what follows the text.
    """
    known = render(before)
    whole, a, b = (render([*before, (turn[0], text)]) for text in (turn[1], "a", "b"))
    start = next((i for i, (x, y) in enumerate(zip_longest(a, b)) if x != y), len(a))
    end = max(start, len(whole) - (len(a) - start - 1))
    from_ = len(known) if whole.startswith(known) else 0
    return Span(whole[from_:], start - from_, end - from_, from_ < len(known))


def format_conversations(turns: DataFrame, render: Callable[[Sequence[Turn]], str] = chat_markup, turns_alone: bool = False) -> DataFrame:
    """One row per turn of ``turns`` (conv_id, turn, role, text), formatted.

    ``formatted`` is what the turn adds to its conversation; ``start`` is where
    that begins in the whole conversation. The turn's text lies from
    ``text_start`` to ``text_end`` in ``formatted``, and ``in_loss`` says whether
    to train on it. ``rewrites_history`` marks turns whose template changed
    earlier output; their ``formatted`` is the whole rendering.

    Turns go by ``turn``, equal or null ones by role and text; null roles and
    texts count as empty, and rows with a null id form one conversation. A
    conversation's rows come out together and in order. Other columns are left out.

    The template is given all turns so far, so time and memory grow with a
    conversation. ``turns_alone`` declares that it formats each turn without
    regard to the others, as ``chat_markup`` does; then the last ``LOOKBACK``
    turns are its history, and neither grows.
    """
    kept = LOOKBACK if turns_alone or render is chat_markup else 0  # 0 keeps all
    rows = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    rows = rows.sortWithinPartitions("conv_id", "turn", "role", "text")
    fields = "turn long, role string, formatted string, start long, text_start long, text_end long, in_loss boolean, rewrites_history boolean"
    added = T._parse_datatype_string(fields)
    schema = T.StructType([turns.schema["conv_id"], *added.fields])

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, history, at, number = object(), [], 0, 0
        for batch in batches:
            out = []
            for conv_id, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if conv_id != current:
                    current, history, at, number = conv_id, [], 0, 0
                turn = (role or "", text or "")
                span = locate_turn(render, history, turn)
                out.append((conv_id, number, turn[0], span.formatted, at, span.text_start, span.text_end, turn[0] == TRAINED_ROLE, span.rewrites_history))
                history = [*history, turn][-kept:]
                at, number = at + len(span.formatted), number + 1
            types = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string(), *[pa.int64()] * 3, pa.bool_(), pa.bool_()]
            columns = zip(*out, strict=True) if out else [[]] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=schema.fieldNames())

    return rows.mapInArrow(stream, schema)


def digests(formatted: DataFrame) -> DataFrame:
    """One row per conversation of ``format_conversations``, read back from what it wrote.

    ``turns_sha256`` covers role and text of each turn, a line feed after each;
    ``loss_chars`` and ``loss_sha256`` all text under the loss mask, in order;
    ``formatted_chars`` is the whole length. Relies on the order in which the
    turns come, so apply it to that result as it is.
    """
    fields = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    schema = T.StructType([formatted.schema["conv_id"], *T._parse_datatype_string(fields).fields])
    columns = ("conv_id", "formatted", "text_start", "text_end", "in_loss")

    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch[c].to_pylist() for c in columns), strict=True)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for conv_id, rows in groupby(turns(batches), key=itemgetter(0)):
            all_, loss, n, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for _, text, start, end, in_loss in rows:
                all_.update("{}\n{}\n".format(*read_turn(text)).encode())
                if in_loss:
                    trained = unescape(text[start:end])
                    loss.update(trained.encode())
                    loss_chars += len(trained)
                n, chars = n + 1, chars + len(text)
            yield [conv_id, n, all_.hexdigest(), loss_chars, loss.hexdigest(), chars]

    def batched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = summarise(batches)
        while block := list(islice(rows, 1000)):
            arrays = [pa.array(c, t) for c, t in zip(zip(*block, strict=True), to_arrow_schema(schema).types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.fieldNames())

    return formatted.select(*columns).mapInArrow(batched, schema)
