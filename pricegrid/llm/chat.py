"""Conversations as training text that can be parsed back exactly.

A conversation is rendered as a run of turns:

    [INST]role, newline, text[/INST]     for every role but the assistant
    <s>text</s>                          for the assistant; this text is trained on

A text may not hold one of the four control strings. Each turn is parsed back as
it is rendered and compared with its source; where they differ, the text is
escaped (a backslash after the first character of a control string) and tried
again, until they are identical.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegrid.llm.store import python_ready

PART_CHARS = 1_000_000  # a longer conversation goes on in another row, after a whole turn

_CONTROL = r"(?:<s>|</s>|\[INST\]|\[/INST\])"
_TEXT = rf"[^<\[]*+(?:(?!{_CONTROL})[<\[][^<\[]*+)*+"  # possessive: a long turn leaves nothing to go back to
_TURN = re.compile(rf"<s>(?P<reply>{_TEXT})</s>|\[INST\](?P<role>[^\n]*)\n(?P<text>{_TEXT})\[/INST\]", re.S)
_ESCAPE = re.compile(r"([<\[])(\\*/?(?:s>|INST\]))")
_UNESCAPE = re.compile(r"([<\[])\\(\\*/?(?:s>|INST\]))")


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2", text)


def _role_out(role: str) -> str:
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def _role_in(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


def parse_turns(formatted: str) -> list[tuple[str, str]] | None:
    """The (role, text) of each turn, or None if ``formatted`` isn't a run of whole turns."""
    turns, at = [], 0
    while at < len(formatted):
        turn = _TURN.match(formatted, at)
        if not turn:
            return None
        at = turn.end()
        reply = turn["reply"]
        turns.append((_role_in(turn["role"]), unescape(turn["text"])) if reply is None else ("assistant", unescape(reply)))
    return turns


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """The rendered turn, and where the text that is trained on begins and ends in it (0, 0: nowhere)."""
    content = text
    while True:
        if role == "assistant":
            formatted, span = f"<s>{content}</s>", (3, 3 + len(content))
        else:
            formatted, span = f"[INST]{_role_out(role)}\n{content}[/INST]", (0, 0)
        if parse_turns(formatted) == [(role, text)]:
            return formatted, *span
        content = escape(content)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _format(batches: Iterator[pa.RecordBatch], part_chars: int) -> Iterator[pa.RecordBatch]:
    kinds = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def row(conv: int | None, part: int, turns: list[str], spans: list[tuple[int, int]]) -> pa.RecordBatch:
        loss = pa.array([[{"start": a, "end": b} for a, b in spans]], pa.list_(kinds))
        return pa.RecordBatch.from_arrays([pa.array([conv], pa.int64()), pa.array([part], pa.int32()), pa.array(["".join(turns)]), loss], names=["conv", "part", "formatted", "loss"])

    current, part, turns, spans, length = None, 0, [], [], 0
    for conv, role, text in _rows(batches):
        if turns and (conv != current or length > part_chars):
            yield row(current, part, turns, spans)
            part, turns, spans, length = part + 1, [], [], 0
        if conv != current:
            current, part = conv, 0
        turn, start, end = render_turn(role, text)
        if role == "assistant":
            spans.append((length + start, length + end))
        turns.append(turn)
        length += len(turn)
    if turns:
        yield row(current, part, turns, spans)


def format_chats(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", part_chars: int = PART_CHARS
) -> DataFrame:
    """(id, part, formatted, loss): each conversation's turns in order, and the spans of characters to train on.

    Null roles and texts are empty, null turn numbers come first, rows with
    equal turn numbers are ordered by role and text and all kept. Rows without a
    conversation id form one conversation. A task streams its conversations in
    order and holds one part of one of them.
    """
    columns = [F.col(id_col).cast("bigint").alias("conv"), F.col(turn_col).alias("turn")]
    columns += [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((role_col, "role"), (text_col, "text"))]
    ordered = python_ready(turns).select(*columns).repartition("conv").sortWithinPartitions("conv", "turn", "role", "text")
    schema = "conv bigint, part int, formatted string, loss array<struct<start: bigint, end: bigint>>"
    return ordered.select("conv", "role", "text").mapInArrow(lambda batches: _format(batches, part_chars), schema).withColumnRenamed("conv", id_col)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    done: list[tuple] = []
    state = None

    def close() -> None:
        conv, n, turns, chars, loss, length = state
        done.append((conv, n, turns.hexdigest(), chars, loss.hexdigest(), length))

    def batch() -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done, strict=True), kinds, strict=True)], names=names)

    for conv, formatted, spans in _rows(batches):
        if state is None or state[0] != conv:
            if state:
                close()
            state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
        turns = parse_turns(formatted)
        if turns is None:
            raise ValueError(f"conversation {conv} can't be parsed")
        for role, text in turns:
            state[2].update(f"{role}\n{text}\n".encode())
        for span in spans:
            text = unescape(formatted[span["start"] : span["end"]])
            state[3] += len(text)
            state[4].update(text.encode())
        state[1] += len(turns)
        state[5] += len(formatted)
        if len(done) >= 5000:
            yield batch()
            done.clear()
    if state:
        close()
        yield batch()


def digest_chats(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """What parsing ``formatted`` conversations gives back: per conversation the number and digest of its turns, and of the text trained on."""
    ordered = python_ready(formatted).select(F.col(id_col).alias("conv"), "part", "formatted", "loss").repartition("conv").sortWithinPartitions("conv", "part")
    schema = "conv bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return ordered.select("conv", "formatted", "loss").mapInArrow(_digest, schema).withColumnRenamed("conv", id_col)
