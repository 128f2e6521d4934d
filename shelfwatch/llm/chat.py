"""Chats as training text, rebuilt from a log of events.

A log has the columns conv_id, seq, turn, kind, role and text. It is dealt by conversation and
sorted by seq, and each conversation's events are folded into its final messages:

- ``message``: a new message. Any other or missing kind counts as this one.
- ``delta``: a streamed piece, added to the newest message of that turn, or a new message.
- ``edit``: another text for the newest message of that turn. What came after it goes.
- ``regenerate``: as an edit; its text may be missing, when deltas bring it.

Messages are then written one after the other between marks of their role. Marks that occur in
a text get a backslash after their first character, and one more if they have some already, so
that the messages can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What goes before and after the text of each role. Other roles use the last entry, with their name on a line before the text.
MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>"), None: ("<<ROLE>>", "<</ROLE>>")}
#: The role whose texts a model learns to write.
LEARNT = "assistant"

_ALL = [mark for pair in MARKS.values() for mark in pair]
_PLAIN = re.compile("|".join(rf"{re.escape(m[0])}(?=\\*{re.escape(m[1:])})" for m in _ALL))
_ESCAPED = re.compile("|".join(rf"({re.escape(m[0])})\\(?=\\*{re.escape(m[1:])})" for m in _ALL))
_ROWS = 256


def escape(text: str) -> str:
    return _PLAIN.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][:-1], text)


def fold(messages: list[list], turn: int | None, kind: str | None, role: str | None, text: str | None) -> None:
    """Apply one event to the messages so far: lists of turn, role and pieces of text."""
    at = next((i for i in reversed(range(len(messages))) if messages[i][0] == turn), None) if kind in ("delta", "edit", "regenerate") else None
    if at is None:
        messages.append([turn, role or "", [text or ""]])
    elif kind == "delta":
        messages[at][2].append(text or "")
    else:
        messages[at][2] = [text or ""]
        del messages[at + 1 :]


def render(messages: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of a chat, and where in it the texts to learn stand: start and length in characters."""
    parts, spans, size = [], [], 0
    for role, text in messages:
        known = role is not None and role in MARKS
        before, after = MARKS[role if known else None]
        head, body = before + ("" if known else escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"), escape(text)
        if role == LEARNT:
            spans.append((size + len(head), len(body)))
        parts += [head, body, after]
        size += len(head) + len(body) + len(after)
    return "".join(parts), spans


def parse(chat: str) -> list[tuple[str, str]]:
    """The messages of a rendered chat."""
    messages, at = [], 0
    while at < len(chat):
        role, (before, after) = next((r, m) for r, m in MARKS.items() if chat.startswith(m[0], at))
        end = chat.index(after, at + len(before))
        text = chat[at + len(before) : end]
        if role is None:
            role, text = text.split("\n", 1)
            role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
        messages.append((role, unescape(text)))
        at = end + len(after)
    return messages


def _folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The conversations of sorted events, each held only while its events come."""
    done: list[dict] = []
    kind = pa.schema([("conv_id", pa.int64()), ("chat", pa.string()), ("learnt", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))])

    def close(conv: int | None, messages: list[list]) -> None:
        chat, spans = render([(role, "".join(text)) for _, role, text in messages])
        done.append({"conv_id": conv, "chat": chat, "learnt": [{"start": a, "length": n} for a, n in spans]})

    conv, messages = None, []
    for batch in batches:
        for event in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "kind", "role", "text")), strict=True):
            if messages and event[0] != conv:
                close(conv, messages)
                messages = []
            conv = event[0]
            fold(messages, *event[1:])
            if len(done) >= _ROWS:
                yield pa.RecordBatch.from_pylist(done, kind)
                done.clear()
    if messages:
        close(conv, messages)
    yield pa.RecordBatch.from_pylist(done, kind)


def chats(events: DataFrame) -> DataFrame:
    """A row for each conversation of a log: conv_id, ``chat`` and ``learnt``, the spans to learn.

    Events without a seq come first; equal ones are taken in the order of turn, role and text.
    Repeated events count each time. Null texts and roles are empty ones.
    """
    return (events.select(F.col("conv_id").cast("long").alias("conv_id"), "seq", F.col("turn").cast("long").alias("turn"), "kind", "role", "text")
            .repartition("conv_id").sortWithinPartitions("conv_id", "seq", "turn", "role", "text")
            .mapInArrow(_folded, "conv_id long, chat string, learnt array<struct<start long, length long>>"))


def digests(chat: Column, learnt: Column) -> Column:
    """What a rendered chat holds, read back from it: n_turns, turns_sha256, loss_chars, loss_sha256 and formatted_chars."""

    @F.arrow_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def read(chats: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(chats.to_pylist(), spans.to_pylist(), strict=True):
            turns = parse(text)
            loss = "".join(unescape(text[s["start"] : s["start"] + s["length"]]) for s in own)
            rows.append({
                "n_turns": len(turns), "turns_sha256": hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                "loss_chars": len(loss), "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(), "formatted_chars": len(text),
            })
        return pa.array(rows, pa.struct([("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))

    return read(chat, learnt)
