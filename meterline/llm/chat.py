"""Chat formatting that can be read back exactly.

    formatted    := turn*
    turn         := "<s>" text " </s>"                       an assistant's turn
                  | "[INST]" text " [/INST]"                 a user's turn
                  | "[INST]" role " [ROLE]" text " [/INST]"  any other role's turn

A control string inside a text or role is escaped by a backslash before it. Texts are
escaped only where needed: a rendered turn is parsed again, compared with its source and
escaped until the two agree.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

_CONTROL = r"<s>|</s>|\[INST\]|\[/INST\]|\[ROLE\]"
_marked = re.compile(rf"(\\*)({_CONTROL})")
_escaped = re.compile(rf"\\(\\*)({_CONTROL})")
_control = re.compile(rf"(?<!\\)({_CONTROL})")

ASSISTANT, USER = "assistant", "user"


def escape(text: str) -> str:
    return _marked.sub(r"\\\1\2", text)


def unescape(text: str) -> str:
    return _escaped.sub(r"\1\2", text)


def parse(formatted: str) -> list[tuple[str, str, int, int]] | None:
    """(role, text, start, end) of each turn; None if the string is not of the grammar.

    start and end bound the still escaped text in the string.
    """
    parts = _control.split(formatted)
    turns, at, k = [], 0, 0
    while k + 1 < len(parts):
        between, mark = parts[k], parts[k + 1]
        if between or mark not in ("<s>", "[INST]") or k + 3 >= len(parts):
            return None
        role, close = (ASSISTANT, "</s>") if mark == "<s>" else (USER, "[/INST]")
        at += len(mark)
        body, end = parts[k + 2], parts[k + 3]
        k += 4
        if end == "[ROLE]" and mark == "[INST]" and body.endswith(" ") and k + 1 < len(parts):
            role = unescape(body[:-1])
            at += len(body) + len(end)
            body, end = parts[k], parts[k + 1]
            k += 2
        if end != close or not body.endswith(" "):
            return None
        turns.append((role, unescape(body[:-1]), at, at + len(body) - 1))
        at += len(body) + len(end)
    return None if parts[-1] else turns


def render(role: str, text: str) -> tuple[str, int, int]:
    """A turn as formatted text, and where its escaped text starts and ends."""
    source = [(role, text)]
    named, body = role, text
    for _ in range(2):
        if role == ASSISTANT:
            formatted = f"<s>{body} </s>"
        elif role == USER:
            formatted = f"[INST]{body} [/INST]"
        else:
            formatted = f"[INST]{named} [ROLE]{body} [/INST]"
        turns = parse(formatted)
        if turns and [t[:2] for t in turns] == source:
            return formatted, *turns[0][2:]
        named, body = escape(role), escape(text)
    raise ValueError(f"a turn can't be read back: {source!r}")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format every turn; a conversation's text is its turns' `formatted`, joined in row order.

    Rows come sorted by conv_id, turn, role and text (nulls first) within each partition, and
    a conversation is never split over partitions, so one of any length can be read as a
    stream. Null roles and texts count as empty, repeated rows as turns of their own. Other
    columns are ignored.

    Returns conv_id, turn, formatted, and loss_start and loss_end: the part of `formatted`
    to learn from, which is an assistant's text; elsewhere both are 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles, texts = batch["role"].to_pylist(), batch["text"].to_pylist()
            turns = [render(r or "", t or "") for r, t in zip(roles, texts)]
            learn = [r == ASSISTANT for r in roles]
            starts, ends = ([t[k] if own else 0 for t, own in zip(turns, learn)] for k in (1, 2))
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["turn"], pa.array([t[0] for t in turns], pa.string()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())],
                ["conv_id", "turn", "formatted", "loss_start", "loss_end"],
            )

    rows = conversations.selectExpr("CAST(conv_id AS LONG) AS conv_id", "CAST(turn AS LONG) AS turn", "role", "text")
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return rows.mapInArrow(run, "conv_id long, turn long, formatted string, loss_start long, loss_end long")


class _Digest:
    def __init__(self) -> None:
        self.turns = self.loss_chars = self.chars = 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int, end: int) -> None:
        for role, text, *_ in parse(formatted) or ():
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode())
        learnt = unescape(formatted[start:end])
        self.loss.update(learnt.encode())
        self.loss_chars += len(learnt)
        self.chars += len(formatted)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the output of `format_conversations` says when read back, by conversation.

    Returns conv_id, n_turns, turns_sha256 (of role, newline, text, newline for each turn),
    loss_chars and loss_sha256 (of all text to learn from) and formatted_chars.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, digest, done = None, None, []

        def flush() -> pa.RecordBatch:
            columns = list(zip(*done)) or [()] * len(names)
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        def close() -> None:
            if digest:
                done.append((own, digest.turns, digest.all.hexdigest(), digest.loss_chars, digest.loss.hexdigest(), digest.chars))

        for batch in batches:
            for conv_id, text, start, end in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))):
                if digest is None or conv_id != own:
                    close()
                    own, digest = conv_id, _Digest()
                digest.add(text, start, end)
            yield flush()
        close()
        yield flush()

    return formatted.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
