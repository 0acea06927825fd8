"""Render conversations as training text that provably reads back to the same turns.

The grammar of the template is

    conversation = turn*
    turn         = "<|im_start|>" role "\\n" text "<|im_end|>" "\\n"

Each turn is rendered, parsed again by the deterministic parser below and
compared with its source. Where they differ, conflicting content is escaped,
first the control strings, then also whatever looks like an escape, until both
are identical. A text without such content is never changed.

An escape is a backslash between ``<`` and ``|``; the parser takes one away
again. Roles, which end at a line feed, escape backslashes and line feeds too.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame

from tradewind.llm.ordered import in_turn_order
from tradewind.operators.ordered_groups import stream_groups

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
#: Conversations longer than this many characters are returned in several pieces, each of whole turns.
PIECE_CHARS = 1 << 20

FORMATTED = "conv_id bigint, piece int, formatted string, loss array<struct<start:int,end:int>>"

_ESCAPED = re.compile(r"<\\(\\*\|)")
_LOOKALIKE = re.compile(r"<(\\*\|)")
_ROLE_ESCAPE = re.compile(r"\\(.)", re.DOTALL)


class GrammarError(ValueError):
    """The text is not a sequence of turns."""


def _plain_role(written: str) -> str:
    return _ROLE_ESCAPE.sub(lambda m: "\n" if m[1] == "n" else m[1], written)


def plain_text(written: str) -> str:
    """A turn's text without the escapes of the template."""
    return _ESCAPED.sub(r"<\1", written)


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """The turns of a rendered conversation: role, text, and where the written text starts and ends."""
    turns, at = [], 0
    while at < len(formatted):
        line = formatted.find("\n", at)
        end = formatted.find(END, at)
        if not formatted.startswith(START, at) or not at < line < end or formatted.find(START, at + 1, end) >= 0:
            raise GrammarError(f"no turn at character {at}")
        if not formatted.startswith("\n", end + len(END)):
            raise GrammarError(f"no line feed after the turn that ends at character {end}")
        turns.append((_plain_role(formatted[at + len(START) : line]), plain_text(formatted[line + 1 : end]), line + 1, end))
        at = end + len(END) + 1
    return turns


def _escape_controls(text: str) -> str:
    return text.replace(START, "<\\" + START[1:]).replace(END, "<\\" + END[1:])


def _escape_lookalikes(text: str) -> str:
    return _LOOKALIKE.sub(r"<\\\1", text)


def _escape_role(role: str) -> str:
    return role.replace("\\", "\\\\").replace("\n", "\\n").replace("<|", "<\\|")


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn as written, and where its text starts and ends; parsing it gives exactly ``role`` and ``text``."""
    written_role = role if _plain_role(role) == role and "\n" not in role and "<|" not in role else _escape_role(role)
    for escape in (str, _escape_controls, _escape_lookalikes):
        written = f"{START}{written_role}\n{escape(text)}{END}\n"
        try:
            read = parse(written)
        except GrammarError:
            continue
        if len(read) == 1 and read[0][:2] == (role, text):
            return written, read[0][2], read[0][3]
    raise GrammarError("a turn cannot be written so that it reads back")


def _render(conv_id: int, turns: Iterator[tuple]) -> Iterator[tuple]:
    piece, written, length, loss = 0, [], 0, []
    for _, role, text in turns:
        if length >= PIECE_CHARS:
            yield conv_id, piece, "".join(written), loss
            piece, written, length, loss = piece + 1, [], 0, []
        turn, start, end = render_turn(role or "", text or "")
        if role == LEARNED_ROLE:
            loss.append({"start": length + start, "end": length + end})
        written.append(turn)
        length += len(turn)
    yield conv_id, piece, "".join(written), loss


def format_conversations(turns: DataFrame) -> DataFrame:
    """Training text of each conversation in ``turns(conv_id, turn, role, text)``.

    Returns ``conv_id, piece, formatted, loss``: ``loss`` lists the spans (in
    code points of ``formatted``) on which a model is to be trained, the texts of
    the role ``assistant``. Almost every conversation is one piece; a very long
    one has several, to be read one after another. The pieces of a conversation
    follow each other in one partition.

    Turns come in the order of ``turn``, nulls first; equal ones by role and
    text, and repeated rows stay. Null roles and texts count as empty. Further
    columns are ignored. No turns: no rows.
    """
    return stream_groups(in_turn_order(turns), "conv_id", FORMATTED, _render)


def _read_back(conv_id: int, pieces: Iterator[tuple]) -> Iterator[tuple]:
    said, learned = hashlib.sha256(), hashlib.sha256()
    n_turns = learned_chars = formatted_chars = 0
    for _, formatted, loss in pieces:
        formatted_chars += len(formatted)
        for role, text, _, _ in parse(formatted):
            n_turns += 1
            said.update(f"{role}\n{text}\n".encode())
        for span in loss:
            text = plain_text(formatted[span["start"] : span["end"]])
            learned_chars += len(text)
            learned.update(text.encode())
    yield conv_id, n_turns, said.hexdigest(), learned_chars, learned.hexdigest(), formatted_chars


def read_back(formatted: DataFrame) -> DataFrame:
    """What a reader of formatted conversations recovers: number and digest of the turns and of the text under the loss.

    ``formatted`` is the result of ``format_conversations``, or its rows with
    the pieces of each conversation in order in one partition.
    """
    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return stream_groups(formatted.select("conv_id", "piece", "formatted", "loss"), "conv_id", schema, _read_back)
