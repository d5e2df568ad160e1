"""Chat formatting with typed content parts.

A turn's content is a list of parts: text, image, audio or document.  A
visitor flattens them in order: text is escaped, any other part becomes a
placeholder whose reference and expanded token count are recorded.  The
formatted conversation is kept as one block per turn, so its length has no
bound; the blocks in order of ``position`` are its text.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BEGIN = "<s>"
#: Marks around a turn of each known role.
MARKS = {"system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("[OUT]", "</s>")}
#: Marks around the name and the text of any other role.
NAMED = ("[ROLE]", "[SAYS]", "[/ROLE]")
PLACEHOLDERS = {"image": "[IMAGE]", "audio": "[AUDIO]", "document": "[DOCUMENT]"}
#: What follows the first character of every control string above.
TAILS = r"(?=/?s>|/?(?:SYS|INST|ROLE)\]|(?:OUT|SAYS|IMAGE|AUDIO|DOCUMENT)\])"
CONTROL = re.compile(r"([<\[]\\*)" + TAILS)
ESCAPED = re.compile(r"([<\[]\\*)\\" + TAILS)
TURN = re.compile(r"(?:<s>)?(?:\[SYS\](?P<system>.*?)\[/SYS\]|\[INST\](?P<user>.*?)\[/INST\]|"
                  r"\[OUT\](?P<assistant>.*?)</s>|\[ROLE\](?P<name>.*?)\[SAYS\](?P<other>.*?)\[/ROLE\])", re.S)

PART_TYPE = ("array<struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>>")
BLOCK_SCHEMA = ("conv_id long, position long, block string, loss_start long, loss_end long, "
                "attachments array<struct<kind:string,ref:string,tokens:long,at:long>>")
ATTACHMENTS = pa.list_(pa.struct([("kind", pa.string()), ("ref", pa.string()), ("tokens", pa.int64()),
                                  ("at", pa.int64())]))


def escape(text: str) -> str:
    """Put a backslash into each control string, after those already there; ``unescape`` takes one out."""
    return CONTROL.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


class PartVisitor:
    """Flattens one turn's parts; ``patch`` pixels, ``rate`` a second and ``page`` tokens set the expansion."""

    def __init__(self, patch: int = 28, rate: float = 12.5, page: int = 256):
        self.patch, self.rate, self.page = patch, rate, page

    def visit(self, parts: list[dict]) -> tuple[str, list[dict]]:
        out, attached, at = [], [], 0
        for part in filter(None, parts):
            attachment = part["type"] in PLACEHOLDERS
            piece = PLACEHOLDERS[part["type"]] if attachment else escape(part["text"] or "")
            if attachment:
                tokens = getattr(self, f"visit_{part['type']}")(part)
                attached.append({"kind": part["type"], "ref": part["ref"], "tokens": tokens, "at": at})
            out.append(piece)
            at += len(piece)
        return "".join(out), attached

    def visit_image(self, part: dict) -> int:
        return math.ceil((part["width"] or 0) / self.patch) * math.ceil((part["height"] or 0) / self.patch)

    def visit_audio(self, part: dict) -> int:
        return math.ceil((part["seconds"] or 0) * self.rate)

    def visit_document(self, part: dict) -> int:
        return (part["pages"] or 0) * self.page


def format_conversations(turns: DataFrame, parts_col: str | None = None) -> DataFrame:
    """One row per turn: conv_id, position, block, loss span and attachments.

    ``turns`` has conv_id, turn, role and text, or in ``parts_col`` a list of
    typed parts.  ``loss_start`` and ``loss_end`` bound an assistant's text in
    its block (code points), and are null for other roles.  Turns are ordered
    by turn, nulls first, repeated numbers by role and content; repeated rows
    are turns of their own.  A part of any other type, or of none, counts as
    text.  Null text is empty, a null role is a role without
    a name, and rows without conv_id form one conversation.  An empty table
    gives an empty result; extra columns are ignored.
    """
    if parts_col:
        parts = turns[parts_col].cast(PART_TYPE)
    else:
        parts = F.array(F.struct(F.lit("text"), turns["text"], *[F.lit(None)] * 5)).cast(PART_TYPE)
    rows = turns.select(turns["conv_id"].cast("long").alias("conv_id"), turns["turn"].cast("long").alias("turn"),
                        F.coalesce(turns["role"], F.lit("")).alias("role"),
                        F.coalesce(parts, F.array().cast(PART_TYPE)).alias("parts"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "parts")
    return ordered.mapInArrow(_blocks, BLOCK_SCHEMA)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    visitor, last, position = PartVisitor(), object(), 0
    for batch in batches:
        rows = []
        for conv, role, parts in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "parts"))):
            position = position + 1 if conv == last else 0
            begin, last = "" if position else BEGIN, conv
            text, attached = visitor.visit(parts)
            if role in MARKS:
                before, after = begin + MARKS[role][0], MARKS[role][1]
            else:
                before, after = begin + NAMED[0] + escape(role) + NAMED[1], NAMED[2]
            for a in attached:
                a["at"] += len(before)
            loss = (len(before), len(before) + len(text)) if role == "assistant" else (None, None)
            rows.append((conv, position, before + text + after, *loss, attached))
        columns = list(zip(*rows)) or [()] * 6
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(),
                                                      ATTACHMENTS))],
            names=["conv_id", "position", "block", "loss_start", "loss_end", "attachments"])


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn in formatted text, placeholders left as they are."""
    turns = []
    for m in TURN.finditer(formatted):
        role = unescape(m["name"]) if m["name"] is not None else m.lastgroup
        turns.append((role, unescape(m["other"] if m["name"] is not None else m[m.lastgroup])))
    return turns


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of conversations whose blocks come in order; one conversation's running state is held."""
    state = None

    def row() -> dict:
        return {"conv_id": state["conv"], "n_turns": state["turns"], "turns_sha256": state["all"].hexdigest(),
                "loss_chars": state["loss"], "loss_sha256": state["learned"].hexdigest(),
                "formatted_chars": state["chars"]}

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    for batch in batches:
        done = []
        for conv, position, block, start, end in zip(*(batch.column(i).to_pylist() for i in range(5))):
            if position == 0:
                if state:
                    done.append(row())
                state = {"conv": conv, "turns": 0, "all": hashlib.sha256(), "loss": 0, "learned": hashlib.sha256(),
                         "chars": 0}
            for role, text in read_turns(block):
                state["turns"] += 1
                state["all"].update(f"{role}\n{text}\n".encode())
            if start is not None:
                learned = unescape(block[start:end])
                state["loss"] += len(learned)
                state["learned"].update(learned.encode())
            state["chars"] += len(block)
        yield pa.RecordBatch.from_pylist(done, schema)
    if state:
        yield pa.RecordBatch.from_pylist([row()], schema)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation: turns, text under the loss mask and size, read back from its formatted blocks."""
    return format_conversations(turns).mapInArrow(
        _digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                  "formatted_chars long")
