"""Chat turns as training text, with attachments and a loss mask, and the way back.

A turn's content is a list of typed parts. A visitor flattens them into one
text in which every image, audio clip and document leaves a placeholder; the
attachments are listed beside it, with the tokens that each will expand to.
A turn reads

    ### role: content</turn>

and a conversation is its turns in order. Control strings within contents and
roles are escaped with backslashes, so no text can open or close a turn.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.text import slices

TURN_END = "</turn>\n"
PART = "type string, text string, ref string, width int, height int, seconds double, pages int"
#: Tokens that attachments expand to: one for each square of an image, and so many a second or page.
IMAGE_SQUARE, AUDIO_TOKENS_A_SECOND, DOCUMENT_TOKENS_A_PAGE = 28, 25, 600

_CONTROL = re.compile(r"\\|###|</turn>|<\|")
_IN_ROLE = re.compile(r"\\|###|</turn>|<\||:|\n")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"### ((?:[^\\:]++|\\.)*+): ((?:[^\\<]++|\\.|<(?!/turn>))*+)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


class PartVisitor:
    """Flattens the typed parts of one turn, in order."""

    def __init__(self):
        self.pieces: list[str] = []
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['type']}", self.visit_unknown)(part)

    def visit_text(self, part: dict) -> None:
        self.pieces.append(escape(part["text"] or ""))

    def visit_image(self, part: dict) -> None:
        across, down = (math.ceil((part[side] or IMAGE_SQUARE) / IMAGE_SQUARE) for side in ("width", "height"))
        self._attach(part, across * down)

    def visit_audio(self, part: dict) -> None:
        self._attach(part, math.ceil((part["seconds"] or 0) * AUDIO_TOKENS_A_SECOND))

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part["pages"] or 1) * DOCUMENT_TOKENS_A_PAGE)

    def visit_unknown(self, part: dict) -> None:
        raise ValueError(f"no content part is of type {part['type']!r}")

    def _attach(self, part: dict, tokens: int) -> None:
        self.attachments.append({"type": part["type"], "ref": part["ref"], "tokens": tokens})
        self.pieces.append(f"<|{part['type']}|>")


FORMATTED = pa.schema({
    "formatted": pa.string(), "loss_start": pa.int32(), "loss_end": pa.int32(),
    "attachments": pa.list_(pa.struct({"type": pa.string(), "ref": pa.string(), "tokens": pa.int64()})),
    "attachment_tokens": pa.int64()})


def format_turn(role: str | None, parts: list[dict] | None) -> dict:
    """One turn; the part between loss_start and loss_end is what an assistant said."""
    visitor = PartVisitor()
    for part in parts or []:
        visitor.visit(part)
    role = role or ""
    head = "### " + _IN_ROLE.sub(lambda m: "\\" + m[0], role) + ": "
    content = "".join(visitor.pieces)
    end = len(head) + (len(content) if role == "assistant" else 0)
    return {"formatted": head + content + TURN_END, "loss_start": len(head), "loss_end": end,
            "attachments": visitor.attachments, "attachment_tokens": sum(a["tokens"] for a in visitor.attachments)}


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, content) of each turn in a formatted text. Placeholders stay as they are."""
    turns, at = [], 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found:
            raise ValueError(f"no turn begins at character {at}")
        turns.append((unescape(found[1]), unescape(found[2])))
        at = found.end()
    return turns


def _format(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        rows = [format_turn(*turn) for turn in zip(part.column("role").to_pylist(), part.column("parts").to_pylist())]
        made = pa.RecordBatch.from_pylist(rows, FORMATTED)
        yield pa.RecordBatch.from_arrays([part.column("conv_id"), part.column("turn"), *made.columns],
                                         ["conv_id", "turn", *FORMATTED.names])


def format_turns(turns: DataFrame) -> DataFrame:
    """Format each row of ``turns``: conv_id, turn, role, and either parts or text.

    ``parts`` is an array of structs as in PART; a ``text`` column counts as one
    text part. Null contents and roles are empty. Each row becomes one row, so a
    conversation of any length is formatted by many tasks; its full text is the
    column ``formatted`` in order of turn. Other columns are ignored.
    """
    if "parts" not in turns.columns:
        turns = turns.withColumn("parts", F.from_json(F.to_json(F.array(F.struct(
            F.lit("text").alias("type"), F.coalesce("text", F.lit("")).alias("text")))), f"array<struct<{_typed(PART)}>>"))
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "parts").mapInArrow(
        _format, "conv_id long, turn long, formatted string, loss_start int, loss_end int, "
                 "attachments array<struct<type:string,ref:string,tokens:bigint>>, attachment_tokens long")


def _typed(fields: str) -> str:
    return ",".join(":".join(field.split()) for field in fields.split(", "))


class _Digest:
    """What one conversation holds, read turn by turn."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss = conv_id, sha256(), sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = self.attachment_tokens = 0

    def add(self, formatted: str, start: int, end: int, tokens: int) -> None:
        for role, content in parse_turns(formatted):
            self.n_turns += 1
            self.turns.update(f"{role}\n{content}\n".encode())
        said = unescape(formatted[start:end])
        self.loss.update(said.encode())
        self.loss_chars += len(said)
        self.formatted_chars += len(formatted)
        self.attachment_tokens += tokens

    def row(self) -> dict:
        return {"conv_id": self.conv_id, "n_turns": self.n_turns, "turns_sha256": self.turns.hexdigest(),
                "loss_chars": self.loss_chars, "loss_sha256": self.loss.hexdigest(),
                "formatted_chars": self.formatted_chars, "attachment_tokens": self.attachment_tokens}


DIGESTS = pa.schema({"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(),
                     "loss_sha256": pa.string(), "formatted_chars": pa.int64(), "attachment_tokens": pa.int64()})


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive in order, so only a conversation's running digest is held, not its turns."""
    current: _Digest | None = None
    for part in slices(batches, 2048):
        done = []
        for conv_id, *turn in zip(*(c.to_pylist() for c in part.columns)):
            if current is None or current.conv_id != conv_id:
                if current:
                    done.append(current.row())
                current = _Digest(conv_id)
            current.add(*turn)
        yield pa.RecordBatch.from_pylist(done, DIGESTS)
    if current:
        yield pa.RecordBatch.from_pylist([current.row()], DIGESTS)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back and sum up each conversation.

    Returns conv_id, n_turns, turns_sha256 (role, line break, content, line break
    of each turn), loss_chars and loss_sha256 (all that assistants said),
    formatted_chars and attachment_tokens. Turns with equal numbers are taken in
    order of their formatted text; rows without a conv_id form one conversation.
    """
    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
            .select("conv_id", "formatted", "loss_start", "loss_end", "attachment_tokens")
            .mapInArrow(_digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                 "loss_sha256 string, formatted_chars long, attachment_tokens long"))
