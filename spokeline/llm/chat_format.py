"""Conversations of many layouts in one chat format, and their reading.

Data sets keep the same things under different names: a prompt with its
response, an instruction with its output, a list of messages.  Each record is
JSON; the hash of its field paths says which layout it has, and the layout
says where its turns are.

The chat format marks each turn::

    <|im_start|>role
    text<|im_end|>

Texts may hold anything: a backslash is put between ``<`` and ``|`` wherever
they meet in a text, and taken out again when the chat is read.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cache
from hashlib import blake2b
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, types as T

from spokeline.llm.batches import with_text_columns

START, END, NEWLINE = "<|im_start|>", "<|im_end|>", "<|newline|>"
LEARNED_ROLE = "assistant"


@dataclass(frozen=True)
class Layout:
    """Where records of one kind keep their turns.

    ``turns`` lists roles with the fields of their text, in order; texts of
    several fields are joined by an empty line.  Otherwise ``messages`` is a
    list whose elements have the fields ``role`` and ``text``, and ``roles``
    translates role names.  Paths may go down by dots.  Fields in ``optional``
    may be missing.
    """

    name: str
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    messages: str = ""
    role: str = ""
    text: str = ""
    roles: dict[str, str] = field(default_factory=dict, hash=False)
    optional: tuple[str, ...] = ()

    def paths(self) -> list[str]:
        if self.messages:
            return [f"{self.messages}[]", f"{self.messages}[].{self.role}", f"{self.messages}[].{self.text}"]
        return [p for _, fields in self.turns for p in fields]

    def read(self, record: dict) -> list[tuple[str, str]]:
        if self.messages:
            found = [(_text(m.get(self.role)), _text(m.get(self.text))) for m in _at(record, self.messages) or []]
            return [(self.roles.get(role, role), text) for role, text in found]
        out = []
        for role, fields in self.turns:
            texts = [_at(record, p) for p in fields]
            if any(t is not None for t in texts):
                out.append((role, "\n\n".join(_text(t) for t in texts if t not in (None, "")) ))
        return out


LAYOUTS = (
    Layout("prompt and response", (("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",))),
           optional=("system",)),
    Layout("prompt and completion", (("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("instruction", (("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",))),
           optional=("system", "input")),
    Layout("messages", messages="messages", role="role", text="content",
           optional=("messages[]", "messages[].role", "messages[].content")),
    Layout("shared conversations", messages="conversations", role="from", text="value",
           roles={"human": "user", "gpt": "assistant"},
           optional=("conversations[]", "conversations[].from", "conversations[].value")),
)


def _at(record: dict, path: str):
    for name in path.split("."):
        record = record.get(name) if isinstance(record, dict) else None
    return record


def _text(value) -> str:
    return value if isinstance(value, str) else "" if value is None else json.dumps(value, ensure_ascii=False)


def field_paths(value, path: str = "") -> Iterator[str]:
    """Paths of all fields in a parsed record; ``[]`` stands for any element of a list."""
    if isinstance(value, dict):
        for name, inner in value.items():
            yield (own := f"{path}.{name}" if path else name)
            yield from field_paths(inner, own)
    elif isinstance(value, list):
        for inner in value:
            yield f"{path}[]"
            yield from field_paths(inner, f"{path}[]")


def fingerprint(paths: set[str]) -> str:
    return blake2b("\n".join(sorted(paths)).encode(), digest_size=8).hexdigest()


@cache
def _known(layouts: tuple[Layout, ...]) -> tuple[set[str], dict[str, Layout]]:
    """All paths that any layout names, and the layout of each fingerprint."""
    table = {}
    for layout in layouts:
        # A list's own path is there even if the list is empty.
        needed = {*layout.paths(), *([layout.messages] if layout.messages else [])}
        for n in range(len(layout.optional) + 1):
            for missing in combinations(layout.optional, n):
                table.setdefault(fingerprint(needed - set(missing)), layout)
    return {p for layout in layouts for p in [*layout.paths(), layout.messages] if p}, table


def canonical_turns(record: bytes, layouts: tuple[Layout, ...] = LAYOUTS) -> tuple[str | None, list[tuple[str, str]]]:
    """The layout's name and the ``(role, text)`` turns of a JSON record; no name and no turns if it has no known layout."""
    try:
        parsed = json.loads(record)
    except ValueError:
        return None, []
    known, table = _known(layouts)
    layout = table.get(fingerprint(known.intersection(field_paths(parsed))))
    if layout is None or layout.messages and not all(isinstance(m, dict) for m in _at(parsed, layout.messages) or []):
        return None, []
    return layout.name, layout.read(parsed)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text) if "|" in text else text


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text) if "|" in text else text


def write_chat(turns: Sequence[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The chat and the spans of it to learn from: what assistants say, without marks."""
    parts, learned, at = [], [], 0
    for role, text in turns:
        head, text = f"{START}{escape(role).replace('\n', NEWLINE)}\n", escape(text)
        if role == LEARNED_ROLE:
            learned.append((at + len(head), at + len(head) + len(text)))
        parts += [head, text, END, "\n"]
        at += len(head) + len(text) + len(END) + 1
    return "".join(parts), learned


def read_chat(chat: str) -> list[tuple[str, str]]:
    out = []
    for turn in chat.split(START)[1:]:
        role, _, text = turn.partition("\n")
        out.append((unescape(role.replace(NEWLINE, "\n")), unescape(text.removesuffix(f"{END}\n"))))
    return out


SPAN = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
TURN = T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])


def format_chats(records: DataFrame, record: str = "record", keep: Sequence[str] | None = None,
                 layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Chats of JSON records with any of the ``layouts``.

    New columns: ``layout`` (its name), ``chat`` and ``learned``, the spans of
    the chat, in characters, to learn from.  Fields that no layout names are
    ignored.  Null texts are empty.  A record that is null, not JSON or of no
    known layout keeps its row, with a null layout and an empty chat.  Repeated
    rows stay; an input column named like a new one is replaced.
    """
    fields = [T.StructField("layout", T.StringType()), T.StructField("chat", T.StringType()),
              T.StructField("learned", T.ArrayType(SPAN))]

    def make(_: pa.RecordBatch, texts: list[bytes]) -> Sequence:
        names, turns = zip(*[canonical_turns(t, layouts) for t in texts], strict=True)
        chats, learned = zip(*map(write_chat, turns), strict=True)
        return names, chats, [[{"start": a, "end": b} for a, b in spans] for spans in learned]

    return with_text_columns(records, record, fields, make, keep=keep)


def read_chats(chats: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """``turns`` of each ``chat`` and ``learned_text``, all text in its ``learned`` spans; both as first written."""
    fields = [T.StructField("turns", T.ArrayType(TURN)), T.StructField("learned_text", T.StringType())]

    def make(batch: pa.RecordBatch, texts: list[bytes]) -> Sequence:
        decoded = [t.decode() for t in texts]
        spans = batch.column(batch.schema.get_field_index("learned")).to_pylist()
        return ([[{"role": r, "text": t} for r, t in read_chat(chat)] for chat in decoded],
                ["".join(unescape(chat[s["start"]:s["end"]]) for s in own or []) for chat, own in zip(decoded, spans, strict=True)])

    return with_text_columns(chats, "chat", fields, make, keep=keep, reads=["learned"])
