r"""Chat turns as one marked-up text that reads back to the same turns.

The grammar of the text, with ``\`` making the next character literal::

    chat = { "### " role ": " text "</turn>\n" }

A role holds no bare ``:`` and a text no bare ``###`` or ``</turn>``.  Every turn
is rendered as it is and read back by the parser; where that doesn't return the
very turn, its conflicting content is escaped, first backslashes, then the
markers too, until it does.  Most turns therefore carry no escapes at all.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPEN, MIDDLE, CLOSE = "### ", ": ", "</turn>\n"

_TURN = re.compile(r"### ((?:[^\\:]|\\.)*): ((?:[^\\#<]|\\.|#(?!##)|<(?!/turn>))*)</turn>\n", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
# What each attempt escapes, from nothing to everything with a meaning.
_ATTEMPTS = (None, re.compile(r"\\"), re.compile(r"\\|:|#(?=##)|<(?=/turn>)"), re.compile(r"[\\:#<]"))


def parse_chat(text: str) -> list[tuple[str, str, int, int]]:
    """The turns of a rendered text: role, text, and where the (escaped) text begins and ends.

    Raises ValueError where the text doesn't follow the grammar.
    """
    turns, at = [], 0
    while at < len(text):
        found = _TURN.match(text, at)
        if found is None:
            raise ValueError(f"no turn at character {at}")
        turns.append((_ESCAPED.sub(r"\1", found[1]), _ESCAPED.sub(r"\1", found[2]), found.start(2), found.end(2)))
        at = found.end()
    return turns


def render_turn(role: str, text: str) -> str:
    """One turn in the grammar, with no more escapes than reading it back needs."""
    for escape in _ATTEMPTS:
        parts = (role, text) if escape is None else (escape.sub(r"\\\g<0>", role), escape.sub(r"\\\g<0>", text))
        rendered = f"{OPEN}{parts[0]}{MIDDLE}{parts[1]}{CLOSE}"
        try:
            if [t[:2] for t in parse_chat(rendered)] == [(role, text)]:
                return rendered
        except ValueError:
            continue
    raise ValueError("the turn can't be rendered")


def format_turns(turns: DataFrame, role: str = "role", text: str = "text") -> DataFrame:
    """Add ``formatted``, the turn in the grammar, and ``loss_start`` and ``loss_end``.

    A conversation's text is its turns' texts joined in order.  The loss span,
    in characters of ``formatted``, covers what an assistant says; other roles
    have an empty one.  Null roles and texts count as empty.  Rows that repeat
    are turns of their own.  Columns that already have these names are replaced.
    """
    turns = turns.drop("formatted", "loss_start", "loss_end")
    schema = T.StructType([*turns.schema.fields, T.StructField("formatted", T.StringType()),
                           T.StructField("loss_start", T.LongType()), T.StructField("loss_end", T.LongType())])

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles, texts = (batch.column(batch.schema.get_field_index(c)).to_pylist() for c in (role, text))
            rendered = [render_turn(r or "", t or "") for r, t in zip(roles, texts, strict=True)]
            spans = [parse_chat(x)[0][2:] if r == "assistant" else (0, 0) for x, r in zip(rendered, roles, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(rendered, pa.string()), pa.array([s[0] for s in spans], pa.int64()),
                 pa.array([s[1] for s in spans], pa.int64())], names=schema.names)

    return turns.mapInArrow(formatted, schema)


class _Digest:
    """Running figures of one conversation, so that its length doesn't matter."""

    def __init__(self, conversation: int | None):
        self.conversation, self.turns, self.loss_chars, self.chars = conversation, 0, 0, 0
        self.said, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int, end: int) -> None:
        for role, text, _, _ in parse_chat(formatted):
            self.turns += 1
            self.said.update(f"{role}\n{text}\n".encode())
        under_loss = _ESCAPED.sub(r"\1", formatted[start:end])
        self.loss_chars += len(under_loss)
        self.loss.update(under_loss.encode())
        self.chars += len(formatted)

    def row(self) -> tuple:
        return self.conversation, self.turns, self.said.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def digest_conversations(formatted: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Read formatted turns back and digest each conversation, a row for each.

    Turns go by ``turn``, nulls first; equal numbers go by their formatted text.
    A digest needs its turns in order, so each conversation passes through one
    task, as a sorted stream of which the task holds one batch at a time.
    """
    schema = T.StructType([
        T.StructField("conv_id", formatted.schema[conversation].dataType), T.StructField("n_turns", T.LongType()),
        T.StructField("turns_sha256", T.StringType()), T.StructField("loss_chars", T.LongType()),
        T.StructField("loss_sha256", T.StringType()), T.StructField("formatted_chars", T.LongType())])
    needed = formatted.select(F.col(conversation).alias("conv_id"), F.col(turn).alias("turn"), "formatted", "loss_start", "loss_end")

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_: _Digest | None = None
        for batch in batches:
            done = []
            for name, _, text, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if open_ is None or open_.conversation != name:
                    if open_ is not None:
                        done.append(open_.row())
                    open_ = _Digest(name)
                open_.add(text, start, end)
            yield _rows(done)
        if open_ is not None:
            yield _rows([open_.row()])

    types = pa.schema([("conv_id", _arrow(schema["conv_id"].dataType)), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                       ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def _rows(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], f.type) for k, f in enumerate(types)], schema=types)

    return needed.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted").mapInArrow(digested, schema)


def _arrow(kind: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)
