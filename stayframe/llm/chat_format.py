"""Turn conversations into training text with a loss mask, by a declarative template.

A template says how each role's turns are marked, which role's text is trained on, and
which role may follow which. A finite-state machine over the roles checks the order.
Strings that mark turns can't occur inside a text: there they are broken up by an
escape character, which reading the output back removes.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ESCAPE = "\\"
_START = "start"


@dataclass(frozen=True)
class Template:
    """``marks``: strings before and after a role's text. ``other``: the same for all other
    roles, whose name stands between the first two. ``trained``: roles under the loss.
    ``follows``: the roles that may come after each role, and after "start"; a
    conversation may end after those in ``final``."""

    marks: dict[str, tuple[str, str]]
    other: tuple[str, str, str]
    trained: frozenset[str]
    follows: dict[str, frozenset[str]]
    final: frozenset[str]

    @cached_property
    def _controls(self) -> re.Pattern[str]:
        marks = {m.strip() for pair in (*self.marks.values(), self.other) for m in pair}
        return re.compile("|".join(re.escape(m) for m in sorted(marks, key=len, reverse=True)))

    @cached_property
    def _turns(self) -> re.Pattern[str]:
        known = [f"{re.escape(a)}(.*?){re.escape(b)}" for a, b in self.marks.values()]
        return re.compile("|".join([*known, "(.*?)".join(map(re.escape, self.other))]), re.DOTALL)

    def escape(self, text: str) -> str:
        """Put the escape character behind the first character of each control string."""
        doubled = text.replace(_ESCAPE, _ESCAPE * 2)
        return self._controls.sub(lambda m: m[0][0] + _ESCAPE + m[0][1:], doubled)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(\\?)", r"\1", text)

    def segments(self, turns: Iterable[tuple[str, str]]) -> Iterator[tuple[str, bool]]:
        """Pieces of the output in order, with True for those under the loss."""
        for role, text in turns:
            if role in self.marks:
                before, after = self.marks[role]
            else:
                name, before, after = self.other
                before = name + self.escape(role) + before
            yield before, False
            yield self.escape(text), role in self.trained
            yield after, False

    def read(self, formatted: str) -> list[tuple[str, str]]:
        """The (role, text) turns of an output."""
        turns = []
        for match in self._turns.finditer(formatted):
            groups = match.groups()
            known = next((i for i in range(len(self.marks)) if groups[i] is not None), None)
            role = self.unescape(groups[-2]) if known is None else list(self.marks)[known]
            turns.append((role, self.unescape(groups[-1] if known is None else groups[known])))
        return turns

    def valid(self, roles: Iterable[str]) -> bool:
        """True if the machine accepts the order of the roles."""
        state = _START
        for role in roles:
            if role not in self.follows.get(state, frozenset()):
                return False
            state = role
        return state in self.final


INSTRUCTIONS = Template(
    marks={
        "system": ("<<SYS>>\n", "\n<</SYS>>\n\n"),
        "user": ("<s>[INST] ", " [/INST]"),
        "assistant": ("<s>[ANSWER] ", " </s>"),
    },
    other=("<s>[TURN ", "] ", " [/TURN]"),
    trained=frozenset({"assistant"}),
    follows={
        "start": frozenset({"system", "user"}), "system": frozenset({"user"}),
        "user": frozenset({"assistant"}), "assistant": frozenset({"user"}),
    },
    final=frozenset({"assistant"}),
)


def format_conversations(
    turns: DataFrame, template: Template = INSTRUCTIONS, id_col: str = "conv_id", turn_col: str = "turn",
    role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """One row per conversation: its id, ``valid`` and ``segments``.

    ``segments`` is an array of structs (text, loss) whose texts joined are the
    training text. Every conversation is formatted; ``valid`` tells whether its order
    of roles is one that the template allows.

    Turns are ordered by number (null first), then role and text. A null role or text
    is empty, and repeated rows are turns of their own. Rows with a null id form one
    conversation. Other columns are ignored.
    """
    rows = turns.select(
        F.col(id_col).alias("id"),
        F.struct(
            F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
            F.coalesce(text_col, F.lit("")).alias("text")).alias("turn"))
    conversations = rows.groupBy("id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                talks = [[(t["role"], t["text"]) for t in talk] for talk in part.column("turns").to_pylist()]
                segments = [[{"text": t, "loss": on} for t, on in template.segments(talk)] for talk in talks]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([template.valid(r for r, _ in talk) for talk in talks], pa.bool_()),
                     pa.array(segments, pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())])))],
                    ["id", "valid", "segments"])

    kind = rows.schema["id"].dataType.simpleString()
    return conversations.mapInArrow(
        run, f"id {kind}, valid boolean, segments array<struct<text: string, loss: boolean>>",
    ).withColumnRenamed("id", id_col)


def read_conversations(formatted: DataFrame, template: Template = INSTRUCTIONS, id_col: str = "conv_id") -> DataFrame:
    """Read ``format_conversations``' rows back from their joined text and loss mask.

    Returns the id, ``turns`` (array of role and text), ``loss_text``, which is all text
    under the mask without escapes, and ``formatted_chars``.
    """
    rows = formatted.select(F.col(id_col).alias("id"), "segments")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                segments = part.column("segments").to_pylist()
                texts = ["".join(s["text"] for s in own) for own in segments]
                turns = [[{"role": r, "text": t} for r, t in template.read(text)] for text in texts]
                loss = ["".join(template.unescape(s["text"]) for s in own if s["loss"]) for own in segments]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                     pa.array(loss, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    ["id", "turns", "loss_text", "formatted_chars"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        run, f"id {kind}, turns array<struct<role: string, text: string>>, loss_text string, formatted_chars long",
    ).withColumnRenamed("id", id_col)
