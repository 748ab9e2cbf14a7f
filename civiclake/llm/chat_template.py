"""Canonical turns as training text with a loss mask, and back, by native expressions."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.columns import ColumnOrName, as_column
from civiclake.llm.chat_layouts import LAYOUTS, Layouts, turn, with_canonical_turns

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    r"""Writes a turn as ``start``, its role, ``middle``, its text and ``end``.

    No role or text can forge a turn. Backslashes in them are doubled, and one is put after the
    first character of every marker and ``reserved`` string, so that ``</s>`` becomes ``<\/s>``.
    No turns give the empty text, and null turns give null.
    """

    start: str = "<s>"
    middle: str = "<|says|>"
    end: str = "</s>"
    reserved: Sequence[str] = ("[INST]", "[/INST]")
    trained_roles: Sequence[str] = ("assistant",)

    def __post_init__(self) -> None:
        controls = self._controls()
        tails = [
            control[cut:] for control in controls for cut in range(1, len(control))
        ]
        overlap = any(
            c.startswith(tail) or tail.startswith(c) for c in controls for tail in tails
        )
        nested = any(one.startswith(other) for one, other in permutations(controls, 2))
        if (
            overlap
            or nested
            or any(len(control) < 2 or "\\" in control for control in controls)
        ):
            raise ValueError(
                "Control strings need two characters, no backslash and no overlap"
            )

    def with_training_text(self, chats: DataFrame) -> DataFrame:
        """Replace the column ``turns`` by the ``text`` to train on and its ``loss_spans``."""
        written = {"text": self.render("turns"), "loss_spans": self.loss_spans("turns")}
        return chats.withColumns(written).drop("turns")

    def render(self, turns: ColumnOrName) -> Column:
        """The training text of an array of canonical turns."""

        def written(each: Column) -> Column:
            return F.concat(
                self._opening(each), self._escape(each["text"]), F.lit(self.end)
            )

        return F.array_join(F.transform(turns, written), "")

    def loss_spans(self, turns: ColumnOrName) -> Column:
        """Where :meth:`render` puts each text of a trained role, in code points, end exclusive."""

        def state(position: Column, spans: Column) -> Column:
            return F.struct(
                position.alias("position"), spans.cast(_SPANS_SCHEMA).alias("spans")
            )

        def advance(done: Column, each: Column) -> Column:
            start = done["position"] + each["opening"]
            end = start + each["text"]
            span = F.struct(start.alias("start"), end.alias("end"))
            spans = F.when(each["is_trained"], F.array_append(done["spans"], span))
            return state(end + len(self.end), spans.otherwise(done["spans"]))

        def measured(each: Column) -> Column:
            return F.struct(
                F.length(self._opening(each)).alias("opening"),
                F.length(self._escape(each["text"])).alias("text"),
                each["role"].isin(*self.trained_roles).alias("is_trained"),
            )

        nothing = state(F.lit(0), F.array())
        return F.aggregate(F.transform(turns, measured), nothing, advance)["spans"]

    def parse(self, text: ColumnOrName) -> Column:
        """The canonical turns of a rendered text."""

        def read(written: Column) -> Column:
            inside = F.substr(written, F.lit(1), F.length(written) - len(self.end))
            role, said = (
                F.substring_index(inside, self.middle, side) for side in (1, -1)
            )
            return turn(_unescape(role), _unescape(said))

        pieces = F.filter(
            F.split(text, re.escape(self.start)), lambda piece: piece != ""
        )
        return F.transform(pieces, read)

    def under_mask(self, text: ColumnOrName, spans: ColumnOrName) -> Column:
        """All that the spans cover in a rendered text, unescaped and with nothing between."""

        def covered(span: Column) -> Column:
            return as_column(text).substr(
                span["start"] + 1, span["end"] - span["start"]
            )

        return _unescape(F.array_join(F.transform(spans, covered), ""))

    def _controls(self) -> list[str]:
        return [self.start, self.middle, self.end, *self.reserved]

    def _opening(self, each: Column) -> Column:
        return F.concat(
            F.lit(self.start), self._escape(each["role"]), F.lit(self.middle)
        )

    def _escape(self, text: Column) -> Column:
        text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        for control in self._controls():
            text = F.replace(
                text, F.lit(control), F.lit(f"{control[0]}\\{control[1:]}")
            )
        return text


def format_records(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Layouts = LAYOUTS,
    record_column: str = "record",
) -> DataFrame:
    """Add ``schema_fingerprint``, ``layout``, ``text`` and ``loss_spans`` to JSON chat records.

    Columns of those names are replaced, and one named ``turns`` is dropped. Every row stays,
    repeated ones too. A record that is null, unreadable or of no known layout gets a null text.
    """
    return template.with_training_text(
        with_canonical_turns(records, layouts, record_column)
    )


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")
