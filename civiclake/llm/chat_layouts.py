"""Normalize JSON chat records to canonical turns, detecting the layout by schema fingerprint.

A record's fingerprint is the hash of its nested field paths. Each task resolves a fingerprint to a
layout once, and Spark then applies that layout's declarative mapping as a variant expression. A
table may mix any number of layouts, and the conversion requires no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_hexdigest

from civiclake.functions.columns import (
    ColumnOrName,
    prevent_inlining,
    lookup_value,
    unique_column_name,
)
from civiclake.functions.documents import parse_document
from civiclake.llm.rows import with_running_total
from civiclake.llm.texts import map_text_chunks
from civiclake.operators.joins import JoinSide
from civiclake.session import allow_duplicate_json_keys
from civiclake.sources.scratch import materialize

TURNS_PER_PART = 1024
BYTES_PER_PART = 4 << 20


@dataclass(frozen=True)
class TurnField:
    """Maps the field at ``path`` to one ``role`` turn, appending field ``extra`` if non-empty."""

    role: str
    path: str
    extra: str | None = None
    optional: bool = False

    def needs(self) -> set[str]:
        return set() if self.optional else {self.path}

    def turns(self, record: Column) -> Column:
        text = _text_at(record, self.path)
        if self.extra:
            text = F.concat_ws(
                "\n\n", text, F.nullif(_text_at(record, self.extra), F.lit(""))
            )
        turns = F.array(turn(F.lit(self.role), text))
        return F.filter(turns, lambda t: t["text"] != "") if self.optional else turns


@dataclass(frozen=True)
class TurnArray:
    """Maps each element of the array at ``path`` to a turn. ``roles`` normalizes role names."""

    path: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def needs(self) -> set[str]:
        return {f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"}

    def turns(self, record: Column) -> Column:
        def to_turn(element: Column) -> Column:
            role = _text_at(element, self.role)
            if self.roles:
                role = F.coalesce(lookup_value(self.roles, role), role)
            return turn(role, _text_at(element, self.text))

        return F.transform(_elements_at(record, self.path), to_turn)


@dataclass(frozen=True)
class ExchangeArray:
    """Applies the turn mappings in ``each`` to every element of the array at ``path``."""

    path: str
    each: Sequence[TurnField]

    def needs(self) -> set[str]:
        return {
            f"{self.path}[].{path}"
            for turn_field in self.each
            for path in turn_field.needs()
        }

    def turns(self, record: Column) -> Column:
        def to_turns(element: Column) -> Column:
            return F.concat(*(turn_field.turns(element) for turn_field in self.each))

        return F.flatten(F.transform(_elements_at(record, self.path), to_turns))


Layouts = Mapping[str, Sequence[TurnField | TurnArray | ExchangeArray]]

_SYSTEM_TURN = TurnField("system", "system", optional=True)

# In a path, a dot selects a nested field and [] selects every element of an array. A record uses
# the first layout whose required paths are all present.
LAYOUTS: Layouts = {
    "message_parts": [_SYSTEM_TURN, TurnArray("messages", "role", "content[].text")],
    "messages": [_SYSTEM_TURN, TurnArray("messages", "role", "content")],
    "speakers": [
        _SYSTEM_TURN,
        TurnArray(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ],
    "authored": [TurnArray("thread.posts", "author.role", "body.text")],
    "exchanges": [
        _SYSTEM_TURN,
        ExchangeArray(
            "dialog", [TurnField("user", "user"), TurnField("assistant", "assistant")]
        ),
    ],
    "instruction": [
        _SYSTEM_TURN,
        TurnField("user", "instruction", "input"),
        TurnField("assistant", "output"),
    ],
    "instruction_response": [
        _SYSTEM_TURN,
        TurnField("user", "instruction", "context"),
        TurnField("assistant", "response"),
    ],
    "prompt": [
        _SYSTEM_TURN,
        TurnField("user", "prompt"),
        TurnField("assistant", "completion"),
    ],
    "question": [
        _SYSTEM_TURN,
        TurnField("user", "question"),
        TurnField("assistant", "answer"),
    ],
}


def turn(role: Column, text: Column) -> Column:
    """Build a canonical turn struct. A null role or text becomes an empty string."""
    return F.struct(
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )


def with_canonical_turns(
    records: DataFrame, layouts: Layouts = LAYOUTS, record_column: str = "record"
) -> DataFrame:
    """Add ``schema_fingerprint``, ``layout`` and ``turns`` columns for each JSON record.

    Records with the same field paths share a fingerprint, regardless of field order, values and
    array lengths. Records that are null, invalid JSON, over 128 MiB or of an unknown layout are
    kept with null layout and turns so they can be counted or repaired. Duplicates are preserved.
    """
    allow_duplicate_json_keys(records.sparkSession)
    schema_col = unique_column_name("schema", records)
    parsed_col = unique_column_name("parsed", records)
    layout = F.col(schema_col)["layout"]
    conversions = [
        F.when(
            layout == name,
            F.concat(*(source.turns(F.col(parsed_col)) for source in mapping)),
        )
        for name, mapping in layouts.items()
    ]
    return (
        records.withColumn(schema_col, _infer_record_schema(record_column, layouts))
        .withColumn(parsed_col, prevent_inlining(parse_document(record_column)))
        .withColumns(
            {
                "schema_fingerprint": F.col(schema_col)["fingerprint"],
                "layout": F.when(F.col(parsed_col).isNotNull(), layout),
                "turns": F.when(
                    F.col(parsed_col).isNotNull(), F.coalesce(*conversions)
                ),
            }
        )
        .drop(schema_col, parsed_col)
    )


def profile_schemas(
    records: DataFrame, layouts: Layouts = LAYOUTS, record_column: str = "record"
) -> DataFrame:
    """Count records by ``fingerprint``, ``layout`` and ``paths`` to help find unmapped schemas."""
    schemas = records.select(
        _infer_record_schema(record_column, layouts).alias("schema")
    ).select("schema.*")
    return schemas.groupBy("fingerprint", "layout", "paths").count()


def collect_turns(
    df: DataFrame,
    turns_per_part: int = TURNS_PER_PART,
    bytes_per_part: int = BYTES_PER_PART,
) -> DataFrame:
    """Aggregate (``conv_id``, ``turn``, ``role``, ``text``) rows into canonical ``turns`` arrays.

    Each array has at most ``turns_per_part`` turns and exceeds ``bytes_per_part`` by at most its
    last turn. Each range of ``turns_per_part`` turn numbers forms a ``part``. A part that is
    oversized due to long texts or duplicate or null turn numbers is range-sorted and split further.
    To reconstruct a conversation, order the arrays of its ``conv_id`` by ``part``, then ``piece``.

    Turns with a null turn number form a final part with a null ``part``. Ties are broken by role
    and text, duplicate rows are kept as separate turns, and all null IDs form one conversation.
    """
    part = F.floor(F.col("turn") / turns_per_part).alias("part")
    keyed_turns = df.select(
        F.struct("conv_id", part).alias("run"),
        F.struct("turn", turn(F.col("role"), F.col("text")).alias("said")).alias(
            "numbered"
        ),
    )
    is_too_long = (F.count("*") > turns_per_part) | (
        F.sum(_turn_bytes()) > bytes_per_part
    )
    flagged_parts = keyed_turns.groupBy("run").agg(is_too_long.alias("is_too_long"))
    oversized_parts = JoinSide.of(flagged_parts.where("is_too_long").select("run"))

    chunked_turns = keyed_turns.withColumn("piece", F.lit(0).cast("long"))
    if oversized_parts.count:
        over_limit = keyed_turns.join(oversized_parts.hinted(), "run", "left_semi")
        within_limit = chunked_turns.join(oversized_parts.hinted(), "run", "left_anti")
        chunked_turns = within_limit.unionByName(
            _assign_turn_chunks(over_limit, turns_per_part, bytes_per_part)
        )
    sorted_turns = F.sort_array(F.collect_list("numbered"))
    grouped = chunked_turns.select("run.*", "piece", "numbered").groupBy(
        "conv_id", "part", "piece"
    )
    return grouped.agg(sorted_turns["said"].alias("turns"))


def _turn_bytes() -> Column:
    return F.octet_length("numbered.said.role").cast("long") + F.octet_length(
        "numbered.said.text"
    )


def _assign_turn_chunks(turns: DataFrame, max_turns: int, max_bytes: int) -> DataFrame:
    """Add a non-decreasing chunk ID, ``piece``. Unique row IDs let duplicates span chunks."""
    with_row_ids = materialize(
        turns.withColumn("serial", F.monotonically_increasing_id())
    )
    with_sizes = with_row_ids.withColumn("size", _turn_bytes())
    with_totals = with_running_total(with_sizes, with_row_ids.columns, "size")
    # Both terms are non-decreasing, so a new chunk starts whenever either one increases.
    chunk_id = F.floor(F.col("rows_before") / max_turns) + F.floor(
        F.col("amount_before") / max_bytes
    )
    return with_totals.select(*turns.columns, chunk_id.alias("piece"))


def _infer_record_schema(record: ColumnOrName, layouts: Layouts) -> Column:
    required_paths = {
        name: set().union(*(source.needs() for source in mapping))
        for name, mapping in layouts.items()
    }
    result_type = "struct<fingerprint: string, layout: string, paths: array<string>>"
    return map_text_chunks(record, _make_schema_detector(required_paths), result_type)


def _make_schema_detector(
    required_paths: Mapping[str, set[str]],
) -> Callable[[list[bytes]], list[tuple]]:
    def detect_schemas(records: list[bytes]) -> list[tuple]:
        layout_cache, schemas = {}, []
        for record in records:
            try:
                paths = sorted(set(_field_paths(json.loads(record))))
            except (RecursionError, ValueError):
                paths = []
            fingerprint = xxh64_hexdigest("\n".join(paths))
            if fingerprint not in layout_cache:
                matches = (
                    name
                    for name, required in required_paths.items()
                    if required.issubset(paths)
                )
                layout_cache[fingerprint] = next(matches, None)
            schemas.append((fingerprint, layout_cache[fingerprint], paths))
        return schemas

    return detect_schemas


def _field_paths(record: object) -> Iterator[str]:
    """Yield the path of every field, at any nesting depth."""
    stack = [("", record)]
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            for name, child in value.items():
                sanitized_name = name.encode(errors="replace").decode()
                child_path = f"{path}.{sanitized_name}" if path else sanitized_name
                yield child_path
                stack.append((child_path, child))
        elif isinstance(value, list):
            child_path = f"{path}[]"
            stack.extend((child_path, element) for element in value)


def _elements_at(value: Column, path: str) -> Column:
    return F.try_variant_get(value, f"$.{path}", "array<variant>")


def _text_at(value: Column, path: str) -> Column:
    """Extract the text at ``path``, joining array elements or falling back to a plain string."""
    base_path, _, element_path = path.partition("[].")
    plain_text = F.try_variant_get(value, f"$.{base_path}", "string")
    if not element_path:
        return plain_text
    fragments = F.transform(
        _elements_at(value, base_path), lambda element: _text_at(element, element_path)
    )
    return F.coalesce(F.array_join(fragments, ""), plain_text)
