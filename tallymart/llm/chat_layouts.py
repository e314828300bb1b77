"""Normalize chat records with different layouts into canonical turns.

A record's fingerprint is a hash of its nested field paths, such as `messages[].role`. Each new
fingerprint is matched once against a list of layouts, which declaratively map fields to turns.
"""

import hashlib
import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    isnotnull,
    lit,
    nullif,
    posexplode,
    struct,
    to_variant_object,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from tallymart.llm.corpus import or_empty, with_struct_fields

LAYOUT_MATCH_SCHEMA = "struct<fingerprint: string, layout: string>"
# Dataset-specific aliases for the three standard roles.
ROLE_NAMES = {
    "human": "user",
    "prompter": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
    "developer": "system",
}


@dataclass(frozen=True)
class TurnSpec:
    """A fixed-role turn read from `path`, with any text at `extra` appended after a blank line.

    An optional turn is omitted when its text is empty and is ignored during layout detection.
    """

    role: str
    path: str
    extra: str | None = None
    optional: bool = False

    def paths(self) -> set[str]:
        """Return the required field paths."""
        return set() if self.optional else {self.path}

    def turns(self, record: Column) -> Column:
        """Extract this step's turns as an array column."""
        extra_texts = (
            [nullif(_extract_text(record, self.extra), lit(""))] if self.extra else []
        )
        text = concat_ws("\n\n", _extract_text(record, self.path), *extra_texts)
        turn_array = array(_turn_struct(lit(self.role), text))
        return (
            F.filter(turn_array, lambda turn: turn["text"] != "")
            if self.optional
            else turn_array
        )


@dataclass(frozen=True)
class MessagesSpec:
    """One turn per element of the array at `path`. Without a path, the record is one message."""

    path: str | None
    role: str
    text: str
    role_names: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> set[str]:
        """Return the required field paths."""
        return {
            f"{self.path}[].{name}" if self.path else name
            for name in (self.role, self.text)
        }

    def turns(self, record: Column) -> Column:
        """Extract this step's turns as an array column."""
        role_map = from_json(lit(json.dumps(self.role_names)), "map<string, string>")

        def to_turn(message: Column) -> Column:
            role = _get_variant_field(message, self.role, "string")
            return _turn_struct(
                coalesce(role_map[role], role), _extract_text(message, self.text)
            )

        messages = (
            _get_variant_field(record, self.path, "array<variant>")
            if self.path
            else array(record)
        )
        return transform(messages, to_turn)


@dataclass(frozen=True)
class Layout:
    """Steps that extract a record's turns. `number` optionally points to its first turn number."""

    name: str
    steps: Sequence[TurnSpec | MessagesSpec]
    number: str | None = None

    def paths(self) -> set[str]:
        """Return the required field paths."""
        return {self.number}.union(*(step.paths() for step in self.steps)) - {None}

    def turns(self, record: Column) -> Column:
        """Extract all of a record's turns as an array column."""
        return concat(*[step.turns(record) for step in self.steps])


SYSTEM_TURN = TurnSpec("system", "system", optional=True)
LAYOUTS = (
    Layout(
        "messages",
        [SYSTEM_TURN, MessagesSpec("messages", "role", "content", ROLE_NAMES)],
    ),
    Layout(
        "conversations",
        [SYSTEM_TURN, MessagesSpec("conversations", "from", "value", ROLE_NAMES)],
    ),
    Layout("contents", [MessagesSpec("contents", "role", "parts", ROLE_NAMES)]),
    Layout(
        "output",
        [
            SYSTEM_TURN,
            TurnSpec("user", "instruction", "input"),
            TurnSpec("assistant", "output"),
        ],
    ),
    Layout(
        "task",
        [
            SYSTEM_TURN,
            TurnSpec("user", "instruction", "context"),
            TurnSpec("assistant", "response"),
        ],
    ),
    Layout(
        "completion",
        [SYSTEM_TURN, TurnSpec("user", "prompt"), TurnSpec("assistant", "completion")],
    ),
    Layout(
        "response",
        [SYSTEM_TURN, TurnSpec("user", "prompt"), TurnSpec("assistant", "response")],
    ),
    Layout(
        "answer",
        [
            SYSTEM_TURN,
            TurnSpec("user", "question", "context"),
            TurnSpec("assistant", "answer"),
        ],
    ),
    Layout("turn", [MessagesSpec(None, "role", "text")], number="turn"),
)


def as_records(df: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Convert a typed table to `conv_id` and a `record` struct containing all columns."""
    return df.select(col(id_col).alias("conv_id"), struct("*").alias("record"))


def detect_layouts(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Add the schema `fingerprint` and matching `layout` name for each row's `record`.

    Records are either structs, which share one fingerprint, or JSON strings with any mix of
    schemas. Among layouts whose required paths are all present, the one with the most paths is
    selected, with ties going to the first. `layout` is null if none matches, as for null or
    malformed JSON. Count those rows by fingerprint to find which layouts a dataset still needs.
    """
    required_paths = {layout.name: layout.paths() for layout in layouts}

    def match_layout(paths: frozenset[str]) -> tuple[str, str | None]:
        fingerprint = hashlib.sha256(json.dumps(sorted(paths)).encode()).hexdigest()[
            :16
        ]
        if fingerprint not in layout_cache:
            candidates = [
                name for name, required in required_paths.items() if required <= paths
            ]
            layout_cache[fingerprint] = max(
                candidates, key=lambda name: len(required_paths[name]), default=None
            )
        return fingerprint, layout_cache[fingerprint]

    def match_batch(texts: pa.Array) -> pa.Array:
        layout_cache.clear()
        matches = [match_layout(_json_paths(text.as_py())) for text in texts]
        return pa.array(
            matches, pa.struct({"fingerprint": pa.string(), "layout": pa.string()})
        )

    layout_cache: dict[str, str | None] = {}
    if _has_struct_records(records):
        paths = frozenset(
            _iter_field_paths(_example_value(records.schema["record"].dataType), "")
        )
        return with_struct_fields(
            records, struct(*map(lit, match_layout(paths))).cast(LAYOUT_MATCH_SCHEMA)
        )
    valid_json = when(isnotnull(try_parse_json("record")), col("record"))
    return with_struct_fields(
        records, arrow_udf(match_batch, LAYOUT_MATCH_SCHEMA)(valid_json)
    )


def to_turns(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Explode records into canonical turns with `conv_id`, `turn`, `role` and `text`.

    Null roles and texts become empty strings. Records unmatched by `detect_layouts` yield no turns.
    """
    record = col("parsed")
    turns = lit(None)
    first_turn = lit(0).cast("long")
    for layout in layouts:
        is_match = col("layout") == layout.name
        turns = when(is_match, layout.turns(record)).otherwise(turns)
        if layout.number:
            first_turn = when(
                is_match, _get_variant_field(record, layout.number, "long")
            ).otherwise(first_turn)
    to_variant = to_variant_object if _has_struct_records(records) else try_parse_json
    return (
        detect_layouts(records.select("conv_id", "record"), layouts)
        .withColumn("parsed", to_variant("record"))
        .select("conv_id", first_turn.alias("first"), posexplode(turns))
        .select(
            "conv_id", (col("first") + col("pos")).alias("turn"), "col.role", "col.text"
        )
    )


def _has_struct_records(records: DataFrame) -> bool:
    return isinstance(records.schema["record"].dataType, StructType)


def _example_value(data_type: DataType) -> object:
    """Build a placeholder value containing every nested field of `data_type`."""
    if isinstance(data_type, StructType):
        return {child.name: _example_value(child.dataType) for child in data_type}
    return (
        [_example_value(data_type.elementType)]
        if isinstance(data_type, ArrayType)
        else None
    )


def _json_paths(text: str | None) -> frozenset[str]:
    try:
        return frozenset(_iter_field_paths(json.loads(text or "null"), ""))
    except (ValueError, RecursionError):
        return frozenset()


def _iter_field_paths(value: object, path: str) -> Iterator[str]:
    if isinstance(value, dict):
        for name, child in value.items():
            yield (child_path := f"{path}.{name}" if path else name)
            yield from _iter_field_paths(child, child_path)
    elif isinstance(value, list):
        for child in value:
            yield from _iter_field_paths(child, f"{path}[]")


def _get_variant_field(value: Column, path: str, data_type: str) -> Column:
    return try_variant_get(value, f"$.{path}", data_type)


def _extract_text(value: Column, path: str) -> Column:
    """Extract the string at `path`, or concatenate the `text` fields if it is an array of parts."""
    parts = _get_variant_field(value, path, "array<variant>")
    texts = transform(parts, lambda part: _get_variant_field(part, "text", "string"))
    return coalesce(array_join(texts, ""), _get_variant_field(value, path, "string"))


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(or_empty(role).alias("role"), or_empty(text).alias("text"))
