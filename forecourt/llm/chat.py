"""Convert chat records in any supported layout to templated training text, using only Spark SQL.

A record's *schema fingerprint* is a hash of its nested field paths. It selects a layout, which
declares the fields that hold the turns. To support another dataset, add a layout.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    create_map,
    flatten,
    floor,
    lit,
    map_entries,
    map_from_arrays,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from forecourt.llm.frames import temp_column_name

ASSISTANT = "assistant"
# Maps dataset-specific role names to canonical roles.
ROLE_ALIASES = {
    "human": "user",
    "prompter": "user",
    "gpt": ASSISTANT,
    "bot": ASSISTANT,
    "model": ASSISTANT,
}


def _extract_field(record: Column, path: str, data_type: str = "string") -> Column:
    return try_variant_get(record, f"$.{path}", data_type)


def _extract_values(record: Column, path: str) -> Column:
    """Return the strings at ``path`` as an array. ``[]`` in the path matches every list element."""
    head, separator, tail = path.partition("[].")
    if not separator:
        return array(_extract_field(record, path))
    elements = _extract_field(record, head, "array<variant>")
    return flatten(transform(elements, lambda element: _extract_values(element, tail)))


@dataclass(frozen=True)
class TurnSpec:
    """A turn that concatenates the ``texts`` fields, with a fixed ``role`` or a ``role_field``."""

    texts: tuple[str, ...]
    role: str | None = None
    role_field: str | None = None
    only_with_text: bool = False

    def paths(self) -> list[str]:
        return [*self.texts, self.role_field] if self.role_field else [*self.texts]

    def read(self, record: Column) -> Column:
        def extract_non_empty(path: str) -> Column:
            return F.filter(_extract_values(record, path), lambda text: text != "")

        role = (
            _extract_field(record, self.role_field)
            if self.role_field
            else lit(self.role)
        )
        text = concat_ws("\n\n", *map(extract_non_empty, self.texts))
        turns = array(struct(role.alias("role"), text.alias("text")))
        return (
            F.filter(turns, lambda turn: turn["text"] != "")
            if self.only_with_text
            else turns
        )


@dataclass(frozen=True)
class RepeatedTurns:
    """Turn specs applied to each element of the list at ``path``."""

    path: str
    turns: tuple[TurnSpec, ...]

    def paths(self) -> list[str]:
        return [f"{self.path}[].{path}" for turn in self.turns for path in turn.paths()]

    def read(self, record: Column) -> Column:
        def read_turns(element: Column) -> Column:
            return concat(*(turn.read(element) for turn in self.turns))

        return flatten(
            transform(_extract_field(record, self.path, "array<variant>"), read_turns)
        )


@dataclass(frozen=True)
class RecordLayout:
    """Maps the fields of one record schema to turns. The ``optional`` fields may be absent."""

    name: str
    parts: tuple[TurnSpec | RepeatedTurns, ...]
    optional: tuple[str, ...] = ()

    def paths(self) -> set[str]:
        return {path for part in self.parts for path in part.paths()}

    def shapes(self) -> list[set[str]]:
        """Return every set of field paths that a record with this layout can have."""
        subset_sizes = range(len(self.optional) + 1)
        return [
            self.paths() - set(omitted)
            for n in subset_sizes
            for omitted in combinations(self.optional, n)
        ]

    def read(self, record: Column) -> Column:
        return concat(*(part.read(record) for part in self.parts))


def _build_layout_with_system(
    name: str, *parts: TurnSpec | RepeatedTurns, optional: tuple[str, ...] = ()
) -> RecordLayout:
    system_turn = TurnSpec(("system",), "system", only_with_text=True)
    return RecordLayout(name, (system_turn, *parts), ("system", *optional))


def _build_message_list_layout(name: str, path: str, *turns: TurnSpec) -> RecordLayout:
    return _build_layout_with_system(name, RepeatedTurns(path, turns))


def _build_prompt_response_layout(
    name: str, prompt_fields: tuple[str, ...], response_field: str
) -> RecordLayout:
    return _build_layout_with_system(
        name,
        TurnSpec(prompt_fields, "user"),
        TurnSpec((response_field,), ASSISTANT),
        optional=prompt_fields[1:],
    )


LAYOUTS = (
    RecordLayout(
        "turn", (TurnSpec(("text",), role_field="role"),), optional=("text", "role")
    ),
    RecordLayout("message", (TurnSpec(("content",), role_field="role"),)),
    _build_message_list_layout(
        "messages", "messages", TurnSpec(("content",), role_field="role")
    ),
    _build_message_list_layout(
        "message_parts", "messages", TurnSpec(("content[].text",), role_field="role")
    ),
    _build_message_list_layout(
        "speakers", "conversations", TurnSpec(("value",), role_field="from")
    ),
    _build_message_list_layout(
        "rounds",
        "dialog",
        TurnSpec(("user",), "user"),
        TurnSpec((ASSISTANT,), ASSISTANT),
    ),
    _build_prompt_response_layout(
        "instruction_output", ("instruction", "input"), "output"
    ),
    _build_prompt_response_layout(
        "instruction_response", ("instruction", "context"), "response"
    ),
    _build_prompt_response_layout("prompt_completion", ("prompt",), "completion"),
    _build_prompt_response_layout("prompt_response", ("prompt",), "response"),
    _build_prompt_response_layout("question_answer", ("question", "context"), "answer"),
)


def _leaf_paths(value: Column, path: Column, max_depth: int) -> Column:
    """Return the paths of all scalar values in a variant, recursing up to ``max_depth`` levels."""
    if not max_depth:
        return array(path)

    def get_field_paths(entry: Column) -> Column:
        return _leaf_paths(
            entry["value"], concat_ws(".", path, entry["key"]), max_depth - 1
        )

    def get_element_paths(element: Column) -> Column:
        return _leaf_paths(element, concat(path, lit("[]")), max_depth - 1)

    field_paths = transform(
        map_entries(value.try_cast("map<string,variant>")), get_field_paths
    )
    element_paths = transform(value.try_cast("array<variant>"), get_element_paths)
    child_paths = array_distinct(flatten(coalesce(field_paths, element_paths)))
    return coalesce(child_paths, array(path))


def _hash_paths(paths: Column) -> Column:
    return xxhash64(array_join(array_sort(paths), "\n"))


def schema_fingerprint(
    record: Column, layouts: Sequence[RecordLayout] = LAYOUTS
) -> Column:
    """Hash a variant's field paths, ignoring those that no layout reads, such as metadata."""
    known_paths = sorted(set().union(*(layout.paths() for layout in layouts)))
    max_depth = max(1 + path.count(".") + path.count("[]") for path in known_paths)
    paths = _leaf_paths(record, lit(None).cast("string"), max_depth)
    return _hash_paths(array_intersect(paths, lit(known_paths)))


def _build_layout_lookup(layouts: Sequence[RecordLayout]) -> Column:
    """Map fingerprints to layout names. If layouts share fields, the first takes precedence."""
    names_by_paths = {
        tuple(sorted(paths)): layout.name
        for layout in reversed(layouts)
        for paths in layout.shapes()
        if paths
    }
    fingerprints = array(*(_hash_paths(lit(list(paths))) for paths in names_by_paths))
    return map_from_arrays(fingerprints, lit(list(names_by_paths.values())))


def to_json_record(*columns: Column | str) -> Column:
    """Serialize columns, including nested ones, into a single JSON record."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def normalize_records(
    records: DataFrame, layouts: Sequence[RecordLayout] = LAYOUTS
) -> DataFrame:
    """Add the ``schema_fingerprint``, ``layout`` and canonical ``turns`` of each JSON ``record``.

    Each turn has a ``role`` and a ``text``, with nulls replaced by empty strings. A record that is
    null, is invalid JSON or matches no layout gets a null layout and no turns. Count these records
    by fingerprint to find missing layouts.
    """
    parsed_col = temp_column_name("parsed")
    record = col(parsed_col)
    turns_per_layout = (
        when(col("layout") == layout.name, layout.read(record)) for layout in layouts
    )
    turns = coalesce(
        *turns_per_layout, array().cast("array<struct<role: string, text: string>>")
    )
    role_map = create_map(
        *(lit(name) for pair in ROLE_ALIASES.items() for name in pair)
    )

    def normalize_role(turn: Column) -> Column:
        return turn.withField(
            "role", coalesce(role_map[turn["role"]], turn["role"], lit(""))
        )

    return (
        records.withColumn(parsed_col, try_parse_json("record"))
        .withColumn("schema_fingerprint", schema_fingerprint(record, layouts))
        .withColumn("layout", _build_layout_lookup(layouts)[col("schema_fingerprint")])
        .withColumn("turns", transform(turns, normalize_role))
        .drop(parsed_col)
    )


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``before_role``, role, ``after_role``, text, ``after_text``.

    Within roles and texts, these delimiters and the ``reserved`` strings are escaped by inserting a
    backslash after their first character, and literal backslashes are doubled. This prevents
    content from being mistaken for the end of a turn.
    """

    before_role: str = "<|"
    after_role: str = "|>\n"
    after_text: str = "</s>\n"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

    def __post_init__(self):
        if any(len(token) < 2 or "\\" in token for token in self.control_strings()):
            raise ValueError(
                "a control string has two or more characters and no backslash"
            )

    def control_strings(self) -> list[str]:
        tokens = (self.before_role, self.after_role, self.after_text, *self.reserved)
        return [token.strip() for token in tokens]

    def escape(self, text: Column) -> Column:
        tokens = self.control_strings()
        patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})" for token in tokens
        )
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def segments(self, turn: Column) -> Column:
        """Render a turn as ``text`` segments, with ``loss`` true only for assistant content."""
        role = self.escape(turn["role"])
        text = self.escape(turn["text"])
        segments = (
            (concat(lit(self.before_role), role, lit(self.after_role)), lit(False)),
            (text, turn["role"] == ASSISTANT),
            (lit(self.after_text), lit(False)),
        )
        return array(
            *(struct(text.alias("text"), loss.alias("loss")) for text, loss in segments)
        )

    def parse(self, formatted: Column | str) -> Column:
        """Losslessly parse a formatted conversation back into its turns."""

        def parse_turn(formatted_turn: Column) -> Column:
            parts = split(formatted_turn, re.escape(self.after_role), 2)
            role = substr(parts[0], lit(len(self.before_role) + 1))
            role = self.unescape(role)
            text = self.unescape(parts[1])
            return struct(role.alias("role"), text.alias("text"))

        formatted_turns = split(formatted, re.escape(self.after_text))
        return transform(array_remove(formatted_turns, ""), parse_turn)

    def loss_text(self, segments: Column | str) -> Column:
        """Return the concatenated, unescaped text of the segments that count towards the loss."""
        loss_segments = F.filter(segments, lambda segment: segment["loss"])
        return self.unescape(array_join(loss_segments["text"], ""))


def format_conversations(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[RecordLayout] = LAYOUTS,
    positions_per_part: int = 1024,
) -> DataFrame:
    """Build training examples from the JSON ``record``s of each ``conv_id``, by ``position``.

    Each example is a single row, so conversations are split into one ``part`` per
    ``positions_per_part`` positions, which spreads very long ones across tasks. Concatenating the
    parts in order gives the full conversation. ``text`` is the formatted part, and ``segments`` is
    the same text split into segments with the loss mask. ``n_unrecognized`` counts the records that
    matched no layout and produced no turns.

    Records with a null position form a final part whose ``part`` is null. Ties are broken by role
    and text, and duplicate records are not removed. Records with a null ``conv_id`` are treated as
    one conversation.
    """
    part = floor(col("position") / positions_per_part).alias("part")
    turns = flatten(sort_array(collect_list(struct("position", "turns")))["turns"])
    text = array_join("segments.text", "").alias("text")
    return (
        normalize_records(records.select("conv_id", "position", "record"), layouts)
        .groupBy("conv_id", part)
        .agg(
            turns.alias("turns"),
            count_if(col("layout").isNull()).alias("n_unrecognized"),
        )
        .withColumn("segments", flatten(transform("turns", template.segments)))
        .select("conv_id", "part", text, "segments", "n_unrecognized")
    )
