"""Normalize chat records in various JSON layouts to canonical turns using Spark built-ins.

A record's schema fingerprint is the hash of its nested field paths, such as `messages[].role`. Each
distinct fingerprint is matched once to the layout that covers the most of its paths, and the result
is joined back to the records. Supporting a new format only requires declaring its layout here.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_prepend,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    flatten,
    lit,
    map_entries,
    nvl,
    size,
    sort_array,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from playmart.llm.spans import array_or_empty
from playmart.operators.joins import LookupTable


def _get_variant_string(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "string")


def _make_turn(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


@dataclass(frozen=True)
class MessageLayout:
    """A record layout in which each message has a role field.

    Attributes:
        role, text: Dotted paths within a message. Null or missing values become empty strings.
        messages: The path to the message array. If None, the record is a single message.
        roles: A mapping from source role names to canonical ones.
    """

    name: str
    role: str
    text: str
    messages: str | None = None
    roles: Mapping[str, str] = field(default_factory=dict)

    @property
    def required(self) -> list[str]:
        """The paths a record must have to match this layout."""
        prefix = f"{self.messages}[]." if self.messages else ""
        return [prefix + self.role, prefix + self.text]

    @property
    def paths(self) -> list[str]:
        """All paths that this layout reads."""
        return self.required

    def turns(self, record: Column) -> Column:
        """Return the `role` and `text` of each turn of a parsed record."""

        def extract_turn(message: Column) -> Column:
            role, text = (
                nvl(_get_variant_string(message, p), lit(""))
                for p in (self.role, self.text)
            )
            role_cases = (
                when(role == source, canonical)
                for source, canonical in self.roles.items()
            )
            return _make_turn(coalesce(*role_cases, role), text)

        if self.messages is None:
            return array(extract_turn(record))
        return transform(
            try_variant_get(record, f"$.{self.messages}", "array<variant>"),
            extract_turn,
        )


@dataclass(frozen=True)
class FieldLayout:
    """A record layout with separate fields for each role.

    Attributes:
        fields: A mapping from each role, in turn order, to the paths of its text. Values are joined
            with a blank line. A role whose fields are all null or missing produces no turn.
        required: The paths a record must have to match this layout.
    """

    name: str
    fields: Mapping[str, Sequence[str]]
    required: Sequence[str]

    @property
    def paths(self) -> list[str]:
        """All paths that this layout reads."""
        return [path for paths in self.fields.values() for path in paths]

    def turns(self, record: Column) -> Column:
        """Return the `role` and `text` of each turn of a parsed record."""

        def extract_turn(role: str, paths: Sequence[str]) -> Column:
            parts = array_compact(
                array(*(_get_variant_string(record, path) for path in paths))
            )
            text = array_join(array_remove(parts, ""), "\n\n")
            return array_or_empty(size(parts) > 0, array(_make_turn(lit(role), text)))

        return concat(
            *(extract_turn(role, paths) for role, paths in self.fields.items())
        )


Layout = MessageLayout | FieldLayout


def _make_exchange_layout(
    name: str, user_paths: Sequence[str], assistant_path: str
) -> FieldLayout:
    fields = {
        "system": ["system", "system_prompt"],
        "user": user_paths,
        "assistant": [assistant_path],
    }
    return FieldLayout(name, fields, [user_paths[0], assistant_path])


# Layouts for common chat and instruction dataset formats.
LAYOUTS = (
    MessageLayout("messages", "role", "content", "messages"),
    MessageLayout(
        "speakers",
        "from",
        "value",
        "conversations",
        {"human": "user", "gpt": "assistant"},
    ),
    _make_exchange_layout("instruction", ["instruction", "input"], "output"),
    _make_exchange_layout(
        "instruction_response", ["instruction", "context"], "response"
    ),
    _make_exchange_layout("prompt", ["prompt"], "completion"),
    _make_exchange_layout("prompt_response", ["prompt"], "response"),
    _make_exchange_layout("question", ["question", "context"], "answer"),
    MessageLayout("nested_message", "message.author.role", "message.content.text"),
    MessageLayout("message", "role", "content"),
    MessageLayout("turn", "role", "text"),
)


def profile_schemas(
    records_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return each schema `fingerprint` with its `paths`, `records` count and matching `layout`.

    Among layouts whose required paths are present, select the one that reads the most paths, with
    ties broken by order. The layout is null if none matches, e.g. if a record is not a JSON object.
    """

    def rank_layout(index: int, layout: Layout) -> Column:
        required_paths, layout_paths = (
            lit(list(paths)) for paths in (layout.required, layout.paths)
        )
        rank = struct(
            size(array_intersect(layout_paths, "paths")).alias("explained"),
            lit(-index).alias("precedence"),
            lit(layout.name).alias("name"),
        )
        return when(size(array_except(required_paths, "paths")) == 0, rank)

    best_match = array_max(
        array(*(rank_layout(*entry) for entry in enumerate(layouts)))
    )
    by_schema = _with_schema_fingerprint(records_df, layouts).groupBy(
        "fingerprint", "paths"
    )
    return by_schema.agg(count("*").alias("records")).withColumn(
        "layout", best_match["name"]
    )


def normalize_turns(
    records_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse rows of `conv_id`, `part` and a JSON `record` into `conv_id`, `part`, `layout`, `turns`.

    A conversation may span several records, ordered by `part`. No rows are dropped: null, malformed
    or unrecognized records get a null `layout` and an empty `turns` array.
    """
    matched_df = profile_schemas(records_df, layouts).filter("layout IS NOT NULL")
    layout_lookup = LookupTable.of(
        matched_df.select("fingerprint", "layout"), ["fingerprint"]
    )
    layout_cases = (
        when(col("layout") == layout.name, layout.turns(col("parsed")))
        for layout in layouts
    )
    return layout_lookup.add_to(_with_schema_fingerprint(records_df, layouts)).select(
        "conv_id", "part", "layout", coalesce(*layout_cases, array()).alias("turns")
    )


def _with_schema_fingerprint(
    records_df: DataFrame, layouts: Sequence[Layout]
) -> DataFrame:
    depth = max(
        1 + path.count(".") + path.count("[]")
        for layout in layouts
        for path in layout.paths
    )
    paths = sort_array(
        array_distinct(_extract_field_paths(col("parsed"), lit(None), depth))
    )
    parsed_df = records_df.select(
        "conv_id", "part", try_parse_json("record").alias("parsed")
    )
    return parsed_df.withColumn("paths", paths).withColumn(
        "fingerprint", xxhash64("paths")
    )


def _extract_field_paths(value: Column, prefix: Column, depth: int) -> Column:
    """Return the field paths in a variant, recursing up to `depth` levels."""
    if depth == 0:
        return array().cast("array<string>")

    def extract_entry_paths(entry: Column) -> Column:
        path = concat_ws(".", prefix, entry["key"])
        return array_prepend(
            _extract_field_paths(entry["value"], path, depth - 1), path
        )

    def extract_element_paths(element: Column) -> Column:
        return _extract_field_paths(
            element, concat_ws("", prefix, lit("[]")), depth - 1
        )

    fields = map_entries(try_variant_get(value, "$", "map<string, variant>"))
    elements = try_variant_get(value, "$", "array<variant>")
    nested = coalesce(
        transform(fields, extract_entry_paths),
        transform(elements, extract_element_paths),
    )
    return coalesce(flatten(nested), array())
