"""Render canonical turns as training text with a loss mask, and parse that text back into turns."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    flatten,
    floor,
    inline,
    isnull,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zip_with,
)

from playmart.llm import spans


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as `start`, role, `separator`, text, `end` and a newline.

    Markers inside a role or text are escaped by inserting a backslash after their first character.
    A marker that already has backslashes there gets one more. All other text is unchanged.
    """

    start: str = "<turn>"
    separator: str = "<text>"
    end: str = "</turn>"
    trained_roles: Sequence[str] = ("assistant",)

    def __post_init__(self):
        markers = self._markers
        if any(
            len(m) < 2 or m[0] != self.start[0] or m[0] in m[1:] or "\\" in m
            for m in markers
        ):
            raise ValueError(
                "Markers share a first character, once each, and have no backslash"
            )
        if sum(
            marker.startswith(other) for marker in markers for other in markers
        ) > len(markers):
            raise ValueError("No marker may begin with another")

    def escape(self, text: Column) -> Column:
        """Escape any template markers in `text`."""
        return regexp_replace(text, self._before_marker_tail(""), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Undo `escape`."""
        return regexp_replace(text, self._before_marker_tail(r"\\"), "$1")

    def render(self, turns: Column) -> Column:
        """Render turns as `text`, with `loss_spans` covering the content of `trained_roles`."""

        def render_turn(turn: Column) -> Column:
            header = concat(
                lit(self.start), self.escape(turn["role"]), lit(self.separator)
            )
            return struct(
                concat(header, self.escape(turn["text"]), lit(f"{self.end}\n")).alias(
                    "text"
                ),
                length(header).alias("head"),
                turn["role"].isin(*self.trained_roles).alias("trained"),
            )

        def build_loss_span(turn: Column, end: Column) -> Column:
            start = end - length(turn["text"]) + turn["head"]
            span = struct(start.alias("start"), (end - len(self.end) - 1).alias("end"))
            return when(turn["trained"], span)

        def concat_turns(rendered: Column) -> Column:
            ends = spans.prefix_scan(
                transform(rendered, lambda turn: length(turn["text"]))
            )
            mask = array_compact(zip_with(rendered, ends, build_loss_span)).alias(
                "loss_spans"
            )
            return struct(array_join(rendered["text"], "").alias("text"), mask)

        return spans.let(transform(turns, render_turn), concat_turns)

    def parse(self, text: Column) -> Column:
        """Parse rendered text into the `role` and `text` of each turn."""

        def parse_turn(rendered: Column) -> Column:
            body = substr(rendered, lit(len(self.start) + 1))
            role, content = (
                substring_index(body, self.separator, side) for side in (1, -1)
            )
            return struct(
                self.unescape(role).alias("role"), self.unescape(content).alias("text")
            )

        return transform(
            array_remove(split(text, re.escape(f"{self.end}\n")), ""), parse_turn
        )

    def trained_texts(self, text: Column, loss_spans: Column) -> Column:
        """Return the unescaped text of each loss span."""
        return transform(
            spans.extract_span_texts(text, loss_spans),
            lambda span_text: self.unescape(span_text),
        )

    @property
    def _markers(self) -> tuple[str, str, str]:
        return self.start, self.separator, self.end

    def _before_marker_tail(self, strip_pattern: str) -> str:
        suffixes = "|".join(re.escape(marker[1:]) for marker in self._markers)
        return rf"({re.escape(self.start[0])}){strip_pattern}(?=\\*+(?:{suffixes}))"


def format_conversations(
    parts_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    parts_per_row: int | None = 4096,
) -> DataFrame:
    """Format the result of `normalize_turns` as `conv_id`, `segment`, `text` and `loss_spans`.

    Records are sorted by `part`, nulls last, then by `turns`. Duplicates are preserved, and records
    with a null `conv_id` form one conversation. To limit task memory on very long conversations,
    each range of `parts_per_row` part numbers becomes a separate row; concatenating these segments
    gives the full text. Pass None to get one row per conversation.
    `unread_parts` counts records with an unrecognized layout, whose turns are omitted from the text.
    """
    part = coalesce(col("part").cast("long"), lit(2**63 - 1))
    segment = floor(part / parts_per_row) if parts_per_row else lit(0).cast("long")
    sorted_parts = sort_array(collect_list(struct(part, "turns")))
    unparsed_count = count_if(isnull("layout"))
    rendered = template.render(col("turns"))
    return (
        parts_df.groupBy("conv_id", segment.alias("segment"))
        .agg(
            flatten(sorted_parts["turns"]).alias("turns"),
            unparsed_count.alias("unread_parts"),
        )
        .select("conv_id", "segment", inline(array(rendered)), "unread_parts")
    )
