"""Find and replace text spans using built-in Spark functions.

A span is a struct with `start` (inclusive) and `end` (exclusive) as zero-based code point offsets.
Every expression here runs in near-linear time in the text length, regardless of the span count.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    concat,
    concat_ws,
    decode,
    encode,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

_FIXED_WIDTH_ENCODING = "UTF-32"
# Decoding strips one leading byte order mark, so prepend one to each slice to preserve its content.
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, no matter how often `body` references it in nested lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute an inclusive prefix scan of non-negative numbers, doubling the stride each pass."""

    def scan_step(totals: Column, level: Column) -> Column:
        stride = F.pow(lit(2), level).cast("int")
        return transform(
            totals, lambda total, i: combine(total, _get_or_zero(totals, i - stride))
        )

    def scan(bound: Column) -> Column:
        max_level = floor(log2(greatest(size(bound), lit(1))))
        return aggregate(sequence(lit(0), max_level), bound, scan_step)

    return let(values, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of a pattern that cannot match the empty string.

    Each match is a struct of `start`, `end` and `value`. Null text yields an empty array.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
            )

        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(prefix_scan(segment_lengths), build_match)

    def locate_if_nonempty(values: Column) -> Column:
        matches = let(split(text, pattern), lambda gaps: locate_matches(values, gaps))
        return array_or_empty(size(values) > 0, matches)

    return let(regexp_extract_all(text, lit(pattern), 0), locate_if_nonempty)


def array_or_empty(condition: Column, values: Column) -> Column:
    """Return `values` if `condition` is true; otherwise skip evaluation and return an empty array."""
    return when(condition, values).otherwise(array())


def sort_spans(spans: Column) -> Column:
    """Stable-sort spans by start offset."""
    keyed_spans = transform(
        spans, lambda span, i: struct(span["start"], i, span.alias("span"))
    )
    return sort_array(keyed_spans)["span"]


def drop_covered_spans(spans: Column, covering_spans: Column) -> Column:
    """Drop spans that are fully contained in any of `covering_spans`.

    `spans` must be disjoint, and both arrays must have the same type.
    """

    def tag_spans(span_array: Column, is_cover: bool) -> Column:
        return transform(
            span_array, lambda span: span.withField("is_cover", lit(is_cover))
        )

    def keep_uncovered(all_spans: Column, max_ends: Column) -> Column:
        uncovered = F.filter(
            all_spans,
            lambda span, i: ~span["is_cover"]
            & (span["end"] > _get_or_zero(max_ends, i - 1)),
        )
        return transform(uncovered, lambda span: span.dropFields("is_cover"))

    return let(
        sort_spans(concat(tag_spans(covering_spans, True), tag_spans(spans, False))),
        lambda all_spans: let(
            prefix_scan(all_spans["end"], greatest),
            lambda max_ends: keep_uncovered(all_spans, max_ends),
        ),
    )


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Return the text of each span.

    On a string, `substring` would count code points from the beginning for every span, so the text
    is converted to a fixed-width encoding and sliced by byte offset.
    """

    def extract_span(encoded: Column, span: Column) -> Column:
        span_bytes = substring(
            encoded, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
        )
        return decode(concat(lit(_BYTE_ORDER_MARK), span_bytes), _FIXED_WIDTH_ENCODING)

    return let(
        encode(text, _FIXED_WIDTH_ENCODING),
        lambda encoded: transform(spans, lambda span: extract_span(encoded, span)),
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace spans sorted by start offset. Overlapping spans share the first span's replacement."""

    def rewrite(spans: Column, max_ends: Column) -> Column:
        gap_ends = array_append(spans["start"], length(text))
        gaps = transform(
            gap_ends,
            lambda end, i: struct(
                _get_or_zero(max_ends, i - 1).alias("start"), end.alias("end")
            ),
        )
        replacements = transform(
            spans,
            lambda span, i: when(
                span["start"] >= _get_or_zero(max_ends, i - 1), replacement(span)
            ),
        )
        segments = zip_with(
            extract_span_texts(text, gaps),
            replacements,
            lambda a, b: concat_ws("", a, b),
        )
        return array_join(segments, "")

    def rewrite_if_nonempty(spans: Column) -> Column:
        rewritten = let(
            prefix_scan(spans["end"], greatest),
            lambda max_ends: rewrite(spans, max_ends),
        )
        return when(size(spans) > 0, rewritten).otherwise(text)

    return let(spans, rewrite_if_nonempty)


def _get_or_zero(values: Column, index: Column) -> Column:
    return coalesce(get(values, index), lit(0))
