"""Column expressions for spans: structs with a zero-based ``start`` and an exclusive ``end``."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inside a lambda, Spark would re-evaluate it for each element."""
    return F.transform(F.array(value), func)[0]


def span(start: Column, end: Column) -> Column:
    """Build a span struct from start and end offsets."""
    return F.struct(
        start.cast("bigint").alias("start"), end.cast("bigint").alias("end")
    )


def total_span_length(spans: Column) -> Column:
    """Return the sum of the span lengths."""
    return F.aggregate(
        spans, F.lit(0).cast("bigint"), lambda acc, s: acc + s["end"] - s["start"]
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans and return them sorted by start."""

    def merge_sorted_bounds(bounds: Column) -> Column:
        # With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: (i == F.size(ends) - 1) | (F.get(starts, i + 1) > end)
        )
        return F.zip_with(merged_starts, merged_ends, span)

    return bind_once(
        F.struct(
            F.sort_array(spans["start"]).alias("starts"),
            F.sort_array(spans["end"]).alias("ends"),
        ),
        merge_sorted_bounds,
    )


def align_spans_to_characters(text: Column, spans: Column) -> Column:
    """Shrink byte spans to UTF-8 character boundaries, dropping spans that contain no complete character."""

    def find_boundary(data: Column, offset: Column, step: int) -> Column:
        # A UTF-8 leading byte is followed by up to three continuation bytes (0x80 to 0xBF).
        positions = [offset + step * distance for distance in range(4)]
        continuation_flags = (
            F.substring(data, pos + 1, F.lit(1)).between(F.lit(b"\x80"), F.lit(b"\xbf"))
            for pos in positions
        )
        return F.coalesce(
            *(
                F.when(~is_continuation, pos)
                for is_continuation, pos in zip(
                    continuation_flags, positions, strict=True
                )
            ),
            offset
        )

    aligned = F.zip_with(
        F.array_repeat(text.cast("binary"), F.size(spans)),
        spans,
        lambda data, s: span(
            find_boundary(data, s["start"], 1), find_boundary(data, s["end"], -1)
        ),
    )
    return F.filter(aligned, lambda s: s["start"] < s["end"])


def replace_spans(text: Column, spans: Column, replacement: str = "") -> Column:
    """Replace each span of the text with ``replacement``. Spans must use byte offsets and be merged and sorted."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.octet_length(text)))
    # array_repeat holds references to a single value, so the text is read once regardless of the number of spans.
    retained_parts = F.zip_with(
        F.array_repeat(text.cast("binary"), F.size(starts)),
        F.zip_with(starts, ends, span),
        lambda data, gap: F.substring(
            data, gap["start"] + 1, gap["end"] - gap["start"]
        ).cast("string"),
    )
    return F.when(
        F.size(spans) > 0, F.array_join(retained_parts, replacement)
    ).otherwise(text)
