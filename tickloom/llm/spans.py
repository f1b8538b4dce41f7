"""Column expressions for text spans. Offsets are zero-based code point positions, and ends are exclusive.

All expressions run in sub-quadratic time in both the text length and the number of spans.
"""

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_prepend,
    array_repeat,
    array_size,
    concat,
    concat_ws,
    decode,
    encode,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

_CODE_POINT_BYTES = 4


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced repeatedly or inside loops."""
    return transform(array(value), func)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute cumulative sums or maxima of non-negative integers with a Hillis-Steele prefix scan."""

    def scan(initial: Column) -> Column:
        size = array_size(initial)

        def scan_step(acc: Column, step: Column) -> Column:
            shifted = concat(array_repeat(lit(0), F.pow(2, step).cast("int")), acc)
            return zip_with(acc, F.slice(shifted, 1, size), combine)

        return aggregate(
            sequence(lit(0), log2(size + 1).cast("int")), initial, scan_step
        )

    return let(values, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as structs of ``start``, ``end`` and ``value``."""

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, array_size(values))
        ends = running(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value)),
            lambda a, b: a + b,
        )
        return zip_with(
            values,
            when(array_size(values) > 0, ends).otherwise(array()),
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def with_slices(
    text: Column, func: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Call ``func`` with a ``(start, end)`` function that slices the text without scanning up to ``start``."""

    def apply_with_slicer(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            part = substring(
                utf32_bytes,
                start * _CODE_POINT_BYTES + 1,
                (end - start) * _CODE_POINT_BYTES,
            )
            return decode(concat(lit(codecs.BOM_UTF32_BE), part), "UTF-32")

        return func(slice_text)

    return let(encode(text, "UTF-32"), apply_with_slicer)


def replaced(text: Column, spans: Column) -> Column:
    """Replace each span of the text with its ``replacement``. Spans must be sorted by ``start``.

    Overlapping spans are merged and use the first span's replacement.
    """

    def rebuild_text(
        slice_text: Callable[[Column, Column], Column], max_ends: Column
    ) -> Column:
        def render_span(span: Column, index: Column) -> Column:
            gap = slice_text(max_ends[index], span["start"])
            return when(
                span["start"] >= max_ends[index], concat(gap, span["replacement"])
            )

        return concat_ws(
            "",
            transform(spans, render_span),
            slice_text(array_max(max_ends), length(text)),
        )

    ends = array_prepend(running(spans["end"], lambda a, b: greatest(a, b)), 0)
    new_text = with_slices(
        text,
        lambda slice_text: let(
            ends, lambda max_ends: rebuild_text(slice_text, max_ends)
        ),
    )
    return when(array_size(spans) > 0, new_text).otherwise(text)
