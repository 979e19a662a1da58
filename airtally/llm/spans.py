"""Column expressions for spans of a text, in code points with the end exclusive.

They use only built-in functions, and stay fast on long texts with many spans.
"""

import codecs
import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_sort,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

_SCAN_BLOCK = 64
_BYTE_ORDER_MARK = codecs.BOM_UTF32_BE


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `body`. Named in a lambda directly, it would be evaluated for every element."""
    return transform(array(value), lambda bound: body(bound))[0]


def find_matches(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches of a pattern that matches no empty text, as `start`, `end` and `value`."""

    def locate(values: Column) -> Column:
        before = F.slice(F.split(text, pattern), 1, size(values))
        strides = zip_with(
            before, values, lambda gap, value: length(gap) + length(value)
        )
        return bind(
            _prefix_scan(strides, operator.add),
            lambda ends: transform(
                values,
                lambda value, i: struct(
                    (ends[i + 1] - length(value)).alias("start"),
                    ends[i + 1].alias("end"),
                    value.alias("value"),
                ),
            ),
        )

    found = regexp_extract_all(text, lit(pattern), 0)
    return bind(
        found, lambda values: when(size(values) > 0, locate(values)).otherwise(array())
    )


def gaps(text: Column, spans: Column) -> Column:
    """The `start` and `text` of what lies before each span, and after the last. `spans` must be sorted by start.

    The gap before a span that overlaps an earlier one is empty.
    """

    def cut(wide: Column, reaches: Column) -> Column:
        def gap(reach: Column, i: Column) -> Column:
            end = coalesce(get(spans, i)["start"] * 4, length(wide))
            content = substring(wide, reach * 4 + 1, greatest(end - reach * 4, lit(0)))
            # The decoder swallows one leading byte order mark, which must not be the text's own.
            decoded = decode(concat(lit(_BYTE_ORDER_MARK), content), "UTF-32")
            return struct(reach.alias("start"), decoded.alias("text"))

        return transform(reaches, gap)

    # With four bytes per code point, a slice costs its own length and not that of the text before it.
    return bind(
        encode(text, "UTF-32"),
        lambda wide: cut(wide, _prefix_scan(spans["end"], greatest)),
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Put each span's `replacement` in its place. Overlapping spans go together under the first one's replacement."""

    def rewrite(ordered: Column) -> Column:
        parts = zip_with(
            gaps(text, ordered),
            ordered,
            lambda gap, span: concat_ws(
                "",
                gap["text"],
                when(span["start"] >= gap["start"], span["replacement"]),
            ),
        )
        return array_join(parts, "")

    return bind(sort_spans(spans), rewrite)


def sort_spans(spans: Column) -> Column:
    """Sort spans by their start, the longest first among equal starts."""
    return array_sort(
        spans,
        lambda a, b: when(a["start"] == b["start"], b["end"] - a["end"]).otherwise(
            a["start"] - b["start"]
        ),
    )


def format_spans(spans: Column) -> Column:
    """The spans as comma-separated `kind:start:end`."""
    entries = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(entries, ",")


def _prefix_scan(numbers: Column, step: Callable[[Column, Column], Column]) -> Column:
    """Zero, followed by the running results of an associative `step`.

    Appending copies an array, so the numbers are scanned in short blocks that each start from a carried value.
    """

    def scan(block: Column, first: Column) -> Column:
        return aggregate(
            block,
            array(first),
            lambda done, n: array_append(done, step(element_at(done, -1), n)),
        )

    def split(items: Column) -> Column:
        starts = sequence(lit(1), size(items) + 1, lit(_SCAN_BLOCK))
        return transform(starts, lambda start: F.slice(items, start, _SCAN_BLOCK))

    def scan_all(blocks: Column) -> Column:
        totals = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda a, b: step(a, b))
        )
        carried = F.slice(scan(totals, lit(0)), 1, size(blocks))
        return flatten(
            zip_with(
                blocks,
                carried,
                lambda block, first: F.slice(scan(block, first), 1, _SCAN_BLOCK),
            )
        )

    return bind(bind(numbers, split), scan_all)
