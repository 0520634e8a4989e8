"""Native Spark expressions that find, merge and replace text spans.

A span is a struct of zero-based code point offsets: `start` (inclusive) and `end` (exclusive).
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    substr,
    transform,
    when,
    zeroifnull,
    zip_with,
)

# Anything but a space or U+0009 to U+000D.
WORD = r"\S+"

_TERMS_PER_BLOCK = 128


class Detector(NamedTuple):
    """A regex pattern and a validation predicate that detect one kind of span."""

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = lambda value: lit(True)
    # Prefilter substring: every match contains it, so texts without it skip the regex search.
    clue: str = ""


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if it is used inside array functions."""
    return transform(array(value), lambda bound: body(bound))[0]


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace. Null text has a count of 0."""
    return zeroifnull(regexp_count(text, lit(WORD))).cast("bigint")


def find_all(text: Column, pattern: str) -> Column:
    """Extract all leftmost non-overlapping matches as strings. Null text has no matches."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def matches(text: Column, pattern: str) -> Column:
    """Return regex matches as spans, with their `value` and the unmatched text `before` and `after`.

    Spark doesn't report match offsets, so they are computed from the cumulative lengths of matches
    and gaps. The pattern must not match the empty string.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        lengths = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(
            _prefix_scan(lengths, lambda a, b: a + b),
            lambda end, i: F.struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    def build_spans_or_empty(values: Column) -> Column:
        spans = let(split(text, pattern), lambda gaps: build_spans(values, gaps))
        return when(size(values) > 0, spans).otherwise(array())

    return let(find_all(text, pattern), build_spans_or_empty)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the running sums or maxima of a non-empty array, with an initial value of 0.

    The scan works in blocks because `array_append` copies the array on every call.
    """

    def scan(initial: Column, values: Column) -> Column:
        def accumulate(acc: Column, x: Column) -> Column:
            return array_append(acc, combine(element_at(acc, -1), x))

        return aggregate(values, array(initial), accumulate)

    def split_into_blocks(values: Column) -> Column:
        starts = sequence(lit(1), size(values), lit(_TERMS_PER_BLOCK))
        return transform(starts, lambda start: F.slice(values, start, _TERMS_PER_BLOCK))

    def scan_blocks(blocks: Column) -> Column:
        block_totals = transform(
            blocks, lambda block: aggregate(block, lit(0), combine)
        )
        results = zip_with(
            F.slice(scan(lit(0), block_totals), 1, size(blocks)), blocks, scan
        )
        return flatten(
            transform(results, lambda block: F.slice(block, 2, _TERMS_PER_BLOCK))
        )

    return let(let(numbers, split_into_blocks), scan_blocks)


def detect(text: Column, detectors: Sequence[Detector]) -> Column:
    """Return all detected spans with their `kind` and `value`, ordered by detector, then start."""

    def run_detector(detector: Detector) -> Column:
        candidates = matches(text, detector.pattern)
        accepted = F.filter(candidates, lambda match: detector.accepts(match["value"]))
        spans = transform(
            accepted,
            lambda match: F.struct(
                lit(detector.kind).alias("kind"),
                *fields(match, "start", "end", "value")
            ),
        )
        return when(text.contains(detector.clue), spans).otherwise(array())

    return concat(*map(run_detector, detectors))


def fields(struct: Column, *names: str) -> list[Column]:
    """Select the given struct fields, each aliased to its field name."""
    return [struct[name].alias(name) for name in names]


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them sorted by start."""

    def merge(starts: Column, max_ends: Column) -> Column:
        def has_gap_before(i: Column) -> Column:
            return coalesce(get(starts, i) > get(max_ends, i - 1), lit(True))

        new_starts = F.filter(starts, lambda _, i: has_gap_before(i))
        new_ends = F.filter(max_ends, lambda _, i: has_gap_before(i + 1))
        return zip_with(
            new_starts,
            new_ends,
            lambda a, b: F.struct(a.alias("start"), b.alias("end")),
        )

    def merge_or_empty(sorted_spans: Column) -> Column:
        max_ends = _prefix_scan(sorted_spans["end"], lambda a, b: greatest(a, b))
        merged = let(
            array(sorted_spans["start"], max_ends), lambda pair: merge(pair[0], pair[1])
        )
        return when(size(sorted_spans) > 0, merged).otherwise(array())

    intervals = transform(spans, lambda span: F.struct(*fields(span, "start", "end")))
    return let(sort_array(intervals), merge_or_empty)


def replace_spans(text: Column, spans: Column, replacement: str = "") -> Column:
    """Merge the spans and replace each merged span in the text with `replacement`.

    Slices the text as UTF-32, whose fixed width avoids scanning from the start for every offset.
    """

    def join_segments(merged: Column, utf32: Column) -> Column:
        def extract_segment(start: Column, end: Column) -> Column:
            raw = substr(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(BOM_UTF32_BE), raw), "UTF-32")

        starts = array_prepend(merged["end"], 0)
        ends = array_append(merged["start"], length(text))
        return array_join(zip_with(starts, ends, extract_segment), replacement)

    def rewrite(merged: Column) -> Column:
        return let(encode(text, "UTF-32"), lambda utf32: join_segments(merged, utf32))

    return when(size(spans) > 0, let(merge_spans(spans), rewrite)).otherwise(text)
