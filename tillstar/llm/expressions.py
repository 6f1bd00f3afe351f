"""String and array column expressions that scale roughly linearly with input length."""

import re
from collections.abc import Callable, Iterable, Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

Combine = Callable[[Column, Column], Column]

CONTEXT_CHARS = 48
_SCAN_BLOCK_SIZE = 256


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def regex_alternation(words: str | Iterable[str]) -> str:
    """Build a regex matching any of ``words``, longest first. A string is split on whitespace."""
    terms = words.split() if isinstance(words, str) else words
    return f"(?:{'|'.join(map(re.escape, sorted(terms, key=len, reverse=True)))})"


def contains_any_word(text: Column, words: str | Iterable[str]) -> Column:
    """Check whether ``text`` contains any of ``words`` with no adjacent letter, ignoring case."""
    return text.rlike(rf"(?iu)(?<!\p{{L}}){regex_alternation(words)}(?!\p{{L}})")


def case_when(
    value: Column, cases: Mapping[object, Column], otherwise: object = None
) -> Column:
    """Build a CASE WHEN on ``value`` from ``cases``. Only the matching branch is evaluated."""
    expr = F
    for key, result in cases.items():
        expr = expr.when(value == key, result)
    return expr.otherwise(otherwise) if cases else F.lit(otherwise)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even inside higher-order functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def exclusive_scan(values: Column, initial: Column, combine: Combine) -> Column:
    """Return, for each element of ``values``, the fold of all preceding elements.

    ``values`` should be an already evaluated array. Appending to an array copies it, so long
    arrays are scanned in blocks.
    """

    def scan(items: Column, seed: Column, merge: Combine) -> Column:
        def append_next(acc: Column, item: Column) -> Column:
            return F.concat(acc, F.array(merge(F.element_at(acc, -1), item)))

        return F.slice(F.aggregate(items, F.array(seed), append_next), 1, F.size(items))

    def scan_blocks(blocks: Column) -> Column:
        seeds = scan(
            blocks, initial, lambda acc, block: F.aggregate(block, acc, combine)
        )
        return F.flatten(
            F.zip_with(blocks, seeds, lambda block, seed: scan(block, seed, combine))
        )

    starts = F.sequence(F.lit(1), F.size(values) + 1, F.lit(_SCAN_BLOCK_SIZE))
    return bind_once(
        F.transform(starts, lambda start: F.slice(values, start, _SCAN_BLOCK_SIZE)),
        scan_blocks,
    )


def split_on_matches(text: Column, kind: str, pattern: str) -> Column:
    """Split ``text`` into matches of ``pattern`` and the gaps around them, or null if no match."""
    parts = F.struct(
        F.lit(kind).alias("kind"),
        F.regexp_extract_all(text, F.lit(pattern), 0).alias("values"),
        F.split(text, pattern).alias("gaps"),
    )
    return F.when(text.rlike(pattern), parts)


def locate_matches(splits: Column) -> Column:
    """Convert an array of ``split_on_matches`` results to spans, in array order then by position.

    Each span has a ``kind``, a ``value``, ``start`` and exclusive ``end`` offsets in code points,
    and ``before`` and ``after`` context that stops at the adjacent match of the same kind.
    """

    def to_spans(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]

        def build_span(gap_start: Column, index: Column) -> Column:
            start = gap_start + F.length(gaps[index])
            return F.struct(
                parts["kind"].alias("kind"),
                start.alias("start"),
                (start + F.length(values[index])).alias("end"),
                values[index].alias("value"),
                F.right(gaps[index], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            )

        strides = F.transform(
            values, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        gap_starts = bind_once(
            strides, lambda arr: exclusive_scan(arr, F.lit(0), lambda a, b: a + b)
        )
        return F.transform(gap_starts, build_span)

    return F.flatten(F.transform(F.array_compact(splits), to_spans))


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each of ``spans`` in ``text`` with a placeholder such as ``[EMAIL]``.

    Spans have ``kind``, ``start`` and ``end`` fields. Overlapping spans are merged and use the
    first span's placeholder.
    """

    def build_masked_text(sorted_spans: Column, chars: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def build_segment(span: Column, prev_end: Column) -> Column:
            label = F.translate(span["kind"], ascii_lowercase, ascii_uppercase)
            segment = F.concat(
                substring(prev_end, span["start"]), F.lit("["), label, F.lit("]")
            )
            return F.when(span["start"] >= prev_end, segment)

        prev_ends = exclusive_scan(
            sorted_spans, F.lit(0), lambda end, span: F.greatest(end, span["end"])
        )
        tail = substring(F.array_max(sorted_spans["end"]), F.size(chars))
        return F.concat(
            F.array_join(F.zip_with(sorted_spans, prev_ends, build_segment), ""), tail
        )

    def apply_masks(sorted_spans: Column) -> Column:
        masked = bind_once(
            F.split(text, ""), lambda chars: build_masked_text(sorted_spans, chars)
        )
        return F.when(F.size(sorted_spans) > 0, masked).otherwise(text)

    def to_sortable_span(span: Column) -> Column:
        start, end, kind = (span[name].alias(name) for name in ("start", "end", "kind"))
        return F.struct(start, (-span["end"]).alias("order"), end, kind)

    return bind_once(F.sort_array(F.transform(spans, to_sortable_span)), apply_masks)
