"""SQL expressions for text spans: arrays of structs with a 0-based ``start`` and an exclusive ``end``, in code points.

Spark's built-in ``substring`` scans from the start of the string, and Spark has no cumulative sum over arrays. One call
per span would take quadratic time on long texts; these expressions run in near-linear time.
"""

from vivabench.functions.sql import let

_POWERS_OF_TWO = f"array({', '.join(str(1 << power) for power in range(31))})"


def prefix_scan(array_expr: str, combine_template: str) -> str:
    """Build an inclusive prefix scan by recursive doubling. ``combine_template`` is a two-operand format string."""
    step = f"transform(so_far, (own, at) -> IF(at < stride, own, {combine_template.format('own', 'so_far[at - stride]')}))"
    strides = f"slice({_POWERS_OF_TWO}, 1, length(bin(size(numbers))))"
    return let(
        "numbers",
        array_expr,
        f"aggregate({strides}, numbers, (so_far, stride) -> {step})",
    )


def matches(text: str, pattern: str) -> str:
    """Find the span and ``value`` of each leftmost non-overlapping match. ``pattern`` must not match an empty string."""
    ends = prefix_scan(
        "transform(hits, (hit, at) -> length(gaps[at]) + length(hit))", "{} + {}"
    )
    spans = f"zip_with(hits, {ends}, (hit, stop) -> struct(stop - length(hit) AS start, stop AS end, hit AS value))"
    spans_or_empty = f"IF(size(hits) = 0, array(), {let('gaps', f'split({text}, {pattern})', spans)})"
    return let("hits", f"regexp_extract_all({text}, {pattern}, 0)", spans_or_empty)


def with_text_slicing(text: str, body: str) -> str:
    """Bind ``text`` as the source for the ``text_slice`` expressions in ``body``."""
    return let("wide", f"encode({text}, 'UTF-32')", body)


def text_slice(start: str, end: str) -> str:
    """Extract the code points from ``start`` to ``end``. The cost is independent of their offset in the text."""
    # Prepend a byte order mark so the decoder does not strip one at the start of the slice.
    return f"decode(concat(X'0000FEFF', substring(wide, 4 * ({start}) + 1, 4 * (({end}) - ({start})))), 'UTF-32')"


def replace_spans(text: str, spans: str, replacement: str) -> str:
    """Replace each span in the text. Spans must be sorted by start and may overlap.

    ``replacement`` can reference ``span`` and ``covered``, the maximum end offset of the preceding spans.
    """
    covered_offsets = f"array_prepend({prefix_scan('transform(edits, span -> span.end)', 'greatest({}, {})')}, 0)"
    preceding_text = text_slice(
        "covered", "coalesce(span.start, INT(length(wide) / 4))"
    )
    segments = f"zip_with(edits, {covered_offsets}, (span, covered) -> concat({preceding_text}, IF(span IS NULL, '', {replacement})))"
    replaced_text = with_text_slicing(text, f"array_join({segments}, '')")
    return let("edits", spans, f"IF(size(edits) = 0, {text}, {replaced_text})")
