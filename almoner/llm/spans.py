"""Finding, listing and masking stretches of a text with built-in functions alone.

A span is a struct of ``start``, ``end`` and ``kind``. Places count code points from 0, and the end is
exclusive. All work stays within the text's own row, and none is quadratic in the number of spans.
"""

import codecs
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used, also inside lambdas."""
    return F.transform(F.array(value), use)[0]


def matches(text: Column, pattern: str, context: int = 0) -> Column:
    """The leftmost non-overlapping matches of a pattern that cannot match the empty text.

    Each has ``start``, ``end`` and ``value``, and up to ``context`` characters ``before`` and ``after``
    it that belong to no other match.
    """

    def place(values: Column, gaps: Column) -> Column:
        ends = _prefix_scan(
            F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value)),
            lambda a, b: a + b,
        )
        return F.transform(
            ends,
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.substring(gaps[i], -context, context).alias("before"),
                F.substring(gaps[i + 1], 1, context).alias("after"),
            ),
        )

    def place_any(values: Column) -> Column:
        placed = bind_once(F.split(text, pattern), lambda gaps: place(values, gaps))
        return F.when(F.size(values) > 0, placed).otherwise(F.array())

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), place_any)


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Plain spans by their start, and where that ties in the order of ``kinds``."""
    ranked = F.transform(
        spans,
        lambda span: F.struct(
            span["start"].alias("start"),
            F.array_position(F.lit(list(kinds)), span["kind"]).alias("rank"),
            F.struct(
                *(span[field].alias(field) for field in ("start", "end", "kind"))
            ).alias("span"),
        ),
    )
    return F.sort_array(ranked)["span"]


def summarize_spans(spans: Column, kinds: Sequence[str]) -> Iterable[Column]:
    """A count for each of the base ``kinds``, a digest of their spans, and all spans as one text."""
    for kind in kinds:
        yield F.size(_filter_by_kind(spans, [kind])).cast("long").alias(f"n_{kind}")
    yield F.sha2(_serialize_spans(_filter_by_kind(spans, kinds)), 256).alias(
        "base_sha256"
    )
    yield _serialize_spans(spans).alias("spans")


def mask_spans(text: Column, spans: Column) -> Column:
    """The text with ``[kind]`` in place of each span. Spans come by start; those that overlap share one mark."""

    def rebuild(wide: Column, covered: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            # The decoder drops one leading byte order mark, which must not be the text's own.
            marked = F.concat(
                F.lit(codecs.BOM_UTF32_BE),
                F.substring(wide, 4 * start + 1, 4 * (end - start)),
            )
            return F.decode(marked, "UTF-32")

        def up_to(span: Column, i: Column) -> Column:
            kept = between(F.coalesce(F.get(covered, i - 1), F.lit(0)), span["start"])
            return F.when(
                (i == 0) | (span["start"] >= F.get(covered, i - 1)),
                F.concat(kept, _mask_placeholder(span)),
            )

        rest = between(F.element_at(covered, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, up_to), ""), rest)

    # At four bytes each, a code point is reached without walking the text from its start.
    rebuilt = bind_once(
        F.encode(text, "UTF-32"),
        lambda wide: bind_once(
            _prefix_scan(spans["end"], F.greatest),
            lambda covered: rebuild(wide, covered),
        ),
    )
    return F.when(F.size(spans) > 0, rebuilt).otherwise(text)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Running totals or maxima of numbers that are not negative. Each pass doubles the stretch covered."""

    def widen(partial: Column, power: Column) -> Column:
        step = F.call_function("shiftleft", F.lit(1), power)
        return F.transform(
            partial,
            lambda own, i: combine(own, F.coalesce(F.get(partial, i - step), F.lit(0))),
        )

    return bind_once(
        numbers,
        lambda given: F.aggregate(
            F.sequence(F.lit(0), _log2(F.size(given))), given, widen
        ),
    )


def _log2(number: Column) -> Column:
    return F.length(F.bin(number)) - 1


def _mask_placeholder(span: Column) -> Column:
    return F.concat(F.lit("["), span["kind"], F.lit("]"))


def _filter_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def _serialize_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        ),
        ",",
    )
