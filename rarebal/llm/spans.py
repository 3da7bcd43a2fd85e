"""Finding pattern matches with their positions, in Spark SQL expressions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN_TYPE = "struct<kind:string,start:int,end:int,value:string>"
PIECE_CHARS = 256


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once however often `use` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each item of an array combined with all before it, as in a running sum.

    Every pass combines items twice as far apart as the last one, so n items take log(n) passes. An aggregate that
    appends to its result would copy it for each item.
    """
    passes = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + 1)).cast("int"))

    def widen(done: Column, number: Column) -> Column:
        apart = F.pow(F.lit(2), number).cast("int")
        return F.transform(done, lambda x, i: F.when(i >= apart, combine(x, F.get(done, i - apart))).otherwise(x))

    return F.aggregate(passes, values, widen)


def pieces(text: Column) -> Column:
    """A text in pieces of `PIECE_CHARS` characters, so that :func:`cut` needs not walk through all of it."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE_CHARS}}}"), F.lit(0))


def cut(parts: Column, start: Column, end: Column) -> Column:
    """The characters from `start` to `end` of a text given by its :func:`pieces`."""
    first, last = (F.floor(at / PIECE_CHARS).cast("int") for at in (start, end))
    near = F.array_join(F.slice(parts, first + 1, last - first + 1), "")
    return F.substr(near, start - first * PIECE_CHARS + 1, end - start)


def find_spans(
    text: Column,
    kind: str,
    pattern: str,
    keep: Callable[[Column], Column] | None = None,
    trigger: str | None = None,
) -> Column:
    """All leftmost, non-overlapping matches of a Java pattern, as an array of `SPAN_TYPE`.

    Positions count code points from 0 and `end` is exclusive. `text` must not be NULL, and the
    pattern must not match the empty string. `keep` tests a match's text; matches that fail it are
    dropped, and the search does not go back to them. Texts without the literal `trigger` are
    skipped before the pattern runs.

    The text between two matches comes from splitting by the same pattern, so a running sum of the
    lengths of gaps and matches gives every position.
    """
    found = F.struct(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"), F.split(text, pattern, -1).alias("gaps")
    )

    def placed(found: Column) -> Column:
        lengths = F.transform(found["values"], lambda value, i: F.length(value) + F.length(F.get(found["gaps"], i)))

        def span(value: Column, end: Column) -> Column:
            start = end - F.length(value)
            return F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), value.alias("value"))

        return once(
            running(lengths, lambda x, before: x + before),
            lambda ends: F.transform(found["values"], lambda value, i: span(value, F.get(ends, i))).cast(f"array<{SPAN_TYPE}>"),
        )

    spans = once(found, placed)
    if keep is not None:
        spans = F.filter(spans, lambda span: keep(span["value"]))
    has_match = text.rlike(pattern)
    if trigger is not None:
        has_match = F.contains(text, F.lit(trigger)) & has_match
    return F.when(has_match, spans).otherwise(F.array().cast(f"array<{SPAN_TYPE}>"))


def labelled(spans: Column) -> Column:
    """Spans as one text: `kind:start:end`, comma-joined in the given order."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def count_kind(spans: Column, kind: str) -> Column:
    """Number of spans of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
