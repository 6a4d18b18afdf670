"""Counting the spans of a text, and writing them as one line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Items that are gone through together. Adding to an array copies it, so one long array would take
# time that grows with the square of its length.
RUN_ITEMS = 64
# Blocks of a text have 4,096 characters.
BLOCK_BITS = 12


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def blocks_of(text: Column) -> Column:
    """A text cut into blocks, since finding a character of a long text means passing all before it."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{1 << BLOCK_BITS}}}+"), F.lit(0))


def between(blocks: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` to ``end`` (exclusive) of a text that was cut into blocks."""
    first = F.shiftright(start, BLOCK_BITS)
    near = F.slice(blocks, first + 1, F.shiftright(end, BLOCK_BITS) - first + 1)
    return F.substring(F.array_join(near, ""), start - F.shiftleft(first, BLOCK_BITS) + 1, end - start)


def runs_of(items: Column) -> Column:
    """An array cut into arrays of up to ``RUN_ITEMS`` items; a single empty one if it is empty."""
    def cut(items: Column) -> Column:
        last = F.greatest(F.lit(0), F.floor((F.size(items) - 1) / RUN_ITEMS).cast("int"))
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(items, i * RUN_ITEMS + 1, RUN_ITEMS))

    return bound(items, cut)


def running(items: Column, move: Callable[[Column, Column], Column], make: Callable[[Column, Column], Column],
            none: Column) -> Column:
    """Go through an array with a position that starts at 0 and that each item moves on, and join
    the arrays made of each position and item. ``none`` is an empty array of their type."""
    def starts(runs: Column) -> Column:
        return F.aggregate(runs, F.array(F.lit(0)), lambda known, run: F.concat(
            known, F.array(F.aggregate(run, F.element_at(known, -1), move))))

    def through(run: Column, start: Column) -> Column:
        return F.aggregate(run, F.struct(start.alias("at"), none.alias("made")), lambda done, item: F.struct(
            move(done["at"], item).alias("at"), F.concat(done["made"], make(done["at"], item)).alias("made")))["made"]

    both = bound(runs_of(items), lambda runs: F.struct(runs.alias("runs"), starts(runs).alias("starts")))
    return bound(both, lambda x: F.flatten(F.transform(x["runs"], lambda run, i: through(run, F.get(x["starts"], i)))))



def listed(spans: Column) -> Column:
    """Spans (kind, start, end) as ``kind:start:end``, joined by commas in the order they have."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def counted(spans: Column, kind: str) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
