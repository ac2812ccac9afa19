"""Where patterns match in a text, as column expressions whose work grows with the text, however many matches it has."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Arrays are grown in stretches of so many elements, as each addition copies the array.
STRETCH = 64


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def gathered(items: Column, kind: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """Walk over an array with a position, starting at 0, and list what the steps give.

    ``step(position, item)`` returns the next position and an element of type
    ``kind``, or NULL to add none.
    """
    def one(done: Column, item: Column) -> Column:
        at, element = step(done["at"], item)
        return F.struct(at.alias("at"), F.when(element.isNull(), done["out"]).otherwise(F.concat(done["out"], F.array(element))).alias("out"))

    def over(items: Column) -> Column:
        def stretch(done: Column, first: Column) -> Column:
            start = F.struct(done["at"].alias("at"), F.array().cast(f"array<{kind}>").alias("out"))
            return F.aggregate(F.slice(items, first, F.lit(STRETCH)), start, one, lambda part: F.struct(
                part["at"].alias("at"), F.concat(done["out"], F.array(part["out"])).alias("out")))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{kind}>>").alias("out"))
        return F.aggregate(F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(STRETCH)), start, stretch,
                           lambda done: F.flatten(done["out"]))
    return with_value(items, over)


_PLACED = "struct<start:int,end:int,text:string,part:string,before:string,after:string>"


def placed(text: Column, pattern: str, group: int = 0, near: int = 0) -> Column:
    """Every match, leftmost first and without overlaps: ``start`` and ``end`` in characters, ``text``, its ``group`` as ``part``.

    ``before`` and ``after`` are up to ``near`` characters on either side that
    belong to no other match.  No match may be empty.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    part = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    gaps = F.split(text, pattern, -1)
    parts = with_value(gaps, lambda gap: F.arrays_zip(
        F.slice(gap, F.lit(1), F.size(gap) - 1).alias("gap"), found.alias("found"), part.alias("part"),
        F.slice(gap, F.lit(2), F.size(gap)).alias("next")))

    def step(at: Column, x: Column) -> tuple[Column, Column]:
        start = at + F.length(x["gap"])
        end = start + F.length(x["found"])
        return end, F.struct(start.alias("start"), end.alias("end"), x["found"].alias("text"), x["part"].alias("part"),
                             F.right(x["gap"], F.lit(near)).alias("before"), F.left(x["next"], F.lit(near)).alias("after"))
    return F.when(text.rlike(pattern), gathered(parts, _PLACED, step)).otherwise(F.array().cast(f"array<{_PLACED}>"))
