"""Where patterns match in a text, with built-in functions only.

Positions count code points from 0; the end is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,match:string>>"

# Put around every match to cut the text there; no pattern may match either character.
_MARK, _STAND_IN = "\x01", "\x02"
_BLOCK = 64


def none() -> Column:
    return F.array().cast(SPANS)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out only once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each place in an array of numbers from 0, all values up to it combined.

    Spark copies an array to extend it, so the values are taken in short blocks
    and only one result per block is carried on.
    """

    def within(values: Column) -> Column:
        start = F.array(F.lit(0))
        return F.aggregate(values, start, lambda done, v: F.concat(done, F.array(combine(F.element_at(done, -1), v).cast("int"))))

    def joined(blocks: Column) -> Column:
        carried = within(F.transform(blocks, lambda b: F.element_at(b, -1)))
        return _let(carried, lambda c: F.flatten(F.transform(blocks, lambda b, i: F.transform(F.slice(b, 2, F.size(b)), lambda v: combine(F.get(c, i), v)))))

    def blocks(values: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_BLOCK)), lambda i: within(F.slice(values, i, _BLOCK)))

    return _let(_let(values, blocks), joined)


def spans(text: Column, pattern: str, keep: Callable[[Column], Column] | None = None) -> Column:
    """The matches of ``pattern`` from left to right without overlap, those that fail ``keep`` dropped.

    The text is cut at the matches once and the pieces' lengths are added up, so
    the time grows with the text and not with text times matches.
    """
    marked = F.regexp_replace(F.replace(text, F.lit(_MARK), F.lit(_STAND_IN)), pattern, f"{_MARK}$0{_MARK}")

    def found(pieces: Column) -> Column:
        def numbered(ends: Column) -> Column:
            # Every second piece is a match.
            span = lambda p, i: F.struct((F.get(ends, i) - F.length(p)).alias("start"), F.get(ends, i).alias("end"), p.alias("match"))
            wanted = lambda p, i: (i % 2 == 1) if keep is None else (i % 2 == 1) & keep(p)
            return F.filter(F.transform(pieces, lambda p, i: F.when(wanted(p, i), span(p, i))), lambda s: s.isNotNull())

        return _let(running(F.transform(pieces, F.length), lambda total, n: total + n), numbered)

    return F.when(text.rlike(pattern), _let(F.split(marked, _MARK), found)).otherwise(none())


def with_reach(spans: Column, body: Callable[[Callable[[Column], Column]], Column]) -> Column:
    """``body`` of a function that gives the furthest end of all ``spans`` that start before a position, 0 if there is none."""

    def searched(sorted_spans: Column) -> Column:
        def reach_before(ends: Column) -> Callable[[Column], Column]:
            def reach(position: Column) -> Column:
                def step(count: Column, jump: Column) -> Column:
                    return F.when(F.get(sorted_spans, count + jump - 1)["start"] < position, count + jump).otherwise(count)

                before = F.aggregate(F.array(*[F.lit(1 << i) for i in reversed(range(30))]), F.lit(0), step)
                return F.coalesce(F.get(ends, before - 1), F.lit(0))

            return reach

        furthest = running(F.transform(sorted_spans, lambda s: s["end"]), F.greatest)
        return _let(furthest, lambda ends: body(reach_before(ends)))

    return _let(F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))), searched)


def apart(some: Column, others: Column) -> Column:
    """The spans of ``some`` that touch none of ``others``."""
    left = with_reach(others, lambda reach: F.filter(some, lambda s: reach(s["end"]) <= s["start"]))
    return F.when((F.size(some) > 0) & (F.size(others) > 0), left).otherwise(some)


def replaced(text: Column, named: Column) -> Column:
    """``text`` with the spans of ``named`` (start, end, name) cut out and each one's name put there, the first one's where they overlap."""

    def cut(ordered: Column) -> Column:
        def joined(ends: Column) -> Column:
            def piece(s: Column, i: Column) -> Column:
                done = F.coalesce(F.get(ends, i - 1), F.lit(0))
                return F.when(s["start"] >= done, F.concat(F.substring(text, done + 1, s["start"] - done), s["name"])).otherwise("")

            rest = F.substring(text, F.coalesce(F.get(ends, F.size(ends) - 1), F.lit(0)) + 1, F.length(text))
            return F.concat(F.array_join(F.transform(ordered, piece), ""), rest)

        return _let(running(F.transform(ordered, lambda s: s["end"]), F.greatest), joined)

    return F.when(F.size(named) > 0, _let(F.array_sort(named), cut)).otherwise(text)


def listed(by_kind: dict[str, Column], kind_first: bool) -> Column:
    """``kind:start:end`` of all spans, comma-joined, by start then kind, or by kind then start."""
    kinds = F.array(*map(F.lit, by_kind))
    ordered = []
    for i, found in enumerate(by_kind.values()):
        first, second = (lambda s: F.lit(i), lambda s: s["start"]) if kind_first else (lambda s: s["start"], lambda s: F.lit(i))
        ordered.append(
            F.transform(found, lambda s: F.struct(first(s).alias("a"), second(s).alias("b"), F.lit(i).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
        )
    return F.array_join(F.transform(F.array_sort(F.concat(*ordered)), lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
