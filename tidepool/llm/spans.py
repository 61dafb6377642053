"""Spans of regular expressions in text columns, found with Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN_TYPE = "array<struct<start:int,end:int,text:string>>"
#: Matches whose places are added up in one go.
SPANS_AT_ONCE = 64
TAGGED_TYPE = "array<struct<start:int,rank:int,end:int,kind:string>>"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for each row, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches in ``text`` as (start, end, text), in code points, end exclusive.

    The pieces between the matches and the matches themselves are read in turn, so their
    lengths add up to positions. The pattern must not match an empty string.
    """
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.slice(between, 1, F.size(between) - 1).alias("gap"), found.alias("found"))
    start = F.struct(F.lit(0).alias("at"), F.lit(None).cast(SPAN_TYPE).alias("spans"))

    def step(done: Column, pair: Column) -> Column:
        first = done["at"] + F.length(pair["gap"])
        end = first + F.length(pair["found"])
        span = F.array(F.struct(first.alias("start"), end.alias("end"), pair["found"].alias("text")))
        return F.struct(end.alias("at"), F.concat(F.coalesce(done["spans"], F.array().cast(SPAN_TYPE)), span).alias("spans"))

    def located(pairs: Column) -> Column:
        """Each step copies the spans so far, so they are built in short parts, which are then moved to their places."""
        number = F.sequence(F.lit(0), F.floor((F.size(pairs) - 1) / SPANS_AT_ONCE).cast("int"))
        parts = F.transform(number, lambda i: F.aggregate(F.slice(pairs, i * SPANS_AT_ONCE + 1, SPANS_AT_ONCE), start, step))
        ends = lambda parts: F.aggregate(
            parts, F.array(F.lit(0)), lambda ends, part: F.concat(ends, F.array(F.element_at(ends, -1) + part["at"]))
        )
        moved = lambda spans, by: F.transform(
            spans, lambda s: F.struct((s["start"] + by).alias("start"), (s["end"] + by).alias("end"), s["text"].alias("text"))
        )
        place = lambda parts: bound(ends(parts), lambda by: F.flatten(F.transform(parts, lambda part, i: moved(part["spans"], F.get(by, i)))))
        return bound(parts, place)

    return F.when(text.rlike(pattern), bound(pairs, located)).otherwise(F.array().cast(SPAN_TYPE))


def near(parts: Column, others: Column, reach: int) -> Column:
    """The parts with one of ``others`` at most ``reach`` characters away, by their starts.

    Starts are sorted into stretches of ``reach`` characters. All within a stretch are near each other; of the
    neighbouring ones, only the last or first start matters. So the time does not grow with the pairs.
    """
    stretch = lambda start: F.floor(start / reach).cast("int")
    entry = lambda at, start: F.struct(at.alias("at"), start.alias("start"))
    far = 1 << 30

    def outermost(last: bool) -> Column:
        """By stretch, the last or first of the other starts; one out of reach where there is none."""
        numbers = F.sequence(F.lit(0), F.coalesce(F.array_max(F.transform(F.concat(parts, others), lambda s: stretch(s["start"]))), F.lit(0)) + 1)
        none = F.transform(numbers, lambda at: entry(at, F.lit(-far if last else far)))
        every = F.array_sort(F.concat(none, F.transform(others, lambda o: entry(stretch(o["start"]), o["start"]))))
        step = 1 if last else -1
        chosen = lambda every: F.filter(every, lambda e, i: (i + step < 0) | ~e["at"].eqNullSafe(F.get(every, i + step)["at"]))
        return F.transform(bound(every, chosen), lambda e: e["start"])

    def choose(ends: Column) -> Column:
        def reached(p: Column) -> Column:
            at, start = stretch(p["start"]), p["start"]
            before = F.when(at > 0, start - F.get(ends["last"], at - 1) <= reach).otherwise(False)
            return (F.get(ends["last"], at) >= 0) | before | (F.get(ends["first"], at + 1) - start <= reach)

        return F.filter(parts, reached)

    return bound(F.struct(outermost(True).alias("last"), outermost(False).alias("first")), choose)


def tagged(spans: Column, kind: str, rank: int) -> Column:
    """Spans as (start, rank, end, kind), which sort by start and then by rank."""
    return F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")
        ),
    )


def listed(spans: Column) -> Column:
    """Tagged spans as text: ``kind:start:end`` in order, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def parsed(spans: Column) -> Column:
    """The tagged spans that ``listed`` wrote."""
    part = lambda span, i: F.split_part(span, F.lit(":"), F.lit(i))
    tag = lambda s: F.struct(
        part(s, 2).cast("int").alias("start"), F.lit(0).alias("rank"), part(s, 3).cast("int").alias("end"), part(s, 1).alias("kind")
    )
    return F.transform(F.filter(F.split(spans, ","), lambda s: s != ""), tag)


def replaced(text: Column, spans: Column, marks: dict[str, str] | None = None) -> Column:
    """``text`` with each tagged span replaced by its mark, or by its kind in brackets.

    Of overlapping spans the first one counts, and what it leaves over of the others goes as well.
    """
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def step(state: Column, span: Column) -> Column:
        mark = F.concat(F.lit("["), span["kind"], F.lit("]"))
        for kind, text_of_kind in (marks or {}).items():
            mark = F.when(span["kind"] == kind, text_of_kind).otherwise(mark)
        before = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        shown = F.when(span["start"] < state["at"], state["done"]).otherwise(F.concat(state["done"], before, mark))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), shown.alias("done"))

    rest = lambda state: F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(F.array_sort(spans), start, step, rest))
