"""Matches of regular expressions in texts, with their places, as plain column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,end:int,kind:string,value:string,before:string>"
# Characters kept of what stands before a match.
CONTEXT = 24
# Matches whose places are added up together.
PART = 256
NO_SPANS = f"array<{SPAN}>"


def none_found() -> Column:
    return F.array().cast(NO_SPANS)


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once and not at each place that names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def running_sum(numbers: Column) -> Column:
    """The sum before each element of an array of whole numbers.

    A growing array is copied at every step, so sums run within short parts, and over the parts.
    """
    none = F.array().cast("array<long>")

    def sums(part: Column, start: Column) -> Column:
        begin = F.struct(start.cast("long").alias("at"), none.alias("out"))
        return F.aggregate(part, begin, lambda done, n: F.struct((done["at"] + n).alias("at"), F.array_append(done["out"], done["at"]).alias("out")), lambda done: done["out"])

    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0).cast("long"), lambda done, n: done + n)

    def over_parts(all_numbers: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(all_numbers), F.lit(1)), F.lit(PART))
        return bound(
            F.transform(firsts, lambda first: F.slice(all_numbers, first, PART)),
            lambda parts: F.flatten(F.zip_with(parts, sums(F.transform(parts, total), F.lit(0)), sums)),
        )

    return bound(numbers, over_parts)


def find(text: Column, pattern: str, kind: str, passes: Callable[[Column], Column], hint: str | None = None) -> Column:
    """Leftmost non-overlapping matches that pass, as an array of ``SPAN``.

    Places count code points from 0, ends exclusive.  The text between matches comes from
    splitting at them, so the lengths of both add up to the places.  Texts without a match of
    the cheaper expression ``hint`` are skipped.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(F.split(text, pattern, -1), hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))

    def span(pair: Column, at: Column) -> Column:
        begin = (at + F.length(pair["gap"])).cast("int")
        end = begin + F.length(pair["hit"])
        return F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), pair["hit"].alias("value"), F.right(pair["gap"], F.lit(CONTEXT)).alias("before"))

    def placed(all_pairs: Column) -> Column:
        lengths = F.transform(all_pairs, lambda p: (F.length(p["gap"]) + F.length(p["hit"])).cast("long"))
        return F.zip_with(all_pairs, running_sum(lengths), span)

    found = bound(F.filter(pairs, lambda p: p["hit"].isNotNull()), placed)
    return F.when(text.rlike(hint or pattern), F.filter(found, lambda s: passes(s["value"]))).otherwise(none_found())


def apart_from(spans: Column, others: Column) -> Column:
    """The ``spans`` that overlap none of ``others``; whole parts of these are passed over by their ends."""

    def part(all_others: Column, first: Column) -> Column:
        some = F.slice(all_others, first, PART)
        low, high = F.array_min(F.transform(some, lambda o: o["start"])), F.array_max(F.transform(some, lambda o: o["end"]))
        return F.struct(low.alias("start"), high.alias("end"), some.alias("spans"))

    def meets(span: Column, other: Column) -> Column:
        return (other["start"] < span["end"]) & (span["start"] < other["end"])

    def open_ones(parts: Column) -> Column:
        return F.filter(spans, lambda s: ~F.exists(parts, lambda p: meets(s, p) & F.exists(p["spans"], lambda o: meets(s, o))))

    parts = bound(others, lambda o: F.transform(F.sequence(F.lit(1), F.size(o), F.lit(PART)), lambda first: part(o, first)))
    return F.when((F.size(spans) == 0) | (F.size(others) == 0), spans).otherwise(bound(parts, open_ones))


def places(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def in_order(spans: Column, kinds: list[str], start_first: bool) -> Column:
    """Spans by start, then kind as listed, or the other way round."""

    def key(span: Column) -> Column:
        parts = [span["start"].alias("a"), F.array_position(F.lit(kinds), span["kind"]).alias("b")]
        return F.struct(*(parts if start_first else reversed(parts)), span["end"].alias("c"), span.alias("span"))

    place = F.transform(spans, key)
    return F.transform(F.array_sort(place), lambda p: p["span"])
