"""Places of pattern matches in texts, by built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,end:int,value:string>>"


def match_spans(text: Column, pattern: str) -> Column:
    """``start``, ``end`` (code points, end exclusive) and ``value`` of each match, in text order.

    Matches are leftmost and do not overlap. The pattern must not match
    nothing. The pieces between matches give the distances from one match to
    the next; texts without a match are searched only once.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)

    def placed(matches: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            start = state["at"] + F.length(F.element_at(between, i))
            end = start + F.length(F.element_at(matches, i))
            span = F.struct(start.alias("start"), end.alias("end"), F.element_at(matches, i).alias("value"))
            return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

        begin = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
        return F.aggregate(F.sequence(F.lit(1), F.size(matches)), begin, step, lambda state: state["spans"])

    return F.when(F.size(found) > 0, placed(found)).otherwise(F.array().cast(SPAN))


def apart(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that overlap none of ``others``."""
    return F.filter(
        spans, lambda s: ~F.exists(others, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"]))
    )


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    """How many of the spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
