"""Where a regular expression matches, as Spark column expressions.

Spark has functions for what a pattern matches and for what lies between the
matches, but none for where the matches are.  ``pattern_spans`` puts the two
together: the lengths of the gaps and matches before a match add up to its start.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start:int,stop:int,found:string,before:string>>"

_RUN = 128  # matches added up together; each addition copies the list so far


def no_spans() -> Column:
    """An empty list of spans."""
    return F.array().cast(SPANS_TYPE)


def pattern_spans(text: Column, pattern: str | Column, size: Callable[[Column], Column] = F.length, context: int = 0) -> Column:
    """All leftmost, non-overlapping matches of ``pattern`` as (start, stop, found, before).

    Positions count from 0 in the unit that ``size`` measures, code points by
    default; ``stop`` is exclusive.  ``before`` holds up to ``context`` characters
    that precede the match.  NULL text gives NULL.
    """
    regex = F.lit(pattern) if isinstance(pattern, str) else pattern
    def tail(words: Column) -> Column:
        return F.right(words, F.lit(context)) if context else F.lit("")

    pieces = F.zip_with(
        F.split(text, regex, -1),
        F.regexp_extract_all(text, regex, F.lit(0)),
        lambda gap, found: F.struct(size(gap).alias("gap"), size(found).alias("size"), found.alias("found"), tail(gap).alias("near")),
    )

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + piece["gap"]
        stop = start + piece["size"]
        before = tail(F.concat(done["tail"], piece["near"]))
        span = F.struct(start.alias("start"), stop.alias("stop"), piece["found"].alias("found"), before.alias("before"))
        last = tail(F.concat(done["tail"], piece["near"], piece["found"]))
        return F.struct(stop.alias("at"), last.alias("tail"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def begin(at: Column, words: Column) -> Column:
        return F.struct(at.alias("at"), words.alias("tail"), no_spans().alias("spans"))

    def add_run(runs: Column, run: Column) -> Column:
        last = F.element_at(runs, -1)
        return F.concat(runs, F.array(F.aggregate(run, begin(last["at"], last["tail"]), add)))

    def in_runs(matches: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor(F.size(matches) / _RUN).cast("int"))
        runs = F.transform(numbers, lambda k: F.slice(matches, k * _RUN + 1, _RUN))
        return F.flatten(F.aggregate(runs, F.array(begin(F.lit(0), F.lit(""))), add_run)["spans"])

    # An array of one element gives the matches a name, so that they are found only once.
    return F.transform(F.array(F.filter(pieces, lambda p: p["found"].isNotNull())), in_runs)[0]
