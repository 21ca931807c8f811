"""Text predicates and splitters over recipe text, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def mentions(text: Column | str, keyword: str | Column) -> Column:
    """True when the lower-cased text contains the lower-cased keyword.

    There is no word boundary ('beefsteak' mentions 'beef'), white space in
    the keyword counts, accents are not folded and NULL text mentions
    nothing.  Spark simplifies this to a ``Contains`` predicate that runs in
    generated code.
    """
    kw = F.lower(F.lit(keyword)) if isinstance(keyword, str) else F.lower(keyword)
    return F.coalesce(F.lower(_as_column(text)).contains(kw), F.lit(False))


def strip_space(text: Column | str) -> Column:
    """The text without leading and trailing white space (Unicode aware)."""
    return F.regexp_replace(_as_column(text), r"(?U)^\s+|\s+$", "")


def ingredient_lines(text: Column | str) -> Column:
    """Distinct ingredient lines of a text: split at line feeds (a carriage
    return before one is dropped), trimmed, lower-cased, blanks removed."""
    lines = F.split(F.lower(_as_column(text)), "\r?\n")
    trimmed = F.transform(lines, lambda line: strip_space(line))
    return F.array_distinct(F.filter(trimmed, lambda line: line != F.lit("")))


def words(text: Column | str) -> Column:
    """Maximal runs of Unicode letters of the lower-cased text."""
    return F.regexp_extract_all(F.lower(_as_column(text)), F.lit(r"(\p{L}+)"), 1)
