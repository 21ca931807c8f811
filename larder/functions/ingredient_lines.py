"""Reading one line of an ingredient list: how much, of which unit, of what."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Units as recipes write them; a plural s is optional.
UNITS = (
    "g", "gram", "kg", "ml", "cl", "dl", "l", "litre", "liter", "oz", "ounce", "lb", "pound", "tsp", "teaspoon", "tbsp", "tablespoon",
    "cup", "pint", "can", "tin", "jar", "packet", "clove", "slice", "stick", "sprig", "bunch", "handful", "pinch", "piece", "head",
)

# Single characters that stand for a fraction.
FRACTIONS = {"½": "1/2", "¼": "1/4", "¾": "3/4", "⅓": "1/3", "⅔": "2/3", "⅛": "1/8"}

_AMOUNT = r"^(?:(an?)\b|(?:(\d+)\s+)?(\d+)/(\d+)|(\d+(?:\.\d+)?))(?:\s*-\s*\d+)?\s*"
_UNIT = rf"^((?:{'|'.join(UNITS)}))s?\b\.?(?:\s+of\b)?\s*"


def with_line_parts(lines: DataFrame, line: str = "line") -> DataFrame:
    """Append ``quantity``, ``unit`` and ``item`` read from a lower-case ingredient line.

    ``1 1/2 cups plain flour, sifted`` is 1.5, ``cup`` and ``plain flour``; what follows
    a comma or bracket is a note.  ``a`` counts as 1, of a range the first number.
    A missing amount or unit is NULL, a missing item empty.
    """
    text = F.col(line)
    for character, fraction in FRACTIONS.items():
        text = F.replace(text, F.lit(character), F.lit(f" {fraction}"))
    text = F.trim(text)

    def part(group: int) -> Column:
        return F.nullif(F.regexp_extract(text, _AMOUNT, group), F.lit(""))

    fraction = part(3).cast("double") / F.nullif(part(4).cast("double"), F.lit(0.0))
    quantity = F.when(part(1).isNotNull(), F.lit(1.0)).otherwise(
        F.coalesce(part(5).cast("double"), fraction + F.coalesce(part(2).cast("double"), F.lit(0.0)))
    )
    rest = F.regexp_replace(text, _AMOUNT, "")
    return lines.select(
        "*",
        quantity.alias("quantity"),
        F.nullif(F.regexp_extract(rest, _UNIT, 1), F.lit("")).alias("unit"),
        F.trim(F.regexp_extract(F.regexp_replace(rest, _UNIT, ""), r"^[^,(]*", 0)).alias("item"),
    )
