"""Duration text to numbers, as native Spark expressions.

Recipe sources write preparation and cooking times as text meant to be
ISO-8601 durations (``PT1H10M``) but often are not.  Two readings are
supported.  Each is written once, as Spark SQL expression text, and used both
from the DataFrame API (``unit_minutes(...)`` returns a ``Column``) and as a
session SQL function (see ``larder.functions.sql_functions``).  Only built-in
functions are involved, so the expressions stay inside whole-stage code
generation and never leave the JVM.

``unit`` reading (the default), in whole minutes
    Scan for the letters ``D`` (1440 minutes), ``H`` (60) and ``M`` (1) in
    that order, case-sensitively.  When the remaining text holds the letter,
    all ASCII digits before its first occurrence form one integer that is
    added in that unit (no digits makes the whole duration NULL), and the
    scan continues on the text between the letter's first and second
    occurrence.  Other characters are ignored, text with none of the letters
    (``''`` included) is 0, and NULL stays NULL.

``positional`` reading, in hundredths of an hour
    The older reading by fixed character offsets.  With ``n(x)`` the integer
    of the ASCII digits of ``x`` (NULL if none), ``s[i..j]`` 1-based
    characters, ``t`` the last three characters and ``m(x) = n(x) / 60``
    rounded to two decimals, the first matching rule wins:

    ====== ========= ====== =========================================
    has D  ends with has H  hours
    ====== ========= ====== =========================================
    yes    M         yes    24 n(s[2]) + n(s[4..5]) + m(t)
    yes    M         no     24 n(s[2]) + m(t)
    yes    H         any    24 n(s[2]) + n(t)
    yes    other     any    24 n(s[2])
    no     M         yes    n(s[3..4]) + m(t)
    no     M         no     m(s)
    no     H         any    n(s)
    no     other     any    NULL
    ====== ========= ====== =========================================

    A NULL term makes the result NULL.  The reading is exact in hundredths
    of an hour, so it is computed as a whole number of hundredths; divide by
    100 for hours.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Units of the unit reading, in scan order, with their length in minutes.
UNIT_MINUTES = (("D", 1440), ("H", 60), ("M", 1))


def ident(name: str) -> str:
    """A column name quoted for use inside SQL expression text."""
    return "`" + name.replace("`", "``") + "`"


def _digits_number(sql: str) -> str:
    """Integer formed by all ASCII digits of ``sql`` as a double; NULL if none."""
    return f"try_cast(regexp_replace({sql}, '[^0-9]', '') AS DOUBLE)"


def unit_minutes_sql(text: str) -> str:
    """SQL text of the unit reading in minutes of the SQL expression ``text``."""
    remaining = text
    terms = []
    for letter, minutes in UNIT_MINUTES:
        amount = _digits_number(f"substring_index({remaining}, '{letter}', 1)")
        terms.append(f"CASE WHEN contains({remaining}, '{letter}') THEN {amount} * {minutes}.0 ELSE 0.0 END")
        remaining = (
            f"CASE WHEN contains({remaining}, '{letter}') "
            f"THEN split_part({remaining}, '{letter}', 2) ELSE {remaining} END"
        )
    return f"CASE WHEN {text} IS NOT NULL THEN {' + '.join(terms)} END"


def positional_hundredths_sql(text: str) -> str:
    """SQL text of the positional reading, in hundredths of an hour."""
    s = text
    tail = f"right({s}, 3)"

    def n(x: str) -> str:
        return _digits_number(x)

    def m(x: str) -> str:
        # n(x) / 60 hours rounded to two decimals, as hundredths.  100 n / 60
        # never ends in exactly one half, so rounding the hundredths directly
        # gives the same result as rounding the hours.
        return f"round({n(x)} * 100.0 / 60.0, 0)"

    days = f"{n(f'substring({s}, 2, 1)')} * 2400.0"
    return (
        "CASE"
        f" WHEN contains({s}, 'D') AND endswith({s}, 'M') AND contains({s}, 'H')"
        f" THEN {days} + {n(f'substring({s}, 4, 2)')} * 100.0 + {m(tail)}"
        f" WHEN contains({s}, 'D') AND endswith({s}, 'M') THEN {days} + {m(tail)}"
        f" WHEN contains({s}, 'D') AND endswith({s}, 'H') THEN {days} + {n(tail)} * 100.0"
        f" WHEN contains({s}, 'D') THEN {days}"
        f" WHEN endswith({s}, 'M') AND contains({s}, 'H')"
        f" THEN {n(f'substring({s}, 3, 2)')} * 100.0 + {m(tail)}"
        f" WHEN endswith({s}, 'M') THEN {m(s)}"
        f" WHEN endswith({s}, 'H') THEN {n(s)} * 100.0"
        " END"
    )


def _sql_of(text: str | Column) -> str:
    if isinstance(text, Column):
        raise TypeError("pass a column name; duration readings are built as SQL text")
    return ident(text)


def unit_minutes(column: str) -> Column:
    """Minutes of a duration text column under the unit reading (double)."""
    return F.expr(unit_minutes_sql(_sql_of(column)))


def positional_hundredths(column: str) -> Column:
    """Hundredths of an hour of a duration text column, positional reading."""
    return F.expr(positional_hundredths_sql(_sql_of(column)))


def positional_hours(column: str) -> Column:
    """Hours of a duration text column under the positional reading."""
    return positional_hundredths(column) / F.lit(100.0)


def duration_shape(column: str) -> Column:
    """The text with every maximal run of ASCII digits replaced by one ``9``."""
    return F.regexp_replace(F.col(column), "[0-9]+", "9")
