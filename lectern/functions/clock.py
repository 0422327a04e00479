"""Clock-time parsing and formatting for viewing logs.

Viewing logs write durations as ``S``, ``M:SS`` or ``H:MM:SS``; reports print
them back as ``H:MM:SS`` with a day prefix, or as fractions of a day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lectern.functions.text import as_column

# One to three colon-separated parts, each an optional sign and 1-9 ASCII
# digits, with optional whitespace around the part. No part can be matched in two ways,
# so the quantifiers never give back what they took, which is faster.
CLOCK_PATTERN = r"^\s*+[+-]?+[0-9]{1,9}+\s*+(?::\s*+[+-]?+[0-9]{1,9}+\s*+){0,2}+\z"


def clock_is_valid(c: Column | str) -> Column:
    """True when the text is NULL (read as 0) or a valid clock time."""
    c = as_column(c)
    return c.isNull() | c.rlike(CLOCK_PATTERN)


def clock_seconds(c: Column | str) -> Column:
    """Seconds of a clock text, folded left as ``acc * 60 + part``.

    NULL text gives 0; invalid text gives NULL. There is no range check, so
    ``90:00`` is 5400 and ``-1:30`` is -30. A valid text has at most three parts,
    cut out at its colons, which costs less than splitting it into an array; the
    cast skips whitespace around a part.
    """
    c = as_column(c)
    first_two = F.substring_index(c, ":", 2)

    def number(part: Column) -> Column:
        return part.try_cast("long")

    first, last = number(F.substring_index(c, ":", 1)), number(F.substring_index(c, ":", -1))
    middle = number(F.substring_index(first_two, ":", -1))
    folded = (
        F.when(~c.contains(":"), number(c))
        .when(first_two == c, first * 60 + last)
        .otherwise((first * 60 + middle) * 60 + last)
    )
    return F.when(c.isNull(), F.lit(0).cast("long")).when(c.rlike(CLOCK_PATTERN), folded)


def clock_text(c: Column | str) -> Column:
    """Seconds printed as ``H:MM:SS``, hours unpadded, with a day prefix.

    The value is truncated toward zero first. Whole days are split off with
    floor division, so -30 prints as ``-1 day, 23:59:30`` and 180000 as
    ``2 days, 2:00:00``. NULL prints as the empty string.
    """
    n = as_column(c).cast("long")
    d = F.floor(n / F.lit(86400)).cast("long")
    r = n - d * 86400
    hms = F.format_string(
        "%d:%02d:%02d",
        F.floor(r / 3600).cast("long"),
        F.floor((r % 3600) / 60).cast("long"),
        r % 60,
    )
    prefix = (
        F.when(d == 0, F.lit(""))
        .when(F.abs(d) == 1, F.format_string("%d day, ", d))
        .otherwise(F.format_string("%d days, ", d))
    )
    return F.when(n.isNull(), F.lit("")).otherwise(F.concat(prefix, hms))


def day_fraction(c: Column | str) -> Column:
    """Seconds truncated to whole seconds as a fraction of a day; NULL is 0."""
    return F.coalesce(as_column(c).cast("long"), F.lit(0).cast("long")) / F.lit(86400.0)
