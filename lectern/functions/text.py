"""Cell-level text rules shared by every export reader.

All helpers return Spark ``Column`` expressions, so they run inside the JVM
and stay within whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that a spreadsheet export uses for "no value" (the pandas
# read_csv default NA tokens, matched exactly, without trimming).
BLANK_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# A plain decimal number: optional sign, digits with an optional point, or a
# point and digits, then an optional exponent. ASCII digits only, so texts
# such as "85%", "1,200", "nan" or "inf" are not numbers.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Leading or trailing whitespace, Unicode-aware (Spark's trim only removes
# ASCII spaces).
_EDGE_WHITESPACE = r"(?U)^\s+|\s+$"


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str, blank_tokens: list[str] | None = None) -> Column:
    """The cell text, or NULL when it is missing or a blank token.

    ``blank_tokens`` replaces the default token list, e.g. ``[""]`` for
    exports where ``NA`` is a real name.
    """
    c = as_column(c)
    tokens = BLANK_TOKENS if blank_tokens is None else list(blank_tokens)
    return F.when(c.isin(tokens), F.lit(None).cast("string")).otherwise(c)


def strip_ws(c: Column | str) -> Column:
    """Removes leading and trailing whitespace, Unicode included."""
    return F.regexp_replace(as_column(c), _EDGE_WHITESPACE, "")


def plain_number(c: Column | str) -> Column:
    """The value of a plain number after trimming, else NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(PLAIN_NUMBER_PATTERN), t.try_cast("double"))


def cell(fields: Column | str, index: Column | int, blank_tokens: list[str] | None = None) -> Column:
    """The blank-normalised cell at a 0-based position of a record.

    A record shorter than its header yields NULL for the missing cells.
    """
    idx = F.lit(index) if isinstance(index, int) else index
    return blank_to_null(F.get(as_column(fields), idx), blank_tokens)


def cell_under(fields: Column | str, header: Column | str, name: str,
               blank_tokens: list[str] | None = None) -> Column:
    """The cell under the first header entry equal to ``name``; NULL when absent."""
    pos = F.array_position(as_column(header), F.lit(name))
    return F.when(pos > 0, cell(fields, (pos - 1).cast("int"), blank_tokens))
