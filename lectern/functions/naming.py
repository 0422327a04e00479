"""Names derived from column headers and video titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lectern.functions.text import as_column, strip_ws

# A trailing numeric id such as " (40123)" at the end of an assignment name.
_TRAILING_ID = r"\([0-9]+\)$"


def assignment_label(c: Column | str) -> Column:
    """The assignment name with one trailing ``(digits)`` removed, untrimmed."""
    return F.regexp_replace(as_column(c), _TRAILING_ID, "")


def short_label(label: Column | str) -> Column:
    """The first 18 characters of a label, as the heat map axis shows it."""
    return F.substring(as_column(label), 1, 18)


def assignment_category(c: Column | str) -> Column:
    """The category of an assignment column.

    The base name (trailing id removed, trimmed) is cut before its first
    colon, else before its first ASCII hyphen, else after its first word.
    A colon wins even when a hyphen comes first. Case is kept.
    """
    base = strip_ws(assignment_label(c))
    return (
        F.when(base.contains(":"), strip_ws(F.substring_index(base, ":", 1)))
        .when(base.contains("-"), strip_ws(F.substring_index(base, "-", 1)))
        .otherwise(F.regexp_extract(base, r"(?U)^(\S*)", 1))
    )


def natural_sort_key(c: Column | str) -> Column:
    """A sortable key that orders titles naturally.

    The title splits into alternating text and digit runs. Text runs compare
    lower-cased by code point; digit runs compare as integers (by length
    without leading zeros, then by digits), so ``Lecture 2`` sorts before
    ``Lecture 10``. Each array element pairs a text run with the digit run
    that follows it; a title that is a prefix of another sorts first.
    """
    c = as_column(c)
    texts = F.split(F.lower(c), "[0-9]+", -1)
    digits = F.regexp_extract_all(c, F.lit("0*([0-9]+)"), 1)
    return F.zip_with(
        texts,
        digits,
        lambda t, n: F.struct(
            F.coalesce(t, F.lit("")).alias("text"),
            F.coalesce(F.length(n), F.lit(0)).alias("digits_len"),
            F.coalesce(n, F.lit("")).alias("digits"),
        ),
    )
