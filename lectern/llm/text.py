"""Column expressions that several text operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The characters [\x20\x09-\x0D], which separate words and pad lines.
WHITESPACE = " \t\n\x0b\f\r"
#: One word: a longest run of characters other than WHITESPACE.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def ascii_lower(value: Column) -> Column:
    """The text with A-Z lower-cased and every other character as it was."""
    plain = F.octet_length(value) == F.char_length(value)
    return F.when(plain, F.lower(value)).otherwise(
        F.translate(value, string.ascii_uppercase, string.ascii_lowercase)
    )


def word_count(value: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(value, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def quoted(name: str) -> str:
    """A column's name as Spark reads it even with dots in it."""
    return f"`{name.replace('`', '``')}`"
