"""Column expressions for export cells, clock times, names and bands."""

from lectern.functions.bands import performance_band
from lectern.functions.clock import clock_is_valid, clock_seconds, clock_text, day_fraction
from lectern.functions.naming import (
    assignment_category,
    assignment_label,
    natural_sort_key,
    short_label,
)
from lectern.functions.text import (
    BLANK_TOKENS,
    blank_to_null,
    cell,
    cell_under,
    plain_number,
    strip_ws,
)

__all__ = [
    "BLANK_TOKENS",
    "assignment_category",
    "assignment_label",
    "blank_to_null",
    "cell",
    "cell_under",
    "clock_is_valid",
    "clock_seconds",
    "clock_text",
    "day_fraction",
    "natural_sort_key",
    "performance_band",
    "plain_number",
    "short_label",
    "strip_ws",
]
