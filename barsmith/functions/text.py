"""Parsers for captured chart text, as native column expressions.

Chart captures arrive as text: a date label per point and a tooltip holding
the open, high, low and close. These functions turn that text into typed
columns with regular expressions evaluated inside the JVM, so a whole table of
captures is parsed in whole-stage code without any Python per row.

White space means Unicode white space (``(?U)\\s``), so a no-break space counts.
Digits are the ASCII digits 0-9.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, January first; a label's month is matched case-insensitively.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec"]

# A date label such as 'Jun 05 2024': month abbreviation, day of one or two digits, year.
DATE_LABEL_PATTERN = r"(?U)^\s*([A-Za-z]{3})\s+([0-9]{1,2})\s+([0-9]{4})\s*$"

# A tooltip number: optional sign, a digit, then digits and thousands commas, optional fraction.
TOOLTIP_NUMBER = r"[+-]?[0-9][0-9,]*(?:\.[0-9]+)?"

# Open, High, Low and Close labels in this order, each followed by a number; anything may lie between.
TOOLTIP_PATTERN = (
    r"(?sU)Open:\s*(" + TOOLTIP_NUMBER + r").*?High:\s*(" + TOOLTIP_NUMBER
    + r").*?Low:\s*(" + TOOLTIP_NUMBER + r").*?Close:\s*(" + TOOLTIP_NUMBER + r")"
)

def parse_date_label(label: Column) -> Column:
    """DATE from a label such as 'Jun 05 2024'; NULL when it does not parse or is impossible."""
    month = F.lower(F.regexp_extract(label, DATE_LABEL_PATTERN, 1))
    day = F.regexp_extract(label, DATE_LABEL_PATTERN, 2)
    year = F.regexp_extract(label, DATE_LABEL_PATTERN, 3)
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), month)
    iso = F.concat_ws("-", year, month_no.cast("string"), day)
    return F.when(month_no > 0, F.try_to_date(iso, "yyyy-M-d"))


def _tooltip_value(tooltip: Column, group: int) -> Column:
    """The labelled number; a plus sign and thousands commas are only for display."""
    number = F.regexp_extract(tooltip, TOOLTIP_PATTERN, group)
    return F.translate(number, "+,", "").try_cast("double")


def parse_tooltip(tooltip: Column) -> dict[str, Column]:
    """Open, high, low and close from a tooltip, all four or all NULL."""
    matched = tooltip.rlike(TOOLTIP_PATTERN)
    return {name: F.when(matched, _tooltip_value(tooltip, i + 1))
            for i, name in enumerate(["open", "high", "low", "close"])}
