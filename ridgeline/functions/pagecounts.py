"""Parsing hourly page-count lines ``language title views bytes``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid line: exactly four non-empty fields separated by single spaces, the
# last two of 1 to 18 ASCII digits (so they always fit a 64-bit integer).
# \z anchors at the true end, so a trailing line break is not accepted.
PAGECOUNT_LINE = r"^[^ ]+ [^ ]+ [0-9]{1,18} [0-9]{1,18}\z"

# The older layout with the hour as a leading field: ``hour language title views bytes``.
PAGECOUNT_LINE_WITH_HOUR = r"^[^ ]+ [^ ]+ [^ ]+ [0-9]{1,18} [0-9]{1,18}\z"


def is_valid_pagecount(line: Column, hour_in_line: bool = False) -> Column:
    """True for a well-formed line, False otherwise (never NULL)."""
    pattern = PAGECOUNT_LINE_WITH_HOUR if hour_in_line else PAGECOUNT_LINE
    return F.coalesce(line.rlike(pattern), F.lit(False))


def hour_from_file_name(file_name: Column) -> Column:
    """``YYYYMMDD-HH`` from a name like ``pagecounts-20240305-080000.gz``."""
    return F.substring(file_name, 12, 11)
