"""Parsing Common Log Format access-log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One accepted access-log line, matched whole: host, the literal ' - - [',
# a dd/Mon/yyyy:HH:mm:ss time with a +hhmm or -hhmm zone, '] "', an upper-case
# method, a path without white space, ' HTTP/d.d" ', a numeric status, and
# numeric bytes ending the line. Groups: 1 host, 2 time, 3 method, 4 path,
# 5 status, 6 bytes.
ACCESS_LOG_LINE = (
    r"^(\S+) - - \[(\d{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] "
    r'"([A-Z]+) (\S+) HTTP/\d\.\d" (\d+) (\d+)\z'
)

# Time layout of the bracketed field, e.g. 01/Jul/2024:00:00:01 -0400.
ACCESS_LOG_TIME = "dd/MMM/yyyy:HH:mm:ss Z"


def is_access_log_line(line: Column) -> Column:
    """True when the line has the accepted form, False otherwise (never NULL)."""
    return F.coalesce(line.rlike(ACCESS_LOG_LINE), F.lit(False))


def access_log_fields(line: Column) -> dict[str, Column]:
    """Host, time text, path, status text and bytes text of a line already known to have
    the accepted form.

    Host and path hold no white space and every other part has a fixed shape,
    so splitting at single spaces gives exactly ten tokens:
    ``host - - [time zone] "METHOD path HTTP/d.d" status bytes``. One split
    replaces a regular-expression extraction per field.
    """
    tokens = F.split(line, " ", -1)
    time_text = F.concat(F.substring(F.get(tokens, 3), 2, 20), F.lit(" "), F.substring(F.get(tokens, 4), 1, 5))
    return {
        "host": tokens.getItem(0),
        "time": time_text,
        "path": F.get(tokens, 6),
        "status": F.get(tokens, 8),
        "bytes": F.get(tokens, 9),
    }


def access_log_time(text: Column) -> Column:
    """The instant a bracketed time names; NULL for an impossible date."""
    return F.try_to_timestamp(text, F.lit(ACCESS_LOG_TIME))
