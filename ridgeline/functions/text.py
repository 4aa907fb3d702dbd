"""Tokenizing text into words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separators, as one Java regular-expression class: the ASCII punctuation
# characters !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~ (\p{Punct}), tab, line feed,
# vertical tab, form feed, carriage return, the information separators
# U+001C-U+001F, next line U+0085, and every Unicode space or separator (\p{Z}).
# Non-ASCII punctuation, digits and emoji stay inside words.
WORD_SEPARATORS = r"[\p{Punct}\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+"


def words(text: Column, pattern: str = WORD_SEPARATORS, fold_case: bool = True) -> Column:
    """Array of the non-empty tokens of ``text``, lower-cased with full Unicode rules."""
    source = F.lower(text) if fold_case else text
    return F.array_remove(F.split(source, pattern, -1), "")
