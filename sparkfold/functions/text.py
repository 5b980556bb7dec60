"""Word splitting that matches Python's ``str.split()`` on Unicode text.

Java's ``\\s`` covers ASCII white space only, so the separator set is spelled
out: the characters ``str.split()`` treats as white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space characters: U+0009-U+000D, U+001C-U+0020, U+0085, U+00A0, U+1680,
# U+180E, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE_CLASS = (r"\t-\r\x1c-\x20\x85\xa0\x{1680}\x{180e}\x{2000}-\x{200a}"
                    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}")

# A word is a maximal run of characters that are not white space.
WORD_PATTERN = "[^" + WHITESPACE_CLASS + "]+"

# The same class for Python's ``re`` module.
PY_WHITESPACE_CLASS = ("\\t-\\r\\x1c-\\x20\\x85\\xa0\\u1680\\u180e\\u2000-\\u200a"
                       "\\u2028\\u2029\\u202f\\u205f\\u3000")


# The same white space characters one by one, in code point order.
WHITESPACE_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680\u180e"
                    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
                    "\u2028\u2029\u202f\u205f\u3000")


def words(column: Column | str) -> Column:
    """Array of the words of a string column, in order; empty for no words.

    Every white space character is first mapped to a space with
    ``translate`` (a per-character table lookup), then the text is split on
    single spaces and empty pieces are dropped; this avoids running a
    character-class regex over every character.
    """
    col = F.col(column) if isinstance(column, str) else column
    spaced = F.translate(col, WHITESPACE_CHARS, " " * len(WHITESPACE_CHARS))
    return F.array_remove(F.split(spaced, " "), "")


def word_count(column: Column | str) -> Column:
    """Number of words in a string column (0 for null)."""
    return F.coalesce(F.size(words(column)), F.lit(0)).cast("long")


def char_count(column: Column | str) -> Column:
    """Length in Unicode code points."""
    col = F.col(column) if isinstance(column, str) else column
    return F.length(col).cast("long")
