"""Tokenizers as column expressions.

All of them run inside the JVM (regular expressions over ``split`` and
``regexp_extract_all``), so they stay in whole-stage code generation.

Whitespace means the six ASCII characters space, tab, line feed, vertical tab,
form feed and carriage return; other Unicode spaces are ordinary characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: a maximal run of ASCII letters, digits and underscore after
# lower-casing the whole line.
WORD_PATTERN = "[a-z0-9_]+"
# The six whitespace characters, as a regular-expression class.
WHITESPACE = " \t\n\x0b\f\r"
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(line) -> Column:
    """Lower-case words of a line, in order; blank lines give ``[]``.

    Lower-casing is Unicode-aware, and every character outside ASCII letters,
    digits and ``_`` separates words, so ``Café`` gives ``caf`` and CJK text
    gives nothing.
    """
    return F.regexp_extract_all(F.lower(_col(line)), F.lit(WORD_PATTERN), 0)


def _split_keeping_inner(line, delimiter: str, characters: str) -> Column:
    """Split at ``delimiter``, made of ``characters``, like Java's ``String.split``.

    An empty line gives ``[""]``.  Otherwise trailing delimiters are dropped,
    a line of only delimiters gives ``[]``, and leading and inner empty tokens
    are kept.
    """
    c = _col(line)
    stripped = F.rtrim(c, F.lit(characters))
    return (F.when(c == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, delimiter, -1)))


def space_tokens(line) -> Column:
    """Split at every single space; tabs and other characters stay in tokens."""
    return _split_keeping_inner(line, " ", " ")


def whitespace_tokens(line) -> Column:
    """Split at every single whitespace character, keeping inner empty tokens."""
    return _split_keeping_inner(line, WHITESPACE_CLASS, WHITESPACE)


def whitespace_run_tokens(line) -> Column:
    """Split at whitespace runs; a line starting with whitespace keeps a leading ``""``."""
    return _split_keeping_inner(line, WHITESPACE_CLASS + "+", WHITESPACE)


TOKENIZERS = {
    "space": space_tokens,
    "whitespace": whitespace_tokens,
    "whitespace_runs": whitespace_run_tokens,
    "words": words,
}
