"""Tokenizers for text lines, as column expressions (no Python per row).

``word_tokens`` lower-cases and splits on runs of characters other than
ASCII letters, digits and '_' (so accented letters, CJK and ligatures act
as separators), dropping empty tokens.

``split_pieces`` reproduces Java's ``String.split`` rules for a separator
pattern: empty pieces at the start and in the middle are kept, empty
pieces at the end are dropped, an empty line gives one empty piece, and a
line made only of separators gives none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator patterns (Java regular expressions).
NON_WORD_RUN = "[^A-Za-z0-9_]+"
SINGLE_SPACE = " "
SINGLE_WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"

SEPARATORS = {"space": SINGLE_SPACE, "whitespace": SINGLE_WHITESPACE, "nonword": NON_WORD_RUN}


def word_tokens(line: Column) -> Column:
    """Lower-cased word tokens of ``line``, empty tokens dropped."""
    return F.filter(F.split(F.lower(line), NON_WORD_RUN, -1), lambda t: t != F.lit(""))


def split_pieces(line: Column, pattern: str) -> Column:
    """Pieces of ``line`` between matches of ``pattern``, with Java split rules."""
    parts = F.split(line, pattern, -1)
    last = F.array_max(F.transform(parts, lambda x, i: F.when(x != F.lit(""), i + 1).otherwise(F.lit(0))))
    trimmed = F.slice(parts, 1, F.coalesce(last, F.lit(0)))
    return F.when(line == F.lit(""), F.array(F.lit(""))).otherwise(
        F.when(last > 0, trimmed).otherwise(F.array().cast("array<string>")))
