"""Text expressions: Unicode case mapping and space tokenizing.

Everything here is a built-in Spark expression, so it stays inside whole-stage
codegen and never ships rows to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_text(col: Column) -> Column:
    """Lower-case by full Unicode case mapping, language-neutral.

    Spark's ``lower`` applies the root-locale mapping, including the
    context-dependent final sigma and the two-character result for dotted
    capital I, so no Python is needed.
    """
    return F.lower(col)


def upper_text(col: Column) -> Column:
    """Upper-case by full Unicode case mapping (``ß`` becomes ``SS``)."""
    return F.upper(col)


def space_tokens(col: Column, drop_empty: bool = False) -> Column:
    """Split text on the single space character U+0020.

    Follows the rule of a limit-0 string split: empty tokens at the end of
    the line are dropped, leading and inner ones are kept. So an empty line
    gives one empty token and a line of only spaces gives none. Tabs, line
    breaks and punctuation stay inside tokens.

    With ``drop_empty`` every empty token is dropped.
    """
    # Strips U+0020 only, so a line that ends in a line break keeps its spaces
    # before the break.
    trimmed = F.rtrim(col)
    tokens = (
        F.when(col == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )
    if drop_empty:
        tokens = F.filter(tokens, lambda t: t != "")
    return tokens
